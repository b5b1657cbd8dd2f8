"""Row-level and within-search features of the ranking matrix.

Row-level features are plain projections.  Within-search features compare a
row with aggregates of its search (mean, median, sample deviation), computed
by one grouped aggregation and joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort import schema as S
from staysort.functions import expr as E
from staysort.functions import groups as G
from staysort.operators.prepare import add_price_columns


def raw_feature_columns(df: DataFrame) -> dict[str, Column]:
    """price_per_night, total_guests, star_review_ratio, price_vs_visitor_hist.

    The visitor's past price may be NULL or the -1 "no history" fill; both give 0.
    """
    review = F.col("prop_review_score")
    adr = F.col("visitor_hist_adr_usd") if "visitor_hist_adr_usd" in df.columns else F.lit(None).cast("double")
    has_adr = adr.isNotNull() & (adr != -1.0)
    return {
        "price_per_night": F.col("price_usd") / F.greatest(F.col("srch_length_of_stay").cast("double"), F.lit(1.0)),
        "total_guests": (F.col("srch_adults_count") + F.col("srch_children_count")).cast("int"),
        "star_review_ratio": F.coalesce(E.safe_div(F.col("prop_starrating").cast("double"), F.nullif(review, F.lit(0.0))), F.lit(0.0)),
        "price_vs_visitor_hist": F.when(has_adr, F.col("price_usd") / F.greatest(adr, F.lit(1.0))).otherwise(F.lit(0.0)),
    }


def add_raw_features(df: DataFrame) -> DataFrame:
    out = df.withColumns(raw_feature_columns(df))
    if "price_log" not in out.columns or "price_rank_in_query" not in out.columns:
        out = add_price_columns(out)
    return out


def competitor_feature_columns(df: DataFrame) -> dict[str, Column]:
    """What the rates and availabilities of all competitors come to; a row needs no other row for it."""
    rates = [F.coalesce(F.col(c), F.lit(0.0)) for c in S.COMP_RATE if c in df.columns]
    invs = [F.coalesce(F.col(c), F.lit(0.0)) for c in S.COMP_INV if c in df.columns]
    return {
        "competitor_rate_advantage": E.count_true([r > 0 for r in rates]).cast("int"),
        "competitor_rate_disadvantage": E.count_true([r < 0 for r in rates]).cast("int"),
        "competitor_rate_mean": sum(rates, F.lit(0.0)) / F.lit(float(max(len(rates), 1))),
        "competitor_inv_advantage": E.count_true([i == 1 for i in invs]).cast("int"),
    }


def with_competitor_features(df: DataFrame) -> DataFrame:
    """The competitor features in place of the 24 columns they come from, so that later exchanges move less."""
    return df if "competitor_rate_mean" in df.columns else df.withColumns(competitor_feature_columns(df)).drop(*S.COMP_COLS)


def match_feature_columns(df: DataFrame, location2_median: float | None) -> dict[str, Column]:
    """Within-search comparisons, visitor preference and location composite, and competitor counts unless ``df`` has them.

    ``location2_median`` replaces a NULL second location score; pass the exact
    median over the frame's distinct rows.  ``df`` carries the search
    aggregates of ``search_stats`` (see ``add_match_features``).
    """
    price = F.col("price_usd")
    mean_p = F.col("_q_mean_price")
    std_p = F.coalesce(F.col("_q_std_price"), F.lit(1.0))
    med_p = F.col("_q_median_price")
    star = F.col("prop_starrating").cast("double")
    pref = F.col("visitor_hist_starrating") if "visitor_hist_starrating" in df.columns else F.lit(None).cast("double")
    pref = F.when(pref != -1.0, pref)
    loc2 = F.col("prop_location_score2") if "prop_location_score2" in df.columns else F.lit(None).cast("double")
    fill2 = F.lit(location2_median if location2_median is not None else 0.0)
    return {
        "price_diff_from_query_mean": price - mean_p,
        "price_ratio_to_query_median": price / F.greatest(med_p, F.lit(1.0)),
        "price_zscore_in_query": F.coalesce(E.safe_div(price - mean_p, std_p), F.lit(0.0)),
        "star_diff_from_query_mean": star - F.col("_q_mean_star"),
        "star_match_visitor_pref": F.coalesce(F.abs(star - pref), F.lit(0.0)),
        "location_score_composite": F.lit(0.6) * F.col("prop_location_score1") + F.lit(0.4) * F.coalesce(loc2, fill2),
        **({} if "competitor_rate_mean" in df.columns else competitor_feature_columns(df)),
    }


def search_stats() -> dict[str, Column]:
    """Per-search aggregates the match features compare against."""
    price = F.col("price_usd")
    return {
        "_q_mean_price": F.avg(price),
        "_q_std_price": F.stddev_samp(price),
        "_q_median_price": F.median(price),
        "_q_mean_star": F.avg(F.col("prop_starrating").cast("double")),
    }


def with_search_stats(df: DataFrame) -> DataFrame:
    return df if "_q_mean_price" in df.columns else G.with_group_stats(df, [S.SEARCH_KEY], search_stats())


def add_match_features(df: DataFrame, location2_median: float | None) -> DataFrame:
    """Adds the match features, which compare a row with the aggregates of its search."""
    with_stats = with_search_stats(df)
    feats = match_feature_columns(with_stats, location2_median)
    return with_stats.select(*[c for c in df.columns if c not in search_stats()], *[c.alias(n) for n, c in feats.items()])
