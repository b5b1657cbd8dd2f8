"""Exploratory profiles of the impression log.

All run on the distinct rows (re-delivered copies count once) unless stated.
They are single aggregations or unpivot-then-aggregate plans; exact quantiles
of continuous columns use ``exact_percentiles``, which never gathers a whole
column in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysort import schema as S
from staysort.functions import expr as E
from staysort.functions import groups as G
from staysort.functions.moments import correlations
from staysort.functions.quantiles import column_value_counts, describe_counts, exact_percentiles
from staysort.sources import tables as TB

EXCLUDED_FROM_NUMERIC = {"srch_id", "prop_id", "srch_destination_id"}


def _numeric_columns(df: DataFrame, exclude=EXCLUDED_FROM_NUMERIC) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType))
        and f.name not in exclude
    ]


def _unpivot(df: DataFrame, columns: list[str], keep: list[str] = ()) -> DataFrame:
    """Long form (keep..., column_name, value double)."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv"),
    ).select(*keep, "kv.column_name", "kv.value")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = TB.read_impressions(spark, data_dir)
    rows = TB.distinct_impressions(spark, data_dir)
    per_search = rows.groupBy(S.SEARCH_KEY).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("click_bool").alias("c"),
        F.sum("booking_bool").alias("b"),
        F.sum("random_bool").alias("r"),
    )
    s = per_search.agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum("items").alias("distinct_rows"),
        F.avg("items").alias("items_mean"),
        # Items per search is a small integer (at most a page of results): exact median is cheap.
        F.median("items").cast("double").alias("items_median"),
        F.min("items").cast("int").alias("items_min"),
        F.max("items").cast("int").alias("items_max"),
        F.sum("c").cast("long").alias("clicks"),
        F.sum("b").cast("long").alias("bookings"),
        F.sum("r").alias("_r"),
    )
    props = rows.select(S.ITEM_KEY).distinct().agg(F.count(F.lit(1)).alias("properties"))
    dests = rows.select("srch_destination_id").distinct().agg(F.count(F.lit(1)).alias("destinations"))
    total = raw.agg(F.count(F.lit(1)).alias("rows"))
    return (
        total.crossJoin(s)
        .crossJoin(props)
        .crossJoin(dests)
        .select(
            "rows",
            F.col("distinct_rows").cast("long"),
            "searches",
            "properties",
            "destinations",
            "items_mean",
            "items_median",
            "items_min",
            "items_max",
            "clicks",
            "bookings",
            (F.col("clicks") / F.col("distinct_rows")).alias("click_rate"),
            (F.col("bookings") / F.col("distinct_rows")).alias("booking_rate"),
            (F.col("_r") / F.col("distinct_rows")).alias("random_rate"),
        )
    )


def approx_dataset_overview(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """One pass over the stored rows with HyperLogLog distinct counts; no de-duplication shuffle."""
    raw = TB.read_impressions(spark, data_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(S.SEARCH_KEY, rsd).alias("searches"),
        F.approx_count_distinct(S.ITEM_KEY, rsd).alias("properties"),
        F.approx_count_distinct("srch_destination_id", rsd).alias("destinations"),
        F.avg(F.col("click_bool").cast("double")).alias("click_rate"),
        F.avg(F.col("booking_bool").cast("double")).alias("booking_rate"),
    )


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    cols = rows.columns
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])).alias("kv"),
    ).select("kv.column_name", "kv.missing", "_rows")
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name").asc())
    # The window runs over at most one row per column of the table.
    return long.where(F.col("missing") > 0).select(
        "column_name",
        "missing",
        F.round(F.col("missing") * 100.0 / F.col("_rows"), 2).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def interaction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    c, b = F.col("click_bool") == 1, F.col("booking_bool") == 1
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~c & ~b).alias("none"),
        F.count_if(c & ~b).alias("click_only"),
        F.count_if(b).alias("booked"),
        F.count_if(c & b).alias("click_and_book"),
        F.count_if(b & ~c).alias("book_without_click"),
        F.count_if(c).alias("_clicks"),
    )
    return agg.select(
        "rows",
        "none",
        "click_only",
        "booked",
        *[(F.col(x) * 100.0 / F.col("rows")).alias(f"{x}_pct") for x in ("none", "click_only", "booked")],
        "click_and_book",
        "book_without_click",
        E.safe_div(F.col("booked").cast("double"), F.col("_clicks")).alias("booking_to_click"),
    )


def rates_by_hotel_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    segs = ["prop_starrating", "promotion_flag", "prop_brand_bool"]
    long = rows.select(
        "click_bool",
        "booking_bool",
        F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("int").alias("value")) for s in segs])).alias("kv"),
    ).select("kv.segment", "kv.value", "click_bool", "booking_bool")
    return long.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(F.col("click_bool").cast("double")).alias("click_rate"),
        F.avg(F.col("booking_bool").cast("double")).alias("booking_rate"),
    )


def price_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    agg = rows.groupBy("click_bool", "booking_bool").agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.avg("price_usd"), 2).alias("price_mean")
    )
    med = exact_percentiles(rows, "price_usd", [0.5], groups=["click_bool", "booking_bool"])
    mdf = spark.createDataFrame(
        [(int(k[0]), int(k[1]), v[0]) for k, v in med.items()], "click_bool int, booking_bool int, _m double"
    )
    return agg.join(F.broadcast(mdf), ["click_bool", "booking_bool"], "left").select(
        "click_bool", "booking_bool", "rows", "price_mean", F.round("_m", 2).alias("price_median")
    )


def _search_price_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(S.SEARCH_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.avg("price_usd").alias("price_mean"),
        F.stddev_samp("price_usd").alias("price_std"),
        F.min("price_usd").alias("price_min"),
        F.max("price_usd").alias("price_max"),
        F.first("srch_booking_window").alias("_bw"),
    )


def query_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _search_price_stats(TB.distinct_impressions(spark, data_dir))
    return st.select(
        S.SEARCH_KEY,
        "items",
        "price_mean",
        "price_std",
        "price_min",
        "price_max",
        (F.col("price_max") - F.col("price_min")).alias("price_range"),
        E.safe_div("price_std", "price_mean").alias("cv"),
    )


def clipped_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _search_price_stats(TB.distinct_impressions(spark, data_dir))
    return st.select(
        S.SEARCH_KEY,
        F.least(F.col("_bw"), F.lit(200)).cast("int").alias("booking_window"),
        F.least(F.col("price_mean"), F.lit(500.0)).alias("mean_price"),
        F.least(E.safe_div("price_std", "price_mean"), F.lit(3.0)).alias("cv"),
    )


def competitor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    log = TB.read_impressions(spark, data_dir)
    cols = [c for c in S.COMP_RATE + S.COMP_INV if c in log.columns]
    # One bit per column says whether it is known, so that copies are dropped from narrow rows.
    known = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(cols)), F.lit(0))
    rows = TB.distinct_rows(log.select(*S.ROW_KEY, known.alias("_known")))
    agg = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("_known").bitwiseAND(1 << i) != 0).alias(c) for i, c in enumerate(cols)])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) * 100.0 / F.col("_n")).alias("available_pct")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.available_pct")


def competitor_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    cols = [c for c in S.COMP_RATE if c in rows.columns]
    long = _unpivot(rows, cols).where(F.col("value").isNotNull())
    return long.groupBy("value").agg(F.count(F.lit(1)).alias("cnt")).select(
        (F.col("value") + F.lit(0.0)).alias("value"), "cnt"
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric column, all from one count per value."""
    rows = TB.distinct_impressions(spark, data_dir)
    found = describe_counts(column_value_counts(rows, _numeric_columns(rows)), [0.25, 0.5, 0.75])
    quartiles = [F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    return found.select("column_name", "cnt", "mean", "std", "min", *quartiles, "max")


def feature_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every numeric column with clicks and bookings, strongest first."""
    rows = TB.distinct_impressions(spark, data_dir)
    cols = _numeric_columns(rows, EXCLUDED_FROM_NUMERIC | {"click_bool", "booking_bool"})
    corr = correlations(rows, cols, ["click_bool", "booking_bool"]).select(
        "column_name", F.col("corr")["click_bool"].alias("corr_click"), F.col("corr")["booking_bool"].alias("corr_booking")
    )
    # One row per column: the ranking window is tiny.
    w = Window.orderBy(F.abs("corr_click").desc_nulls_last(), F.col("column_name").asc())
    return corr.withColumn("rank", F.row_number().over(w).cast("int"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir)
    stars = rows.groupBy(F.col("prop_starrating").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit("prop_starrating").alias("column_name"), "value", "cnt"
    )
    per_search = rows.groupBy(S.SEARCH_KEY).agg(F.first("srch_saturday_night_bool").alias("value"))
    sat = per_search.groupBy(F.col("value").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit("srch_saturday_night_bool").alias("column_name"), "value", "cnt"
    )
    return stars.unionByName(sat)


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir).select("price_usd")
    q99 = exact_percentiles(rows, "price_usd", [0.99])[()][0]
    kept = rows.where(F.col("price_usd") <= F.lit(q99))
    lo = kept.agg(F.min("price_usd").alias("lo"), F.lit(q99).alias("hi"))
    binned = kept.crossJoin(F.broadcast(lo)).withColumn("bin", E.equal_width_bin("price_usd", "lo", "hi", bins))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(lo))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def approx_median_imputation(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median fill value and exact NULL count of each median-filled column.

    Median-filled columns are the double columns with NULLs other than the
    competitor columns, the review score and the visitor history, which get
    fixed fills.  One pass: NULL counts and Greenwald-Khanna sketches in the
    same aggregation; the sketch's rank error is 1/accuracy of the rows.
    """
    rows = TB.distinct_impressions(spark, data_dir)
    fixed = set(S.COMP_COLS) | {"prop_review_score", "visitor_hist_starrating", "visitor_hist_adr_usd"}
    cols = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name not in fixed]
    agg = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}") for c in cols],
    )
    long = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("fill_value"), F.col(f"n_{c}").alias("missing")) for c in cols])
        ).alias("kv")
    ).select("kv.*")
    return long.where(F.col("missing") > 0)


def destination_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles and 95th percentile per destination.

    ``percentile_approx`` keeps a mergeable sketch per group and combines it
    map-side, so a destination holding a large share of all rows is summarised
    in every task before the exchange instead of being gathered in one.
    """
    rows = TB.distinct_impressions(spark, data_dir)
    agg = rows.groupBy("srch_destination_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price_usd", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"),
    )
    return agg.select("srch_destination_id", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def column_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: share of missing values in either table, and the largest gap between their cumulative distributions.

    Both tables are reduced to counts per value in one aggregation; the cumulative
    counts then run over value ranges.  A table without values has no distance.
    """
    both = _unpivot(old, columns).withColumn("is_new", F.lit(0)).unionAll(_unpivot(new, columns).withColumn("is_new", F.lit(1)))
    counts = both.groupBy("column_name", "value").agg(F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new"))
    counts = TB.staged(counts)
    totals = counts.groupBy("column_name").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("old", "new")],
        *[F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0)).alias(f"{c}_missing") for c in ("old", "new")],
    )
    summed = G.with_earlier_sums(counts.where("value is not null"), ["column_name"], "value", ["old", "new"]).join(totals, "column_name")
    share = lambda c: F.try_divide(F.col(f"before_{c}") + F.col(c), F.col(f"{c}_rows") - F.col(f"{c}_missing"))
    gaps = summed.groupBy("column_name").agg(F.max(F.abs(share("old") - share("new"))).alias("distance"))
    names = old.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").join(gaps, "column_name", "left").select(
        "column_name",
        F.try_divide("old_missing", "old_rows").alias("labelled_missing"),
        F.try_divide("new_missing", "new_rows").alias("unlabelled_missing"),
        "distance",
    )


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the searches still to be ranked differ from the labelled log, column by column."""
    labelled, unlabelled = TB.distinct_impressions(spark, data_dir), TB.distinct_unlabelled(spark, data_dir)
    shared = [c for c in _numeric_columns(labelled, exclude=()) if c in _numeric_columns(unlabelled, exclude=()) and not c.endswith("_id")]
    return column_drift(labelled, unlabelled, shared)
