"""Preparation of the impression log: missing-value rules, derived price columns, validation.

Fill order (each step only sees what the earlier ones left):
competitor columns -> 0; review score -> 0; second location score -> its median;
visitor history -> -1 (meaning "no history"); every other double column with
NULLs -> its own median.  Medians are exact and taken on the distinct rows
before any fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysort import schema as S
from staysort.functions import expr as E
from staysort.functions import groups as G
from staysort.functions.quantiles import exact_percentile_columns
from staysort.sources.tables import staged

VISITOR_HISTORY = ["visitor_hist_starrating", "visitor_hist_adr_usd"]
FIXED_FILLS = {**dict.fromkeys(S.COMP_COLS, 0.0), "prop_review_score": 0.0, **dict.fromkeys(VISITOR_HISTORY, -1.0)}


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def staged_with_gaps(df: DataFrame) -> tuple[DataFrame, set[str]]:
    """``df`` staged, and its double columns that hold NULLs, which are observed while it is written."""
    columns = double_columns(df)
    if not columns:
        return staged(df), set()
    gaps = Observation()
    rows = staged(df.observe(gaps, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]))
    return rows, {c for c, missing in gaps.get.items() if missing}


def imputation_values(df: DataFrame, gaps: set[str], exact: bool = True) -> dict[str, float]:
    """Fill value of every column that the rules fill, computed on ``df`` (distinct rows).

    Fixed fills (0 and -1) are returned as they are; median columns only when they are
    among ``gaps``, the columns with NULLs.  ``exact=False`` uses Spark's approximate percentile.
    """
    fills = {c: value for c, value in FIXED_FILLS.items() if c in df.columns}
    with_nulls = [c for c in double_columns(df) if c not in fills and c in gaps]
    if with_nulls:
        if exact:
            medians = exact_percentile_columns(df, with_nulls, 0.5)
        else:
            row = df.agg(*[F.percentile_approx(c, 0.5, 10_000).alias(c) for c in with_nulls]).first()
            medians = {c: row[c] for c in with_nulls}
        for c in with_nulls:
            if medians[c] is not None:
                fills[c] = float(medians[c])
    return fills


def fill_missing(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Apply fill values with ``coalesce``; column order and types are kept."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            (F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c])).alias(c) if c in fills else F.col(c))
            for c in df.columns
        ]
    )


def add_price_columns(df: DataFrame, price: str = "price_usd") -> DataFrame:
    """price_log = ln(1 + max(price, 0)); price_rank_in_query = rank of the price within the
    search, ascending, ties sharing the lowest rank (SQL ``rank()``).

    The rank comes from the distinct (search, price) pairs, so a search is
    never ordered row by row in one task.
    """
    ranked = G.with_value_ranks(df, [S.SEARCH_KEY], price, prefix="_pr")
    return ranked.select(
        *df.columns,
        E.price_log(price).alias("price_log"),
        (F.col("_pr_below") + F.lit(1)).cast("int").alias("price_rank_in_query"),
    )


def prepare(distinct: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct rows -> filled rows with price_log and price_rank_in_query.

    ``distinct`` holds one row per (search, hotel), see ``sources.tables.distinct_by``.
    Only the columns that may need a median are staged; the rows themselves are read once more.
    """
    measured, gaps = staged_with_gaps(distinct.select(*[c for c in double_columns(distinct) if c not in FIXED_FILLS]))
    fills = {c: value for c, value in FIXED_FILLS.items() if c in distinct.columns}
    return add_price_columns(fill_missing(distinct, fills | imputation_values(measured, gaps, exact=exact)))


# Validation rules: name -> condition that a valid row satisfies.
def validation_rules(df: DataFrame) -> dict[str, Column]:
    present = set(df.columns)
    rules: dict[str, Column] = {}

    def nn(c: str, cond: Column) -> Column:
        return F.col(c).isNotNull() & cond

    if "position" in present:
        rules["position"] = nn("position", F.col("position") >= 1)
    for c in ["click_bool", "booking_bool", "random_bool", "prop_brand_bool", "promotion_flag", "srch_saturday_night_bool"]:
        if c in present:
            rules[c] = nn(c, F.col(c).isin(0, 1))
    if "prop_starrating" in present:
        rules["prop_starrating"] = nn("prop_starrating", F.col("prop_starrating").between(0, 5))
    if "prop_review_score" in present:
        rules["prop_review_score"] = F.col("prop_review_score").isNull() | F.col("prop_review_score").between(0.0, 5.0)
    if "price_usd" in present:
        rules["price_usd"] = nn("price_usd", F.col("price_usd") >= 0)
    rate_cols = [c for c in S.COMP_RATE if c in present]
    inv_cols = [c for c in S.COMP_INV if c in present]
    ok_rate = F.lit(True)
    for c in rate_cols:
        ok_rate = ok_rate & (F.col(c).isNull() | F.col(c).isin(-1.0, 0.0, 1.0))
    rules["comp_rate"] = ok_rate
    ok_inv = F.lit(True)
    for c in inv_cols:
        ok_inv = ok_inv & (F.col(c).isNull() | F.col(c).isin(0.0, 1.0))
    rules["comp_inv"] = ok_inv
    for c in ["srch_length_of_stay", "srch_adults_count"]:
        if c in present:
            rules[c] = nn(c, F.col(c) >= 1)
    return rules


def passes_all_rules(df: DataFrame) -> Column:
    """True when the row satisfies every value rule: one conjunction, compiled with the scan."""
    ok = F.lit(True)
    for cond in validation_rules(df).values():
        ok = ok & F.coalesce(cond, F.lit(False))
    return ok


def rule_failures(df: DataFrame) -> DataFrame:
    """Rows that break a value rule, once per broken rule, with the rule name in ``rule``.

    The rule array is built only for rows that fail the conjunction, so valid
    rows pass through plain compiled predicates.
    """
    rules = validation_rules(df)
    names = F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (
        df.where(~passes_all_rules(df))
        .select(*df.columns, F.explode(names).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def rule_failure_counts(df: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """One row per rule (all value rules plus 'duplicate') with the number of failing rows.

    ``failures`` is the stored result of ``rule_failures``, if there is one, so that the
    rules need not be tried again.
    """
    names = df.sparkSession.createDataFrame([(name,) for name in validation_rules(df)], "rule string")
    broken = (rule_failures(df) if failures is None else failures).groupBy("rule").agg(F.count(F.lit(1)).alias("failing"))
    copies = df.groupBy(*S.ROW_KEY).agg((F.count(F.lit(1)) - 1).alias("again"))
    repeated = copies.agg(F.lit("duplicate").alias("rule"), F.coalesce(F.sum("again"), F.lit(0)).cast("long").alias("failing"))
    return names.join(broken, "rule", "left").select("rule", F.coalesce("failing", F.lit(0)).cast("long").alias("failing")).unionAll(repeated)
