"""Graded relevance labels from clicks and price-weighted bookings.

label_score = 3*click + 5*(0.5 + 0.5*pct)*booking, where pct is the average
rank of the price within the search (ties share the mean rank) divided by the
search's row count; a booking counts even without a click.  Grades are the
min-max normalised scores of the search times 4, floored: 0 when all scores of
the search are equal or the score is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort import config
from staysort import schema as S
from staysort.functions import groups as G


def with_price_percentile(df: DataFrame, price: str = "price_usd", search: str | None = S.SEARCH_KEY, name: str = "_pct") -> DataFrame:
    """Adds ``name``: average rank of the price ascending (ties averaged) divided by the row count.

    Per search when ``search`` is given, over the whole frame otherwise.
    """
    keys = [search] if search else []
    ranked = G.with_value_ranks(df, keys, price, prefix="_pp")
    avg_rank = F.col("_pp_below") + (F.col("_pp_ties") + F.lit(1)) / 2.0
    return ranked.select(*df.columns, (avg_rank / F.col("_pp_rows")).alias(name))


def composite_score(pct: Column, w_click: float = config.W_CLICK, w_book: float = config.W_BOOK) -> Column:
    return F.lit(w_click) * F.col("click_bool") + F.lit(w_book) * (F.lit(0.5) + F.lit(0.5) * pct) * F.col(
        "booking_bool"
    )


def grade_from_score(score: Column, lo: Column, hi: Column, max_grade: int = config.MAX_GRADE) -> Column:
    """Min-max normalised score times ``max_grade``, floored; 0 when the search's scores are all equal or the score is 0."""
    span = hi - lo
    norm = F.try_divide(score - lo, F.when(span > 0, span))
    g = F.least(F.greatest(F.floor(norm * F.lit(float(max_grade))), F.lit(0)), F.lit(max_grade)).cast("int")
    return F.when((span > 0) & (score != 0), g).otherwise(F.lit(0))


def add_labels(df: DataFrame) -> DataFrame:
    """Adds ``label_score`` (double) and ``grade`` (int 0..4) per row; ``df`` holds distinct rows.

    The per-search price ranks and score ranges are aggregates joined back to
    the rows, so no search is held whole by one task.
    """
    scored = with_price_percentile(df).withColumn("label_score", composite_score(F.col("_pct")))
    ranged = G.with_group_stats(scored, [S.SEARCH_KEY], {"_lo": F.min("label_score"), "_hi": F.max("label_score")})
    return ranged.select(
        *df.columns,
        "label_score",
        grade_from_score(F.col("label_score"), F.col("_lo"), F.col("_hi")).alias("grade"),
    )


def grade_distribution(labelled: DataFrame, max_grade: int = config.MAX_GRADE) -> DataFrame:
    """Rows and percentage of rows per grade 0..max_grade, empty grades included."""
    spark = labelled.sparkSession
    grades = spark.range(0, max_grade + 1).select(F.col("id").cast("int").alias("grade"))
    counts = labelled.groupBy("grade").agg(F.count(F.lit(1)).alias("rows"))
    total = labelled.agg(F.count(F.lit(1)).alias("_total"))
    return (
        grades.join(F.broadcast(counts), "grade", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "grade",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            (F.lit(100.0) * F.coalesce("rows", F.lit(0)) / F.col("_total")).alias("pct"),
        )
    )
