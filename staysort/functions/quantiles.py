"""Exact percentiles and ranks without holding a whole column in one task.

Distinct values are counted by a distributed group-by and dealt to tasks by range.
The totals of these ranges say in which one each wanted rank lies; only there are
running counts taken, and only the values at the wanted ranks reach the driver.
The method is the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def values_at_ranks(counts: DataFrame, groups: Sequence[str], ranks: Callable[[Column], Column]) -> list[Row]:
    """The values at some 0-based ranks of each group.

    ``counts`` has the group columns, ``_v`` (any sortable type, distinct within its
    group) and ``_n`` (how often it occurs).  ``ranks`` turns a group's total count
    into an array of ranks.  Returns rows with the group columns, ``_v``, ``_total`` and
    ``_from`` and ``_to`` (first and last rank that the value covers).
    """
    from staysort.sources.tables import staged

    groups = list(groups)
    counts = staged(counts)  # the range bounds are sampled from it first
    ordered = staged(counts.repartitionByRange(*[F.col(g).asc_nulls_first() for g in groups], "_v").withColumn("_part", F.spark_partition_id()))
    sizes = ordered.groupBy(*groups, "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).withColumn("_total", F.sum("_size").over(Window.partitionBy(*groups)))
    within = lambda start, size: F.exists(ranks(F.col("_total")), lambda k: (k >= start) & (k < start + size))
    hit = placed.where(within(F.col("_start"), F.col("_size")))
    names = [*groups, "_part"]
    hit = hit.select(*[F.col(c).alias(f"_h{i}") for i, c in enumerate(names)], "_start", "_total")
    rows = ordered.join(hit, [F.col(c).eqNullSafe(F.col(f"_h{i}")) for i, c in enumerate(names)])
    running = F.sum("_n").over(Window.partitionBy(*names).orderBy("_v"))
    rows = rows.withColumn("_from", F.col("_start") + running - F.col("_n"))
    return rows.where(within(F.col("_from"), F.col("_n"))).select(*groups, "_v", "_total", "_from", (F.col("_from") + F.col("_n") - 1).alias("_to")).collect()


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = ()) -> dict[tuple, list[float | None]]:
    """Exact percentiles of ``value`` per group: ``{group_tuple: [p-th value, ...]}``.

    Between two values the result is interpolated linearly.  NULL values are ignored;
    without groups and values each percentile is ``None``.  Groups that have no values
    are absent from the result.
    """
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).where("_v is not null")
    return percentiles_of_counts(values.groupBy(*groups, "_v").agg(F.count("*").alias("_n")), probs, groups)


def percentiles_of_counts(counts: DataFrame, probs: Sequence[float], groups: Sequence[str] = ()) -> dict[tuple, list[float | None]]:
    """The same for values that are counted already: ``counts`` has the groups, ``_v`` and ``_n``."""
    groups, probs = list(groups), [float(p) for p in probs]

    def ranks(total: Column) -> Column:
        below = [F.floor((total - 1) * F.lit(p)) for p in probs]
        return F.array(*below, *[F.least(b + 1, total - 1) for b in below])

    found: dict[tuple, list[Row]] = {}
    for row in values_at_ranks(counts, groups, ranks):
        found.setdefault(tuple(row[g] for g in groups), []).append(row)
    out: dict[tuple, list[float | None]] = {}
    for key, rows in found.items():
        at = lambda k, rows=rows: next(r["_v"] for r in rows if r["_from"] <= k <= r["_to"])
        last = rows[0]["_total"] - 1
        out[key] = []
        for p in probs:
            low, share = math.floor(last * p), last * p - math.floor(last * p)
            out[key].append(at(low) + share * (at(min(low + 1, last)) - at(low)) if share else at(low))
    if not groups and not out:
        out[()] = [None] * len(probs)
    return out


def exact_percentile_columns(df: DataFrame, columns: Sequence[str], prob: float = 0.5) -> dict[str, float | None]:
    """One exact percentile for each of several numeric columns, sharing passes.

    The columns are unpivoted into (column_name, value) so that all of them are
    counted by one distributed group-by.
    """
    columns = list(columns)
    if not columns:
        return {}
    found = percentiles_of_counts(column_value_counts(df, columns).where("_v is not null"), [prob], ["column_name"])
    return {c: found.get((c,), [None])[0] for c in columns}


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``_v`` (as a double, null included) and ``_n``: how often each value occurs in each of several columns.

    Every batch is counted column by column where it lies, so a row is never copied
    once per column, and only distinct values are shuffled.
    """
    columns = list(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, values in zip(columns, batch.columns):
                found = pc.value_counts(values)
                names = pa.array([name] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, found.field("values"), found.field("counts")], ["column_name", "_v", "_n"])

    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return doubles.mapInArrow(count, "column_name string, _v double, _n long").groupBy("column_name", "_v").agg(F.sum("_n").alias("_n"))


def describe_counts(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Per ``column_name`` of ``column_value_counts``: ``rows``, ``cnt`` (not null), ``mean``, ``std`` (sample), ``min``, ``max`` and ``q``, the exact percentiles.

    Everything comes from the counts.  A column without values has ``cnt`` 0 and nulls.
    """
    from staysort.sources.tables import staged

    counts = staged(counts)
    known = F.col("_v").isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).alias("cnt"),
        F.try_divide(F.sum(F.col("_v") * F.col("_n")), F.sum(F.when(known, F.col("_n")))).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    # Deviations from the mean itself, so that large values with little spread keep their digits.
    square = (F.col("_v") - F.col("mean")) * (F.col("_v") - F.col("mean")) * F.col("_n")
    spread = counts.join(totals, "column_name").groupBy("column_name").agg(F.sqrt(F.try_divide(F.sum(square), F.nullif(F.first("cnt") - 1, F.lit(0)))).alias("std"))
    found = percentiles_of_counts(counts.where(known), probs, ["column_name"])
    quantiles = counts.sparkSession.createDataFrame([(key[0], values) for key, values in found.items()], "column_name string, q array<double>")
    return totals.join(spread, "column_name").join(quantiles, "column_name", "left")
