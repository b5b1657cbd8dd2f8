"""Per-group statistics and ranks attached to rows.

The groups are searches: one result page each, a few dozen rows once re-delivered
copies are gone.  Windows over them share one exchange by the group's key.  Where a
group has no such bound, ``with_row_number`` deals it to many tasks by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _attach(df: DataFrame, stats: DataFrame, keys: Sequence[str], new: Sequence[str]) -> DataFrame:
    """Left join ``stats`` to ``df`` on ``keys`` (NULL keys match NULL keys); keeps the row order of columns."""
    renamed = stats.select(*[F.col(k).alias(f"_gk_{k}") for k in keys], *new)
    cond = [df[k].eqNullSafe(renamed[f"_gk_{k}"]) for k in keys]
    joined = df.join(renamed, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[renamed[c] for c in new])


def with_group_stats(df: DataFrame, keys: Sequence[str], stats: dict[str, Column]) -> DataFrame:
    """Adds one column per entry of ``stats`` (an aggregate over the rows of each key group)."""
    group = Window.partitionBy(*keys)
    return df.withColumns({name: stat.over(group) for name, stat in stats.items()})


def with_value_ranks(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "_v") -> DataFrame:
    """Adds ``<prefix>_below`` (rows of the group with a smaller value), ``<prefix>_ties``
    (rows with the same value) and ``<prefix>_rows`` (rows of the group).

    ``below + 1`` is SQL ``rank()`` ascending, and ``below + (ties + 1) / 2``
    the rank with ties averaged.  NULL values sort first.  Without keys the whole
    table is one group: its distinct values are counted, placed by range and joined back.
    """
    below, ties, rows = f"{prefix}_below", f"{prefix}_ties", f"{prefix}_rows"
    if keys:
        ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
        return df.withColumns(
            {
                below: F.rank().over(ordered) - 1,
                ties: F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow)),
                rows: F.count(F.lit(1)).over(Window.partitionBy(*keys)),
            }
        )
    from staysort.sources.tables import staged

    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias(ties))
    placed = staged(counts.repartitionByRange(F.col(value).asc_nulls_first()).withColumn("_rp", F.spark_partition_id()))
    sizes = placed.groupBy("_rp").agg(F.sum(ties).alias("_rc"))
    earlier = Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    starts = sizes.select("_rp", F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_ro"), F.sum("_rc").over(Window.partitionBy()).alias(rows))
    inside = Window.partitionBy("_rp").orderBy(F.col(value).asc_nulls_first())
    ranked = placed.join(starts, "_rp").withColumn(below, F.col("_ro") + F.sum(ties).over(inside) - F.col(ties))
    ranked = ranked.select(F.col(value).alias("_value"), below, ties, rows).alias("r")
    return df.alias("d").join(ranked, F.col(f"d.{value}").eqNullSafe(F.col("r._value")), "left").select("d.*", below, ties, rows)


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Adds ``name``: the 1-based place of each row within its key group in ``order``.

    ``order`` must be total within a group (end it with a unique column).  The
    rows are range-partitioned on (keys, order), which splits a large group
    over many tasks, and sorted inside each partition; every row gets its
    offset inside its partition, and a group's offset in each partition is the
    number of its rows in earlier partitions, from a table with one row per
    (partition, group).  The tagged rows are checkpointed so the offsets and
    the rows see the same partitioning.
    """
    from staysort.sources.tables import staged

    keys = list(keys)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
    tagged = staged(ordered.withColumns({"_rp": F.spark_partition_id(), "_ri": F.monotonically_increasing_id()}))
    per_part = tagged.groupBy("_rp", *keys).agg(F.min("_ri").alias("_rf"), F.count(F.lit(1)).alias("_rc"))
    earlier = Window.partitionBy(*keys).orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_rp", *keys, "_rf", F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_ro"))
    joined = _attach(tagged, offsets, ["_rp", *keys], ["_rf", "_ro"])
    place = F.col("_ro") + F.col("_ri") - F.col("_rf") + F.lit(1)
    return joined.select(*df.columns, place.cast("long").alias(name))


def with_earlier_sums(totals: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str]) -> DataFrame:
    """Adds ``before_<column>`` for each of ``sums``: its sum over the rows of the same key that come earlier in ``order``.

    ``totals`` has one row per key and value of ``order``.  Rows are dealt out by range,
    so one key may fill many tasks: a row adds up what its task holds of the key, and
    the totals of the tasks before it.
    """
    from staysort.sources.tables import staged

    keys = list(keys)
    ranges = staged(totals).repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], F.col(order).asc_nulls_first())
    placed = staged(ranges.withColumn("_part", F.spark_partition_id()))
    per_part = placed.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    parts_before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(*keys, "_part", *[F.sum(c).over(parts_before).alias(f"_start_{c}") for c in sums])
    rows_before = Window.partitionBy(*keys, "_part").orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumns({f"_inside_{c}": F.sum(c).over(rows_before) for c in sums})
    joined = _attach(inside, starts, [*keys, "_part"], [f"_start_{c}" for c in sums])
    before = [(F.coalesce(f"_start_{c}", F.lit(0)) + F.coalesce(f"_inside_{c}", F.lit(0))).alias(f"before_{c}") for c in sums]
    return joined.select(*totals.columns, *before)
