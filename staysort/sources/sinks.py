"""Writers: plain table writes and key-based merges (upserts) into parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.session import path_exists, scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the result has no lineage to its inputs."""
    write_table(df, path)
    return spark.read.parquet(path)


def merge_by_key(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    key: Sequence[str],
    order_col: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the parquet table at ``target`` by ``key``.

    New keys are inserted; an existing key is replaced by the update unless the
    stored row has a later ``order_col``.  Within the updates, the row with the
    latest ``order_col`` wins.  Merging the same batch twice leaves the table
    unchanged.  The merged table is written to a new version folder and then
    becomes the table, so a failure midway leaves the previous version intact.
    """
    key = list(key)
    cols = updates.columns
    if order_col is not None:
        updates = latest_per_key(updates, key, [F.col(order_col)])
    else:
        updates = updates.dropDuplicates(key)
    current = _current_version(spark, target)
    if current is None:
        merged = updates
    else:
        old = spark.read.parquet(current).select(*cols)
        if order_col is None:
            kept = old.join(updates.select(*key), key, "left_anti")
            merged = kept.unionByName(updates)
        else:
            both = old.withColumn("_src", F.lit(0)).unionByName(updates.withColumn("_src", F.lit(1)))
            merged = latest_per_key(both, key, [F.col(order_col), F.col("_src")]).select(*cols)
    return replace_table(spark, target, merged)


def replace_table(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Write a new version of the table at ``target``, which may be read from the old one, and make it current."""
    version = scratch_path(spark, target.rstrip("/").rsplit("/", 1)[-1] + "-v")
    write_table(rows, version)
    _set_current(spark, target, version)
    return spark.read.parquet(version)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the row with the largest ``order`` (compared left to right, NULL lowest).

    ``max_by`` is an aggregate that Spark runs partially before the exchange,
    so many versions of one key reach the shuffle as one row per input task.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_row")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def _pointer(target: str) -> str:
    return target.rstrip("/") + "/_CURRENT"


def _current_version(spark: SparkSession, target: str) -> str | None:
    p = _pointer(target)
    if not path_exists(spark, p):
        return None
    rows = spark.read.text(p).collect()
    return rows[-1][0].strip() if rows else None


def _set_current(spark: SparkSession, target: str, version: str) -> None:
    spark.createDataFrame([(version,)], "v string").coalesce(1).write.mode("overwrite").text(_pointer(target))


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    version = _current_version(spark, target)
    if version is None:
        raise FileNotFoundError(target)
    return spark.read.parquet(version)
