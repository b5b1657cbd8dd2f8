"""Readers of the impression log, the unlabelled searches and the model scores.

Every reader applies the declared types to the columns that the file has and
skips declared columns that it lacks, so older or narrower extracts still load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysort import schema as S

LABELLED = "search_impressions"
UNLABELLED = "unlabelled_impressions"
SCORES = "ranker_scores"


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def apply_declared_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast present declared columns to their type; keep other columns as they are."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        want = types.get(name)
        if want is not None and present[name] != want:
            cols.append(F.col(name).cast(want).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_typed(spark: SparkSession, path: str, types: dict[str, T.DataType], fmt: str = "parquet") -> DataFrame:
    """Read a table and apply the declared types; CSV uses header and 'NULL' as the missing marker."""
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("nullValue", "NULL")
            .option("emptyValue", None)
            .option("inferSchema", False)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return apply_declared_types(df, types)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_file(data_dir, LABELLED), S.DECLARED_TYPES)


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_file(data_dir, UNLABELLED), S.DECLARED_TYPES)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_file(data_dir, SCORES), S.SCORE_TYPES)


def distinct_rows(df: DataFrame, key=S.ROW_KEY) -> DataFrame:
    """One row per key; rows sharing the key are copies, so any one of them is kept.

    Spark plans this as a partial hash aggregate before the exchange: each
    input task collapses the copies it holds, so even a key with a huge number
    of re-delivered copies sends one row per task through the shuffle.  The
    exchange hashes on the whole key, which spreads a very large search over
    many tasks by its hotel ids.
    """
    return df.dropDuplicates(list(key))


#: Rows that a task gets at most on average where there are many.
ROWS_PER_TASK = 1_000_000


def dealt_out(df: DataFrame, together: Sequence[str]) -> DataFrame:
    """Rows that agree in ``together`` in one task; a larger table gets more tasks, so that none needs more memory."""
    spark = df.sparkSession
    tasks = -(-df.count() // ROWS_PER_TASK)
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *together) if tasks > usual else df.repartition(*together)


def distinct_by(df: DataFrame, together: Sequence[str], key: Sequence[str] = S.ROW_KEY) -> DataFrame:
    """One row per key like ``distinct_rows``, with all rows that agree in ``together``, a part of the key, in one task.

    Windows and groups by ``together`` need no further exchange.  Rows are shuffled and sorted as
    they are, which for wide rows takes half the room of an aggregate that keeps every column's first value.
    """
    first = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return dealt_out(df, together).withColumn("_copy", first).where("_copy = 1").drop("_copy")


def distinct_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled log with re-delivered rows dropped and each search in one task."""
    return distinct_by(read_impressions(spark, data_dir), [S.SEARCH_KEY])


def distinct_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled log with re-delivered rows dropped."""
    return distinct_rows(read_impressions(spark, data_dir))


def distinct_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_unlabelled(spark, data_dir))


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores, one row per (model_version, srch_id, prop_id)."""
    return distinct_rows(read_scores(spark, data_dir), key=("model_version", "srch_id", "prop_id"))


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the reliable checkpoint folder (cuts lineage).

    Used by jobs that run several Spark actions over the same de-duplicated
    rows, so that each action reads the staged rows instead of repeating the
    read, the exchange and the de-duplication.
    """
    from staysort.session import work_dir

    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
