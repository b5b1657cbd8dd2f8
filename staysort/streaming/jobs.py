"""Structured Streaming jobs over the impression log and the score feed.

Every job reads its table as a file stream with the declared schema, handles
each micro-batch in ``foreachBatch`` and keeps its results in parquet tables
below the shared work folder, with the stream checkpoint next to them.  A
stopped job restarts from its checkpoint; a micro-batch that is replayed after
a failure changes nothing, because every write is keyed:

* rows are de-duplicated within the batch and against the rows already
  accepted (an anti-join on the key against the accepted rows of the same
  days), so a re-delivered row adds nothing however late it comes;
* aggregates (per hotel, per day, per position) are kept as sums.  A batch
  writes only what it adds to the groups it touches, in a folder of its own, so
  that its work doesn't grow with the stored totals and a replay overwrites its
  own output.  Every ``FOLD`` batches these changes are folded into the totals.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysort import schema as S
from staysort.session import path_exists, table_path
from staysort.sources import sinks
from staysort.sources.tables import distinct_by

ACCEPTED = "accepted"
#: Batches whose changes are kept apart before they are folded into the totals.
FOLD = 24


def _key(*parts: str) -> str:
    raw = "|".join(os.path.abspath(p) if "://" not in p else p for p in parts)
    return hashlib.md5(raw.encode()).hexdigest()[:12]


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """File stream over one table path (a file or a folder of files), with a declared schema."""
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return spark.readStream.schema(schema).option("pathGlobFilter", name).parquet(folder)
    return spark.readStream.schema(schema).parquet(path)


def _file_schema(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> T.StructType:
    present = spark.read.parquet(path).schema
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType), True) for f in present.fields])


class KeyedBatches:
    """State folder of one streaming job: accepted rows plus the ids of finished batches."""

    def __init__(self, spark: SparkSession, name: str, key: list[str], schema: T.StructType):
        self.spark = spark
        self.schema = T.StructType([*schema.fields, T.StructField("_day", T.DateType()), T.StructField("_batch", T.LongType())])
        self.base = table_path(spark, name)
        self.key = key

    @property
    def accepted_path(self) -> str:
        return f"{self.base}/{ACCEPTED}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def accepted(self) -> DataFrame | None:
        if not path_exists(self.spark, self.accepted_path):
            return None
        # Declared, because batches without new rows leave a folder without files.
        return self.spark.read.schema(self.schema).parquet(self.accepted_path)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Batch rows whose key was not accepted before, one per key, tagged with their day and the batch id.

        Copies of a row carry the same time, so only the accepted rows of the batch's days are read.
        """
        fresh = distinct_by(batch, self.key, self.key).withColumn("_day", F.coalesce(F.to_date("date_time"), F.lit("1970-01-01").cast("date")))
        acc = self.accepted()
        if acc is not None:
            days = [r["_day"] for r in batch.select(F.coalesce(F.to_date("date_time"), F.lit("1970-01-01").cast("date")).alias("_day")).distinct().collect()]
            known = acc.where(F.col("_day").isin(days) & (F.col("_batch") != batch_id))
            fresh = fresh.join(known.select(*self.key), self.key, "left_anti")
        return fresh.withColumn("_batch", F.lit(batch_id).cast("long"))

    def append(self, rows: DataFrame) -> None:
        # Rebalanced, so that a day is a few files of even size instead of one from every task.
        _write_batch(rows.hint("rebalance", "_day"), self.accepted_path, "_day", "_batch")


class Totals:
    """Sums per group: folded totals, and the changes of each batch since."""

    def __init__(self, spark: SparkSession, base: str, group: T.StructField, names: list[str]):
        self.spark, self.group, self.names = spark, group.name, names
        self.folded_path, self.changes_path = f"{base}/totals", f"{base}/changes"
        self.schema = T.StructType([group, *[T.StructField(n, T.LongType()) for n in names], T.StructField("_batch", T.LongType())])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store what a batch adds; ``changes`` has one row for each group that the batch touches."""
        if batch_id and batch_id % FOLD == 0:
            sinks.replace_table(self.spark, self.folded_path, self.read(before=batch_id).withColumn("_batch", F.lit(batch_id - 1).cast("long")))
        _write_batch(changes.withColumn("_batch", F.lit(batch_id).cast("long")), self.changes_path, "_batch")

    def read(self, before: int | None = None) -> DataFrame:
        """The sums of all batches, or of those before one."""
        rows = self.spark.createDataFrame([], self.schema)
        if path_exists(self.spark, self.changes_path):
            rows = self.spark.read.schema(self.schema).parquet(self.changes_path)
        if before is not None:
            rows = rows.where(F.col("_batch") < before)
        try:
            folded = sinks.read_merged(self.spark, self.folded_path)
        except FileNotFoundError:
            pass
        else:
            last = folded.agg(F.max("_batch")).first()[0]
            if last is not None and (before is None or last < before - 1):
                rows = rows.where(F.col("_batch") > last).unionByName(folded)
            elif last is not None:
                rows = folded  # a replayed batch finds everything before it folded already
        return rows.groupBy(self.group).agg(*[F.sum(n).alias(n) for n in self.names])


def _write_batch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write one batch's rows; partitioned by batch id, so that a replay overwrites only its own folders."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    q = query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _impression_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return _file_schema(spark, f"{data_dir.rstrip('/')}/search_impressions.parquet", S.DECLARED_TYPES)


def _impression_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/search_impressions.parquet"
    return stream_table(spark, path, _file_schema(spark, path, S.DECLARED_TYPES))


def stream_ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions appended batch by batch to a clean table; late rows kept, repeats dropped."""
    state = KeyedBatches(spark, f"stream-ingest-{_key(data_dir)}", list(S.ROW_KEY), _impression_schema(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.append(state.new_rows(batch, batch_id))

    _run(_impression_stream(spark, data_dir), handle, state.checkpoint)
    acc = state.accepted()
    cols = ["srch_id", "prop_id", "date_time", "position", "price_usd", "random_bool", "click_bool", "booking_bool"]
    if acc is None:
        return spark.createDataFrame([], _file_schema(spark, f"{data_dir.rstrip('/')}/search_impressions.parquet", S.DECLARED_TYPES)).select(*cols)
    return acc.select(*cols)


def _totals_job(spark: SparkSession, data_dir: str, name: str, group: str, aggs: dict, prepare=None) -> DataFrame:
    """Totals per ``group`` over all distinct rows, kept current batch by batch."""
    schema = _impression_schema(spark, data_dir)
    state = KeyedBatches(spark, f"{name}-{_key(data_dir)}", list(S.ROW_KEY), schema)
    totals = Totals(spark, state.base, schema[group] if group in schema.names else T.StructField(group, T.DateType()), list(aggs))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = state.new_rows(batch, batch_id)
        if prepare is not None:
            fresh = prepare(fresh, state, batch_id)
        totals.add(fresh.groupBy(group).agg(*[expr.alias(n) for n, expr in aggs.items()]), batch_id)
        state.append(fresh.select(*S.ROW_KEY, "_day", "_batch"))

    _run(_impression_stream(spark, data_dir), handle, state.checkpoint)
    return totals.read()


def stream_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel click and booking history over all distinct rows, kept current by upserts."""
    totals = _totals_job(
        spark,
        data_dir,
        "stream-property-history",
        S.ITEM_KEY,
        {
            "n": F.count(F.lit(1)).cast("long"),
            "clicks": F.sum("click_bool").cast("long"),
            "bookings": F.sum("booking_bool").cast("long"),
            "pos_sum": F.sum("position").cast("long"),
        },
    )
    return totals.select(
        S.ITEM_KEY,
        "n",
        "clicks",
        "bookings",
        ((F.col("clicks") + 1.5) / (F.col("n") + 30.0)).alias("prop_click_rate"),
        ((F.col("bookings") + 1.5) / (F.col("n") + 30.0)).alias("prop_booking_rate"),
        (F.col("pos_sum") / F.col("n")).alias("prop_avg_position"),
        F.log1p(F.col("n").cast("double")).alias("prop_impression_count"),
    )


def _mark_new_searches(fresh: DataFrame, state: KeyedBatches, batch_id: int) -> DataFrame:
    """Flags one row of each search that no earlier batch accepted (``_new_search`` = 1)."""
    acc = state.accepted()
    first = fresh.groupBy(S.SEARCH_KEY).agg(F.min(S.ITEM_KEY).alias("_first"))
    if acc is not None:
        seen = acc.where(F.col("_batch") != batch_id).select(S.SEARCH_KEY).distinct()
        first = first.join(seen, S.SEARCH_KEY, "left_anti")
    return fresh.join(first, S.SEARCH_KEY, "left").withColumn(
        "_new_search", F.coalesce((F.col("_first") == F.col(S.ITEM_KEY)).cast("int"), F.lit(0))
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily searches, impressions, clicks, bookings and random share; late rows go to their own day."""
    totals = _totals_job(
        spark,
        data_dir,
        "stream-daily-metrics",
        "day",
        {
            "searches": F.sum(F.coalesce(F.col("_new_search"), F.lit(0))).cast("long"),
            "random_searches": F.sum(F.coalesce(F.col("_new_search"), F.lit(0)) * F.col("random_bool")).cast("long"),
            "impressions": F.count(F.lit(1)).cast("long"),
            "clicks": F.sum("click_bool").cast("long"),
            "bookings": F.sum("booking_bool").cast("long"),
        },
        prepare=lambda fresh, st, b: _mark_new_searches(fresh, st, b).withColumn("day", F.to_date("date_time")),
    )
    return totals.select(
        "day",
        "searches",
        "impressions",
        "clicks",
        "bookings",
        (F.col("clicks") / F.col("impressions")).alias("ctr"),
        (F.col("bookings") / F.col("impressions")).alias("booking_rate"),
        (F.col("random_searches") / F.col("searches")).alias("random_share"),
    )


def stream_propensity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position click counts of random rows as streaming state, refitted after each batch."""
    from staysort.operators.propensity import fit_power_law

    totals = _totals_job(
        spark,
        data_dir,
        "stream-propensity",
        "position",
        {"impressions": F.count(F.lit(1)).cast("long"), "clicks": F.sum("click_bool").cast("long")},
        prepare=lambda fresh, st, b: fresh.where(F.col("random_bool") == 1),
    )
    curve = totals.select("position", (F.col("clicks") / F.col("impressions")).alias("ctr"))
    fit = fit_power_law(curve)
    rows = totals.agg(F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("random_rows"))
    return fit.crossJoin(rows).select("alpha", "beta", "random_rows")


def merge_ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed score batches into one table keyed by (model_version, srch_id, prop_id); later scored_at wins."""
    path = f"{data_dir.rstrip('/')}/ranker_scores.parquet"
    base = table_path(spark, f"stream-scores-{_key(data_dir)}")
    target = f"{base}/scores"
    key = ["model_version", S.SEARCH_KEY, S.ITEM_KEY]

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_by_key(spark, target, batch, key, order_col="scored_at")

    _run(stream_table(spark, path, _file_schema(spark, path, S.SCORE_TYPES)), handle, f"{base}/_checkpoint")
    return sinks.read_merged(spark, target).select(*key, "score", "scored_at")
