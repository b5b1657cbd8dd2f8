"""Loading, validation, preparation and splitting jobs over the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort import config
from staysort import schema as S
from staysort.operators import prepare as PR
from staysort.operators import split as SP
from staysort.session import scratch_path
from staysort.sources import sinks
from staysort.sources import tables as TB


def prepared_impressions(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Distinct labelled rows, filled, with price_log and price_rank_in_query (not written)."""
    return PR.prepare(TB.distinct_searches(spark, data_dir), exact=exact)


def prepare_impressions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Prepare the labelled log and write it; returns the written table."""
    out = output or scratch_path(spark, "prepared_impressions")
    return sinks.written(spark, prepared_impressions(spark, data_dir), out)


def prepare_unlabelled_impressions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Prepare the searches still to be ranked (medians from this table itself) and write them."""
    out = output or scratch_path(spark, "prepared_unlabelled")
    prepared = PR.prepare(TB.distinct_unlabelled(spark, data_dir))
    return sinks.written(spark, prepared, out)


def validate_impressions(spark: SparkSession, data_dir: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Failing rows per rule; rows breaking a value rule go to a quarantine table, the rest (de-duplicated) to the clean table."""
    raw = TB.read_impressions(spark, data_dir)
    clean = TB.distinct_rows(raw.where(PR.passes_all_rules(raw)))
    quarantine = sinks.written(spark, PR.rule_failures(raw), quarantine_path or scratch_path(spark, "quarantine"))
    sinks.write_table(clean, clean_path or scratch_path(spark, "clean_impressions"))
    return PR.rule_failure_counts(raw, quarantine)


def split_searches(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hash split of every distinct search into train / val / test; written as a table."""
    splits = SP.hash_split(TB.read_impressions(spark, data_dir))
    return sinks.written(spark, splits, output or scratch_path(spark, "splits"))


def split_searches_exact_counts(
    spark: SparkSession,
    data_dir: str,
    train: float = config.TRAIN_RATIO,
    val: float = config.VAL_RATIO,
    test: float = config.TEST_RATIO,
) -> DataFrame:
    """Exactly floor(n*train) train and floor(n*val) validation searches, the rest test."""
    return SP.exact_split(TB.read_impressions(spark, data_dir), train, val, test)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, rows, click and booking rate and random searches per split."""
    rows = SP.with_hash_split(TB.distinct_impressions(spark, data_dir))
    per_search = rows.groupBy("split", S.SEARCH_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("click_bool").alias("c"),
        F.sum("booking_bool").alias("b"),
        F.max("random_bool").alias("r"),
    )
    return per_search.groupBy("split").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum("n").cast("long").alias("rows"),
        (F.sum("c") / F.sum("n")).alias("click_rate"),
        (F.sum("b") / F.sum("n")).alias("booking_rate"),
        F.count_if(F.col("r") == 1).alias("random_searches"),
    )


def search_subsample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Every stored row of a fixed share of whole searches."""
    raw = TB.read_impressions(spark, data_dir)
    return SP.subsample(raw, fraction).select(
        "srch_id", "prop_id", "position", "click_bool", "booking_bool", "price_usd", "random_bool"
    )


def search_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows per search: the group sizes of a listwise ranker."""
    rows = TB.distinct_impressions(spark, data_dir)
    return rows.groupBy(S.SEARCH_KEY).agg(F.count(F.lit(1)).cast("int").alias("items"))


def one_row_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search context taken from the row with the lowest position, with item, click and booking counts."""
    rows = TB.distinct_searches(spark, data_dir)
    ctx = [c for c in S.SEARCH_CONTEXT if c in rows.columns]
    first = F.min_by(F.struct(*ctx), F.col("position")).alias("_ctx")
    agg = rows.groupBy(S.SEARCH_KEY).agg(
        first,
        F.count(F.lit(1)).cast("int").alias("items"),
        F.sum("click_bool").cast("long").alias("clicks"),
        F.sum("booking_bool").cast("long").alias("bookings"),
    )
    return agg.select(S.SEARCH_KEY, *[F.col(f"_ctx.{c}").alias(c) for c in ctx], "items", "clicks", "bookings")


def unbiased_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the searches whose rows were all shown in random order: what unbiased evaluation can use."""
    per_search = TB.read_impressions(spark, data_dir).groupBy(S.SEARCH_KEY).agg(F.min(F.coalesce("random_bool", F.lit(0))).alias("random"))
    counts = SP.with_hash_split(per_search).groupBy("split").agg(F.count_if(F.col("random") == 1).alias("n"))
    splits = spark.createDataFrame([("train",), ("val",), ("test",)], "split string")
    return splits.join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("long").alias("unbiased_searches"))


def nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every displayed price per night; a site's prices cover the whole stay if they grow with its length.

    Past prices are per night, so the price relative to them rises about in
    proportion to the length of stay where it is the price of the stay.
    """
    columns = [S.SEARCH_KEY, S.ITEM_KEY, "site_id", "price_usd", "prop_log_historical_price", "srch_length_of_stay"]
    rows = TB.staged(TB.distinct_impressions(spark, data_dir).select(*columns))
    priced = rows.where("price_usd > 0 and prop_log_historical_price > 0 and srch_length_of_stay > 0")
    nights, price = F.ln("srch_length_of_stay"), F.ln("price_usd") - F.col("prop_log_historical_price")
    several = F.min("srch_length_of_stay") < F.max("srch_length_of_stay")
    slope = F.when(several, F.try_divide(F.covar_pop(nights, price), F.var_pop(nights)))
    sites = priced.groupBy("site_id").agg(slope.alias("slope"))
    basis = F.when(F.col("slope") > 0.5, "stay").otherwise("night")
    nightly = F.when(basis == "stay", F.col("price_usd") / F.greatest("srch_length_of_stay", F.lit(1))).otherwise(F.col("price_usd"))
    return rows.join(sites, "site_id", "left").select(S.SEARCH_KEY, S.ITEM_KEY, "site_id", basis.alias("price_basis"), nightly.alias("nightly_price"))
