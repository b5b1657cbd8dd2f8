"""Position-bias analyses: click curves, propensity fit, IPS weights and debiased hotel click rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysort import config
from staysort import schema as S
from staysort.functions import expr as E
from staysort.functions.quantiles import exact_percentiles
from staysort.operators import propensity as PP
from staysort.operators.split import with_hash_split
from staysort.sources import tables as TB

LOOKUP_POSITIONS = [1, 2, 3, 5, 10, 15, 20, 25, 30, 35, 40]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.distinct_impressions(spark, data_dir)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_hash_split(_rows(spark, data_dir)).where(F.col("split") == "train")


def position_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-law fit alpha * p^-beta on the random rows of train searches."""
    return PP.fit_propensity(_train_rows(spark, data_dir))


def ips_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped inverse-propensity weight for every distinct train row."""
    train = _train_rows(spark, data_dir)
    w = PP.add_ips_weights(train, PP.fit_propensity(train))
    return w.select(S.SEARCH_KEY, S.ITEM_KEY, "propensity", "ips_weight")


def propensity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position curve fitted for each star rating, to see whether one curve serves all hotels."""
    random = _rows(spark, data_dir).where("random_bool = 1 and prop_starrating > 0")
    return PP.fit_by_segment(random, "prop_starrating")


def _weighted_all(spark: SparkSession, data_dir: str) -> DataFrame:
    needed = [S.ITEM_KEY, "position", "click_bool", "random_bool"]
    rows = TB.staged(TB.distinct_by(TB.read_impressions(spark, data_dir).select(S.SEARCH_KEY, *needed), S.ROW_KEY).select(*needed))
    return PP.add_ips_weights(rows, PP.fit_propensity(rows))


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    traffic = F.explode(
        F.array(F.lit("all"), F.when(F.col("random_bool") == 1, F.lit("random")).otherwise(F.lit("ranked")))
    )
    return (
        rows.select(traffic.alias("traffic"), "position", "click_bool", "booking_bool")
        .groupBy("traffic", "position")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum("click_bool").cast("long").alias("clicks"),
            F.sum("booking_bool").cast("long").alias("bookings"),
        )
        .withColumns(
            {
                "ctr": F.col("clicks") / F.col("impressions"),
                "booking_rate": F.col("bookings") / F.col("impressions"),
            }
        )
    )


def random_vs_ranked_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    r = F.col("random_bool") == 1
    per = rows.groupBy("position").agg(
        F.count_if(r).alias("_nr"),
        F.count_if(~r).alias("_nk"),
        F.avg(F.when(r, F.col("click_bool").cast("double"))).alias("ctr_random"),
        F.avg(F.when(~r, F.col("click_bool").cast("double"))).alias("ctr_ranked"),
    )
    return per.where((F.col("_nr") > 0) & (F.col("_nk") > 0)).select(
        "position", "ctr_random", "ctr_ranked", E.safe_div("ctr_ranked", "ctr_random").alias("ratio")
    )


def click_vs_booking_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).where(F.col("random_bool") == 1)
    per = rows.groupBy("position").agg(
        F.avg(F.col("click_bool").cast("double")).alias("click_rate"),
        F.avg(F.col("booking_bool").cast("double")).alias("booking_rate"),
    )
    peaks = per.agg(F.max("click_rate").alias("_mc"), F.max("booking_rate").alias("_mb"))
    return per.crossJoin(F.broadcast(peaks)).select(
        "position",
        "click_rate",
        "booking_rate",
        F.when(F.col("_mc") > 0, F.col("click_rate") / F.col("_mc")).otherwise(F.col("click_rate")).alias("click_norm"),
        F.when(F.col("_mb") > 0, F.col("booking_rate") / F.col("_mb")).otherwise(F.col("booking_rate")).alias("booking_norm"),
    )


def ctr_by_position_and_star(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).where((F.col("random_bool") == 1) & (F.col("prop_starrating") > 0))
    return rows.groupBy("prop_starrating", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.avg(F.col("click_bool").cast("double")).alias("ctr")
    )


def ctr_by_position_and_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).where(F.col("random_bool") == 1)
    q1, q2, q3 = exact_percentiles(rows, "price_usd", [0.25, 0.5, 0.75])[()]
    if q1 is None:
        return rows.select(F.lit(1).alias("tier"), "position", F.lit(0).cast("long").alias("impressions"), F.lit(0.0).alias("ctr")).limit(0)
    p = F.col("price_usd")
    tier = F.when(p <= q1, 1).when(p <= q2, 2).when(p <= q3, 3).otherwise(4)
    return rows.withColumn("tier", tier).groupBy("tier", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.avg(F.col("click_bool").cast("double")).alias("ctr")
    )


def propensity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = PP.fit_propensity(_rows(spark, data_dir))
    pos = spark.createDataFrame([(p,) for p in LOOKUP_POSITIONS], "position int")
    prop = E.power_law(F.col("position"), F.col("alpha"), F.col("beta"))
    return (
        pos.crossJoin(F.broadcast(fit.select("alpha", "beta")))
        .withColumn("propensity", prop)
        .select(
            "position",
            "propensity",
            (F.lit(1.0) / F.greatest(F.col("propensity"), F.lit(config.MIN_PROPENSITY))).alias("ips_weight"),
            F.when(F.col("propensity") > 0.1, "High").when(F.col("propensity") > 0.03, "Moderate").otherwise("Low").alias("level"),
        )
    )


def ips_weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _weighted_all(spark, data_dir)
    return w.agg(
        F.min("ips_weight").alias("min"),
        # Weights take at most two values per position, so the exact median is cheap.
        F.median("ips_weight").alias("median"),
        F.avg("ips_weight").alias("mean"),
        F.max("ips_weight").alias("max"),
        F.stddev_pop("ips_weight").alias("std"),
        F.first("cap").alias("cap"),
        F.count_if(F.col("ips_weight") == F.col("cap")).alias("at_cap"),
        F.count_if(F.col("click_bool") == 1).alias("clicked"),
    )


def mean_weight_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _weighted_all(spark, data_dir)
    return w.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), F.avg("ips_weight").alias("mean_weight"))


def debiased_property_ctr(spark: SparkSession, data_dir: str, min_rows: int = config.MIN_PROPERTY_SUPPORT) -> DataFrame:
    w = _weighted_all(spark, data_dir)
    per = w.groupBy(S.ITEM_KEY).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("click_bool").cast("long").alias("clicks"),
        F.avg("position").alias("avg_position"),
        F.sum(F.col("click_bool") * F.col("ips_weight")).alias("_cw"),
        F.sum("ips_weight").alias("_w"),
    )
    return per.where(F.col("impressions") >= min_rows).select(
        S.ITEM_KEY,
        "impressions",
        "clicks",
        "avg_position",
        (F.col("clicks") / F.col("impressions")).alias("biased_ctr"),
        (F.col("_cw") / F.greatest(F.col("_w"), F.lit(1.0))).alias("debiased_ctr"),
    ).withColumn("change", F.col("debiased_ctr") - F.col("biased_ctr"))


def ctr_change_extremes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    per = debiased_property_ctr(spark, data_dir)
    corr = per.agg(E.pearson("biased_ctr", "debiased_ctr").alias("corr"))
    # Two distributed top-n sorts; the rank window then runs over n rows only.
    up_order = [F.col("change").desc(), F.col(S.ITEM_KEY).asc()]
    down_order = [F.col("change").asc(), F.col(S.ITEM_KEY).asc()]
    up = per.orderBy(*up_order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*up_order)))
    down = per.orderBy(*down_order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*down_order)))
    up, down = up.withColumn("side", F.lit("up")), down.withColumn("side", F.lit("down"))
    return up.unionByName(down).crossJoin(F.broadcast(corr)).select(
        "side", F.col("rank").cast("int"), S.ITEM_KEY, "biased_ctr", "debiased_ctr", "change", "corr"
    )


def property_support_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train_rows(spark, data_dir)
    per = train.groupBy(S.ITEM_KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("click_bool").alias("clicks"))
    per = per.withColumns(
        {"raw": F.col("clicks") / F.col("n"), "smoothed": E.smoothed_rate(F.col("clicks"), F.col("n"))}
    )
    low = F.col("n") < 10
    return per.agg(
        F.count(F.lit(1)).alias("properties"),
        F.count_if(low).alias("low_support"),
        F.count_if(F.col("n") > 100).alias("high_support"),
        F.avg(F.when(low, F.col("raw"))).alias("raw_mean"),
        F.avg(F.when(low, F.col("smoothed"))).alias("smoothed_mean"),
    )


def position_bias_from_ranked_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position bias estimated by comparing each hotel with itself, for ranked and for random traffic."""
    return PP.fit_from_repeated_hotels(TB.distinct_impressions(spark, data_dir).select("random_bool", S.ITEM_KEY, "position", "click_bool"))
