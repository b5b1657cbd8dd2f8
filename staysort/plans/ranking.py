"""Labels, lambda gradients and the boosted ranker: training, its curve and importance, scoring, and the whole run."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysort import schema as S
from staysort.functions import groups as G
from staysort.functions.quantiles import exact_percentiles
from staysort.operators import deployment as DP
from staysort.operators import history as HI
from staysort.operators import labels as LB
from staysort.operators import lambdamart as LM
from staysort.operators import matrix as MX
from staysort.operators import prepare as PR
from staysort.operators import propensity as PP
from staysort.operators.metrics import per_search_metrics
from staysort.operators.split import subsample_filter, with_hash_split, with_time_split
from staysort.session import path_exists, scratch_path, ship_package, table_path
from staysort.sources import sinks
from staysort.sources import tables as TB


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir).select(S.SEARCH_KEY, S.ITEM_KEY, "price_usd", "click_bool", "booking_bool")
    return LB.add_labels(rows).select(S.SEARCH_KEY, S.ITEM_KEY, "label_score", "grade")


def label_scores_without_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label score of every impression with prices ranked over the whole log, for logs that can't be grouped into searches."""
    rows = TB.staged(TB.distinct_impressions(spark, data_dir).select(S.SEARCH_KEY, S.ITEM_KEY, "price_usd", "click_bool", "booking_bool"))
    ranked = LB.with_price_percentile(rows, search=None, name="price_pct")
    return ranked.select(S.SEARCH_KEY, S.ITEM_KEY, "price_pct", LB.composite_score(F.col("price_pct")).alias("label_score"))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TB.distinct_impressions(spark, data_dir).select(S.SEARCH_KEY, S.ITEM_KEY, "price_usd", "click_bool", "booking_bool")
    return LB.grade_distribution(LB.add_labels(rows))


def label_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the spread of the raw label scores that the grades are cut from."""
    rows = TB.distinct_impressions(spark, data_dir).select(S.SEARCH_KEY, S.ITEM_KEY, "price_usd", "click_bool", "booking_bool")
    scored = TB.staged(with_hash_split(LB.add_labels(rows)).select("split", "label_score"))
    medians = [(key[0], found[0]) for key, found in exact_percentiles(scored, "label_score", [0.5], groups=["split"]).items()]
    spread = scored.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.min("label_score").alias("min"),
        F.avg("label_score").alias("mean"),
        F.max("label_score").alias("max"),
        F.count_if(F.col("label_score") > 0).alias("nonzero"),
    )
    medians = spark.createDataFrame(medians, "split string, median double")
    return spread.join(medians, "split").select("split", "rows", "min", "median", "mean", "max", "nonzero")


def lambda_gradient_table(rows: DataFrame, score: str = "score", sigma: float = 1.0) -> DataFrame:
    """Per row: lambda and hess of one boosting round from ``score`` and ``grade``.

    The rows are hash-partitioned by search and sorted by it inside each
    partition; ``mapInPandas`` hands them over in Arrow batches and the pair
    sums run in the numpy kernel of the ranker (``lambdamart.lambda_gradients``),
    which visits the pairs of a search in bounded chunks.  No pair is ever a
    row: the output has one row per input row.  A search cut by a batch
    boundary is carried over to the next batch, so every search is computed
    whole.  Rows without pairs get 0.
    """
    ship_package(rows.sparkSession)
    data = rows.select(
        F.col(S.SEARCH_KEY).cast("long").alias(S.SEARCH_KEY),
        F.col(S.ITEM_KEY).cast("long").alias(S.ITEM_KEY),
        F.col(score).cast("double").alias("_s"),
        F.col("grade").cast("double").alias("_g"),
        F.col("position").cast("double").alias("_p"),
    )
    by_search = data.repartition(S.SEARCH_KEY).sortWithinPartitions(S.SEARCH_KEY)
    return by_search.mapInPandas(
        lambda batches: _gradient_batches(batches, sigma),
        f"{S.SEARCH_KEY} long, {S.ITEM_KEY} long, lambda double, hess double",
    )


def _gradient_frame(rows, sigma: float):
    import pandas as pd

    lam, hess = LM.lambda_gradients(
        rows[S.SEARCH_KEY].to_numpy(), rows["_g"].to_numpy(), rows["_s"].to_numpy(), rows["_p"].to_numpy(), sigma
    )
    return pd.DataFrame({S.SEARCH_KEY: rows[S.SEARCH_KEY].to_numpy(), S.ITEM_KEY: rows[S.ITEM_KEY].to_numpy(), "lambda": lam, "hess": hess})


def _gradient_batches(batches, sigma: float):
    """Complete searches of each batch; the last search of a batch waits for the next one."""
    import pandas as pd

    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if len(batch) == 0:
            continue
        keys = batch[S.SEARCH_KEY].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield _gradient_frame(batch.iloc[:cut], sigma)
        carry = batch.iloc[cut:]
    if carry is not None and len(carry):
        yield _gradient_frame(carry, sigma)


def lambda_gradients(spark: SparkSession, data_dir: str, model_version: str = "ranker_v3") -> DataFrame:
    """One round's lambdas from a stored model's scores; unscored rows are left out, also from the grades."""
    rows = TB.distinct_impressions(spark, data_dir).select(S.SEARCH_KEY, S.ITEM_KEY, "position", "price_usd", "click_bool", "booking_bool")
    scores = TB.distinct_scores(spark, data_dir).where(F.col("model_version") == model_version).select(S.SEARCH_KEY, S.ITEM_KEY, "score")
    scored = rows.join(scores, [S.SEARCH_KEY, S.ITEM_KEY], "inner")
    return lambda_gradient_table(LB.add_labels(scored))


# ---------------------------------------------------------------- the ranker run


def _abs(data_dir: str) -> str:
    return os.path.abspath(data_dir) if "://" not in data_dir else data_dir


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the labelled log is added, removed or written again."""
    files = spark.read.parquet(f"{data_dir.rstrip('/')}/search_impressions.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    state = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    return str(tuple(files.distinct().agg(F.count("*"), F.sum(state)).first()))


def run_key(spark: SparkSession, data_dir: str, **settings) -> str:
    """Names what is built from the present input with these settings."""
    raw = json.dumps({"data": _abs(data_dir), "files": input_state(spark, data_dir), **settings}, sort_keys=True)
    return hashlib.md5(raw.encode()).hexdigest()[:16]


def labelled_matrix(spark: SparkSession, data_dir: str, sample: float | None = None) -> DataFrame:
    """Prepared, split and labelled rows with the 40 features (history from train only)."""
    prepared = MX.matrix_rows(spark, data_dir)
    if sample is not None:
        prepared = prepared.where(subsample_filter(prepared, sample))
    labelled = LB.add_labels(with_hash_split(prepared))
    return MX.build_feature_matrix(labelled)


def training_inputs(spark: SparkSession, data_dir: str, sample: float | None = None, output: str | None = None, matrix_of: Callable[[], DataFrame] | None = None):
    """Writes the labelled matrix and the weights once and returns (train with ips_weight, val, test).

    ``matrix_of`` builds the matrix if it isn't the one of the whole log's usual split.
    """
    out = output or scratch_path(spark, "ranking_matrix")
    weighted_path = out + "-train-weights"
    if path_exists(spark, f"{weighted_path}/_SUCCESS"):
        # A finished earlier run of the same input and parameters: reuse its tables.
        matrix = spark.read.parquet(out)
        weights = spark.read.parquet(weighted_path)
    else:
        matrix = sinks.written(spark, matrix_of() if matrix_of else labelled_matrix(spark, data_dir, sample), out)
        train = matrix.where(F.col("split") == "train")
        # A row's weight follows from its position and click, so a few hundred rows hold all weights.
        weights = PP.add_ips_weights(train, PP.fit_propensity(train)).select("position", "click_bool", "ips_weight").distinct()
        weights = sinks.written(spark, weights, weighted_path)
    weights = weights.select(F.col("position").alias("_position"), F.col("click_bool").alias("_click"), "ips_weight")
    same = F.col("position").eqNullSafe(F.col("_position")) & F.col("click_bool").eqNullSafe(F.col("_click"))
    weighted = matrix.where(F.col("split") == "train").join(F.broadcast(weights), same, "left").drop("_position", "_click")
    return weighted, matrix.where(F.col("split") == "val"), matrix.where(F.col("split") == "test")


def training_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hand-over table for training a ranker elsewhere: split, grade, weight and the 40 features of every impression.

    Writes one table per split below ``output`` (``train``, ``val``, ``test``), sorted so that the rows
    of a search lie together, and beside it ``<split>-sizes`` with the rows per search in
    the same order.  Only training rows have a weight.
    """
    out = output or scratch_path(spark, "training_table")
    train, val, test = training_inputs(spark, data_dir, output=scratch_path(spark, "training_rows"))
    features = [F.col(c).cast(S.feature_type(c)).alias(c) for c in [*S.RAW_FEATURES, *S.MATCH_FEATURES, *S.HISTORY_FEATURES]]
    tables = []
    for name, rows in (("train", train), ("val", val), ("test", test)):
        weight = F.col("ips_weight") if name == "train" else F.lit(None).cast("double").alias("ips_weight")
        chosen = rows.select(S.SEARCH_KEY, S.ITEM_KEY, "split", "grade", weight, *features)
        tables.append(sinks.written(spark, chosen.orderBy(S.SEARCH_KEY, S.ITEM_KEY), f"{out}/{name}"))
        sizes = tables[-1].groupBy(S.SEARCH_KEY).agg(F.count(F.lit(1)).cast("int").alias("items"))
        sinks.write_table(sizes.orderBy(S.SEARCH_KEY), f"{out}/{name}-sizes")
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def trained_model(
    spark: SparkSession,
    data_dir: str,
    params: LM.RankerParams | None = None,
    sample: float | None = None,
    weighted: bool = True,
    split: str = "hash",
    matrix_of: Callable[[], DataFrame] | None = None,
):
    """Train (or resume, or load a finished) ranker for this input; returns (model, test rows, model folder).

    ``weighted=False`` counts every training row alike instead of by its inverse propensity.
    ``split`` names the way ``matrix_of`` divides the searches.
    """
    params = params or LM.RankerParams()
    model_dir = table_path(spark, f"ranker-{run_key(spark, data_dir, params=params.key(), sample=sample, weighted=weighted, split=split)}")
    rows = table_path(spark, f"matrix-{run_key(spark, data_dir, sample=sample, split=split)}")
    train, val, test = training_inputs(spark, data_dir, sample, output=rows, matrix_of=matrix_of)
    if not weighted:
        train = train.withColumn("ips_weight", F.lit(1.0))
    model = LM.Trainer(spark, params, model_dir).fit(train, val, S.FEATURES)
    return model, test, model_dir


def trained_models(spark: SparkSession, data_dir: str, settings: list[dict]) -> list[tuple]:
    """``trained_model`` for each of several settings at the same time: one training alone leaves the executors waiting between its short jobs."""
    ship_package(spark)
    training_inputs(spark, data_dir, output=table_path(spark, f"matrix-{run_key(spark, data_dir, sample=None, split='hash')}"))
    with ThreadPoolExecutor(len(settings)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(lambda s=s: trained_model(spark, data_dir, **s))) for s in settings]
        return [r.result() for r in running]


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every distinct test row from the ranker kept at its best round."""
    model, test, _ = trained_model(spark, data_dir)
    return LM.predict(test, model, [S.SEARCH_KEY, S.ITEM_KEY])


def compare_scorers(scored: DataFrame, scorers: list[str]) -> DataFrame:
    """NDCG@5, NDCG@10 and MRR of several score columns over the searches that were shown in random order."""
    per = per_search_metrics(scored, score={s: s for s in scorers}, extra_aggs=[F.min(F.coalesce("random_bool", F.lit(0))).alias("random")])
    mean = lambda c: F.coalesce(F.avg(c), F.lit(0.0))
    row = lambda s: F.struct(F.lit(s).alias("scorer"), F.count(F.lit(1)).alias("searches"), mean(f"{s}_ndcg_5").alias("ndcg_5"), mean(f"{s}_ndcg_10").alias("ndcg_10"), mean(f"{s}_rr").alias("mrr"))
    return per.where("random = 1").agg(F.array(*[row(s) for s in scorers]).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")


def ips_weighting_effect(spark: SparkSession, data_dir: str, params: LM.RankerParams | None = None) -> DataFrame:
    """Does weighting by inverse propensity help?  Rankers trained with and without it, on random test searches."""
    keys = [S.SEARCH_KEY, S.ITEM_KEY]
    (weighted, test, _), (unweighted, _, _) = trained_models(spark, data_dir, [{"params": params}, {"params": params, "weighted": False}])
    scored = LM.predict(test, weighted, [*keys, "position", "grade", "random_bool"]).withColumnRenamed("score", "weighted")
    scored = scored.join(LM.predict(test, unweighted, keys).withColumnRenamed("score", "unweighted"), keys)
    scored = TB.staged(scored.withColumn("displayed", -F.col("position").cast("double")))
    return compare_scorers(scored, ["weighted", "unweighted", "displayed"])


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = trained_model(spark, data_dir)
    rows = [(int(r), float(a), float(b), int(r) == model.best_round) for r, a, b in model.history]
    return spark.createDataFrame(rows, "round int, ndcg_5 double, ndcg_10 double, is_best boolean")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = trained_model(spark, data_dir)
    counts = LM.split_counts(model)
    df = spark.createDataFrame([(f, int(c)) for f, c in counts.items()], "feature string, splits long")
    # 40 rows: the ranking window is tiny.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("splits").desc(), F.col("feature").asc())).cast("int"))


def category_totals(importance: DataFrame) -> DataFrame:
    """(feature, splits) -> per feature family: total and mean splits and feature count, largest total first."""
    spark = importance.sparkSession
    # One row per known feature name: a fixed 40-row lookup.
    cats = spark.createDataFrame([(f, S.feature_category(f)) for f in S.FEATURES], "feature string, category string")
    return (
        importance.join(F.broadcast(cats), "feature")
        .groupBy("category")
        .agg(
            F.sum("splits").cast("long").alias("total_splits"),
            F.count(F.lit(1)).cast("int").alias("features"),
            F.avg("splits").alias("mean_splits"),
        )
        .orderBy(F.col("total_splits").desc(), F.col("category").asc())
    )


def importance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts of the trained ranker summed per feature family (Historical, Match, Raw)."""
    return category_totals(feature_importance(spark, data_dir))


def score_unlabelled(spark: SparkSession, data_dir: str, output: str | None = None, params: LM.RankerParams | None = None) -> DataFrame:
    """Rank the hotels of each unlabelled search with the trained ranker and write the lists."""
    model, _, _ = trained_model(spark, data_dir, params)
    labelled = with_hash_split(PR.prepare(TB.distinct_impressions(spark, data_dir)))
    train = labelled.where(F.col("split") == "train")
    unl = PR.prepare(TB.distinct_unlabelled(spark, data_dir))
    feats = MX.feature_frame(unl, HI.property_history(train), HI.destination_history(train), split_col=None)
    scored = LM.predict(feats, model, [S.SEARCH_KEY, S.ITEM_KEY])
    # Place in the list from a range-partitioned sort, so a very long search is split over tasks.
    ranked = G.with_row_number(scored, [S.SEARCH_KEY], [F.col("score").desc(), F.col(S.ITEM_KEY).asc()], "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return sinks.written(spark, ranked, output or scratch_path(spark, "ranked_unlabelled"))


def ranking_end_to_end(spark: SparkSession, data_dir: str, sample: float | None = None, params: LM.RankerParams | None = None) -> DataFrame:
    """Prepare, split, build features, fit propensity, label, train; NDCG@5/10 and MRR of model and displayed order on test.

    Every step is written, and the next one reads what it wrote.
    """
    prepared = PR.prepare(TB.distinct_impressions(spark, data_dir))
    if sample is not None:
        prepared = prepared.where(subsample_filter(prepared, sample))
    split = with_hash_split(sinks.written(spark, prepared, scratch_path(spark, "run-prepared")))
    sinks.write_table(split.select(S.SEARCH_KEY, "split").distinct(), scratch_path(spark, "run-splits"))
    train = split.where(F.col("split") == "train")
    hotels = sinks.written(spark, HI.property_history(train), scratch_path(spark, "run-property-history"))
    destinations = sinks.written(spark, HI.destination_history(train), scratch_path(spark, "run-destination-history"))
    matrix_of = lambda: MX.build_feature_matrix(LB.add_labels(split), (hotels, destinations))
    model, test, _ = trained_model(spark, data_dir, params, sample=sample, matrix_of=matrix_of)
    # Predicted once and checkpointed: the metrics aggregate these rows several times.
    scored = TB.staged(
        LM.predict(test, model, [S.SEARCH_KEY, S.ITEM_KEY, "position", "grade"]).withColumn(
            "baseline_score", -F.col("position").cast("double")
        )
    )
    per = per_search_metrics(scored, score={"model": "score", "baseline": "baseline_score"})
    means = per.agg(
        *[F.coalesce(F.avg(f"{s}_ndcg_{k}"), F.lit(0.0)).alias(f"{s}|ndcg_{k}") for s in ("model", "baseline") for k in (5, 10)],
        *[F.coalesce(F.avg(f"{s}_rr"), F.lit(0.0)).alias(f"{s}|mrr") for s in ("model", "baseline")],
    )
    cols = [c for c in means.columns]
    result = means.select(
        F.explode(F.array(*[F.struct(F.lit(c.split("|")[0]).alias("scorer"), F.lit(c.split("|")[1]).alias("metric"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("r")
    ).select("r.*")
    return sinks.written(spark, result, scratch_path(spark, "run-metrics"))


#: Ranker settings that ``tune_ranker`` compares unless it is given others.
SETTINGS = {
    "current": LM.RankerParams(),
    "earlier": LM.RankerParams(n_estimators=500, num_leaves=63, learning_rate=0.05, min_child_samples=50, early_stopping_rounds=50),
}


def mean_ndcg_5(rows: DataFrame, model: LM.Model) -> float:
    """Mean NDCG@5 of a model over the searches with at least two rows; 0 without any."""
    per = per_search_metrics(TB.staged(LM.predict(rows, model, [S.SEARCH_KEY, S.ITEM_KEY, "position", "grade"])), score={"model": "score"})
    return per.agg(F.coalesce(F.avg("model_ndcg_5"), F.lit(0.0))).first()[0]


def tune_ranker(spark: SparkSession, data_dir: str, settings: dict[str, LM.RankerParams] | None = None) -> DataFrame:
    """Train the ranker once per named setting, keep the best by validation NDCG@5, and test that one alone.

    The chosen model stays in the shared work folder under ``tuned-ranker-<input>``.
    """
    names = sorted(settings or SETTINGS)
    trained = trained_models(spark, data_dir, [{"params": (settings or SETTINGS)[name]} for name in names])
    found = {name: (model, max((h[1] for h in model.history), default=0.0)) for name, (model, _, _) in zip(names, trained)}
    test = trained[0][1]
    chosen = min(found, key=lambda name: (-found[name][1], name))
    LM.Trainer(spark, (settings or SETTINGS)[chosen], table_path(spark, f"tuned-ranker-{run_key(spark, data_dir)}")).save(found[chosen][0])
    tested = mean_ndcg_5(test, found[chosen][0])
    rows = [(name, model.best_round, best, name == chosen, tested if name == chosen else None) for name, (model, best) in found.items()]
    return spark.createDataFrame(rows, "setting string, best_round int, val_ndcg_5 double, chosen boolean, test_ndcg_5 double")


def backtest_ranker(spark: SparkSession, data_dir: str, params: LM.RankerParams | None = None) -> DataFrame:
    """Train on the earlier searches and follow the ranker through the later weeks, on randomly ordered searches.

    Clicks to expect under the model's order are corrected for position bias.
    """
    log = TB.staged(TB.distinct_impressions(spark, data_dir))
    matrix_of = lambda: MX.build_feature_matrix(LB.add_labels(PR.prepare(with_time_split(log))))
    model, test, _ = trained_model(spark, data_dir, params, split="time", matrix_of=matrix_of)
    random = log.groupBy(S.SEARCH_KEY).agg(F.min("random_bool").alias("random"), F.to_date(F.date_trunc("week", F.min("date_time"))).alias("week")).where("random = 1")
    scored = LM.predict(test, model, [S.SEARCH_KEY, S.ITEM_KEY, "position", "click_bool"]).join(random.select(S.SEARCH_KEY, "week"), S.SEARCH_KEY)
    moved = DP.reordered(scored, [S.SEARCH_KEY], DP.random_beta(log))
    return moved.groupBy("week").agg(
        F.count_distinct(S.SEARCH_KEY).alias("searches"), F.sum("click_bool").cast("long").alias("clicks"), F.sum(F.col("click_bool") * F.col("factor")).alias("expected_clicks")
    )
