"""How often, and how wide, rows are moved between tasks."""

from pyspark.sql import functions as F

from staysort import schema as S
from staysort.functions import groups as G
from staysort.operators import prepare as PR
from staysort.plans import bias, exploration, preparation, ranking
from staysort.sources import tables as TB
from staysort.streaming.jobs import KeyedBatches

#: Intermediate tables may have this many columns; the log has 54.
NARROW = 8
DEFAULTS = {"prop_starrating": 3, "position": 1, "price_usd": 100.0, "click_bool": 0, "booking_bool": 0, "random_bool": 1, "srch_length_of_stay": 1}


def log_of(spark, folder, rows):
    """Writes a log with all declared columns, each row twice, and returns its folder."""
    types = ", ".join(f"{name} {kind.simpleString()}" for name, kind in S.DECLARED_TYPES.items())
    wanted = [tuple({**DEFAULTS, "srch_destination_id": 1, **row}.get(c) for c in S.LABELLED_COLUMNS) for row in rows]
    spark.createDataFrame(wanted * 2, types).write.parquet(f"{folder}/search_impressions.parquet")
    return str(folder)


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return plan_of(df)[1].split("Initial Plan")[0].count("Exchange hashpartitioning")


def searches(spark, tmp_path):
    rows = [{"srch_id": s, "prop_id": p, "price_usd": 50.0 * p, "position": p, "comp1_rate": 1.0 if p == 1 else None} for s in (1, 2) for p in (1, 2, 3)]
    return log_of(spark, tmp_path, rows)


def test_availability_drops_copies_from_narrow_rows(spark, tmp_path):
    found = exploration.competitor_availability(spark, searches(spark, tmp_path))
    assert plan_of(found)[1].count("partial_first(") <= 1
    shares = {r.column_name: r.available_pct for r in found.collect()}
    assert len(shares) == 16 and abs(shares["comp1_rate"] - 100 / 3) < 1e-9 and shares["comp8_inv"] == 0.0


def staged_columns(monkeypatch):
    """The columns of every table that is staged from now on."""
    seen = []
    original = TB.staged
    for module in (TB, PR):
        monkeypatch.setattr(module, "staged", lambda df: seen.append(df.columns) or original(df))
    return seen


def test_weights_stage_only_the_columns_they_need(spark, tmp_path):
    assert "site_id" not in bias._weighted_all(spark, searches(spark, tmp_path)).columns


def test_ips_weight_summary_stages_no_whole_rows(spark, tmp_path, monkeypatch):
    folder, seen = searches(spark, tmp_path), staged_columns(monkeypatch)
    bias.ips_weight_summary(spark, folder).collect()
    assert max(map(len, seen)) <= NARROW


def test_ctr_change_extremes_stages_no_whole_rows(spark, tmp_path, monkeypatch):
    folder, seen = searches(spark, tmp_path), staged_columns(monkeypatch)
    bias.ctr_change_extremes(spark, folder).collect()
    assert max(map(len, seen)) <= NARROW


def test_debiased_property_ctr_stages_no_whole_rows(spark, tmp_path, monkeypatch):
    folder, seen = searches(spark, tmp_path), staged_columns(monkeypatch)
    bias.debiased_property_ctr(spark, folder).collect()
    assert max(map(len, seen)) <= NARROW


def test_mean_weight_by_position_stages_no_whole_rows(spark, tmp_path, monkeypatch):
    folder, seen = searches(spark, tmp_path), staged_columns(monkeypatch)
    bias.mean_weight_by_position(spark, folder).collect()
    assert max(map(len, seen)) <= NARROW


def test_one_exchange_drops_copies_and_ranks_prices(spark, tmp_path):
    folder = searches(spark, tmp_path)
    prepared = preparation.prepared_impressions(spark, folder)
    assert exchanges(prepared) == 1
    assert sorted((r.srch_id, r.prop_id, r.price_rank_in_query) for r in prepared.collect()) == [(s, p, p) for s in (1, 2) for p in (1, 2, 3)]


def test_copies_are_dropped_by_any_part_of_the_key(spark):
    rows = spark.range(12).select((F.col("id") % 2).alias("srch_id"), (F.col("id") % 3).alias("prop_id"), F.lit(1.0).alias("price_usd"))
    found = G.with_group_stats(TB.distinct_by(rows, ["srch_id"]), ["srch_id"], {"n": F.count("*")})
    assert exchanges(found) == 1
    assert sorted(tuple(r) for r in found.collect()) == [(s, p, 1.0, 3) for s in (0, 1) for p in (0, 1, 2)]


def test_one_exchange_serves_the_search_table(spark, tmp_path):
    found = preparation.one_row_per_search(spark, searches(spark, tmp_path))
    assert exchanges(found) == 1
    assert sorted((r.srch_id, r["items"]) for r in found.collect()) == [(1, 3), (2, 3)]


def test_training_rows_are_stored_once(spark, tmp_path):
    out = str(tmp_path / "rows")
    rows = [{"srch_id": s, "prop_id": p, "position": p, "click_bool": int(p == 1)} for s in range(20) for p in (1, 2)]
    train, _, _ = ranking.training_inputs(spark, log_of(spark, tmp_path, rows), output=out)
    assert train.count() == spark.read.parquet(out).where("split = 'train'").count() > 4
    assert train.where("ips_weight is null").count() == 0
    assert spark.read.parquet(f"{out}-train-weights").count() == 2


def test_a_stream_moves_new_rows_as_they_are(spark, tmp_path):
    log = TB.read_impressions(spark, searches(spark, tmp_path))
    fresh = KeyedBatches(spark, "batches-without-history", list(S.ROW_KEY), log.schema).new_rows(log, 0)
    assert "partial_first(" not in plan_of(fresh)[1] and exchanges(fresh) == 1
    assert fresh.count() == 6


def larger_log(spark, tmp_path, monkeypatch):
    """A log of 6000 rows, half of them copies, where 100 rows count as enough for a task, and a list of the most rows that a task has got."""
    log = spark.range(6000).selectExpr("id % 1000 as srch_id", "id % 3000 as prop_id", "cast(1 + id % 30 as int) as position", "cast(id % 2 as int) as click_bool", "1 as random_bool")
    log.write.parquet(str(tmp_path / "search_impressions.parquet"))
    monkeypatch.setattr(TB, "ROWS_PER_TASK", 100)
    most, real = [], TB.staged

    def staged(df):
        out = real(df)
        if "prop_id" in df.columns:
            most.append(max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()))
        return out

    monkeypatch.setattr(TB, "staged", staged)
    return str(tmp_path), most


def test_a_larger_log_gets_more_tasks(spark, tmp_path, monkeypatch):
    """Rows per task stay alike, however many rows there are."""
    folder, most = larger_log(spark, tmp_path, monkeypatch)
    found = bias.mean_weight_by_position(spark, folder).collect()
    assert sum(r["rows"] for r in found) == 3000
    assert len(most) == 1 and most[0] <= 200


def test_hotel_click_rates_of_a_larger_log_get_more_tasks(spark, tmp_path, monkeypatch):
    folder, most = larger_log(spark, tmp_path, monkeypatch)
    found = bias.debiased_property_ctr(spark, folder, min_rows=1).collect()
    assert sum(r["impressions"] for r in found) == 3000
    assert len(most) == 1 and most[0] <= 200
