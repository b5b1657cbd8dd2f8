"""Streaming jobs over several batches, re-deliveries and a stop between two writes."""

import datetime as dt

import pytest

from staysort.streaming import jobs

SCHEMA = "srch_id long, prop_id long, date_time timestamp, position int, price_usd double, random_bool int, click_bool int, booking_bool int"


def _deliver(spark, folder, rows):
    day = dt.datetime(2026, 1, 5)
    data = [(s, p, day + dt.timedelta(days=s % 3), pos, 50.0, rnd, click, 0) for s, p, pos, rnd, click in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/search_impressions.parquet")


def _history(df):
    return {r["prop_id"]: (r["n"], r["clicks"]) for r in df.collect()}


def test_second_batch_with_re_delivered_rows(spark, tmp_path):
    _deliver(spark, tmp_path, [(1, 7, 1, 0, 1), (1, 8, 2, 0, 0)])
    assert _history(jobs.stream_property_history(spark, str(tmp_path))) == {7: (1, 1), 8: (1, 0)}
    _deliver(spark, tmp_path, [(1, 7, 1, 0, 1), (2, 7, 1, 0, 0), (2, 9, 2, 0, 1)])
    assert _history(jobs.stream_property_history(spark, str(tmp_path))) == {7: (2, 1), 8: (1, 0), 9: (1, 1)}


def test_stop_between_the_two_writes_of_the_first_batch(spark, tmp_path, monkeypatch):
    _deliver(spark, tmp_path, [(1, 7, 1, 0, 1), (1, 8, 2, 0, 0)])
    append = jobs.KeyedBatches.append
    monkeypatch.setattr(jobs.KeyedBatches, "append", lambda self, rows: 1 / 0)
    with pytest.raises(Exception):
        jobs.stream_property_history(spark, str(tmp_path))
    monkeypatch.setattr(jobs.KeyedBatches, "append", append)
    assert _history(jobs.stream_property_history(spark, str(tmp_path))) == {7: (1, 1), 8: (1, 0)}


def test_folded_changes_and_a_replay_after_folding(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD", 2)
    append = jobs.KeyedBatches.append
    for s in range(5):
        _deliver(spark, tmp_path, [(s, 7, 1, 0, 1), (s, 10 + s, 2, 0, 0), (0, 7, 1, 0, 1)])
        if s in (2, 3):  # the job stops after the totals are written; the batch is replayed
            monkeypatch.setattr(jobs.KeyedBatches, "append", lambda self, rows: 1 / 0)
            with pytest.raises(Exception):
                jobs.stream_property_history(spark, str(tmp_path))
            monkeypatch.setattr(jobs.KeyedBatches, "append", append)
        assert _history(jobs.stream_property_history(spark, str(tmp_path))) == {7: (s + 1, s + 1)} | {10 + i: (1, 0) for i in range(s + 1)}


def test_a_batch_writes_only_the_groups_it_touches(spark, tmp_path):
    _deliver(spark, tmp_path, [(1, p, p, 0, 1) for p in range(1, 30)])
    jobs.stream_property_history(spark, str(tmp_path))
    _deliver(spark, tmp_path, [(2, 5, 1, 0, 1), (1, 6, 6, 0, 1)])
    jobs.stream_property_history(spark, str(tmp_path))
    changes = jobs.table_path(spark, f"stream-property-history-{jobs._key(str(tmp_path))}") + "/changes"
    assert [r["prop_id"] for r in spark.read.parquet(changes).where("_batch = 1").collect()] == [5]


def test_first_batch_without_random_rows(spark, tmp_path):
    _deliver(spark, tmp_path, [(1, 7, 1, 0, 1)])
    assert jobs.stream_propensity_refresh(spark, str(tmp_path)).first()["random_rows"] == 0
    _deliver(spark, tmp_path, [(s, p, p, 1, int(s % (p + 1) == 0)) for s in range(2, 42) for p in range(1, 5)])
    row = jobs.stream_propensity_refresh(spark, str(tmp_path)).first()
    assert row["random_rows"] == 160 and row["beta"] > 0
