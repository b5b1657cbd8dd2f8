"""The mix meets its targets and limits, repeats itself, and follows the weight schedules."""

from collections import Counter

import pytest

from staysort.llm import mixing


def _targets(sizes, weights=(5, 2, 1), budget=1.5, most=2.0):
    """Share out by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        if not open_:
            return full
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] >= most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ["a", "b", "Z", None, "é"][0 if i % 2 else i % 5], "extra") for i in range(600)]
    rows += [(1000, None, "a", None), (1001, "", "b", None), (1002, " \t\n", "only-empty", None), (None, "one two", "a", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").cache()


def test_targets_limits_and_reruns(docs):
    rows = mixing.mixture_plan(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        assert all(0 <= p <= 1 for p in r["positions"])
    expected = _targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 40
    key = lambda r: (r["doc_id"] is None, r["doc_id"])
    assert sorted(rows, key=key) == sorted(mixing.mixture_plan(docs.repartition(3)).collect(), key=key)


def test_early_sources_lead(docs):
    plan = mixing.mixture_plan(docs, leans=(0.9, -0.9)).where("size > 0")
    mean = {r["source"]: r["p"] for r in plan.selectExpr("source", "explode(positions) p").groupBy("source").agg({"p": "avg"}).toDF("source", "p").collect()}
    assert mean["Z"] < 0.45 < 0.55 < mean["a"]  # code-point order: Z, a, b, ...


def test_mixed_documents_repeat_whole_rows(docs):
    plan = {r["doc_id"]: len(r["positions"]) for r in mixing.mixture_plan(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in plan.items() if n}


def test_empty_table(spark):
    assert mixing.mixture_plan(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_whole_table_in_training_order(spark, small_dir):
    rows = mixing.source_mix(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    places = [r["first_position"] for r in rows if r["first_position"] is not None]
    assert places == sorted(places) and all(r["taken"] == 0 for r in rows[len(places) :])


def test_every_row_is_mixed_by_its_own_plan(spark):
    """Missing and repeated ids, and columns named like those the operator uses."""
    rows = [(None if i % 2 else i % 7, f"text {i} " + "word " * 8, "a", i, "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, moment string")
    mixed = mixing.mix_documents(docs, position="at")
    assert mixed.columns == [*docs.columns, "at"]
    found = mixed.collect()
    assert [r["at"] for r in found] == sorted(r["at"] for r in found) and 0 <= found[0]["at"] <= found[-1]["at"] <= 1
    taken = Counter(r["row"] for r in found)
    assert set(taken.values()) == {1, 2} and len(taken) == 200 and len(found) == 300
    assert mixing.mix_documents(docs.where("row < 0")).count() == 0
