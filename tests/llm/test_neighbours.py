"""Recall and exact scores against brute force."""

import numpy as np
import pytest

from staysort.llm import neighbours


def test_chi_square_limit():
    assert neighbours.chi_square_limit(0.95, 8) == pytest.approx(15.507, abs=1e-3)


@pytest.mark.parametrize("cell", [8192, 150])
def test_recall_scores_and_odd_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    monkeypatch.setattr(neighbours, "LEAF", 20)
    draw = np.random.default_rng(1)
    vectors = {i: (draw.normal(size=12) * draw.uniform(0.2, 2)).astype("f4").astype(float).tolist() for i in range(900)}
    for i in range(40):
        vectors[700 + i] = vectors[3]  # a repeated vector: ties
    odd = {1000: None, 1020: [0.0] * 12, 1040: [1.0, None] + [0.0] * 10, 1060: [float("nan")] * 12, 1080: [float("inf")] * 12, 1100: [0.5, 0.5]}
    frame = spark.createDataFrame([(k, v, -1.0) for k, v in (vectors | odd).items()] + [(None, vectors[1], 0.0)], "vec_id long, embedding array<float>, score double")
    rows = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect()
    good = vectors | {1100: odd[1100] + [0.0] * 10}
    ids, base = np.array(sorted(good)), np.array([good[i] for i in sorted(good)])
    hits = wanted = 0
    for q in [i for i in good if i % 20 == 0]:
        value = (base * np.array(good[q])).sum(axis=1)
        value[ids == q] = -np.inf
        best = [int(ids[i]) for i in np.lexsort((ids, -value))[:20]]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert [r for r, _, _ in found] == list(range(1, 21))
        for _, v, s in found:
            assert s == pytest.approx(float(value[ids == v][0]), abs=1e-12)
        assert found == sorted(found, key=lambda r: (-r[2], r[1]))
        hits, wanted = hits + len(set(best) & {v for _, v, _ in found}), wanted + 20
    assert {r["query_id"] for r in rows} == {i for i in good if i % 20 == 0}
    assert hits / wanted >= 0.97


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(frame, frame.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 0.5)]
    assert neighbours.nearest_neighbours(frame.where("vec_id > 5"), frame.where("vec_id > 5")).count() == 0


@pytest.mark.parametrize("scale", [1e-9, 1e-3, 1e5])
def test_scale_of_the_vectors_and_a_third_of_equal_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "CELL", 60)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    monkeypatch.setattr(neighbours, "QUERIES", 10)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(600, 8)) * scale
    base[::3] = 3 * base[0]  # longest, and so nearest to one another
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in range(0, 600, 20):
        value = (base * base[q]).sum(axis=1)
        value[q] = -np.inf
        best = np.lexsort((np.arange(600), -value))[:20]
        hits += len(set(best.tolist()) & {v for v, _ in found[q].values()})
        assert all(s == pytest.approx(value[v], rel=1e-12) for v, s in found[q].values())
    assert sorted(found) == list(range(0, 600, 20)) and hits >= 0.97 * 600
    assert [found[0][r][0] for r in range(1, 21)] == list(range(3, 61, 3))
