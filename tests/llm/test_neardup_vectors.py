"""Links and groups against brute force over all pairs."""

import numpy as np
import pytest

from staysort.llm import neardup_vectors as nd


@pytest.mark.parametrize("leaf, block", [(512, 1024), (16, 7)])
def test_links_and_groups(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(nd, "LEAF", leaf)
    monkeypatch.setattr(nd, "BLOCK", block)
    draw = np.random.default_rng(2)
    rows = []
    for i in range(400):
        v = draw.normal(size=16)
        size = [1, 1, 1, 2, 40][0 if i % 7 else i // 7 % 5]
        for _ in range(size):
            rows.append((len(rows) * 3 + 1, (v + draw.normal(size=16) * 0.1 * (size > 1)).astype("f4").astype(float).tolist(), i % 3))
    rows += [(5000 + i, rows[0][1], rows[0][2]) for i in range(30)]  # equal vectors
    rows += [(6000, None, 1), (6001, [0.0] * 16, 1), (6002, [float("nan")] * 16, 1), (6003, [None] * 16, 1), (6004, rows[0][1], None), (6005, [1e30] * 16, 2), (6006, [3e30] * 16, 2)]
    ids = [r[0] for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    by_id = {r[0]: r for r in rows}
    x = np.array([by_id[i][1] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([by_id[i][2] for i in ids])
    close = (x @ x.T >= 0.98 - 1e-15) & (label[:, None] == label[None]) & ~np.eye(len(ids), dtype=bool)
    group = np.arange(len(ids))
    while (new := np.minimum(group, np.where(close, group[None], len(ids)).min(axis=1))).tolist() != group.tolist():
        group = new
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, copies int")
    found = {r["vec_id"]: r for r in nd.near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows)
    for i, key in enumerate(ids):
        assert (found[key]["n_links"], found[key]["component_id"]) == (close[i].sum(), ids[group[i]])
        assert found[key]["kept"] == (group[i] == i)
    for key in by_id.keys() - set(ids):
        assert tuple(found[key]) == (key, 0, key, True)


def test_empty_table(spark):
    assert nd.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_dense_clusters_that_touch_are_one_group(spark):
    draw = np.random.default_rng(5)
    rows = []
    for pair in range(6):
        v, u = np.linalg.qr(draw.normal(size=(16, 2)))[0].T
        for centre in (v, 0.985 * v + (1 - 0.985**2) ** 0.5 * u):
            rows += [(len(rows) + i, (centre + draw.normal(size=16) * 1e-4).tolist(), 0) for i in range(30)]
    found = nd.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all((r["component_id"], r["n_links"]) == (r["vec_id"] // 60 * 60, 59) for r in found)


def test_pairs_beside_the_threshold(spark):
    turned = lambda cosine: [cosine, (1 - cosine**2) ** 0.5]
    rows = [(0, [1.0, 0.0], 0), (1, turned(0.98 - 5e-14), 0), (2, [1.0, 0.0], 1), (3, turned(0.98 + 5e-14), 1)]
    found = nd.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [(0, 0, 0), (1, 0, 1), (2, 1, 2), (3, 1, 2)]


def test_one_large_group_is_decided_by_its_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 50)
    draw = np.random.default_rng(8)
    centre = draw.normal(size=16)
    tight = [(i, (centre + draw.normal(size=16) * 0.01).tolist(), 0) for i in range(900)]
    frame = spark.createDataFrame(tight, "vec_id long, embedding array<double>, label int")
    assert {(r["n_links"], r["component_id"]) for r in nd.near_duplicate_vectors(frame).collect()} == {(899, 0)}
