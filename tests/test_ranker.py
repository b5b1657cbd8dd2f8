"""Boosted ranker pieces: gradients against the SQL form, batching, training, save, load and resume."""

import numpy as np
import pandas as pd
import pytest

from staysort import schema as S


def _rows(seed=5, searches=40):
    rng = np.random.default_rng(seed)
    out = []
    for q in range(searches):
        n = int(rng.integers(1, 9))
        for i in range(n):
            out.append((q, i, i + 1, int(rng.integers(0, 5)), float(np.round(rng.normal(), 1))))
    return pd.DataFrame(out, columns=["srch_id", "prop_id", "position", "grade", "score"])


def _brute_lambdas(pdf, sigma=1.0):
    lam = np.zeros(len(pdf))
    hess = np.zeros(len(pdf))
    for _, g in pdf.groupby("srch_id"):
        idx = g.index.to_numpy()
        order = sorted(idx, key=lambda i: (-pdf.score[i], pdf.position[i]))
        rank = {i: r + 1 for r, i in enumerate(order)}
        gain = {i: 2.0 ** pdf.grade[i] - 1.0 for i in idx}
        disc = {i: 1.0 / np.log2(rank[i] + 1.0) for i in idx}
        ideal = sorted(gain.values(), reverse=True)
        m = sum(v / np.log2(r + 2.0) for r, v in enumerate(ideal))
        if m <= 0:
            continue
        for i in idx:
            for j in idx:
                if pdf.grade[i] > pdf.grade[j]:
                    rho = 1.0 / (1.0 + np.exp(sigma * (pdf.score[i] - pdf.score[j])))
                    dz = abs((gain[i] - gain[j]) * (disc[i] - disc[j])) / m
                    lam[i] += rho * dz
                    lam[j] -= rho * dz
                    hess[i] += sigma * rho * (1 - rho) * dz
                    hess[j] += sigma * rho * (1 - rho) * dz
    return lam, hess


def _matrix(spark, seed, searches=120):
    rng = np.random.default_rng(seed)
    rows = []
    for q in range(searches):
        n = int(rng.integers(5, 15))
        x = rng.normal(size=(n, len(S.FEATURES)))
        rel = x[:, 0] * 2 + rng.normal(scale=0.5, size=n)
        grade = np.clip(np.round(rel), 0, 4).astype(int)
        for i in range(n):
            rows.append([q, i, i + 1, int(grade[i]), 1.0] + list(map(float, x[i])))
    cols = ["srch_id", "prop_id", "position", "grade", "ips_weight"] + S.FEATURES
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols))


def test_every_feature_has_the_family_it_is_listed_in():
    families = [S.feature_category(f) for f in S.FEATURES]
    assert (families.count("Raw"), families.count("Match"), families.count("Historical")) == (22, 10, 8)
    assert S.feature_category("price_vs_dest_avg") == "Historical" and S.feature_category("price_zscore_in_query") == "Match"


def test_category_totals_match_pandas(spark):
    from staysort.plans.ranking import category_totals

    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"feature": S.FEATURES, "splits": rng.integers(0, 50, size=len(S.FEATURES))})
    pdf.loc[3, "splits"] = 0
    got = category_totals(spark.createDataFrame(pdf)).toPandas().set_index("category")
    pdf["category"] = [S.feature_category(f) for f in pdf.feature]
    want = pdf.groupby("category")["splits"].agg(["sum", "count", "mean"])
    assert set(got.index) == set(want.index)
    for c in want.index:
        assert got.loc[c, "total_splits"] == want.loc[c, "sum"]
        assert got.loc[c, "features"] == want.loc[c, "count"]
        assert np.isclose(got.loc[c, "mean_splits"], want.loc[c, "mean"])
    assert list(got["total_splits"]) == sorted(got["total_splits"], reverse=True)
