"""Operators on small hand-made frames (the hotel rows here are made up for the tests)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staysort.functions import quantiles as Q
from staysort.operators import features as FE
from staysort.operators import labels as LB
from staysort.operators import prepare as PR
from staysort.operators import propensity as PP
from staysort.operators import split as SP


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_price_rank_ties_share_lowest(spark):
    df = frame(spark, [(7, 1, 33.5), (7, 2, 12.25), (7, 3, 33.5), (7, 4, 91.0), (7, 5, 12.25), (8, 6, 40.0)], "srch_id long, prop_id long, price_usd double")
    out = {r.prop_id: r.price_rank_in_query for r in PR.add_price_columns(df).collect()}
    assert out == {1: 3, 2: 1, 3: 3, 4: 5, 5: 1, 6: 1}


def test_price_log_of_zero_and_negative(spark):
    df = frame(spark, [(1, 1, 0.0), (1, 2, -5.0), (1, 3, math.e - 1)], "srch_id long, prop_id long, price_usd double")
    out = {r.prop_id: r.price_log for r in PR.add_price_columns(df).collect()}
    assert out[1] == 0.0 and out[2] == 0.0 and out[3] == pytest.approx(1.0)


def test_each_column_is_filled_by_its_own_rule(spark):
    """One search per column keeps the rules apart: zero, minus one, or the median of the other rows."""
    columns = ["prop_review_score", "comp5_inv", "visitor_hist_adr_usd", "prop_location_score2", "srch_query_affinity_score"]
    known = {
        "prop_review_score": [2.5, 1.5, 4.5],
        "comp5_inv": [1.0, 1.0, 0.0],
        "visitor_hist_adr_usd": [61.0, 75.0, 310.0],
        "prop_location_score2": [0.07, 0.31, 0.11],
        "srch_query_affinity_score": [-31.0, -12.5, -20.0],
    }
    filled = {"prop_review_score": 0.0, "comp5_inv": 0.0, "visitor_hist_adr_usd": -1.0, "prop_location_score2": 0.11, "srch_query_affinity_score": -20.0}
    rows = [(77, i, 40.0 + i, *[known[c][i] for c in columns]) for i in range(3)] + [(78, 9, 55.0, *[None] * 5)]
    df = frame(spark, rows, "srch_id long, prop_id long, price_usd double, " + ", ".join(f"{c} double" for c in columns))
    out = {r.prop_id: r.asDict() for r in PR.prepare(df).collect()}
    assert {c: out[9][c] for c in columns} == pytest.approx(filled)
    for i in range(3):
        assert [out[i][c] for c in columns] == [known[c][i] for c in columns]


def test_raw_features(spark):
    rows = [(1, 1, 100.0, 0, 3, 4.0, 2, 1, None), (1, 2, 300.0, 2, 3, 0.0, 2, 0, 150.0), (1, 3, 90.0, 3, 2, None, 1, 1, 0.5)]
    schema = (
        "srch_id long, prop_id long, price_usd double, srch_length_of_stay int, prop_starrating int, prop_review_score double, "
        "srch_adults_count int, srch_children_count int, visitor_hist_adr_usd double"
    )
    out = {r.prop_id: r for r in FE.add_raw_features(frame(spark, rows, schema)).collect()}
    assert out[1].price_per_night == 100.0 and out[2].price_per_night == 150.0
    assert out[1].star_review_ratio == 0.75 and out[2].star_review_ratio == 0.0 and out[3].star_review_ratio == 0.0
    assert out[1].total_guests == 3
    assert out[1].price_vs_visitor_hist == 0.0 and out[2].price_vs_visitor_hist == 2.0 and out[3].price_vs_visitor_hist == 90.0


def test_match_features(spark):
    rows = [
        (1, 1, 100.0, 3, 2.0, 1.0, 0.5, 1.0, 1.0, 1.0, 0.0),
        (1, 2, 200.0, 4, None, 2.0, None, -1.0, 0.0, 0.0, 1.0),
        (1, 3, 300.0, 5, 4.0, 3.0, 0.1, None, None, None, None),
        (2, 4, 80.0, 2, None, 1.0, 0.2, None, None, None, None),
    ]
    schema = (
        "srch_id long, prop_id long, price_usd double, prop_starrating int, visitor_hist_starrating double, "
        "prop_location_score1 double, prop_location_score2 double, comp1_rate double, comp2_rate double, comp1_inv double, comp2_inv double"
    )
    out = {r.prop_id: r for r in FE.add_match_features(frame(spark, rows, schema), 0.2).collect()}
    assert sum(out[i].price_diff_from_query_mean for i in (1, 2, 3)) == pytest.approx(0.0, abs=1e-9)
    assert out[1].price_ratio_to_query_median == 0.5
    assert out[4].price_zscore_in_query == 0.0  # one-row search: deviation 1
    assert out[1].star_match_visitor_pref == 1.0 and out[2].star_match_visitor_pref == 0.0
    assert out[2].location_score_composite == pytest.approx(0.6 * 2.0 + 0.4 * 0.2)
    assert out[1].competitor_rate_advantage == 2 and out[1].competitor_rate_disadvantage == 0
    assert out[2].competitor_rate_advantage == 0 and out[2].competitor_rate_disadvantage == 1
    assert out[1].competitor_inv_advantage == 1 and out[2].competitor_inv_advantage == 1


LABEL_SCHEMA = "srch_id long, prop_id long, price_usd double, click_bool int, booking_bool int"


def test_composite_label_and_grades(spark):
    rows = [(1, 1, 100.0, 0, 0), (1, 2, 200.0, 1, 0), (1, 3, 300.0, 1, 1), (1, 4, 400.0, 0, 0), (2, 5, 50.0, 0, 1), (2, 6, 60.0, 0, 0)]
    out = {r.prop_id: r for r in LB.add_labels(frame(spark, rows, LABEL_SCHEMA)).collect()}
    assert out[3].label_score == pytest.approx(3 + 5 * (0.5 + 0.5 * 0.75))
    assert out[5].label_score == pytest.approx(5 * (0.5 + 0.5 * 0.5))  # booking without click counts
    assert out[3].grade == 4 and out[1].grade == 0
    assert out[2].grade == math.floor(4 * 3 / out[3].label_score)
    assert out[5].grade == 4 and out[6].grade == 0


def test_grades_all_equal_scores(spark):
    rows = [(1, 1, 100.0, 0, 0), (1, 2, 100.0, 0, 0), (1, 3, 100.0, 0, 0), (2, 4, 10.0, 1, 0), (2, 5, 10.0, 1, 0)]
    out = {r.prop_id: r.grade for r in LB.add_labels(frame(spark, rows, LABEL_SCHEMA)).collect()}
    assert set(out.values()) == {0}


METRIC_SCHEMA = "srch_id long, position int, grade int, score double"


def _ndcg_numpy(grades, scores, k):
    # Tie-averaged linear-gain NDCG written directly from its definition.
    order = sorted(range(len(scores)), key=lambda i: -scores[i])
    gains = []
    for i in order:
        tied = [grades[j] for j in range(len(scores)) if scores[j] == scores[i]]
        gains.append(sum(tied) / len(tied))
    dcg = sum(g / math.log2(r + 2) for r, g in enumerate(gains[:k]))
    ideal = sorted(grades, reverse=True)
    idcg = sum(g / math.log2(r + 2) for r, g in enumerate(ideal[:k]))
    return dcg / idcg if idcg > 0 else 0.0


def _rr_numpy(grades, scores, positions, threshold=1):
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], positions[i]))
    for r, i in enumerate(order, start=1):
        if grades[i] >= threshold:
            return 1.0 / r
    return 0.0


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1, 3000), np.full(500, 0.25), rng.integers(0, 50, 1500).astype(float)])
    groups = rng.integers(0, 3, len(vals))
    pdf = pd.DataFrame({"g": groups.astype(int), "v": vals})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = Q.exact_percentiles(df, "v", probs, groups=["g"])
    for g in range(3):
        want = np.quantile(vals[groups == g], probs, method="linear")
        assert got[(g,)] == pytest.approx(list(want), abs=1e-12)
    whole = Q.exact_percentiles(df, "v", [0.5])[()]
    assert whole[0] == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_propensity_fit_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for q in range(400):
        for p in range(1, 16):
            rows.append((q, p, int(rng.random() < 0.4 * p ** -0.9), 1))
    df = frame(spark, rows, "srch_id long, position int, click_bool int, random_bool int")
    fit = PP.fit_propensity(df).first()
    pdf = pd.DataFrame(rows, columns=["q", "p", "c", "r"]).groupby("p")["c"].mean()
    p, c = pdf.index.to_numpy(float), pdf.to_numpy()
    betas = np.linspace(-1, 3, 400001)
    z = p[None, :] ** -betas[:, None]
    a = (z * c).sum(1) / (z * z).sum(1)
    sse = ((c[None, :] - a[:, None] * z) ** 2).sum(1)
    i = int(np.argmin(sse))
    assert fit.beta == pytest.approx(betas[i], abs=1e-3)
    assert fit.alpha == pytest.approx(a[i], rel=1e-3)
    assert fit.positions == 15 and fit.random_rows == len(rows)


def test_propensity_without_random_rows(spark):
    df = frame(spark, [(1, 1, 1, 0)], "srch_id long, position int, click_bool int, random_bool int")
    fit = PP.fit_propensity(df).first()
    assert (fit.alpha, fit.beta, fit.random_rows) == (1.0, 0.0, 0)


def test_ips_cap_is_percentile_of_clicked(spark):
    rows = [(q, p, int((q + p) % 3 == 0), 1) for q in range(50) for p in range(1, 11)]
    df = frame(spark, rows, "srch_id long, position int, click_bool int, random_bool int")
    fit = spark.createDataFrame([(0.5, 1.0)], "alpha double, beta double")
    w = PP.add_ips_weights(df, fit).toPandas()
    raw = np.where(w.click_bool == 1, 1 / np.maximum(0.5 * w.position.astype(float) ** -1.0, 1e-6), 1.0)
    cap = np.percentile(raw[w.click_bool == 1], 75)
    assert w.cap.iloc[0] == pytest.approx(cap)
    assert np.allclose(w.ips_weight, np.minimum(raw, cap))


def test_exact_split_counts_and_determinism(spark):
    ids = spark.range(0, 1003).select(F.col("id").alias("srch_id"))
    a = SP.exact_split(ids).toPandas()
    b = SP.exact_split(ids).toPandas()
    counts = a.split.value_counts().to_dict()
    assert counts == {"train": 702, "val": 150, "test": 151}
    assert a.sort_values("srch_id").split.tolist() == b.sort_values("srch_id").split.tolist()
    with pytest.raises(ValueError):
        SP.exact_split(ids, 0.7, 0.2, 0.2)


def test_subsample_whole_searches(spark):
    rows = [(q, i) for q in range(200) for i in range(q % 5 + 1)]
    df = frame(spark, rows, "srch_id long, prop_id long")
    out = SP.subsample(df, 0.1).toPandas()
    assert out.srch_id.nunique() == 20
    sizes = out.groupby("srch_id").size()
    assert all(sizes[q] == q % 5 + 1 for q in sizes.index)


def test_validation_rule_counts(spark):
    rows = [(1, 1, 1, 0, 0, 2.0, 100.0, 1.0, 0.0), (1, 1, 1, 0, 0, 2.0, 100.0, 1.0, 0.0), (1, 2, 0, 2, 0, 6.0, -1.0, 3.0, -1.0)]
    df = frame(
        spark,
        rows,
        "srch_id long, prop_id long, position int, click_bool int, booking_bool int, prop_review_score double, price_usd double, comp1_rate double, comp1_inv double",
    )
    counts = {r.rule: r.failing for r in PR.rule_failure_counts(df).collect()}
    assert counts["position"] == 1 and counts["click_bool"] == 1 and counts["prop_review_score"] == 1
    assert counts["price_usd"] == 1 and counts["comp_rate"] == 1 and counts["comp_inv"] == 1 and counts["duplicate"] == 1


def test_quarantine_rows_once_per_broken_rule(spark):
    rows = [
        (1, 1, 1, 0, 0, 2.0, 100.0, 1.0, 0.0),
        (1, 2, 0, 2, 0, 6.0, -1.0, 3.0, -1.0),
        (2, 1, None, 1, 1, None, 50.0, None, None),
    ]
    df = frame(
        spark,
        rows,
        "srch_id long, prop_id long, position int, click_bool int, booking_bool int, prop_review_score double, price_usd double, comp1_rate double, comp1_inv double",
    )
    bad = PR.rule_failures(df).toPandas()
    want = {(1, 2, r) for r in ["position", "click_bool", "prop_review_score", "price_usd", "comp_rate", "comp_inv"]} | {(2, 1, "position")}
    assert set(zip(bad.srch_id, bad.prop_id, bad.rule)) == want and len(bad) == len(want)
    good = df.where(PR.passes_all_rules(df)).toPandas()
    assert list(zip(good.srch_id, good.prop_id)) == [(1, 1)]


def test_row_number_matches_window_with_one_large_group(spark):
    from pyspark.sql import Window

    from staysort.functions import groups as G

    rng = np.random.default_rng(5)
    rows = [(1, i, float(rng.integers(0, 300))) for i in range(3000)]
    rows += [(int(k), i, float(rng.normal())) for i, k in enumerate(rng.integers(2, 60, 400), start=10_000)]
    rows += [(None, 1, 2.0), (None, 2, 1.0)]
    df = frame(spark, rows, "srch_id long, prop_id long, score double")
    order = [F.col("score").desc(), F.col("prop_id").asc()]
    got = {(r.srch_id, r.prop_id): r.rn for r in G.with_row_number(df, ["srch_id"], order, "rn").collect()}
    w = Window.partitionBy("srch_id").orderBy(*order)
    want = {(r.srch_id, r.prop_id): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_value_ranks_and_group_stats_match_windows(spark):
    from pyspark.sql import Window

    from staysort.functions import groups as G

    rng = np.random.default_rng(9)
    rows = [(int(rng.integers(0, 6)), i, float(rng.integers(0, 8))) for i in range(400)]
    rows += [(1, 1000, None), (1, 1001, None), (None, 1002, 3.0), (None, 1003, 1.0)]
    df = frame(spark, rows, "srch_id long, prop_id long, price_usd double")
    got = G.with_value_ranks(df, ["srch_id"], "price_usd", prefix="_v")
    got = G.with_group_stats(got, ["srch_id"], {"mean": F.avg("price_usd"), "med": F.median("price_usd")})
    w = Window.partitionBy("srch_id").orderBy(F.col("price_usd").asc())
    want = df.select(
        "srch_id",
        "prop_id",
        F.rank().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("srch_id", "price_usd")).alias("ties"),
        F.avg("price_usd").over(Window.partitionBy("srch_id")).alias("mean"),
        F.median("price_usd").over(Window.partitionBy("srch_id")).alias("med"),
    )
    g = {r.prop_id: (r._v_below + 1, r._v_ties, r.mean, r.med) for r in got.collect()}
    e = {r.prop_id: (r.rank, r.ties, r.mean, r.med) for r in want.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k][:2] == e[k][:2]
        assert g[k][2] == pytest.approx(e[k][2]) and g[k][3] == pytest.approx(e[k][3])


def test_feature_matrix_has_the_40_features_with_hand_computed_values(spark):
    """Two training searches and one for validation, whose hotel and destination training never saw."""
    from staysort import schema as S
    from staysort.operators import matrix as MX

    assert len(S.FEATURES) == len(set(S.FEATURES)) == 40
    assert {"visitor_hist_starrating", "visitor_hist_adr_usd"} <= set(S.FEATURES)
    assert not {"srch_query_affinity_score", "orig_destination_distance"} & set(S.FEATURES)
    base = {c: 0 for c in S.PASSTHROUGH_FEATURES} | {"srch_length_of_stay": 2, "visitor_hist_starrating": -1.0, "visitor_hist_adr_usd": -1.0}
    base |= {f"comp{i}_{k}": 0.0 for i in range(1, 9) for k in ("rate", "inv")}
    rows = [
        base | {"srch_id": s, "prop_id": p, "srch_destination_id": d, "price_usd": price, "prop_starrating": stars, "position": pos, "click_bool": click, "booking_bool": 0, "split": split}
        for s, p, d, price, stars, pos, click, split in [
            (1, 10, 5, 100.0, 3, 1, 1, "train"), (1, 11, 5, 200.0, 4, 2, 0, "train"), (2, 10, 5, 120.0, 3, 3, 0, "train"), (3, 99, 6, 80.0, 2, 1, 1, "val"),
        ]
    ]
    df = PR.add_price_columns(spark.createDataFrame(pd.DataFrame(rows)))
    out = {(r.srch_id, r.prop_id): r for r in MX.build_feature_matrix(df).collect()}
    assert set(S.FEATURES) <= set(next(iter(out.values())).asDict())
    assert out[1, 10].price_per_night == 50.0 and out[1, 10].price_diff_from_query_mean == -50.0
    assert out[1, 10].prop_click_rate == pytest.approx((1 + 1.5) / (2 + 30)) and out[1, 10].prop_avg_position == 2.0
    assert out[1, 11].dest_avg_price == pytest.approx(140.0) and out[1, 11].dest_avg_star == pytest.approx(10 / 3)
    assert all(v is not None for v in out[3, 99].asDict().values())
    assert out[3, 99].prop_impression_count == 0.0
