"""Reports corrected for position bias against pandas and direct formulas."""

import numpy as np
import pandas as pd
import pytest
from staysort.operators import propensity as PP
from staysort.plans import bias as B
from staysort.sources import tables as TB


@pytest.fixture(scope="module")
def weighted(spark, small_dir):
    """Every distinct row with its capped weight, from the fitted curve by the plain formulas."""
    rows = pd.read_parquet(f"{small_dir}/search_impressions.parquet").drop_duplicates(["srch_id", "prop_id"])
    fit = PP.fit_propensity(TB.distinct_impressions(spark, small_dir)).first()
    chance = np.maximum(fit["alpha"] * np.maximum(rows["position"], 1.0) ** -fit["beta"], 1e-6)
    raw = np.where(rows["click_bool"] == 1, 1 / chance, 1.0)
    rows["cap"] = np.percentile(raw[rows["click_bool"] == 1], 75)
    return rows.assign(weight=np.minimum(raw, rows["cap"])), fit


def test_weight_reports(spark, small_dir, weighted):
    rows, fit = weighted
    w = rows["weight"]
    got = B.ips_weight_summary(spark, small_dir).first().asDict()
    want = {"min": w.min(), "median": w.median(), "mean": w.mean(), "max": w.max(), "std": w.std(ddof=0), "cap": rows["cap"].iloc[0]}
    assert {k: got[k] for k in want} == pytest.approx(want)
    assert (got["at_cap"], got["clicked"]) == (int(np.isclose(w, rows["cap"]).sum()), int(rows["click_bool"].sum()))
    by_position = {r["position"]: (r["rows"], r["mean_weight"]) for r in B.mean_weight_by_position(spark, small_dir).collect()}
    groups = rows.groupby("position")["weight"]
    assert by_position == {p: (n, pytest.approx(groups.mean()[p])) for p, n in groups.size().items()}
    for r in B.propensity_lookup(spark, small_dir).collect():
        chance = fit["alpha"] * r["position"] ** -fit["beta"]
        level = "High" if chance > 0.1 else "Moderate" if chance > 0.03 else "Low"
        assert (r["propensity"], r["ips_weight"], r["level"]) == (pytest.approx(chance), pytest.approx(1 / chance), level)


def test_debiased_click_rates(spark, small_dir, weighted):
    rows = weighted[0].assign(cw=lambda d: d["weight"] * d["click_bool"])
    per = rows.groupby("prop_id").agg(n=("cw", "size"), clicks=("click_bool", "sum"), position=("position", "mean"), cw=("cw", "sum"), w=("weight", "sum"))
    least = int(per["n"].quantile(0.8))  # the small table has few hotels with 50 rows
    per = per[per["n"] >= least]
    got = B.debiased_property_ctr(spark, small_dir, min_rows=least).toPandas().set_index("prop_id").sort_index()
    assert got.index.tolist() == per.index.tolist() and len(got) > 5
    assert np.allclose(got["biased_ctr"], per["clicks"] / per["n"])
    assert np.allclose(got["debiased_ctr"], per["cw"] / per["w"].clip(lower=1))
    assert np.allclose(got["change"], got["debiased_ctr"] - got["biased_ctr"]) and np.allclose(got["avg_position"], per["position"])


def test_largest_changes(spark, monkeypatch):
    changes = [0.5, -0.2, 0.3, 0.3, -0.7, 0.0, 0.1]
    per = spark.createDataFrame([(i, 0.1 * i, 0.1 * i + c, c) for i, c in enumerate(changes)], "prop_id long, biased_ctr double, debiased_ctr double, change double")
    monkeypatch.setattr(B, "debiased_property_ctr", lambda *_: per)
    rows = B.ctr_change_extremes(spark, "", n=3).collect()
    assert sorted((r["side"], r["rank"], r["prop_id"]) for r in rows) == [("down", 1, 4), ("down", 2, 1), ("down", 3, 5), ("up", 1, 0), ("up", 2, 2), ("up", 3, 3)]
    frame = per.toPandas()
    assert all(r["corr"] == pytest.approx(frame["biased_ctr"].corr(frame["debiased_ctr"])) for r in rows)


def test_bias_without_random_searches(spark):
    """Against the likelihood on a fine grid; hotels that can't be compared make no difference."""
    rng = np.random.default_rng(2)
    rows = []
    for hotel in range(60):
        appeal = rng.uniform(0.1, 0.9)
        for _ in range(40):
            p = int(rng.integers(0, 20))
            rows.append((hotel % 2, hotel, p, int(rng.random() < appeal * max(p, 1) ** -(0.5 + hotel % 2))))
    idle = [(0, 900, 3, 1)] * 50 + [(0, 901, p, 0) for p in range(1, 40)] + [(2, 902, 5, 1)]
    make = lambda r: spark.createDataFrame(r, "random_bool int, prop_id long, position int, click_bool int")
    got = {r["random_bool"]: r for r in PP.fit_from_repeated_hotels(make(rows + idle)).collect()}
    frame = pd.DataFrame(rows, columns=["t", "h", "p", "c"])
    for traffic in (0, 1):
        part = frame[frame["t"] == traffic].assign(l=lambda d: np.log(d["p"].clip(lower=1)))
        grid = np.arange(-1, 3, 0.001)
        value = [(-b * part["l"] * part["c"]).sum() - (part.groupby("h")["c"].sum() * np.log(np.exp(-b * part["l"]).groupby(part["h"]).sum())).sum() for b in grid]
        assert got[traffic]["beta"] == pytest.approx(grid[int(np.argmax(value))], abs=0.001)
    assert got[0]["impressions"] == 1200 + 89 and got[0]["clicks"] == int(frame[frame["t"] == 0]["c"].sum()) + 50
    assert got[2]["beta"] is None and got[2]["compared_hotels"] == 0


def _log(spark, tmp_path):
    """Made for the test: two searches, one of them random; hotel 3 of search 1 has no score, hotels 1 and 2 share one."""
    log = [(1, 1, 1, 0, 1, 1, 80.0), (1, 2, 3, 0, 0, 0, None), (1, 3, 4, 0, 1, 0, None), (2, 1, 1, 1, 1, 0, None), (2, 4, 2, 1, 0, 0, None), (2, 5, 4, 1, 1, 1, None)]
    columns = "srch_id long, prop_id long, position int, random_bool int, click_bool int, booking_bool int, gross_bookings_usd double"
    rows = spark.createDataFrame(log + log[:2], columns).selectExpr("*", "100.0D * prop_id as price_usd", "3 as prop_starrating", "1L as srch_destination_id")
    rows.write.parquet(f"{tmp_path}/search_impressions.parquet")
    scores = [("a", 1, 1, 0.5), ("a", 1, 2, 0.5), ("a", 2, 5, 0.9), ("a", 2, 1, 0.1), ("a", 2, 4, 0.3), ("b", 2, 1, 1.0)]
    spark.createDataFrame(scores, "model_version string, srch_id long, prop_id long, score double").selectExpr("*", "timestamp'2026-07-01' as scored_at").write.parquet(f"{tmp_path}/ranker_scores.parquet")
    return str(tmp_path)
