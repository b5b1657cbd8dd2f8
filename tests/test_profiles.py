"""Profiles of the log against pandas, on the small tables and on columns made for the test."""

import numpy as np
import pandas as pd
import pytest
from staysort.functions.moments import correlations
from staysort.functions.quantiles import column_value_counts, describe_counts
from staysort.plans import exploration as EX

IDS = ["srch_id", "prop_id", "srch_destination_id"]


@pytest.fixture(scope="module")
def log(small_dir):
    return pd.read_parquet(f"{small_dir}/search_impressions.parquet").drop_duplicates(["srch_id", "prop_id"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def columns(spark):
    """Made for the test: a constant that binary fractions can't hold, large values of little spread, gaps, nothing at all."""
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"constant": 0.1, "large": 1e9 + rng.random(3000), "gaps": np.where(rng.random(3000) < 0.4, np.nan, rng.normal(size=3000)), "y": rng.integers(0, 2, 3000)})
    frame["follows"], frame["none"] = 3.0 * frame["y"] - 1, np.nan
    table = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "constant double, large double, gaps double, y int, follows double, none double").repartition(5)
    return frame, table


def _close(found, wanted):
    assert (found is None or np.isnan(found)) if pd.isna(wanted) else found == pytest.approx(wanted, rel=1e-7, abs=1e-9)


def _same_description(found, frame, quantiles):
    for c in frame.columns:
        want = frame[c].astype(float).describe(percentiles=list(quantiles.values()))
        row = found.loc[c]
        assert row["cnt"] == want["count"]
        for name in ("mean", "std", "min", "max"):
            _close(row[name], want[name])
        for name, q in quantiles.items():
            _close(row[name], frame[c].astype(float).quantile(q))


def test_description_of_odd_columns(columns):
    frame, table = columns
    found = describe_counts(column_value_counts(table, frame.columns), [0.3, 0.5]).toPandas().set_index("column_name")
    for i, name in enumerate(("low", "middle")):
        found[name] = [q[i] if q is not None else None for q in found["q"]]
    assert (found["rows"] == 3000).all()
    _same_description(found, frame, {"low": 0.3, "middle": 0.5})
    assert found.loc["constant", "std"] == 0


def test_correlations_of_odd_columns(columns):
    frame, table = columns
    names = ["constant", "large", "gaps", "follows", "none"]
    found = {r["column_name"]: r["corr"] for r in correlations(table, names, ["y", "constant"]).collect()}
    assert set(found) == set(names) and all(v["constant"] is None for v in found.values())
    assert found["constant"]["y"] is None and found["none"]["y"] is None and found["follows"]["y"] == pytest.approx(1)
    for c in ("large", "gaps"):
        assert found[c]["y"] == pytest.approx(frame[c].corr(frame["y"]), abs=1e-6)


def test_numeric_describe(spark, small_dir, log):
    found = EX.numeric_describe(spark, small_dir).toPandas().set_index("column_name")
    numeric = log.select_dtypes("number").drop(columns=IDS)
    assert set(found.index) == set(numeric.columns)
    _same_description(found, numeric, {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def test_outcome_correlation(spark, small_dir, log):
    found = EX.feature_outcome_correlation(spark, small_dir).toPandas().set_index("column_name")
    numeric = log.select_dtypes("number").drop(columns=[*IDS, "click_bool", "booking_bool"])
    assert set(found.index) == set(numeric.columns)
    with np.errstate(all="ignore"):
        for c in numeric:
            for name, target in (("corr_click", "click_bool"), ("corr_booking", "booking_bool")):
                _close(found.loc[c, name], numeric[c].corr(log[target]) if numeric[c].nunique() > 1 else np.nan)
    order = found.assign(size=found["corr_click"].abs().fillna(-1), name=found.index).sort_values(["size", "name"], ascending=[False, True])
    assert order["rank"].tolist() == list(range(1, len(found) + 1))


def test_missing_values_and_approximate_profiles(spark, small_dir, log):
    missing = {r["column_name"]: (r["missing"], r["pct"]) for r in EX.missing_value_summary(spark, small_dir).collect()}
    want = log.isna().sum()
    assert missing == {c: (n, pytest.approx(100 * n / len(log), abs=0.0051)) for c, n in want.items() if n}
    fills = EX.approx_median_imputation(spark, small_dir).toPandas().set_index("column_name")
    for c, row in fills.iterrows():
        assert row["missing"] == want[c] > 0
        assert log[c].quantile(0.49) <= row["fill_value"] <= log[c].quantile(0.51)
    assert "prop_location_score2" in fills.index and not {"comp1_rate", "prop_review_score"} & set(fills.index)
    seen = EX.approx_dataset_overview(spark, small_dir).first()
    raw = pd.read_parquet(f"{small_dir}/search_impressions.parquet")
    assert seen["rows"] == len(raw) and seen["click_rate"] == pytest.approx(raw["click_bool"].mean())
    for name, c in (("searches", "srch_id"), ("properties", "prop_id"), ("destinations", "srch_destination_id")):
        assert seen[name] == pytest.approx(raw[c].nunique(), rel=0.05)


def test_destination_price_quantiles(spark, small_dir, log):
    found = EX.destination_price_quantiles(spark, small_dir).toPandas().set_index("srch_destination_id").sort_index()
    groups = log.groupby("srch_destination_id")["price_usd"]
    assert found["rows"].to_dict() == groups.size().to_dict()
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
        low, high = groups.quantile(q, interpolation="lower"), groups.quantile(q, interpolation="higher")
        assert ((found[name] >= low - 1e-9) & (found[name] <= high + 1e-9)).all()
