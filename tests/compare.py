"""Helpers of the test suite: run reference SQL in DuckDB and compare frames as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("search_impressions", "unlabelled_impressions", "ranker_scores")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(v) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Same columns (by name) and the same multiset of rows, floats within tolerance."""
    if sorted(actual.columns) != sorted(expected.columns):
        return False, f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"
    cols = sorted(actual.columns)
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    a = [tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    # Sort by the non-float columns first, so float noise cannot reorder rows with distinct keys.
    exact = [i for i, c in enumerate(cols) if not any(isinstance(r[i], float) for r in a[:50] + e[:50])]
    order = lambda r: (_sort_key([r[i] for i in exact]), _sort_key(r))
    a.sort(key=order)
    e.sort(key=order)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"column {c}: {x!r} vs {y!r} in rows {ra} / {re_}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"column {c}: {x!r} vs {y!r} in rows {ra} / {re_}"
            elif x != y:
                return False, f"column {c}: {x!r} vs {y!r} in rows {ra} / {re_}"
    return True, ""
