"""Correlations of many columns from one small table of moments per batch of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOMENTS = "column_name string, target string, n double, x double, y double, xx double, xy double, yy double, low double, high double, y_low double, y_high double"


def moments(rows: DataFrame, columns: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Per batch, column and target, over rows in which both are known: count, means, ranges, and sums of centred products."""
    columns, targets = list(columns), list(targets)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame[columns].to_numpy(dtype=float)
            for target in targets:
                y = frame[target].to_numpy(dtype=float)[:, None]
                both = ~(np.isnan(values) | np.isnan(y))
                n = both.sum(axis=0)
                mean = lambda v: np.where(both, v, 0.0).sum(axis=0) / np.maximum(n, 1)
                mean_x, mean_y = mean(values), mean(y)
                dx, dy = np.where(both, values - mean_x, 0.0), np.where(both, y - mean_y, 0.0)
                yield pd.DataFrame({
                    "column_name": columns, "target": target, "n": n.astype(float), "x": mean_x, "y": mean_y,
                    "low": np.where(both, values, np.inf).min(axis=0), "high": np.where(both, values, -np.inf).max(axis=0),
                    "y_low": np.where(both, y, np.inf).min(axis=0), "y_high": np.where(both, y, -np.inf).max(axis=0),
                    "xx": (dx * dx).sum(axis=0), "xy": (dx * dy).sum(axis=0), "yy": (dy * dy).sum(axis=0),
                })

    chosen = dict.fromkeys([*columns, *targets])
    return rows.select(*[F.col(c).cast("double").alias(c) for c in chosen]).mapInPandas(run, MOMENTS)


def correlations(rows: DataFrame, columns: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """``column_name`` and ``corr``, a map from each target to the Pearson correlation with it.

    Rows in which either side is missing don't count.  A constant side, or fewer than two
    rows, gives null.  Rows stay as they are: only their moments are shuffled.
    """
    from staysort.sources.tables import staged

    parts = staged(moments(rows, columns, targets))
    key = ["column_name", "target"]
    means = parts.groupBy(*key).agg(*[F.try_divide(F.sum(F.col(c) * F.col("n")), F.sum("n")).alias(f"mean_{c}") for c in ("x", "y")])
    off = {c: F.col(c) - F.col(f"mean_{c}") for c in ("x", "y")}
    total = lambda a, b: F.sum(F.col(a + b) + F.col("n") * off[a] * off[b]).alias(a + b)
    varies = ((F.min("low") < F.max("high")) & (F.min("y_low") < F.max("y_high"))).alias("varies")
    sums = parts.where("n > 0").join(means, key).groupBy(*key).agg(varies, total("x", "x"), total("x", "y"), total("y", "y"))
    share = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    corr = F.when(F.col("varies"), F.greatest(F.least(share, F.lit(1.0)), F.lit(-1.0)))
    names = rows.sparkSession.createDataFrame([(c, t) for c in columns for t in targets], "column_name string, target string")
    found = names.join(sums, key, "left").select(*key, corr.alias("corr"))
    return found.groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("target", "corr"))).alias("corr"))
