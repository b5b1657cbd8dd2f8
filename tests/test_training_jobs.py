"""Jobs that train the ranker, with few and small trees, on the small tables."""

import numpy as np
import pandas as pd
import pytest
from staysort.operators import split as SP


def test_time_split(spark):
    rows = [(s, h, f"2026-01-{1 + (s * 7) % 20:02d} 00:00:0{h}") for s in range(47) for h in range(3)]
    table = spark.createDataFrame(rows, "srch_id long, prop_id long, at string").selectExpr("srch_id", "prop_id", "cast(at as timestamp) as date_time")
    got = SP.with_time_split(table).toPandas()
    order = sorted(range(47), key=lambda s: ((s * 7) % 20, s))
    want = {s: "train" if i < 32 else "val" if i < 39 else "test" for i, s in enumerate(order)}  # 0.7 and 0.15 of 47, rounded down
    assert len(got) == len(rows) and all(want[s] == split for s, split in zip(got["srch_id"], got["split"]))
