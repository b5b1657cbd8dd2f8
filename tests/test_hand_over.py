"""Training hand-over table, feature histograms and position curves per segment (rows made up for the tests)."""

import numpy as np
import pandas as pd
import pytest
from staysort.operators import propensity as PP


def test_segments_are_fitted_on_their_own(spark):
    """Star 3 follows a power law, star 4 has one position, star 5 no clicks."""
    rows = [(3, p, int(i < round(400 * 0.5 * p**-0.7))) for p in (1, 2, 4, 7) for i in range(400)]
    rows += [(4, 2, 1), (4, 2, 0), (5, 1, 0), (5, 3, 0)]
    df = spark.createDataFrame(rows, "star int, position int, click_bool int")
    out = {r.star: r for r in PP.fit_by_segment(df, "star").collect()}
    places = np.array([1, 2, 4, 7.0])
    rates = np.array([round(400 * 0.5 * p**-0.7) / 400 for p in (1, 2, 4, 7)])
    tried = [(((rates - (z := places**-b) * (rates @ z) / (z @ z)) ** 2).sum(), b) for b in np.arange(-1, 3, 1e-4)]
    assert out[3].beta == pytest.approx(min(tried)[1], abs=1e-3) and out[3].sse == pytest.approx(min(tried)[0], rel=5e-3, abs=1e-9)
    assert (out[3].positions, out[3].random_rows) == (4, 1600)
    assert (out[4].alpha, out[4].beta, out[4].sse) == (0.5, 1.0, pytest.approx(0.0625))
    assert (out[5].alpha, out[5].beta, out[5].sse) == (0.0, 1.0, 0.0)
