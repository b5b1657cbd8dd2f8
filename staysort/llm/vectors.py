"""Helpers for vector tables: usable rows, matrices, and spreading rows over cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector is not null, has no null or non-finite component, and is not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def matrix(embeddings: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    sizes = embeddings.map(len)
    width = width or int(sizes.max() if len(sizes) else 0)
    if len(sizes) and (sizes == width).all():
        return np.stack(embeddings.to_numpy()).astype(np.float64)
    out = np.zeros((len(embeddings), width))
    for i, v in enumerate(embeddings):
        out[i, : len(v)] = v
    return out
