"""Nearest neighbours by inner product, from low-dimensional stable projections in kd-trees.

Gaussian projections keep distances up to a chi-square factor.  A kd-tree over the
projected points yields them leaf by leaf, nearest first; the original vectors of a
leaf are then compared exactly.  The search ends when a chi-square test says that a
nearer point is unlikely to lie further out.  Inner products become distances by
one more coordinate that brings all vectors to the same length; queries count by
their direction alone, so that the scale of the vectors doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysort.llm.common import staged, table
from staysort.llm.vectors import matrix, usable
from staysort.session import ship_package

DIMENSIONS = 8
#: Rows of one cell (a kd-tree of its own) and of one leaf; sample that the cells are cut by.
CELL, LEAF, SAMPLE = 8192, 256, 20_000
#: Queries that meet a cell in one piece.
QUERIES = 50_000
#: The share of true neighbours that the stopping test lets through.
CONFIDENCE = 0.99


def chi_square_limit(confidence: float, dimensions: int = DIMENSIONS) -> float:
    """Value that a chi-square variable with an even number of dimensions stays below with this probability."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    lo, hi = 0.0, 1000.0
    for _ in range(80):
        lo, hi = ((lo + hi) / 2, hi) if tail((lo + hi) / 2) > 1 - confidence else (lo, (lo + hi) / 2)
    return hi


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of every row, without squares that leave the range of doubles."""
    top = np.abs(vectors).max(axis=1, initial=0)
    return top * np.sqrt(((vectors / np.where(top > 0, top, 1)[:, None]) ** 2).sum(axis=1))


def project(vectors: np.ndarray, length: float | None = None) -> np.ndarray:
    """Projections of base vectors, divided by ``length`` and brought to length 1 by one more coordinate, or of queries' directions."""
    axes = np.random.default_rng(19).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    if length is None:
        return (vectors / lengths(vectors)[:, None]) @ axes[1:]
    part = vectors / length
    return part @ axes[1:] + np.sqrt(np.maximum(1 - (part**2).sum(axis=1), 0))[:, None] * axes[0]


def reach(worst: np.ndarray, own: np.ndarray, length: float, limit: float) -> np.ndarray:
    """Squared projected distance within which rows better than the inner product ``worst`` lie, but for a small chance."""
    nearness = np.where(np.isfinite(worst), worst, 0) / lengths(own) / length
    return np.where(np.isfinite(worst), limit * np.maximum(2 - 2 * nearness, 0) + 1e-9, np.inf)


def halves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows of each leaf: split at the median of the widest dimension until at most ``most`` are left."""
    done, work = [], [np.arange(len(points))]
    while work:
        rows = work.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], len(rows) // 2)
        work += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap**2).sum(axis=2)


def search(ids: np.ndarray, base: np.ndarray, queries: pd.DataFrame, own: np.ndarray, k: int, length: float, limit: float) -> pd.DataFrame:
    """The ``k`` nearest rows of one cell for each query, with exact inner products.

    ``queries`` has ``query_id`` and ``worst``, the inner product that a row must reach to matter.
    Leaves are visited in rounds of growing size, in the order of their distance.  Matrix
    products may differ in their last digit where vectors are equal, so each query holds
    places for all equal rows at its edge (at most ``k + 1``) until exact sums rank them.
    """
    points, shadows = project(base, length), project(own)
    leaves = halves(points, LEAF)
    low = np.stack([points[r].min(axis=0) for r in leaves])
    high = np.stack([points[r].max(axis=0) for r in leaves])
    far = outside(shadows, low, high)
    nearest = np.argsort(far, axis=1)
    asked, worst = queries["query_id"].to_numpy(np.int64), queries["worst"].to_numpy(float).copy()
    places = 2 * k + 2
    scores, found = np.full((len(own), places), -np.inf), np.full((len(own), places), -1)
    start, size = 0, 1
    while start < len(leaves):
        chosen = nearest[:, start : start + size]
        query, at = np.nonzero(np.take_along_axis(far, chosen, axis=1) <= reach(worst, own, length, limit)[:, None])
        if not len(query):
            break
        leaf = chosen[query, at]
        by_leaf = np.argsort(leaf, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            rows, q = leaves[leaf[part[0]]], query[part]
            value = own[q] @ base[rows].T
            value[ids[rows][None] == asked[q][:, None]] = -np.inf
            value, place = np.hstack([scores[q], value]), np.hstack([found[q], np.broadcast_to(rows, value.shape)])
            best = np.argpartition(-value, (k - 1, places - 1), axis=1)[:, :places]
            scores[q], found[q] = np.take_along_axis(value, best, axis=1), np.take_along_axis(place, best, axis=1)
            worst[q] = np.maximum(worst[q], scores[q, k - 1])
        start, size = start + size, size * 2
    q, at = np.nonzero(scores > -np.inf)
    rows = found[q, at]
    result = pd.DataFrame({"query_id": asked[q], "vec_id": ids[rows], "score": (own[q] * base[rows]).sum(axis=1), "row": q})
    ranked = result.sort_values(["row", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["row", "vec_id"])
    return ranked.groupby("row").head(k)[["query_id", "vec_id", "score"]]


def nearest_neighbours(base: DataFrame, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` rows of ``base`` with the largest inner product, for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties going to the smaller ``vec_id``; fewer rows than ``k`` give what there is.
    A row is never its own neighbour.  Null ids, and vectors that are null, zero or not
    finite, take no part; shorter vectors end in zeros.  Repeated ids are searched as
    often as they occur and reported once.

    A kd-tree over a bounded sample cuts the space into cells; every row belongs to one.
    A query first searches its own cell, which bounds its distance, and then only cells
    that the same stopping test can't rule out.  Of equal vectors only the ``k + 1``
    smallest ids can be among a query's nearest, so the others are left out before the
    search.  Cells that hold more rows than planned are searched in pieces, and queries in
    blocks, whose results are merged.
    """
    spark = base.sparkSession
    ship_package(spark)
    ready = lambda df: df.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = staged(ready(base).withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1).select("vec_id", "embedding").distinct(), "vectors")
    largest = F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))).alias("largest")
    facts = rows.agg(F.count("*").alias("n"), largest, F.max(F.size("embedding")).alias("width")).first()
    scale = F.lit(facts["largest"] or 1.0)  # squares stay within the range of doubles
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (x / scale) * (x / scale))) * scale
    longest = rows.agg(F.max(norm)).first()[0] or 1.0
    wanted = ready(queries).agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width, length = max(facts["width"] or 0, wanted["width"] or 0), longest * (1 + 1e-9)
    blocks = -(-wanted["n"] // QUERIES) or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas() if facts["n"] > CELL else rows.limit(0).toPandas()
    limit = chi_square_limit(confidence)
    points = project(matrix(sample["embedding"], width), length) if len(sample) else np.zeros((1, DIMENSIONS))
    centres = np.stack([points[r].mean(axis=0) for r in halves(points, max(1, int(len(points) * CELL / max(facts["n"], CELL))))])

    def place(scale: float | None):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in frames:
                if len(part):
                    shadow = project(matrix(part["embedding"], width), scale)
                    cell = np.argmin((centres**2).sum(axis=1) - 2 * shadow @ centres.T, axis=1)
                    yield part.assign(cell=cell, away=((shadow - centres[cell]) ** 2).sum(axis=1))

        return run

    shape = "vec_id long, embedding array<double>, cell int, away double"
    as_double = lambda df: df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    placed = staged(as_double(rows).mapInPandas(place(length), shape), "vector-cells")
    asked = staged(as_double(ready(queries)).mapInPandas(place(None), shape).withColumnRenamed("vec_id", "query_id"), "query-cells")
    sizes = staged(placed.groupBy("cell").agg(F.max("away").alias("away"), F.ceil(F.count("*") / (2 * CELL)).cast("int").alias("pieces")), "cell-sizes")
    radius = {r["cell"]: math.sqrt(r["away"]) for r in sizes.collect()}
    pieces = sizes.select("cell", "pieces")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        base, ids = matrix(left["embedding"], width), left["vec_id"].to_numpy(np.int64)
        parts = [right.iloc[i : i + 1024] for i in range(0, len(right), 1024)]
        return pd.concat([search(ids, base, p, matrix(p["embedding"], width), k, length, limit) for p in parts])

    key, result = ["cell", "piece", "block"], "query_id long, vec_id long, score double"
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    cells = placed.join(pieces, "cell").withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"))
    cells = cells.select("vec_id", "embedding", "cell", "piece", each(F.lit(blocks)).alias("block"))

    def searched(visits: DataFrame) -> DataFrame:
        dealt = visits.join(pieces, "cell").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        dealt = dealt.select("query_id", "embedding", "worst", "cell", "block", each(F.col("pieces")).alias("piece"))
        return cells.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInPandas(compare, result)

    near = staged(searched(asked.withColumn("worst", F.lit(float("-inf")))), "own-cell")
    bound = near.distinct().groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("worst"))

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.array(sorted(radius), np.int64)
        wide = np.array([radius[c] for c in known])
        for part in frames:
            if not len(part) or not len(known):
                continue
            own = matrix(part["embedding"], width)
            away = np.sqrt(np.maximum(((project(own)[:, None] - centres[known][None]) ** 2).sum(axis=2), 0))
            far = np.sqrt(reach(part["worst"].to_numpy(float), own, length, limit)) + 1e-6
            q, at = np.nonzero((away - wide <= far[:, None]) & (known[None] != part["cell"].to_numpy()[:, None]))
            yield part.iloc[q][["query_id", "embedding", "worst"]].assign(cell=known[at])

    bounded = asked.join(bound, "query_id", "left").withColumn("worst", F.when(F.col("found") >= k, F.col("worst")).otherwise(float("-inf")))
    further = bounded.select("query_id", "embedding", "worst", "cell").mapInPandas(others, "query_id long, embedding array<double>, worst double, cell int")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = near.unionAll(searched(further)).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
