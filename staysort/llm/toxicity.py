"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the mean of the embeddings of its character n-grams, a text the mean of
its words, and a softmax layer turns that into two class probabilities.
Embeddings and layer are trained jointly in numpy.  Unseen misspellings share most
n-grams with the words they imitate, and so most of their score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, map_frames, table, words
from staysort.session import ship_package

BUCKETS = 1 << 14
#: Training takes at most so many labelled documents; their n-gram bags are what the driver holds.
SAMPLE_DOCS = 5_000
THRESHOLD = 0.3
#: Bytes of a word whose subwords are in memory at once.
PIECE = 1 << 16


def subwords(word: bytes) -> Iterator[list[int]]:
    """Buckets of a word's character 3- to 5-grams and of the word itself, with its ends marked.

    Text without spaces is one long word, so they come in pieces of bounded size.
    """
    marked = b"<" + word.lower() + b">"
    for start in range(0, len(marked), PIECE):
        part = marked[start : start + PIECE + 4]  # the last n-grams end in the next piece
        yield [zlib.crc32(part[i : i + k]) % BUCKETS for k in (3, 4, 5) for i in range(min(PIECE, len(part) - k + 1))]
    yield [zlib.crc32(marked) % BUCKETS]


def bag(found: list[bytes], known: dict[bytes, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A text's mean word, a word being the mean of its subwords, as (buckets, weights); ``known`` remembers words."""
    total = np.zeros(BUCKETS)
    for word, times in Counter(found).items():
        if word not in known:
            if len(known) > 50_000:
                known.clear()
            counts = Counter(chain.from_iterable(subwords(word)))
            known[word] = np.array(list(counts), np.int32), np.array(list(counts.values())) / counts.total()
        at, share = known[word]
        total[at] += times * share
    at = np.flatnonzero(total)
    return at.astype(np.uint16), (total[at] / max(len(found), 1)).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8, steps: int = 1000, batch: int = 64, rate: float = 0.001, decay: float = 1e-2) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax layer to bags of subwords; returns each bucket's share in the toxic logit, and the bias.

    Both layers are linear, so after training their product is all that scoring
    needs.  Without both classes among the labels every score is the toxic share.
    """
    labels = labels.astype(int)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS), (30.0 if labels.any() else -30.0)
    squares = sum(np.bincount(at, w.astype(float) ** 2, BUCKETS) for at, w in rows) / len(rows)
    scale = np.maximum(squares, 1e-9) ** 0.5  # rare subwords learn as fast as common ones
    draw = np.random.default_rng(11)
    embed = draw.normal(0, 0.01, (BUCKETS, width)).astype(np.float32)
    layer = draw.normal(0, 0.3, (width, 2)).astype(np.float32)
    bias = np.log(np.array([1 - labels.mean(), labels.mean()], np.float32))
    wanted = np.eye(2, dtype=np.float32)[labels]
    params = [embed, layer, bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    rounds = -(-steps * batch // len(rows))
    for turn in range(rounds):
        order = draw.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            x = np.zeros((len(chosen), BUCKETS), np.float32)
            for i, row in enumerate(chosen):
                at, w = rows[row]
                x[i, at] = w / scale[at]
            hidden = x @ embed
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (error / error.sum(axis=1, keepdims=True) - wanted[chosen]) / len(x)
            grads = [x.T @ (error @ layer.T) + decay * embed, hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - turn / rounds) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    toxic = layer[:, 1] - layer[:, 0]
    return (embed @ toxic / scale).astype(float), float(bias[1] - bias[0])


class Scores(dict):
    """Remembers the logit share of each word it has seen, up to a bounded number of words."""

    def __init__(self, weights: np.ndarray, most: int = 400_000):
        super().__init__()
        self.weights, self.most = weights.tolist(), most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.most:
            self.clear()
        total, count = 0.0, 0
        for at in subwords(word):
            total, count = total + sum(map(self.weights.__getitem__, at)), count + len(at)
        value = self[word] = total / count
        return value


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Bags of at most ``SAMPLE_DOCS`` labelled documents, chosen by the hash of their id, and their labels.

    The chosen ids are a bounded table, so they are broadcast to the documents.  The
    tasks read the whole texts and send back bags, whose size has a bound of its own.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).select(F.col("doc_id").alias("label_id"), "toxic")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for rows in by_bytes(frames, "text"):
            found = [bag(words(text), known) for text in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "buckets": [at.tobytes() for at, _ in found],
                "weights": [share.tobytes() for _, share in found],
                "toxic": rows["toxic"],
            })

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "toxic")
    rows = map_frames(joined, run, "doc_id long, buckets binary, weights binary, toxic int").toPandas()
    rows = rows.sort_values(["doc_id", "buckets", "weights"])
    bags = [(np.frombuffer(at, np.uint16), np.frombuffer(share, np.float32)) for at, share in zip(rows["buckets"], rows["weights"])]
    return bags, (rows["toxic"] > 0).to_numpy(dtype=int)


def toxic_share(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """Learn from the labelled documents; returns a function that scores a text column row by row."""
    ship_package(docs.sparkSession)
    weights, bias = train(*labelled_sample(docs, labels))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Scores(weights)
        for texts in batches:
            logits = [bias + (sum(map(known.__getitem__, found)) / len(found) if (found := words(t)) else 0.0) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return F.pandas_udf(run, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (probability of being toxic) for every row of ``doc_id``, ``text``.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1; null labels are left out).
    Whole texts are scored, by their words alone; null and empty texts get the score
    of the bias.  Rows are independent, so repeated ids and extra columns make no
    difference; without labels every score is close to 0.
    """
    return docs.select("doc_id", toxic_share(docs, labels)("text").alias("score"))


def held_out(key: str = "doc_id") -> Column:
    """Every fourth document by the checksum of its id: never learned from, so that scores can be judged on it."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns; each row is judged by its own text."""
    return docs.where(toxic_share(docs, labels.where(~held_out()))("text") < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    labels = table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
