"""Removal of long passages that an earlier document already has.

Every word position starts a suffix of its document.  The suffixes are dealt to
groups by prefixes of varying length, each just long enough not to be too common,
so that a group fits into memory.  A group builds the lower edge of its suffix
trees: sorted by their first ``window`` words, suffixes below the same node of that
depth stand together.  Such a node is a repeat, and its smallest document keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import WORD, WordHashes, by_bytes, table, words
from staysort.session import ship_package

WINDOW = 50
#: Suffixes that one group should hold; about 20 bytes each in memory.
GROUP = 2_000_000
SAMPLE_DOCS, SAMPLE_SUFFIXES = 2000, 20
BASE = 0x9E3779B97F4A7C15
#: A suffix: its document, its start, and the hash of its first words.
PACKET = "slot int, docs binary, counts binary, steps binary, hashes binary, known_docs binary, known_counts binary, known_steps binary"


class PathHashes:
    """Hashes of the first k words of every suffix of a word sequence, from running sums modulo 2**64."""

    def __init__(self, word_hashes: np.ndarray):
        n = len(word_hashes)
        self.n = n
        up = np.full(n + 1, BASE, np.uint64)
        down = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        up, self.down = np.cumprod(up), np.cumprod(down)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * up[:n])])

    def at(self, starts: np.ndarray, k: int) -> np.ndarray:
        value = (self.sums[starts + k] - self.sums[starts]) * self.down[starts]
        return (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(document, start) pairs, sorted, as documents, pairs of each, and steps between starts in 2 bytes where they fit."""
    if not len(ids):
        return b"", b"", b""
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    kind = "<u2" if steps.max() < 1 << 16 else "<u4"
    return ids[first].astype("<i8").tobytes(), np.diff(np.r_[first, len(ids)]).astype("<u4").tobytes(), steps.astype(kind).tobytes()


def unpack(docs: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not docs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, n = np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<u4").astype(np.int64)
    step = np.frombuffer(steps, "<u2" if len(steps) == 2 * n.sum() else "<u4").astype(np.int64)
    total, first = np.cumsum(step), np.cumsum(n) - n
    return np.repeat(ids, n), total - np.repeat(total[first] - step[first], n)


def spread(ids: np.ndarray, slots: int) -> np.ndarray:
    """The slot of each document, by a hash of its id."""
    mixed = (ids.view(np.uint64) * np.uint64(BASE)) >> np.uint64(33)
    return (mixed % np.uint64(slots)).astype(np.int64)


def common_prefixes(docs: DataFrame, window: int) -> tuple[list[np.ndarray], int]:
    """Prefixes (one array of path hashes per length) that more than a group's share of all suffixes have, and the number of groups.

    Both come from a bounded sample of suffixes; they only decide which group a suffix
    goes to, never whether a repeat is found.
    """
    total = docs.count()
    every = max(1, total // SAMPLE_DOCS)
    longest = min(window, 12)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in by_bytes(frames, "text"):
            out = []
            for key, text in zip(rows["doc_id"], rows["text"]):
                value = hashes.of(words(text))
                n = len(value) - window + 1
                if n > 0:
                    starts = np.random.default_rng(int(key) & 0xFFFFFFFF).integers(0, n, SAMPLE_SUFFIXES)
                    path = PathHashes(value)
                    out.append((n, np.stack([path.at(starts, k) for k in range(1, longest + 1)]).tobytes()))
            yield pd.DataFrame(out, columns=["n", "paths"])

    sample = docs.where("doc_id is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "text")
    rows = sample.limit(2 * SAMPLE_DOCS).mapInPandas(run, "n long, paths binary").toPandas()
    if not len(rows):
        return [], 1
    groups = max(1, round(rows["n"].sum() * every / GROUP))
    weight = np.repeat(rows["n"].to_numpy(float), SAMPLE_SUFFIXES)
    paths = np.concatenate([np.frombuffer(p, np.uint64).reshape(longest, -1) for p in rows["paths"]], axis=1)
    common = []
    for level in paths:
        values, at = np.unique(level, return_inverse=True)
        heavy = values[np.bincount(at, weight) > weight.sum() / groups / 4]
        if not len(heavy) or groups == 1:
            break
        common.append(heavy)
    return common, groups


def suffix_packets(docs: DataFrame, window: int, common: list[np.ndarray], groups: int) -> DataFrame:
    """All suffixes of at least ``window`` words, packed by group.

    A suffix belongs to the group of its shortest prefix that isn't common.  Where
    documents of the same batch share a node, only the smallest one's suffixes go
    on with their hash; those of the others are already known to repeat.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in by_bytes(frames, "text"):
            ids, starts, nodes, slots = [], [], [], []
            for key, text in zip(rows["doc_id"], rows["text"]):
                path = PathHashes(hashes.of(words(text)))
                if path.n < window:
                    continue
                at = np.arange(path.n - window + 1)
                prefix = path.at(at, 1)
                open_ = at
                for length, heavy in enumerate(common, 2):
                    open_ = open_[np.isin(prefix[open_], heavy)]
                    if not len(open_):
                        break
                    prefix[open_] = path.at(open_, min(length, window))
                ids.append(np.full(len(at), key, np.int64))
                starts.append(at)
                nodes.append(path.at(at, window))
                slots.append((prefix >> np.uint64(11)) % np.uint64(groups))
            if not ids:
                continue
            ids, starts, nodes, slots = map(np.concatenate, (ids, starts, nodes, slots))
            order = np.argsort(nodes, kind="stable")
            first = np.flatnonzero(np.r_[True, nodes[order][1:] != nodes[order][:-1]])
            smallest = np.minimum.reduceat(ids[order], first)
            known = np.empty(len(ids), bool)
            known[order] = ids[order] > np.repeat(smallest, np.diff(np.r_[first, len(ids)]))
            order = np.lexsort((starts, ids, slots))
            cuts = np.flatnonzero(np.r_[True, slots[order][1:] != slots[order][:-1]])
            out = []
            for part in np.split(order, cuts[1:]):
                new, old = part[~known[part]], part[known[part]]
                out.append((int(slots[part[0]]), *pack(ids[new], starts[new]), nodes[new].tobytes(), *pack(ids[old], starts[old])))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PACKET.split(", ")])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(run, PACKET)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every passage of ``window`` or more words that a document with a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id`` (an integer) and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the words left, joined by one space) for every row.
    Windows are judged on the input as it is.  A null or short text has nothing to
    remove.  Rows that repeat an id are expected to repeat its text and get the same
    result; rows without an id are returned whole.  Extra columns are ignored.
    """
    ship_package(docs.sparkSession)
    common, groups = common_prefixes(docs, window)

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(*p) for p in zip(rows["docs"], rows["counts"], rows["steps"])]
        ids, starts = (np.concatenate(x) for x in zip(*parts))
        nodes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
        order = np.argsort(nodes)
        again = np.zeros(len(ids), bool)
        if len(ids):
            first = np.flatnonzero(np.r_[True, nodes[order][1:] != nodes[order][:-1]])
            smallest = np.minimum.reduceat(ids[order], first)
            again[order] = ids[order] > np.repeat(smallest, np.diff(np.r_[first, len(ids)]))
        known = [unpack(*p) for p in zip(rows["known_docs"], rows["known_counts"], rows["known_steps"])]
        ids = np.concatenate([ids[again], *(k[0] for k in known)])
        starts = np.concatenate([starts[again], *(k[1] for k in known)])
        slots = spread(ids, groups)
        order = np.lexsort((starts, ids, slots))
        cuts = np.flatnonzero(slots[order][1:] != slots[order][:-1]) + 1
        out = [(int(slots[p[0]]), *pack(ids[p], starts[p])) for p in np.split(order, cuts) if len(p)]
        return pd.DataFrame(out, columns=["slot", "docs", "counts", "steps"])

    found = suffix_packets(docs, window, common, groups).groupBy("slot").applyInPandas(repeats, "slot int, docs binary, counts binary, steps binary")

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        small = zstandard.ZstdCompressor()
        for rows in by_bytes(frames, "text"):
            slots = spread(rows["doc_id"].to_numpy(np.int64), groups)
            yield pd.DataFrame({"slot": slots, "doc_id": rows["doc_id"], "packed": [small.compress((t or "").encode("utf-8", "surrogatepass")) for t in rows["text"]]})

    def cut(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(*p) for p in zip(marks["docs"], marks["counts"], marks["steps"])]
        ids = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
        starts = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        large, out = zstandard.ZstdDecompressor(), []
        for key, raw in zip(texts["doc_id"], texts["packed"]):
            found = large.decompress(raw).split()
            lo, hi = np.searchsorted(ids, [key, key + 1])
            removed = 0
            kept = found
            if hi > lo:
                edges = np.bincount(starts[lo:hi], minlength=len(found) + 1) - np.bincount(starts[lo:hi] + window, minlength=len(found) + 1)
                covered = np.cumsum(edges)[: len(found)] > 0
                removed = int(covered.sum())
                kept = [w for w, c in zip(found, covered.tolist()) if not c]
            out.append((key, len(found), removed, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])

    texts = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(packed, "slot int, doc_id long, packed binary")
    cut_texts = texts.groupBy("slot").cogroup(found.groupBy("slot")).applyInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")
    whole = docs.where("doc_id is null").select(F.col("doc_id").cast("long"), F.coalesce(F.regexp_extract_all("text", F.lit(f"({WORD})")), F.array()).alias("found"))
    return cut_texts.unionAll(whole.select("doc_id", F.size("found").cast("long"), F.lit(0).cast("long"), F.array_join("found", " ")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in passages of 50 words that a smaller document has, and a digest of the rest."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
