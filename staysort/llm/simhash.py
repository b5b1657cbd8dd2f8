"""SimHash near-duplicates: 64-bit fingerprints joined with themselves in a binary trie.

Node pairs of the trie are walked together.  Each pair carries the bits in which
the two sides differ so far, and is dropped once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, lowered_words, map_frames, staged, table
from staysort.llm.components import connected_components
from staysort.session import ship_package

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; fewer words than that make one shingle, none give 0."""
    found = lowered_words(text)
    if not found:
        return 0
    count = max(1, len(found) - shingle + 1)
    grams = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) > shingle else iter([b" ".join(found)])
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, count, 1 << 16):
        n = min(count - at, 1 << 16)
        hashes = np.fromiter((digest(g, SEED) for _, g in zip(range(n), grams)), ">u8", n)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(n, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed integer) and ``text_hash`` of every whole text."""
    ship_package(docs.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_bytes(frames, "text"):
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in rows["text"]], "text_hash": rows["text_hash"]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), run, f"doc_id {kind}, fingerprint long, text_hash long")


class Groups:
    """Groups of numbered items that links merge; each group is named by its smallest item."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, items: np.ndarray) -> np.ndarray:
        at = self.parent[items]
        while (up := self.parent[at]).tobytes() != at.tobytes():
            at = up
        self.parent[items] = at
        return at

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def trie_join(values: np.ndarray, shared: int, limit: int, most: int = 500_000) -> Groups:
    """Group distinct sorted 64-bit values that agree in their first ``shared`` bits and differ in at most ``limit`` others.

    A trie node is a range of the sorted values.  Pairs of nodes are walked level by
    level; ``most`` bounds how many are in hand at once, the rest wait on a stack.
    Two single values are compared at once; if every value of two nodes must be
    within the limit, the nodes are linked whole.
    """
    groups, n = Groups(len(values)), len(values)
    if n < 2:
        return groups
    prefix = values >> np.uint64(BITS - shared)
    starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
    ends = np.r_[starts[1:], n]
    work = [(shared, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while work:
        level, lo, hi, lo2, hi2, bits = work.pop()
        same = lo == lo2
        keep = (bits <= limit) & (hi > lo) & (hi2 > lo2) & ~(same & (hi - lo == 1))
        lo, hi, lo2, hi2, bits = lo[keep], hi[keep], lo2[keep], hi2[keep], bits[keep]
        single = (hi - lo == 1) & (hi2 - lo2 == 1)
        a, b = lo[single], lo2[single]
        close = np.bitwise_count(values[a] ^ values[b]) <= limit
        groups.link(a[close], b[close])
        lo, hi, lo2, hi2, bits = lo[~single], hi[~single], lo2[~single], hi2[~single], bits[~single]
        whole = bits + (BITS - level) <= limit
        for x, y, u, v in zip(lo[whole], hi[whole], lo2[whole], hi2[whole]):
            members = np.r_[x:y, u:v]
            groups.link(members, np.full(len(members), x))
        lo, hi, lo2, hi2, bits = lo[~whole], hi[~whole], lo2[~whole], hi2[~whole], bits[~whole]
        if len(lo) > most:
            for at in range(0, len(lo), most):
                cut = slice(at, at + most)
                work.append((level, lo[cut], hi[cut], lo2[cut], hi2[cut], bits[cut]))
            continue
        if not len(lo):
            continue
        mask = np.uint64(1) << np.uint64(BITS - 1 - level)
        middle, middle2 = _turn(values, lo, hi, mask), _turn(values, lo2, hi2, mask)
        other = lo != lo2
        work.append((
            level + 1,
            np.r_[lo, middle, lo, middle[other]],
            np.r_[middle, hi, middle, hi[other]],
            np.r_[lo2, middle2, middle2, lo2[other]],
            np.r_[middle2, hi2, hi2, middle2[other]],
            np.r_[bits, bits, bits + 1, bits[other] + 1],
        ))
    return groups


def _turn(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Where each node's values turn from 0 to 1 in the masked bit (binary search in all nodes at once)."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        middle = (lo + hi) // 2
        one = (values[np.minimum(middle, len(values) - 1)] & mask) != 0
        hi = np.where(open_ & one, middle, hi)
        lo = np.where(open_ & ~one, middle + 1, lo)
    return lo


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other into the same components.

    Of ``max_bits + 1`` equal parts, two such fingerprints agree in at least one.
    For each part the bits are rotated so that it leads, and each task holds the
    tries of the values of that part it was dealt.  A task returns one link per
    fingerprint at most, never all pairs of a group.
    """
    ship_package(distinct.sparkSession)
    parts = max_bits + 1
    width = BITS // parts

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f.to_numpy(dtype=np.int64) for f in frames if len(f)]
        rows = np.concatenate(rows) if rows else np.zeros((0, 2), np.int64)
        for part in np.unique(rows[:, 0]):
            values = np.sort(rows[rows[:, 0] == part, 1].view(np.uint64))
            parent = trie_join(values, width, max_bits).roots(np.arange(len(values)))
            found = np.flatnonzero(parent != np.arange(len(values)))
            turn = np.uint64(part * width)
            back = values if not part else (values >> turn) | (values << (np.uint64(BITS) - turn))
            yield pd.DataFrame({"a": back[found].view(np.int64), "b": back[parent[found]].view(np.int64)})

    turned = [
        F.struct(
            F.lit(part).cast("long").alias("part"),
            (F.shiftleft("fingerprint", part * width).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - part * width)) if part else F.col("fingerprint")).alias("value"),
        )
        for part in range(parts)
    ]
    dealt = distinct.select(F.explode(F.array(*turned)).alias("r")).select("r.part", "r.value")
    return dealt.repartition("part", F.shiftrightunsigned("value", BITS - width)).mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed integer) and ``component_id`` (smallest ``doc_id`` reachable) of every row.

    Fingerprints that differ in at most ``max_bits`` bits are linked.  Texts without
    words, null ones included, share fingerprint 0.  Equal fingerprints are one node
    from the start, however many rows have them.  A null ``doc_id`` never names a
    component that has other ids.  Extra columns are ignored; an empty table gives
    an empty result.
    """
    return grouped_rows(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def grouped_rows(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The fingerprints of all rows with ``component_id`` and ``component``, a fingerprint that names the group even where ids are missing."""
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    if max_bits:
        found = connected_components(fingerprint_links(marked.select("fingerprint").distinct(), max_bits))
        joined = classes.join(found, classes["fingerprint"] == found["node"], "left")
        classes = joined.select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
        named = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
        classes = classes.join(named, "component").select("fingerprint", "component", "component_id")
    else:
        classes = classes.select("fingerprint", F.col("fingerprint").alias("component"), F.col("smallest").alias("component_id"))
    return marked.join(staged(classes, "fingerprint-classes"), "fingerprint")


def keep_first_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents with one row of each near-duplicate group: the smallest ``doc_id``, then the smallest text hash.

    Missing and repeated ids are no reason to drop a row; it goes only if its text has a near duplicate that stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    first = grouped_rows(docs, **settings).groupBy("component").agg(F.min(order).alias("first")).alias("f")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).alias("d")
    same = F.col("d.doc.doc_id").eqNullSafe(F.col("f.first.doc_id")) & (F.xxhash64("d.doc.text") == F.col("f.first.text_hash"))
    return rows.join(first, same).select("component", "doc").dropDuplicates(["component"]).select("doc.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash over three-word shingles and its near-duplicate group at three bits."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
