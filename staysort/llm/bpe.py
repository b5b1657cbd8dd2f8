"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is cut into pre-tokens by the split pattern.  A pre-token that is itself a
vocabulary entry is resolved by a minimal perfect hash over the vocabulary; any
other is merged pair by pair, lowest rank first, with a heap over a linked list
of its bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, map_frames, table
from staysort.session import ship_package

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's byte strings in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from vocabulary entries to their ids.

    Keys fall into small groups by their hash.  From the largest group down, each
    gets the first displacement that sends its keys to free slots; a group of one
    key simply stores its slot.  There are as many slots as keys.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        self.groups = max(1, n // 4)
        self.shift = np.zeros(self.groups, np.int64)
        self.slots = np.zeros(max(n, 1), np.int64)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, n)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=self.groups)
        starts = np.cumsum(sizes) - sizes
        taken = np.zeros(n, bool)
        by_size = np.argsort(-sizes, kind="stable")
        for g in by_size[sizes[by_size] > 1]:
            members = order[starts[g] : starts[g] + sizes[g]]
            own = [int(h) for h in hashes[members]]
            shift = 0
            while True:
                at = [self._slot(h, shift, n) for h in own]
                if len(set(at)) == len(at) and not taken[at].any():
                    break
                shift += 1
            taken[at] = True
            self.shift[g] = shift
            self.slots[at] = members
        free = iter(np.flatnonzero(~taken))
        for g in by_size[sizes[by_size] == 1]:
            slot = int(next(free))
            self.shift[g] = -1 - slot
            self.slots[slot] = order[starts[g]]
        self.shift, self.slots = self.shift.tolist(), self.slots.tolist()

    @staticmethod
    def _slot(h: int, shift: int, n: int) -> int:
        return (((h >> 20) + shift * ((h >> 7) | 1)) & 0xFFFFFFFFFFFF) % n

    def get(self, key: bytes) -> int:
        """The key's id, or -1 if it is no vocabulary entry."""
        if not self.keys:
            return -1
        h = xxhash.xxh64_intdigest(key)
        shift = self.shift[h % self.groups]
        found = self.slots[-1 - shift if shift < 0 else self._slot(h, shift, len(self.keys))]
        return found if self.keys[found] == key else -1


class Encoder(dict):
    """Ids of pre-tokens as little-endian 32-bit integers; remembers a bounded number of them."""

    def __init__(self, vocabulary: PerfectHash, most: int = 300_000):
        super().__init__()
        self.vocabulary, self.most = vocabulary, most
        self.ranks = {token: i for i, token in enumerate(vocabulary.keys)}  # of parts, looked up at every merge
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        raw = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.get(raw)
        ids = [whole] if whole >= 0 else self.merged(raw)
        value = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) < 100:
            self[piece] = value
        return value

    def merged(self, raw: bytes) -> list[int]:
        """Merge the neighbouring parts whose union has the lowest rank, leftmost first, until none is an entry.

        Each part is linked to its neighbours by where it ends and where the one before
        it starts.  The heap may hold unions whose parts have changed since; they are skipped.
        """
        n, rank, push, pop = len(raw), self.ranks.get, heapq.heappush, heapq.heappop
        end = list(range(1, n + 2))  # end[i]: where the part starting at byte i ends; 0 once it is merged away
        before = list(range(-1, n))
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank(raw[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, middle, stop = pop(heap)
            if end[left] != middle or end[middle] != stop:
                continue
            end[left], end[middle], before[stop] = stop, 0, left
            if stop < n and (r := rank(raw[left : end[stop]])) is not None:
                push(heap, (r, left, stop, end[stop]))
            first = before[left]
            if first >= 0 and (r := rank(raw[first:stop])) is not None:
                push(heap, (r, first, left, stop))
        ids, at = [], 0
        while at < n:
            ids.append(rank(raw[at : end[at]]))
            at = end[at]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text.  Very long texts are cut lazily, so their pre-tokens are never all in memory."""
        if len(text) < 1_000_000:
            return b"".join(map(self.__getitem__, self.split.findall(text)))
        out = bytearray()
        for match in self.split.finditer(text):
            out += self[match.group()]
        return bytes(out)


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``token_ids`` (ids as little-endian unsigned 32-bit integers, one binary value) to ``doc_id``, ``text`` rows.

    A null text counts as empty and has no tokens.  ``ranks`` is a rank file that
    the driver can read; it defaults to the multilingual one in ``TOKENIZER_DIR``.
    The vocabulary (a fixed, small file) is sent to the executors once.  Rows are
    independent, so repeated ids and extra columns make no difference; the result
    has ``doc_id`` and ``token_ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(PerfectHash(read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value)
        for rows in by_bytes(frames, "text"):
            yield pd.DataFrame({"doc_id": rows["doc_id"], "token_ids": [encoder.encode(t or "") for t in rows["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text"), run, f"doc_id {kind}, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded`` (the bytes that the ids stand for) to rows with ``token_ids``; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = spark.sparkContext.broadcast(read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        of = tokens.value.__getitem__
        return ids.map(lambda raw: None if raw is None else b"".join(map(of, np.frombuffer(raw, "<u4").tolist())))

    return encoded.withColumn("decoded", decode("token_ids"))


def token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the bytes they decode to."""
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests of both."""
    return token_digests(table(spark, data_dir, "documents"))
