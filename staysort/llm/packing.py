"""Token sequences of fixed length packed from whole documents, with next to no padding.

Each task packs the documents it reads, one by one.  A window is a sequence being
filled; an array says how many windows stand at each fill level.  A document goes to the
level where it leaves the smallest sum of squared counts.  That keeps the windows
spread over the levels, so for most documents to come there is one that they fit.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, map_frames, staged, table
from staysort.session import ship_package

WINDOW = 4096
VOCABULARY = "word_bpe_49k.json"
#: Closes every document.
END = 2
#: At most so many windows are open at once; beyond it documents are cut to close them.
OPEN = 2048
#: Bytes of one token id.
ID = 4


class WordIds(dict):
    """The ids of words, as little-endian 32-bit integers, up to a bounded number of words.

    The tokenizer drops white space, ignores case and never joins what white space parts,
    so the ids of a text are those of its words.
    """

    def __init__(self, path: str, most: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenizer.encode_special_tokens = True  # a text can't forge control tokens
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[bytes]) -> None:
        if len(self) > self.most:
            self.clear()
        parts, letters, others = {}, set(), set()
        for word in words - self.keys():
            stem = word.rstrip(b".,;:!?")  # letters and the marks after them are always apart
            if stem.decode("utf-8", "replace").lower().isalpha():
                parts[word] = stem, word[len(stem) :]
                letters.add(stem)
                others.add(word[len(stem) :])
            else:
                others.add(word)
        self._learn_letters(list(letters - self.keys()))
        others = list(others - self.keys())
        for word, found in zip(others, self._encoded(others)):
            self[word] = struct.pack(f"<{len(found)}I", *found)
        for word, (stem, marks) in parts.items():
            self[word] = self[stem] + self[marks]

    def _encoded(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]

    def _learn_letters(self, words: list[bytes], at_once: int = 2000) -> None:
        """Words of letters alone have one closing token each, so many can be encoded as one text and parted again."""
        for start in range(0, len(words), at_once):
            some = words[start : start + at_once]
            ids = np.array(self._encoded([b" ".join(some)])[0], "<u4")
            raw, ends = ids.tobytes(), ((np.flatnonzero(self.closes[ids]) + 1) * ID).tolist()
            for word, a, b in zip(some, [0, *ends], ends):
                self[word] = raw[a:b]


@cache
def word_ids(path: str) -> WordIds:
    """One per Python worker, which serves many tasks."""
    return WordIds(path)


def tokenized(docs: DataFrame, path: str, end: int = END) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers, ``end`` last) of every whole text; a null one counts as empty."""
    ship_package(docs.sparkSession)
    last = struct.pack("<I", end)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_ids(path)
        for rows in by_bytes(frames, "text", 2_000_000):
            texts = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in rows["text"]]
            known.learn(set().union(*texts))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": [b"".join(map(known.__getitem__, t)) + last for t in texts]})

    return map_frames(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


class Packer:
    """Packs pieces of documents into windows of ``size`` tokens.

    A piece is (document, start in the document, ids).  A window is its list of
    pieces.  Finished windows are handed over by ``take``.
    """

    def __init__(self, size: int = WINDOW, most_open: int = OPEN):
        self.size, self.most_open = size, most_open
        self.counts = np.zeros(size + 1, np.int64)  # windows at each fill level; no entry for empty and full ones
        self.closed_levels = np.full(size + 1, 1 << 40, np.int64)  # keeps levels without a window out of the choice
        self.closed_levels[0] = 0
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]
        self.open = 0
        self.done: list[list] = []

    def place(self, piece: tuple) -> None:
        """Put a piece of at most ``size`` tokens where the sum of squared counts grows least; of equal levels the fullest."""
        n = len(piece[2]) // ID
        # Moving a window from level h to h + n changes the sum by 2 (counts[h + n] - counts[h]) + 2;
        # a new window has no count to leave behind, a full one none to join.
        change = 2 * (self.counts[n:] - self.counts[: self.size - n + 1]) + self.closed_levels[: self.size - n + 1]
        change[0] -= 1
        change[-1] -= 1
        level = len(change) - 1 - int(change[::-1].argmin())
        self._put((self._pop(level) if level else []) + [piece], level + n)
        if self.open > self.most_open:
            self.close_by_cutting(self.most_open // 2)

    def _pop(self, level: int) -> list:
        self.counts[level] -= 1
        self.open -= 1
        if not self.counts[level]:
            self.closed_levels[level] = 1 << 40
        return self.windows[level].pop()

    def _put(self, window: list, level: int) -> None:
        if level == self.size:
            self.done.append(window)
        elif level:
            self.counts[level] += 1
            self.open += 1
            self.closed_levels[level] = 0
            self.windows[level].append(window)

    def close_by_cutting(self, keep: int) -> None:
        """Fill the fullest windows from the emptiest until at most ``keep`` stay open; a document is cut where it doesn't fit."""
        levels = np.repeat(np.arange(self.size + 1), self.counts).tolist()
        low, high = 0, len(levels) - 1
        giver, left = (self._pop(levels[low]), levels[low]) if high > 0 else ([], 0)
        while high - low >= max(keep, 1):
            taker, gap = self._pop(levels[high]), self.size - levels[high]
            while gap:
                if not left:
                    low += 1
                    if low >= high:
                        break
                    giver, left = self._pop(levels[low]), levels[low]
                doc, start, ids = giver.pop()
                stay = max(len(ids) // ID - gap, 0)
                if stay:
                    giver.append((doc, start, ids[: stay * ID]))
                taker.append((doc, start + stay, ids[stay * ID :]))
                moved = len(ids) // ID - stay
                gap, left = gap - moved, left - moved
            self._put(taker, self.size - gap)
            high -= 1
        self._put(giver, left)

    def finish(self) -> None:
        """Close all windows.  What is left in the end is cut into sequences whose lengths are powers of two, which need no padding."""
        self.close_by_cutting(1)
        for level in np.flatnonzero(self.counts).tolist():
            rest = self._pop(level)
            while level:
                room = 1 << (level.bit_length() - 1)
                level -= room
                window = []
                while room:
                    doc, start, ids = rest.pop(0)
                    window.append((doc, start, ids[: room * ID]))
                    if len(ids) > room * ID:
                        rest.insert(0, (doc, start + room, ids[room * ID :]))
                    room -= len(window[-1][2]) // ID
                self.done.append(window)

    def take(self) -> list[list]:
        done, self.done = self.done, []
        return done


def pack_documents(tokens: DataFrame, size: int = WINDOW) -> DataFrame:
    """Pack ``doc_id``, ``ids`` rows into sequences of at most ``size`` tokens; returns one row per piece.

    Documents longer than a window first fill whole ones.  The columns are ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).  Every token lies
    in exactly one piece.  Rows are independent, so repeated and missing ids do no
    harm; rows with null or empty ``ids`` have no piece.  A task numbers the sequences it
    packs by its own number and reads its rows in their stored order, so a repeated task
    gives the same result if ``tokens`` is a written table.
    """
    ship_package(tokens.sparkSession)
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, sequence = Packer(size), TaskContext.get().partitionId() << 33

        def finished() -> Iterator[pd.DataFrame]:
            nonlocal sequence
            rows = []
            for window in packer.take():
                offset = 0
                for (doc, total), start, ids in window:
                    rows.append((doc, start, len(ids) // ID, ids, total, sequence, offset))
                    offset += len(ids) // ID
                sequence += 1
            if rows:
                yield pd.DataFrame(rows, columns=columns, dtype=object)

        for rows in frames:
            for doc, ids in zip(rows["doc_id"], rows["ids"]):
                total = len(ids or b"") // ID
                for start in range(0, total, size):
                    packer.place(((doc, total), start, ids[start * ID : (start + size) * ID]))
                if len(packer.done) > 256:
                    yield from finished()
        packer.finish()
        yield from finished()

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_frames(tokens.select("doc_id", "ids"), run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` in order, without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a window's pieces, never more than its tokens
    joined = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(staged(tokenized(table(spark, data_dir, "documents"), path), "document-tokens"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
