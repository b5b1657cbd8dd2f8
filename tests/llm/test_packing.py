"""Every token lies in one place; windows are chosen as a direct count of the squares would choose them."""

import os
import random
import struct
from collections import Counter, defaultdict

import pytest

from staysort.llm import packing

ids_of = lambda raw: list(struct.unpack(f"<{len(raw) // 4}I", raw))


def _check(pieces, docs, size):
    """``docs``: row label -> ids.  Pieces of a row cover it without gaps, and so do those of a sequence."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, ids, total, sequence, offset in pieces:
        assert length == len(ids) // 4 > 0
        by_doc[doc].append((start, ids, total))
        by_sequence[sequence].append((offset, length))
    assert set(by_doc) == {d for d, ids in docs.items() if ids}
    for doc, parts in by_doc.items():
        at, joined = 0, []
        for start, ids, total in sorted(parts):
            assert start == at and total == len(docs[doc])
            joined += ids_of(ids)
            at = len(joined)
        assert joined == docs[doc]
    fills = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills, default=0) <= size
    assert all(n == size or n & (n - 1) == 0 for n in fills)  # nothing left to pad
    return fills


@pytest.mark.parametrize("shape", ["mixed", "half and one", "long", "tiny"])
def test_packing_keeps_every_token(spark, shape):
    draw, size = random.Random(3), 64
    length = {"mixed": lambda: draw.randrange(0, 150), "half and one": lambda: 33, "long": lambda: 1000, "tiny": lambda: 1}[shape]
    docs = {i: [draw.randrange(1 << 16) for _ in range(length())] for i in range(400)}
    rows = [((1 << 60) + i, struct.pack(f"<{len(v)}I", *v), "x") for i, v in docs.items()]
    table = spark.createDataFrame(rows + [(None, None, "x")], "doc_id long, ids binary, start string").repartition(3)
    pieces = packing.pack_documents(packing.staged(table, "test-ids"), size)
    found = [tuple(r) for r in pieces.collect()]
    fills = _check(found, {(1 << 60) + i: v for i, v in docs.items()}, size)
    if shape == "mixed":
        cut = sum(1 for r in found if r[1] % size)
        assert cut < 80  # cuts are for what is left in the end, not the rule
    joined = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(pieces).collect()}
    assert sorted(joined.values()) == sorted(fills)


def test_each_choice_keeps_the_squares_smallest():
    draw, size = random.Random(8), 20
    packer, levels = packing.Packer(size, most_open=10_000), Counter()
    squares = lambda c: sum(v * v for k, v in c.items() if 0 < k < size)
    for _ in range(500):
        n = draw.randrange(1, size + 1)
        options = []
        for h in [0, *(k for k, v in levels.items() if v and 0 < k)]:
            if h + n <= size:
                after = Counter(levels)
                after[h] -= h > 0
                after[h + n] += h + n < size
                options.append((squares(after), -h))
        best = -min(options)[1]
        levels[best] -= best > 0
        levels[best + n] += best + n < size
        packer.place((0, 0, bytes(4 * n)))
        assert packer.counts.tolist() == [levels[k] if 0 < k < size else 0 for k in range(size + 1)]


def test_open_windows_stay_bounded():
    packer = packing.Packer(64, most_open=16)
    for i in range(1000):
        packer.place((i, 0, bytes(4 * 33)))
        assert packer.open <= 17
    packer.finish()
    assert packer.open == 0 and sum(len(p[2]) for w in packer.take() for p in w) == 1000 * 33 * 4


def test_ids_are_those_of_the_tokenizer(spark, odd_dir):
    """Odd texts made up for the test, and the tables' own documents, against encoding the whole text."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    texts = [None, "", " \n", "Don't, HE'LL 's ' s a.b... 12345 x!?» ÉÉ ΟΔΟΣ ΑΣ. İ \x1c \xa0 \x85q", "中文" * 2000, "word. " * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text"))
    text_of = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in packing.tokenized(docs, path).collect():
        assert ids_of(row["ids"]) == [*plain.encode(text_of[row["doc_id"]] or "", add_special_tokens=False).ids, 2]


def test_the_registered_job_places_all_documents(spark, odd_dir):
    rows = packing.packed_documents(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert rows.selectExpr("sum(length)").first()[0] == rows.where("start = 0").selectExpr("sum(doc_tokens)").first()[0]
    assert rows.where("start = 0").count() == docs.count()
    assert packing.tokenized(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).count() == 0
