"""Encoding agrees with the tiktoken library on the same ranks, and decoding returns the text."""

import os

import numpy as np
import pytest
import tiktoken

from staysort.llm import bpe

TEXTS = [
    "", None, " ", "  \n\t ", "The quick brown fox doesn't jump.", "naïve Ünïcode ñandú 日本語 текст 😀", "x" * 5000, "ab" * 3000 + " !",
    "a\x00b\x7f", "don't WON'T I'll", "1234567890 12 3", "\r\n\r\n  end", "zzqqxxyy" * 40, "…—–", "the the the",
]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, bpe.VOCABULARY)


def test_perfect_hash_finds_every_entry_and_nothing_else(ranks):
    tokens = bpe.read_ranks(ranks)
    table = bpe.PerfectHash(tokens)
    assert [table.get(t) for t in tokens] == list(range(len(tokens)))
    assert sorted(table.slots) == list(range(len(tokens)))
    assert table.get(b"no such entry at all") == -1
    assert bpe.PerfectHash([]).get(b"a") == -1


def test_round_trip_and_equal_ids(spark, ranks):
    tokens = bpe.read_ranks(ranks)
    reference = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, "", "again")], "doc_id long, text string, token_ids string")
    rows = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_empty_table(spark, ranks):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
