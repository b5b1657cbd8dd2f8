"""Held-out accuracy on made-up texts with planted insults, some misspelt."""

import random
import zlib
from itertools import chain

import numpy as np

from staysort.llm import toxicity


def test_planted_insults_are_found_in_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choice(["ra", "lo", "ti", "men", "sa", "de", "ko", "vi"]) for _ in range(draw.randrange(1, 5))) for _ in range(400)]
    rude = ["idiot", "stupid", "worthless", "pathetic"]  # made-up toxic texts for the test
    rows, labels = [], []
    for i in range(800):
        found = [draw.choice(plain) for _ in range(draw.randrange(20, 120))]
        if bad := i % 5 == 0:
            for at in range(0, len(found), 15):
                word = draw.choice(rude)
                found[at] = word if i < 600 else word[:2] + word[2] + word[2:]  # later ones spelt in a way never trained on
        rows.append((i, " ".join(found), "x"))
        if i < 600:
            labels.append((i, int(bad), 1))
    rows += [(2000, None, "x"), (2001, "", "x"), (5, "repeated id", "x"), (2002, "z" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels + [(7, None, 1), (None, 1, 1)], "doc_id long, toxic int, text int")
    scores = toxicity.score_toxicity(docs, known).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    by_id = {r["doc_id"]: r["score"] for r in scores}
    right = sum((by_id[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(600, 800))
    assert right >= 190
    assert by_id[2000] == by_id[2001] < toxicity.THRESHOLD


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, none).first()["score"] < 0.01
    assert toxicity.score_toxicity(docs.where("doc_id < 0"), none).count() == 0


def test_long_words_count_whole(monkeypatch):
    weights = np.zeros(toxicity.BUCKETS)
    weights[zlib.crc32(b"idiot") % toxicity.BUCKETS] = 1  # a made-up toxic text for the test
    word = b"a_" * 50 + b"idiot" + b"_b" * 50
    whole = [sorted(chain.from_iterable(toxicity.subwords(w))) for w in (b"a", word)]
    assert toxicity.Scores(weights)[word] > 0
    for size in (1, 7, 100):
        monkeypatch.setattr(toxicity, "PIECE", size)
        assert [sorted(chain.from_iterable(toxicity.subwords(w))) for w in (b"a", word)] == whole


def test_rows_are_dropped_by_their_own_text(spark, monkeypatch):
    weights = np.zeros(toxicity.BUCKETS)
    weights[zlib.crc32(b"<idiot>") % toxicity.BUCKETS] = 1000  # a made-up toxic text for the test
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: (weights, -5.0))
    docs = spark.createDataFrame([(None, "idiot"), (None, "fine"), (None, "good"), (4, "idiot"), (4, "well")], "doc_id long, text string")
    kept = toxicity.without_toxic(docs, spark.createDataFrame([(4, 1)], "doc_id long, toxic int"))
    assert sorted(r["text"] for r in kept.collect()) == ["fine", "good", "well"]
