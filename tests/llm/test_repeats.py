"""Repeated passages against brute force over all windows."""

import random

import pytest

from staysort.llm import repeats


def _plain(rows, window):
    texts = {k: (t or "").encode().split() for k, t in rows}
    first = {}
    for key in sorted(k for k in texts if k is not None):
        for i in range(len(texts[key]) - window + 1):
            first.setdefault(tuple(texts[key][i : i + window]), key)
    out = {}
    for key, found in texts.items():
        gone = set()
        for i in range(len(found) - window + 1):
            if key is not None and first[tuple(found[i : i + window])] < key:
                gone.update(range(i, i + window))
        out[key] = (len(found), len(gone), b" ".join(w for i, w in enumerate(found) if i not in gone).decode())
    return out


@pytest.mark.parametrize("window, group", [(50, 2_000_000), (7, 900)])
def test_all_windows_are_judged(spark, monkeypatch, window, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    draw = random.Random(window)
    word = lambda: draw.choice(["the", "of", "É", "a"] + [f"w{i}" for i in range(60)])
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 120, 300)]
    rows = []
    for key in range(120):
        found = []
        for _ in range(draw.randrange(4)):
            found += [word() for _ in range(draw.randrange(60))]
            part = draw.choice(passages)
            found += part[draw.randrange(10) :] if draw.random() < 0.3 else part
        rows.append((key * 3 - 50, draw.choice([" ", "\n", "\t "]).join(found)))
    rows += [(1000, None), (1001, ""), (1002, rows[5][1]), (-900, "same " * 400), (1003, "same " * 60), (None, rows[7][1])]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows] + [(1003, "same " * 60, 2, "y")], "doc_id long, text string, slot int, kept string").repartition(5)
    found = repeats.remove_repeats(docs, window).collect()
    expected = _plain(rows, window)
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r["n_words"], r["n_removed"], r["kept"]) == expected[r["doc_id"]]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
