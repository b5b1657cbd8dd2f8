"""Fingerprints and near-duplicate groups against brute force over all pairs."""

import random

import numpy as np
import xxhash

from staysort.llm import components, simhash


def _plain_fingerprint(text):
    ws = (text or "").encode().lower().split()
    grams = [b" ".join(ws[i : i + 3]) for i in range(len(ws) - 2)] if len(ws) >= 3 else [b" ".join(ws)] * bool(ws)
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _plain_groups(values, limit):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= limit and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_trie_join_finds_what_all_pairs_find():
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(5))) & (2**64 - 1) for c in centres for _ in range(25)})
    for limit, shared in ((3, 16), (1, 32), (6, 9)):
        same_start = {}
        for v in values:
            same_start.setdefault(v >> (64 - shared), []).append(v)
        expected = {}
        for members in same_start.values():
            expected |= _plain_groups(members, limit)
        roots = simhash.trie_join(np.array(values, np.uint64), shared, limit, most=50).roots(np.arange(len(values)))
        assert [values[r] for r in roots] == [expected[v] for v in values]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (60, 59), (2, 1), (1, 2)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 61)} | {1: 1, 2: 1}


def test_documents_with_copies_edits_and_odd_rows(spark):
    draw = random.Random(1)
    base = [" ".join(draw.choice("abcdefgh") * draw.randrange(1, 5) for _ in range(300)) for _ in range(15)]
    texts = []
    for text in base:
        texts += [text, text.upper(), text + " x", text.replace(" a ", " q ", 1)]
    texts += [None, "", " \n", "one", "one two", "One  two\t", "É é", "long " * 70000]
    rows = [(i + 3, t, "f") for i, t in enumerate(texts)] + [(3, texts[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {i: _plain_fingerprint(t) for i, t, _ in rows}
    group = _plain_groups(sorted(set(prints.values())), 3)
    first = {}
    for i in sorted(prints):
        first.setdefault(group[prints[i]], i)
    for r in found:
        assert r["fingerprint"] % 2**64 == prints[r["doc_id"]]
        assert r["component_id"] == first[group[prints[r["doc_id"]]]]
    kept = simhash.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first.values()))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_missing_and_repeated_ids_cost_no_distinct_text(spark):
    draw = random.Random(6)
    a, b, c, d = (" ".join(draw.choice("abcdefgh") * draw.randrange(1, 5) for _ in range(50)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (5, c), (6, d)]
    kept = simhash.keep_first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, a), (0, b), (5, c), (5, d)])
