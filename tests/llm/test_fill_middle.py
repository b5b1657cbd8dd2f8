"""Cuts against a plain regular expression, over texts with shared passages and odd white space."""

import hashlib
import random
import re

import pytest

from staysort.llm import fill_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts():
    """Made-up texts for the test: words and white space of many kinds, and passages that several of them share."""
    draw = random.Random(4)
    piece = lambda n: "".join(draw.choice(["ab", "é", "語", " ", "𝛼", " ", "  ", "\n", "\t\x0b", "x", "."]) for _ in range(n))
    shared = [piece(3000), piece(700)]
    out = [None, "", " ", "a", " a ", "a b", "<P> a", "<", "a<S", "<M", "x" * 60_000, " " * 40_000, "ab " * 30_000]
    for i in range(300):
        out.append(piece(draw.randrange(0, 400)) + draw.choice([*shared, ""]) + piece(draw.randrange(0, 400)))
    return out


def _brute(doc_id, text):
    found = [m.end() for m in TOKEN.finditer(text)]
    n, digest = len(found), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b = ([0, *found][k] for k in (a, b))
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_text_is_cut_as_the_plain_rule_says_and_comes_back(spark):
    texts = _texts()
    rows = [((1 << 60) + i if i % 50 else None, t, "x") for i, t in enumerate(texts)] + [(7, "one two three", "x"), (7, "four five", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fim.fill_in_middle(docs).withColumn("back", fim.restored())
    got = sorted(tuple(r) for r in made.select("doc_id", "tokens", "form", "prefix_chars", "middle_chars", "output", "back").na.fill(-1).collect())
    want = sorted(tuple(-1 if v is None else v for v in (i, *_brute(i, t or ""), t or "")) for i, t, _ in rows)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("longest", [50, 16_384])
def test_token_ends_do_not_depend_on_the_chunks(monkeypatch, longest):
    monkeypatch.setattr(fim, "CHUNK", 8)
    monkeypatch.setattr(fim, "LONGEST", longest)
    known = fim.Summaries(most=40)
    for text in _texts()[1:80]:
        text = text[:3000]
        tokens, want = fim.Tokens(text, known), [0, *(m.end() for m in TOKEN.finditer(text))]
        assert [tokens.end_of(i) for i in range(tokens.count + 1)] == want


def test_a_shared_passage_gives_shared_chunks():
    passage = "".join(random.Random(1).choices("abcdefgh ", k=20_000))
    chunks = lambda text: {text[a:b] for a, b in zip([0, *fim.chunk_ends(text)], fim.chunk_ends(text))}
    one, other = chunks("first " * 9 + passage), chunks("another beginning " + passage + " and end")
    assert len(one & other) >= len(one) - 2 > 10


def test_empty_table_and_the_registered_job(spark, odd_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(empty).count() == 0
    rows = fim.rearranged_documents(spark, odd_dir).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(rows) >= len(docs)
    for r in rows:
        n, form, prefix, middle, output = _brute(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r) == (r["doc_id"], n, form, prefix, middle, digest(output), digest(docs[r["doc_id"]]))
