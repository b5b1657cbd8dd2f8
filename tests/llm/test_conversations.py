"""Repairs of made-up conversations against trying every sequence of edits."""

import hashlib
import heapq
import random
import re

import pytest

from staysort.llm import conversations as cv

PROPER = re.compile(r"(s?(ua)+)?")


def _faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def _brute(rows):
    """Least (cost, audit) by growing all edit sequences in order of cost, with the role initials they give written out."""
    faults = _faults(rows)
    heap, closed = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and PROPER.fullmatch(roles):
            return cost, audit, roles
        # Only the last role and whether there was a first one matter to what may follow.
        if (at, roles[-1:], audit) in closed or not any(PROPER.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        closed.add((at, roles[-1:], audit))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (rows[at][1][:1] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + role))


def _expected(rows):
    """``rows`` are (turn, role, text) of one conversation in order."""
    cost, audit, roles = _brute(rows)
    faults, left, roles, given = _faults(rows), [], iter(roles), iter(rows)
    name = {"u": "user", "a": "assistant"}
    for edit in audit:
        row = next(given) if edit != "I" else None
        if edit != "D":
            role = next(roles)
            left.append(f"{row[1] if edit == 'K' else name[role]}:{row[2] if row else ''}")
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [1, 2, 100])
def test_repairs_cost_least(spark, monkeypatch, stretch):
    monkeypatch.setattr(cv, "STRETCH", stretch)
    draw = random.Random(stretch)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "and then", " ", None, "", "Why? \n", "Good.", "Fine", "Sure."]  # made-up turns for the test
    rows = []
    for c in range(250):
        conversation = None if c == 249 else (1 << 60) + c
        for _ in range(draw.randrange(1, 7)):
            turn = draw.choice([None, *range(8)])
            rows += [(conversation, turn, draw.choice(roles), draw.choice(texts) if draw.random() < 0.6 else f"Turn {draw.random()}.", "x")] * draw.choice([1, 1, 1, 2])
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r[0]: tuple(r)[1:] for r in cv.repair_summary(cv.repair_conversations(frame)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).digest()
    wanted = {}
    for c, turn, role, text, _ in rows:
        wanted.setdefault(c, []).append((turn, " " if role is None else role, " " if text is None else text))
    for c, given in wanted.items():
        given.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(r[2])))
        assert found[c] == _expected(given), given
    assert len(found) == len(wanted)


def test_one_very_long_conversation_equals_a_search_in_one_piece(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(1, i // 2, draw.choice(["user", "assistant", "system"]), draw.choice(["Ok.", f"Turn {i}.", f"cut {i}"])) for i in range(3000)]  # made-up turns for the test
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one = cv.repair_summary(cv.repair_conversations(turns)).collect()
    monkeypatch.setattr(cv, "STRETCH", 10_000)
    assert one == cv.repair_summary(cv.repair_conversations(turns)).collect() and len(one) == 1


def test_very_many_copies_and_no_turns(spark):
    turns = spark.range(20_000).selectExpr("1L as conv_id", "0L as turn", "'user' as role", "'Hello.' as text")  # a made-up turn for the test
    summary = cv.repair_summary(cv.repair_conversations(turns)).collect()
    assert [tuple(r)[:8] for r in summary] == [(1, 0, 0, 19_999, 0, 19_999, 19_999 * 3 + 2, "K" + "D" * 19_999 + "I")]
    assert cv.repair_conversations(turns.where("conv_id = 2")).count() == 0
