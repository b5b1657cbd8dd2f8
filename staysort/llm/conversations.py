"""Conversations repaired at the least cost, so that users and assistants take turns.

A training conversation may begin with a system turn; then user and assistant
alternate, and the assistant has the last word.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.  The cheapest edits are found by branch and
bound.  A long conversation is divided into stretches, which many tasks search at
once for every role they may begin and end with; the cheapest chain of results is the repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.common import map_frames, staged
from staysort.session import ship_package

#: What the last turn so far was: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: What ends a conversation after each of these: inserted turns.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Rows that are searched at a time.
STRETCH = 100
#: No rest of a conversation costs more than this more after one role than after another.
SLACK = 5
SPACE = " \t\n\x0b\x0c\r"

PATHS = "array<struct<entry: int, leave: int, cost: long, audit: string>>"


def following(state: int) -> int:
    """Whose turn it is."""
    return ASSISTANT if state == USER else USER


@cache
def moves(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """The edits open to one row, in ASCII order: letters (inserts before the row, then its own edit), cost, new state.

    Inserts come right before a row that stays; before a deleted one they would only make the audit larger.
    """
    found = [("D", DELETE, state)]
    if fault in "bd":
        return found
    extra = CUT_OFF if fault == "t" else 0
    for letters, cost, at in (("", 0, state), ("I", INSERT, following(state))):
        if initial == "s" and at == START:
            found.append((letters + "K", cost + extra, SYSTEM))
        elif initial == "ua"[following(at) == ASSISTANT]:
            found.append((letters + "K", cost + extra, following(at)))
        found.append((letters + "R", cost + RELABEL + extra, following(at)))
    return sorted(found)


def suffix_bounds(rows: list[tuple[str, str, int]], leave: int) -> list[list[float]]:
    """What the rows from each one on cost at least, by the state before them, if the state after them is ``leave``."""
    bounds = [[0 if state == leave else float("inf") for state in range(4)]]
    for initial, fault, again in reversed(rows):
        after = bounds[-1]
        bounds.append([again * DELETE + min(cost + after[to] for _, cost, to in moves(state, initial, fault)) for state in range(4)])
    return bounds[::-1]


def cheapest(rows: list[tuple[str, str, int]], entry: int, bounds: list[list[float]]) -> tuple[float, str]:
    """Depth-first branch and bound for the least (cost, audit) from ``entry`` to the state that the bounds are for.

    ``rows`` are (role initial, fault, further copies of the row).  The stack holds prefixes
    of edits.  A prefix goes if it can't beat the best repair so far, or if another
    one reached the same row and state for less.
    """
    best = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[float, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if cost + bounds[at][state] > best[0] or reached.get((at, state), (float("inf"), "")) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(rows):
            best = min(best, (cost, audit))
            continue
        initial, fault, again = rows[at]
        options = [(cost + more + again * DELETE, letters + "D" * again, to) for letters, more, to in moves(state, initial, fault)]
        # The most promising edit comes off the stack first.
        for total, letters, to in sorted(options, key=lambda o: (o[0] + bounds[at + 1][o[2]], o[1]), reverse=True):
            if total + bounds[at + 1][to] < float("inf"):
                stack.append((at + 1, to, total, audit + letters))
    return best


def stretch_paths(rows: list[tuple[str, str, int]], entries: range | list[int]) -> list[dict]:
    """The cheapest edits of a stretch for every state before and after it that a best repair may pass."""
    bounds = [suffix_bounds(rows, leave) for leave in range(4)]
    found = []
    for entry in entries:
        least = min(b[0][entry] for b in bounds)
        for leave, own in enumerate(bounds):
            if own[0][entry] <= least + SLACK:
                cost, audit = cheapest(rows, entry, own)
                found.append({"entry": entry, "leave": leave, "cost": int(cost), "audit": audit})
    return found


def chained(stretches: list[list[dict]]) -> list[str]:
    """One audit per stretch of a whole conversation: the cheapest chain from its start to a proper end.

    Audits of one stretch never begin with one another, as each ends with an edit of the
    last row; so the first stretch in which two chains differ decides between equal costs.
    """
    rest = {state: INSERT * len(letters) for state, letters in CLOSING.items()}
    steps = []
    for paths in reversed(stretches):
        step = {}
        for p in paths:
            option = (p["cost"] + rest.get(p["leave"], float("inf")), p["audit"], p["leave"])
            step[p["entry"]] = min(step.get(p["entry"], option), option)
        rest = {entry: option[0] for entry, option in step.items()}
        steps.append(step)
    state, audits = START, []
    for step in reversed(steps):
        _, audit, state = step[state]
        audits.append(audit)
    audits[-1] += CLOSING[state]
    return audits


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(frame[c] for c in frame.columns)) for frame in frames)


def _frames(rows: Iterator[tuple], columns: list[str], most: int = 5000) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + sum(len(v) for v in row if isinstance(v, str)) // 1000
        if size >= most:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns without their texts: ``fault`` (``b`` blank, ``d`` said before, ``t`` cut off, else ``-``) and further copies.

    A turn that is repeated very often becomes one row before it is shuffled.
    """
    ending = F.rtrim("text", F.lit(SPACE))
    distinct = turns.groupBy("conv_id", "turn", "role", "said", (ending == "").alias("blank"), F.right(ending, F.lit(1)).isin(".", "!", "?").alias("ended"))
    distinct = staged(distinct.agg((F.count("*") - 1).alias("again")), "distinct-turns")
    order = lambda: F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    first = distinct.groupBy("conv_id", "role", "said").agg(F.min(order()).alias("first")).alias("f")
    same = F.col("t.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("t.role") == F.col("f.role")) & (F.col("t.said") == F.col("f.said"))
    again = ~F.col("t.turn").eqNullSafe(F.col("f.first.turn"))
    fault = F.when(F.col("blank"), "b").when(again, "d").when(~F.col("ended"), "t").otherwise("-")
    return distinct.alias("t").join(first, same).select("t.conv_id", "t.turn", "t.role", "t.said", fault.alias("fault"), "again")


def repair_plans(faults: DataFrame) -> DataFrame:
    """Per stretch of a conversation, beside the keys of its first turn: ``audit`` (one letter an edit) and ``faults`` (one a row)."""
    key = ["conv_id", "turn", "role", "said"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple]:
            entries = range(4)  # the first conversation of a task may have begun in another one
            for conversation, rows in groupby(_rows(frames), itemgetter(0)):
                while stretch := [row for _, row in zip(range(STRETCH), rows)]:
                    paths = stretch_paths([(role[:1], fault, again) for _, _, role, _, fault, again in stretch], entries)
                    marks = "".join(fault + ("b" if fault == "b" else "d") * again for *_, fault, again in stretch)
                    yield *stretch[0][:4], marks, paths
                    entries = range(4)
                entries = [START]

        yield from _frames(found(), [*key, "faults", "paths"])

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple]:
            for _, rows in groupby(_rows(frames), itemgetter(0)):
                stretches = list(rows)
                for row, audit in zip(stretches, chained([row[5] for row in stretches])):
                    yield *row[:5], audit

        yield from _frames(found(), [*key, "faults", "audit"])

    keys = "conv_id long, turn long, role string, said binary, faults string"
    ordered = staged(faults, "turn-faults").repartitionByRange(*key).sortWithinPartitions(*key)
    paths = map_frames(ordered, search, f"{keys}, paths {PATHS}")
    return map_frames(paths.repartition("conv_id").sortWithinPartitions(*key), choose, f"{keys}, audit string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that the cheapest repair of its conversation makes, and the turns it inserts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; extra columns are ignored.  Turns count
    in order of ``turn`` (missing ones first), then ``role``, then a digest of the text.  A missing
    role or text counts as one space; turns without ``conv_id`` are one conversation.

    Keeping a turn costs 0, another role 2, deleting 3, inserting 2, and a kept turn that is
    cut off 1.  Blank turns and those said before must go.  Of equally cheap repairs, the one whose
    edits come first in ASCII order is taken.

    Returns ``conv_id``, ``turn``, ``old_role``, ``fault`` (``b``, ``d``, ``t`` or ``-``), ``edit`` (``K`` keep,
    ``R`` other role, ``D`` delete, ``I`` insert), ``role`` (null if deleted) and ``text``.  The rows
    of a conversation lie together and in order.  Its texts pass through one task, a batch
    at a time; the search for edits is spread over many and never sees them.
    """
    ship_package(turns.sparkSession)
    kept = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).withColumn("said", F.unhex(F.sha2("text", 256)))
    plans = repair_plans(faulty_turns(kept)).withColumn("text", F.lit(None).cast("string"))
    none = F.lit(None).cast("string")
    both = plans.unionByName(kept.withColumns({"faults": none, "audit": none}))
    # A stretch's plan comes right before its first turn.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said", F.col("audit").isNull())
    name = {USER: "user", ASSISTANT: "assistant"}

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, itemgetter(0)):
            state, edits, marks = START, iter(()), iter(())

            def inserted() -> Iterator[tuple]:
                """Inserted turns up to the next edit of a row, which is kept in ``letter``."""
                nonlocal state, letter
                while (letter := next(edits, None)) == "I":
                    state = following(state)
                    yield conversation, None, None, None, "I", name[state], ""

            letter = None
            for _, turn, role, audit, faults, text in group:
                if audit is not None:
                    edits, marks = iter(audit), iter(faults)
                    continue
                yield from inserted()
                new = role
                if letter == "R":
                    state = following(state)
                    new = name[state]
                elif letter == "K":
                    state = SYSTEM if role[0] == "s" else following(state)
                else:
                    new = None
                yield conversation, turn, role, next(marks), letter, new, text
            yield from inserted()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(edited(_rows(frames)), ["conv_id", "turn", "old_role", "fault", "edit", "role", "text"])

    return map_frames(
        ordered.select("conv_id", "turn", "role", "audit", "faults", "text"), run,
        "conv_id long, turn long, old_role string, fault string, edit string, role string, text string",
    )


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Per conversation what was wrong with it, what its repair cost, the edits as one string, and a digest of the result.

    ``repaired`` is the result of ``repair_conversations`` as it comes, with the turns of a
    conversation in order.  ``gaps`` counts the turn numbers missing between the smallest and
    the largest, ``illegal`` the neighbours whose roles can't follow each other; the digest is
    of ``role:text`` of all turns that are left, one a line.
    """

    def summary(conversation: int, group: Iterator[tuple]) -> tuple:
        smallest = largest = before = None
        distinct = illegal = cost = 0
        faults, audit, digest, begun = dict.fromkeys("bdt-", 0), [], hashlib.sha256(), False
        for _, turn, old, fault, edit, role, text in group:
            audit.append(edit)
            cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "t" and edit != "D" else 0)
            if edit != "D":
                digest.update(("\n" * begun + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                begun = True
            if edit == "I":
                continue
            faults[fault] += 1
            illegal += before is not None and before[:1] + old[:1] not in ("su", "ua", "au")
            before = old
            if turn is not None:
                distinct += turn != largest
                smallest, largest = (turn if smallest is None else smallest), turn
        gaps = largest - smallest + 1 - distinct if distinct else 0
        return conversation, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, "".join(audit), digest.hexdigest()

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames((summary(key, group) for key, group in groupby(_rows(frames), itemgetter(0))), columns)

    return map_frames(repaired, run, ", ".join(f"{c} {'string' if c in ('audit', 'repaired_sha256') else 'long'}" for c in columns))
