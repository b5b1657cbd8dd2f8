"""Secret scans: fixed credential patterns, and strings that look random to a character model.

Two first-order Markov models over characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples.  A string is reported as
random if its log-likelihood ratio per character is above a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, map_frames, table
from staysort.session import ship_package

#: Credential assignments; the value (group 2) counts from 12 characters on.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_VALUE = 12
#: Access key ids of 18 or more characters, and hexadecimal runs of 16 or more.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings that the character models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Row and column of each character in the models' tables; the last one stands for the string's start.
CODES = np.full(128, len(SYMBOLS), np.int64)
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
SIZE = len(SYMBOLS) + 1

Span = tuple[int, str, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every fixed pattern, leftmost and non-overlapping within its kind."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_VALUE]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one (or starts a string)."""
    raw = np.frombuffer(("\x7f" + "\x7f".join(strings)).encode("ascii"), np.uint8)
    code = CODES[raw]
    pairs = (code[:-1] * SIZE + code[1:])[code[1:] < SIZE - 1]
    return np.bincount(pairs, minlength=SIZE * SIZE)


def random_strings(count: int = 4000, length: int = 32) -> list[str]:
    """Labelled samples of random strings: drawn evenly from the usual credential alphabets, the same on every run."""
    draw = np.random.default_rng(7)
    alphabets = [SYMBOLS[:62], SYMBOLS[:64], SYMBOLS[26:62], SYMBOLS[:26] + SYMBOLS[52:62]]
    return ["".join(draw.choice(list(alphabets[i % len(alphabets)]), length)) for i in range(count)]


def identifier_counts(docs: DataFrame) -> np.ndarray:
    """Character transitions of the ordinary identifiers of all documents, summed on the executors.

    Identifiers are the alphanumeric runs outside every fixed credential pattern.
    Each task returns at most one table of the fixed model size.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE * SIZE, np.int64)
        for rows in by_bytes(frames, "text"):
            for text in rows["text"]:
                if text:
                    for start, _, end in reversed(pattern_spans(text)):
                        text = text[:start] + " " + text[end:]
                    if found := IDENTIFIER.findall(text):
                        total += transitions(found)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"pair": at, "n": total[at]})

    counts = np.zeros(SIZE * SIZE, np.int64)
    for row in docs.select("text").mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    return counts


def log_ratio(random: np.ndarray, ordinary: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """log P(next | previous) under the random model less that under the ordinary one.

    Each row is smoothed towards its model's overall character shares, which weigh
    as much as ``prior`` observations.
    """

    def logs(counts: np.ndarray) -> np.ndarray:
        grid = counts.reshape(SIZE, SIZE)[:, :-1].astype(float)
        shares = (grid.sum(axis=0) + 1) / (grid.sum() + SIZE - 1)
        return np.log((grid + prior * shares) / (grid.sum(axis=1, keepdims=True) + prior))

    ratio = np.zeros((SIZE, SIZE))
    ratio[:, :-1] = logs(random) - logs(ordinary)
    return ratio.ravel()


def random_spans(text: str, taken: list[Span], ratio: np.ndarray, threshold: float) -> list[Span]:
    """Candidate strings whose mean log-likelihood ratio exceeds the threshold.

    A span already taken ends a candidate; what stands before and after it is judged on its own.
    """
    found, parts, at = [], [], 0
    for start, _, end in sorted(taken):
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    text = "".join([*parts, text[at:]])
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        code = CODES[np.frombuffer(("\x7f" + match.group()).encode("ascii"), np.uint8)]
        if ratio[code[:-1] * SIZE + code[1:]].mean() > threshold:
            found.append((start, "random", end))
    return found


def scan_secrets(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """All secrets of ``doc_id``, ``text`` rows: ``spans`` is an array of (start, kind, end), in code points, end exclusive.

    Spans stand in order of start, then kind.  A null or empty text has none.  The
    ordinary model learns from all documents; an empty table leaves it uniform.
    Rows are independent, so repeated ids and extra columns make no difference.
    The result has ``doc_id``, ``text`` and ``spans``.
    """
    ship_package(docs.sparkSession)
    ratio = log_ratio(transitions(random_strings()), identifier_counts(docs))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_bytes(frames, "text"):
            spans = []
            for text in rows["text"]:
                fixed = pattern_spans(text) if text else []
                every = fixed + random_spans(text, fixed, ratio, threshold) if text else []
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in sorted(every, key=lambda x: (x[0], KINDS.index(x[1])))])
            yield rows.assign(spans=spans)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_frames(docs.select("doc_id", "text"), run, f"doc_id {kind}, text string, spans array<struct<start: long, kind: string, end: long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", **settings) -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping spans become one mark.

    All rows and columns stay; ``n_chars``, where present, follows the new text.
    """
    ship_package(docs.sparkSession)
    ratio = log_ratio(transitions(random_strings()), identifier_counts(docs))
    threshold = settings.get("threshold", 0.7)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                fixed = pattern_spans(text)
                parts, at = [], 0
                for start, _, end in sorted(fixed + random_spans(text, fixed, ratio, threshold)):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where they stand."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), count("random"),
        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
