"""Fill-in-the-middle training texts: a document is cut twice and its middle moved to the end.

A model then learns to write a passage from what stands before and after it.  Cuts
fall between tokens (a word with the white space before it), so the tokens of a text
have to be counted first.  Corpora repeat themselves: a rolling hash divides a text
into chunks at places that depend on nothing but the characters there, so a shared
passage gives the same chunks wherever it stands.  What counting needs to know about a
chunk is remembered by its content, and the sums over the chunks of a document say in
which of them a cut lies.
"""

from __future__ import annotations

import re
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import WORD, table
from staysort.session import ship_package

SPACE = " \t\n\x0b\x0c\r"
#: Where the prefix, suffix and middle of a rearranged text begin.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: The rolling hash covers this many characters (a power of two); one hash in ``CHUNK`` ends a chunk.
REACH = 16
CHUNK = 512
#: A chunk without such a place ends here, so that none grows without bound.
LONGEST = 16_384
FACTOR = 0x9E3779B1
WORDS = re.compile(WORD)


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end, in characters.

    The hash of the last ``REACH`` characters is built from those of half as many,
    for all places at once.
    """
    n = len(text)
    if n <= CHUNK:
        return [n] if n else []
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(FACTOR)
    rolling ^= rolling >> np.uint32(15)
    reach = 1
    while reach < REACH:
        weight = np.uint32(pow(FACTOR, reach, 1 << 32))
        longer = rolling.copy()
        longer[reach:] += rolling[:-reach] * weight
        rolling, reach = longer, 2 * reach
    rolling ^= rolling >> np.uint32(16)
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolling[REACH:] % np.uint32(CHUNK) == 0) + REACH + 1).tolist(), n]:
        ends += range(last + LONGEST, end, LONGEST)
        if end > last:
            ends.append(end)
        last = end
    return ends


class Summary(NamedTuple):
    """What a text's token count needs to know of one chunk."""

    words: int
    opens: bool  # begins within or at the start of a word
    closes: bool  # ends within or at the end of a word


class Summaries(dict):
    """Chunk summaries by content, up to a bounded number of chunks; equal hashes of different chunks do no harm."""

    def __init__(self, most: int = 50_000):
        super().__init__()
        self.most = most

    def __missing__(self, chunk: str) -> Summary:
        if len(self) >= self.most:
            self.clear()
        count = len(chunk.encode("utf-8", "surrogatepass").split())
        value = self[chunk] = Summary(count, chunk[0] not in SPACE, chunk[-1] not in SPACE)
        return value


class Tokens:
    """The tokens of one text: how many there are, and where the n-th ends."""

    def __init__(self, text: str, known: Summaries):
        self.text, self.ends = text, chunk_ends(text)
        starts = [0, *self.ends]
        chunks = [known[text[a:b]] for a, b in zip(starts, self.ends)]
        # A word that runs on into the next chunk ends there, not here.
        runs_on = [a.closes and b.opens for a, b in zip(chunks, chunks[1:])]
        self.upto = np.cumsum([c.words - on for c, on in zip(chunks, [*runs_on, False])]) if chunks else np.zeros(0, int)
        self.words = int(self.upto[-1]) if chunks else 0
        self.count = self.words + (bool(chunks) and not chunks[-1].closes)

    def end_of(self, number: int) -> int:
        """Characters up to the end of token ``number``, counted from 1; white space at the end of a text is its last token."""
        if number == 0:
            return 0
        if number > self.words:
            return len(self.text)
        at = int(np.searchsorted(self.upto, number))
        start = self.ends[at - 1] if at else 0
        inside = number - (int(self.upto[at - 1]) if at else 0)
        return start + next(islice(WORDS.finditer(self.text[start : self.ends[at]]), inside - 1, None)).end()


def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Per text its number of tokens, and the characters before and between the two cuts that the draws name."""
    known, out = Summaries(), []
    for text, a, b in zip(texts, first, second):
        tokens = Tokens(text, known)
        a, b = sorted((a % (tokens.count + 1), b % (tokens.count + 1)))
        prefix = tokens.end_of(a)
        out.append((tokens.count, prefix, tokens.end_of(b) - prefix))
    return pd.DataFrame(out, columns=["tokens", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``share`` percent of the texts; of these, ``suffix_first`` percent begin with their suffix.

    ``docs`` has ``doc_id`` and ``text``; extra columns are ignored.  Returns for every row
    ``doc_id``, ``tokens``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null in plain rows) and ``output``.  Which texts are rearranged, and where
    they are cut, hangs on ``seed`` and ``doc_id`` alone: rows that repeat an id are
    cut after the same draws, and a missing id draws like an empty one.  A null text
    counts as empty.  Empty texts, and texts that contain a marker, stay plain.
    """
    ship_package(docs.sparkSession)
    cut = F.pandas_udf(cuts, "tokens long, prefix_chars long, middle_chars long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.col("text")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (draw(2) % 100 >= share), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({"form": form, "cuts": cut("text", draw(0), draw(1))})
    start, length = F.col("cuts.prefix_chars").cast("int"), F.col("cuts.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, length)
    suffix = F.substring(text, start + length + 1, F.length(text))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    changed = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cuts.tokens", "form",
        F.when(changed, F.col("cuts.prefix_chars")).alias("prefix_chars"),
        F.when(changed, F.col("cuts.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(form: str = "form", output: str = "output") -> Column:
    """The text that a rearranged one was made from: its parts lie between the markers, which occur once each."""
    text, kind = F.col(output), F.col(form)
    middle = F.substring_index(text, MIDDLE, -1)
    front = F.substring_index(text, MIDDLE, 1)
    first = lambda mark: F.substring(F.substring_index(front, mark, 1), F.lit(4), F.length(front))
    last = lambda mark: F.substring_index(front, mark, -1)
    return (
        F.when(kind == "plain", text)
        .when(kind == "psm", F.concat(first(SUFFIX), middle, last(SUFFIX)))
        .otherwise(F.concat(last(PREFIX), middle, first(PREFIX)))
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents rearranged: how each was cut, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
