"""Mixing sources to target weights along a training curriculum.

Each source gets a token target and a weight schedule over training time
``t`` in [0, 1].  The integral of the schedule is the source's cumulative token
demand; inverting it turns a document's place in its source into the moment at
which training reaches it.  Sorting by that moment gives the training order.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysort.llm.common import WORD, staged

#: Parts of the ids' hash range per source; the running token count of one part is a sort of its own.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_epochs: float) -> DataFrame:
    """Token target of every source from its size, one row per source.

    Sources in code-point order (a null source last) take the weights in turn and
    share ``budget`` times all tokens.  A target stops at ``max_epochs`` times the
    source's size; what is left over is shared by weight among the others until
    none is above its limit.  In the order of limit over weight the sources at
    their limit come first, so running sums find the common level directly.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("place") % len(weights)])
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(onward))
    limited = F.col("limit_level") <= F.col("level")
    level = F.max(F.when(~limited, F.col("level"))).over(everything)
    return levelled.select(
        "source", "place", "source_size", F.when(limited, F.col("limit")).otherwise(F.col("weight") * level).alias("target")
    )


def moment(share: Column, lean: Column) -> Column:
    """When a source has used ``share`` of its target, if its weight falls from 1 + lean to 1 - lean.

    The demand up to t is (1 + lean) t - lean t^2; this is its inverse.
    """
    start = 1 + lean
    root = F.sqrt(F.greatest(start * start - 4 * lean * share, F.lit(0.0)))
    return F.when(lean == 0, share).otherwise((start - root) / F.when(lean != 0, 2 * lean))


def mixture_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: int = 2,
    leans: Sequence[float] = (0.5, 0.0, -0.5),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Which documents a mix takes, how often, and when.

    ``docs`` has ``doc_id``, ``text`` and ``source``; of its other columns those in ``keep`` come first in the result.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words, 0 for a
    null or empty text), ``source_size``, ``target``, ``positions`` (one training
    moment per copy taken, empty if the mix leaves the document out) and ``taken``
    (words over all copies).  Documents come in an order drawn from their id's
    hash and are taken whole: a copy counts if its middle lies before the target,
    so a source misses its target by half a document at most.  Equal ids keep a
    fixed order by size.  An empty table gives an empty plan.

    A source may hold most rows: its running token count is built from the totals
    of hash parts and a running count inside each part.
    """
    sized = staged(
        docs.select(
            *keep,
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("draw"),
        ).withColumn("part", F.pmod("draw", F.lit(PARTS))),
        "mix-sizes",
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, budget, max_epochs)
    up_to_part = Window.partitionBy("source").orderBy("part")
    starts = parts.select("source", "part", (F.sum("part_size").over(up_to_part) - F.col("part_size")).alias("part_start"))
    starts = starts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select("p.*", "place", "source_size", "target")
    inside = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    joined = (
        placed.alias("d")
        .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.part") == F.col("s.part")))
        .select(*[f"d.{c}" for c in keep], "d.doc_id", "d.source", "size", "source_size", "target", "place", (F.col("part_start") + F.col("inside") + F.col("size") / 2).alias("middle"))
    )
    lean = F.array(*[F.lit(float(x)) for x in leans])[F.col("place") % len(leans)]
    copies = [F.col("middle") + epoch * F.col("source_size") for epoch in range(int(max_epochs))]
    positions = F.array(*[F.when(at < F.col("target"), moment(at / F.when(F.col("target") > 0, F.col("target")), lean)) for at in copies])
    return joined.select(
        *keep, "doc_id", "source", "size", "source_size", "target", F.array_compact(positions).alias("positions")
    ).withColumn("taken", F.col("size") * F.size("positions"))


def mix_documents(docs: DataFrame, position: str | None = None, **settings) -> DataFrame:
    """The mix itself: whole documents with all their columns, one row per copy taken, in training order.

    Each row has a plan of its own, whether its ``doc_id`` is missing, repeated or neither.
    ``position`` names a further column for the training moment (0 to 1), for
    tables whose order is lost once they are written.  An empty table stays empty.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "mix-rows")
    plan = mixture_plan(rows.select("row", *[F.col("doc")[c].alias(c) for c in ("doc_id", "text", "source")]), keep=["row"], **settings)
    mixed = rows.join(plan.select("row", F.explode("positions").alias("moment")), "row").orderBy("moment", "row")
    return mixed.select("doc.*", *([F.col("moment").alias(position)] if position else []))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words a 5:2:1 mix of 150% of all words takes, in training order."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return (
        mixture_plan(docs)
        .withColumn("first_position", F.get("positions", F.lit(0)))
        .select("doc_id", "size", "source_size", "target", "taken", "first_position")
        .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
    )
