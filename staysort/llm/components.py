"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysort.llm.common import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node that the links ``a``, ``b`` mention.

    Direction, repeats and links of a node to itself don't matter.  Each round
    hangs the larger neighbours of every node below its smallest neighbour, then
    the smaller ones likewise; the rounds end when every node hangs directly below
    its component's smallest node.  Their number grows with the logarithm of the
    component size.  Each round is written to the shared folder.  The smallest
    neighbours are a table of their own, so that Spark can split a node that very
    many links meet.
    """
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "lowest")
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = larger.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        hung = below.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = staged(hung.where("a <> b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
