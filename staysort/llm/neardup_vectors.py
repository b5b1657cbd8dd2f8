"""Near-duplicate vectors by NN-descent.

A graph of approximate nearest neighbours starts from random-hyperplane leaves and
is refined by joining each vector's neighbours with one another.  A list that holds
nothing but near duplicates is too short, so the group that the links found so far
make counts as listed whole, and the nearest vectors outside it have a list of their
own.  Every link that joins two groups is kept.  The rounds end when one joins no more
groups and a brute-force audit of a fresh bounded sample finds no link between two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import staged, table
from staysort.llm.components import connected_components
from staysort.llm.simhash import Groups
from staysort.llm.vectors import matrix, usable
from staysort.session import ship_package

#: Neighbours per vector inside its group and outside, vectors per leaf of the starting graph, and leaves' trees.
NEIGHBOURS, LEAF, TREES = 8, 512, 3
#: Vectors of one group compared in one piece, and rows audited by brute force.
BLOCK, AUDIT = 256, 200
#: Links for the neighbour lists, and those that only say which groups belong together (``joins``).
LINKS = "a long, b long, likeness double, joins boolean"


def unit(embeddings: pd.Series, width: int) -> np.ndarray:
    rows = matrix(embeddings, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def reaches(value: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which cosines ``value`` of the rows ``a`` with the rows ``b`` are at least ``least``.

    Matrix products of other shapes may differ in their last digits, so those beside the
    threshold are summed again in one fixed order, and every task decides alike.
    """
    close = value >= least
    i, j = np.nonzero(np.abs(value - least) < 1e-12)
    close[i, j] = (a[i] * b[j]).sum(axis=1) >= least
    return close


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut anew so that none splits a group."""
    left = None
    for part in frames:
        part = part if left is None else pd.concat([left, part], ignore_index=True)
        if len(part):
            keys = part[key].to_numpy()
            cut = np.searchsorted(keys, keys[-1])
            if cut:
                yield part.iloc[:cut]
            left = part.iloc[cut:]
    if left is not None and len(left):
        yield left


def spanning(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Fewest links that hold together everything that the links ``a``, ``b`` do."""
    ids, at = np.unique(np.r_[a, b].astype(np.int64), return_inverse=True)
    groups = Groups(len(ids))
    groups.link(at[: len(a)], at[len(a) :])
    root = groups.roots(np.arange(len(ids)))
    found = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[found], "b": ids[root[found]], "likeness": 0.0, "joins": True})


def closest(ids: np.ndarray, rows: np.ndarray, group: np.ndarray, k: int, least: float) -> pd.DataFrame:
    """Links from each row to its ``k`` nearest inside its group and outside, and those that join groups."""
    value = rows @ rows.T
    np.fill_diagonal(value, -np.inf)
    same = group[:, None] == group[None]
    a, b = np.nonzero(reaches(value, rows, rows, least) & ~same)
    out, k = [spanning(ids[a], ids[b])], min(k, len(rows))
    for side in (same, ~same):
        near = np.where(side, value, -np.inf)
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        likeness = np.take_along_axis(near, at, axis=1)
        row, place = np.nonzero(likeness > -np.inf)
        out.append(pd.DataFrame({"a": ids[row], "b": ids[at[row, place]], "likeness": likeness[row, place], "joins": False}))
    return pd.concat(out, ignore_index=True)


def leaf_links(nodes: DataFrame, width: int, depth: int, seed: int, least: float) -> DataFrame:
    """Nearest neighbours within the leaves of some random-hyperplane trees.

    Leaves that hold too many rows, such as a dense cluster, are dealt out at random
    into pieces; the descent joins the pieces again.
    """

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(seed).normal(size=(TREES, width, depth))
        for part in frames:
            if len(part):
                rows = unit(part["embedding"], width)
                for tree in range(TREES):
                    leaf = ((rows @ planes[tree] > 0) @ (1 << np.arange(depth, dtype=np.int64))) if depth else np.zeros(len(rows), np.int64)
                    yield part.assign(tree=tree, leaf=leaf)

    dealt = staged(nodes.select("node", "label", "component", "embedding").mapInPandas(deal, "node long, label long, component long, embedding array<double>, tree int, leaf long"), "leaves")
    sizes = dealt.groupBy("tree", "label", "leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("pieces"))
    pieces = dealt.join(sizes, ["tree", "label", "leaf"]).withColumn("piece", F.pmod(F.xxhash64("node", "tree", F.lit(seed)), "pieces"))
    links = lambda rows: closest(rows["node"].to_numpy(np.int64), unit(rows["embedding"], width), rows["component"].to_numpy(np.int64), NEIGHBOURS, least)
    return pieces.select("tree", "label", "leaf", "piece", "node", "component", "embedding").groupBy("tree", "label", "leaf", "piece").applyInPandas(links, LINKS)


def best_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best distinct links of every vector inside its group and outside, the smaller id first where they tie."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    placed = links.join(of("a"), "a", "left").join(of("b"), "b", "left").withColumn("same", F.coalesce(F.col("a_group") == F.col("b_group"), F.lit(False)))
    ordered = F.array_sort(F.collect_set(F.struct((-F.col("likeness")).alias("far"), "b")))
    kept = placed.groupBy("a", "same").agg(F.slice(ordered, 1, NEIGHBOURS).alias("near"))
    return kept.select("a", "same", F.explode("near").alias("l")).select("a", F.col("l.b").alias("b"), (-F.col("l.far")).alias("likeness"), "same")


def descend(graph: DataFrame, nodes: DataFrame, width: int, least: float) -> DataFrame:
    """One round: compare the neighbours of each vector, in either direction, with one another.

    A vector that very many others have as their neighbour meets them in pieces.
    Returns links better than the worst of a full list, and those that join groups.
    """
    around = graph.select("a", "b").unionAll(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    counts = around.groupBy("a").agg(F.ceil(F.count("*") / (8 * NEIGHBOURS)).alias("pieces"))
    dealt = around.join(staged(counts, "hubs"), "a").withColumn("piece", F.pmod(F.xxhash64("b"), "pieces"))
    worst = lambda side: F.when(F.count_if(side) >= NEIGHBOURS, F.min(F.when(side, F.col("likeness"))))
    bars = graph.groupBy(F.col("a").alias("node")).agg(worst(F.col("same")).alias("inside"), worst(~F.col("same")).alias("outside"))
    known = nodes.join(bars, "node", "left").select(F.col("node").alias("b"), "component", "embedding", "inside", "outside")
    members = dealt.join(staged(known, "members"), "b")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for part in frames:
            part = part if left is None else pd.concat([left, part], ignore_index=True)
            if not len(part):
                continue
            key = part["a"].to_numpy(np.int64) * 1_000_003 + part["piece"].to_numpy(np.int64)
            cuts = np.flatnonzero(np.diff(key)) + 1
            done = cuts[-1] if len(cuts) else 0
            left = part.iloc[done:]
            yield from compare(part.iloc[:done], cuts[:-1])
        if left is not None and len(left):
            yield from compare(left, np.zeros(0, np.int64))

    def compare(part: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        if not len(part):
            return
        rows, ids, group = unit(part["embedding"], width), part["b"].to_numpy(np.int64), part["component"].to_numpy(np.int64)
        inside, outside = part["inside"].fillna(-2).to_numpy(float), part["outside"].fillna(-2).to_numpy(float)
        out, joins = [], []
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(part)]):
            value = rows[lo:hi] @ rows[lo:hi].T
            same = group[lo:hi, None] == group[None, lo:hi]
            a, b = np.nonzero(reaches(value, rows[lo:hi], rows[lo:hi], least) & ~same)
            joins.append((ids[lo + a], ids[lo + b]))
            a, b = np.nonzero(value > np.where(same, inside[lo:hi, None], outside[lo:hi, None]))
            apart = a != b
            a, b = a[apart], b[apart]
            out.append((ids[lo + a], ids[lo + b], value[a, b]))
        a, b, likeness = (np.concatenate(x) for x in zip(*out))
        found = pd.DataFrame({"a": a, "b": b, "likeness": likeness, "joins": False})
        yield found.drop_duplicates(["a", "b"])
        yield spanning(*(np.concatenate(x) for x in zip(*joins)))

    dealt = members.select("a", "piece", "b", "component", "embedding", "inside", "outside").repartition("a", "piece")
    return dealt.sortWithinPartitions("a", "piece").mapInPandas(run, LINKS)


def exact_links(nodes: DataFrame, groups: DataFrame, width: int, least: float) -> DataFrame:
    """For every vector of the groups that links made, how many rows of its group reach the threshold, itself and its copies included.

    Groups of up to ``BLOCK`` vectors are compared whole, many in one task.  Larger ones
    are cut into blocks of vectors in the same directions.  The centres and radii of two blocks
    show whether all of their pairs are links, or none; only the vectors of other pairs of blocks meet.
    """
    sized = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = nodes.join(groups, "node").join(staged(sized, "group-sizes"), "component").select("component", "size", "node", "copies", "embedding")
    found = "node long, links long"

    def small(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(frames, "component"):
            rows, copies, group = unit(part["embedding"], width), part["copies"].to_numpy(np.int64), part["component"].to_numpy(np.int64)
            links = [reaches(r @ r.T, r, r, least) @ c for r, c in ((rows[i:j], copies[i:j]) for i, j in spans(group))]
            yield pd.DataFrame({"node": part["node"], "links": np.concatenate(links)})

    whole = members.where(F.col("size") <= BLOCK).repartition("component").sortWithinPartitions("component").mapInPandas(small, found)
    large = staged(members.where(F.col("size") > BLOCK), "large-groups")
    return whole if large.isEmpty() else whole.unionAll(block_links(large, width, least))


def spans(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return list(zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(keys)].tolist()))


def block_links(members: DataFrame, width: int, least: float) -> DataFrame:
    """``exact_links`` for large groups, by pairs of blocks."""
    bits = F.ceil(F.log2(F.col("size") / BLOCK)).cast("int")

    def direct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(11).normal(size=(width, 30))
        for part in frames:
            if len(part):
                yield part.assign(side=(unit(part["embedding"], width) @ planes > 0) @ (1 << np.arange(30, dtype=np.int64)))

    sided = members.mapInPandas(direct, "component long, size long, node long, copies long, embedding array<double>, side long")
    sided = staged(sided.withColumn("side", F.col("side") % F.pow(F.lit(2), bits).cast("long")), "sides")
    counted = staged(sided.groupBy("component", "side").agg(F.ceil(F.count("*") / BLOCK).alias("pieces")), "side-sizes")
    block = F.col("side") * F.lit(1 << 32) + F.pmod(F.xxhash64("node"), "pieces")
    dealt = staged(sided.join(counted, ["component", "side"]).select("component", block.alias("block"), "node", "copies", "embedding"), "blocks")

    def outline(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(rows["embedding"], width)
        centre = vectors.mean(axis=0)
        size = np.sqrt((centre**2).sum())
        centre = centre / size if size > 1e-9 else vectors[0]
        radius = float(np.arccos(np.clip(vectors @ centre, -1, 1)).max())
        return pd.DataFrame({"component": rows["component"][:1], "block": rows["block"][:1], "radius": radius, "copies": rows["copies"].sum(), "centre": [centre]})

    outlines = staged(dealt.groupBy("component", "block").applyInPandas(outline, "component long, block long, radius double, copies long, centre array<double>"), "outlines")
    # The blocks of a very large group are themselves compared in sections.
    sections = staged(outlines.groupBy("component").agg(F.ceil(F.count("*") / 2048).cast("int").alias("sections")), "sections")
    placed = outlines.join(sections, "component").withColumn("own", F.pmod(F.xxhash64("block"), "sections").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("sections") - 1))
    left = placed.select("component", "block", "radius", "copies", "centre", F.col("own").alias("i"), other.alias("j"))
    right = placed.select("component", "block", "radius", "copies", "centre", other.alias("i"), F.col("own").alias("j"))
    right = right.toDF(*right.columns)  # columns of its own, so that the two sides can't be confused
    angle, slack = np.arccos(least), 1e-6

    def decide(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"component": [], "block": [], "other": [], "links": []})
        apart = np.arccos(np.clip(np.stack(a["centre"]) @ np.stack(b["centre"]).T, -1, 1))
        spread = a["radius"].to_numpy()[:, None] + b["radius"].to_numpy()[None] + slack
        sure = apart + spread < angle
        x, y = np.nonzero(~sure & (apart - spread <= angle))
        blocks, others = a["block"].to_numpy(np.int64), b["block"].to_numpy(np.int64)
        known = pd.DataFrame({"block": blocks, "other": None, "links": sure @ b["copies"].to_numpy(np.int64)})
        open_ = pd.DataFrame({"block": blocks[x], "other": others[y], "links": 0})
        return pd.concat([known.astype({"other": "Int64"}), open_.astype({"other": "Int64"})]).assign(component=a["component"].iloc[0])

    key = ["component", "i", "j"]
    decided = staged(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(decide, "component long, block long, other long, links long"), "block-pairs")
    known = decided.where("other is null").groupBy("component", "block").agg(F.sum("links").alias("links"))
    sure = dealt.join(known, ["component", "block"]).select("node", "links")
    pairs = decided.where("other is not null").select("component", "block", "other")
    one = dealt.join(pairs, ["component", "block"]).select("component", "block", "other", "node", "embedding")
    two = dealt.withColumnRenamed("block", "other").join(pairs, ["component", "other"]).select("component", "block", "other", "copies", "embedding")
    two = two.toDF(*two.columns)

    def count(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        x, y = unit(a["embedding"], width), unit(b["embedding"], width)
        return pd.DataFrame({"node": a["node"], "links": reaches(x @ y.T, x, y, least) @ b["copies"].to_numpy(np.int64)})

    key = ["component", "block", "other"]
    compared = one.groupBy(*key).cogroup(two.groupBy(*key)).applyInPandas(count, "node long, links long")
    return sure.unionAll(compared).groupBy("node").agg(F.sum("links").alias("links"))


def missed_links(nodes: DataFrame, width: int, least: float, seed: int) -> DataFrame:
    """Links between groups that a brute-force search finds for sampled vectors; half of these have a group already."""
    ordered = lambda rows: rows.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(AUDIT // 2).toPandas()
    sample = pd.concat([ordered(nodes), ordered(nodes.where("node <> component"))], ignore_index=True)
    asked = unit(sample["embedding"], width) if len(sample) else np.zeros((0, width))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in frames:
            if len(part) and len(sample):
                own = unit(part["embedding"], width)
                close = reaches(own @ asked.T, own, asked, least)
                close &= part["label"].to_numpy()[:, None] == sample["label"].to_numpy()[None]
                close &= part["component"].to_numpy()[:, None] != sample["component"].to_numpy()[None]
                a, b = np.nonzero(close)
                yield spanning(part["node"].to_numpy()[a], sample["node"].to_numpy()[b])

    return nodes.mapInPandas(run, LINKS)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` (whether it is that row).  A null
    label, a null ``vec_id`` or a vector that is null, zero or not finite links with
    nothing.  Equal vectors of a label are one node from the start, however many there
    are; shorter vectors end in zeros.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    fit = rows.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    nodes = staged(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    facts = nodes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"), F.count_distinct("label").alias("labels")).first()
    width = facts["width"] or 0
    depth = max(0, round(np.log2(max(facts["n"], 1) / max(facts["labels"], 1) / LEAF)))
    groups = nodes.select("node", F.col("node").alias("component")).limit(0)
    grouped = lambda: nodes.join(groups, "node", "left").select("node", "label", "embedding", F.coalesce("component", "node").alias("component"))
    near = lambda links: links.where("not joins").select("a", "b", "likeness")
    turn = 0
    found = staged(leaf_links(grouped(), width, depth, turn, least), "links-found")
    links = near(found)
    while True:
        joins = found.where("joins").select("a", "b")
        if not joins.isEmpty():
            groups = staged(connected_components(joins.unionAll(groups.toDF("a", "b"))), "vector-groups")
        graph = staged(best_links(links, groups), "graph")
        found, turn = staged(descend(graph, grouped(), width, least), "links-found"), turn + 1
        if found.where("joins").isEmpty():
            missed = staged(missed_links(grouped(), width, least, turn), "links-missed")
            if missed.isEmpty():
                break
            found = staged(found.unionAll(missed).unionAll(leaf_links(grouped(), width, depth, turn, least)), "links-found")
        links = graph.select("a", "b", "likeness").unionAll(near(found))
    counted = nodes.join(exact_links(nodes, groups, width, least), "node", "left").join(groups, "node", "left")
    counted = counted.select("label", "embedding", (F.greatest(F.coalesce("links", "copies"), "copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    marked = rows.withColumn("fit", usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    joined = marked.where("fit").join(staged(counted, "vector-links"), ["label", "embedding"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = marked.where("not fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
