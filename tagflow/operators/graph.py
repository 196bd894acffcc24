"""Algorithms on the co-occurrence graph of popular hashtags.

The graph comes from the (tag, related_tag) pairs: vertices are the tags
that have pairs, and an undirected edge joins two tags that share a row.
Pairs already hold both directions and every tag's self-pair.

Every algorithm is an iteration of joins and aggregates over edge and vertex
DataFrames, so it scales with the graph rather than with one machine. Each
round's result is materialised (``checkpoint`` into the shared checkpoint
folder every few rounds, ``persist`` in between) so the lineage stays short
and a lost executor recomputes at most a few rounds. The driver only sees
one number per round: how many vertices changed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators import components

CHECKPOINT_EVERY = 4
#: Edges that meet in one task to find triangles, and paths of two edges looked at together.
GROUP_EDGES, WEDGES = 2_000_000, 1 << 21


class NotSettled(RuntimeError):
    """An iteration passed its safety limit before it settled."""


class _Rounds:
    """Keeps each round's DataFrame materialised and the lineage short.

    ``settle`` marks the new round for caching (or checkpoints it, every few
    rounds); the caller's next action on it, the count of changed vertices,
    fills the cache, and only then is the previous round released, so no
    round is ever recomputed from the start.
    """

    def __init__(self, checkpoint_every: int = CHECKPOINT_EVERY):
        self.every = checkpoint_every
        self.round = 0
        self.current: DataFrame | None = None
        self.previous: DataFrame | None = None

    def settle(self, df: DataFrame) -> DataFrame:
        self.round += 1
        if self.round % self.every == 0:
            settled = df.checkpoint(eager=True)
        else:
            settled = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.previous, self.current = self.current, settled
        return settled

    def release_previous(self) -> None:
        """Call after an action on the current round has materialised it."""
        if self.previous is not None:
            self.previous.unpersist()
            self.previous = None


def edges_of(pairs: DataFrame) -> DataFrame:
    """(src, dst) directed both ways, self-pairs included, from (tag, related_tag)."""
    return pairs.select(F.col("tag").alias("src"), F.col("related_tag").alias("dst"))


def vertices_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("tag").alias("v")).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """Edges without self-loops."""
    return edges.where(F.col("src") != F.col("dst"))


# Connected components -------------------------------------------------------------


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(v, component): component is the smallest vertex name reachable from v."""
    found = components.connected_components(edges)
    return vertices.join(found, "v", "left").select("v", F.coalesce("component", "v").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """(v, component, size) with the number of vertices in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("v", "component", "size")


# Breadth-first distances ------------------------------------------------------------


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """(v, hops): least number of edges from ``source``; unreachable vertices absent."""
    rounds = _Rounds()
    reached = edges.where(F.col("src") == F.lit(source)).select(F.col("src").alias("v")).distinct()
    reached = rounds.settle(reached.select("v", F.lit(0).alias("hops")))
    frontier_size = reached.count()
    depth = 0
    while frontier_size > 0:
        frontier = reached.where(F.col("hops") == depth).select(F.col("v").alias("src"))
        nxt = (
            edges.join(frontier, "src")
            .select(F.col("dst").alias("v"))
            .distinct()
            .join(reached.select("v"), "v", "left_anti")
        )
        depth += 1
        reached = rounds.settle(reached.unionByName(nxt.select("v", F.lit(depth).alias("hops"))))
        frontier_size = reached.where(F.col("hops") == depth).count()
        rounds.release_previous()
    return reached.select("v", F.col("hops").cast("int").alias("hops"))


# Core numbers -----------------------------------------------------------------------


def _h_index(values_desc: Column) -> Column:
    """Largest h such that h values are at least h, from (value, times) structs
    sorted by value, descending: the maximum over the list of
    min(value, number of values at least as large)."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h"))
    return F.aggregate(
        values_desc,
        start,
        lambda acc, x: F.struct(
            (acc["seen"] + x["times"]).alias("seen"),
            F.greatest(acc["h"], F.least(x["value"].cast("long"), acc["seen"] + x["times"])).alias("h"),
        ),
        lambda acc: acc["h"],
    )


def core_numbers(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(v, core): the largest k whose k-core holds v; 0 for a vertex without neighbours.

    Starts from each vertex's degree and repeatedly lowers it to the h-index
    of its neighbours' values; the fixed point is the core number. Each
    vertex gathers its neighbours' values as (value, times) pairs, counted
    map-side first. Values never exceed degrees, and a graph with E edges
    has at most about 2 * sqrt(E) distinct degrees, so even a hub joined to
    every other vertex holds a short list.
    """
    plain = simple_edges(edges)
    degrees = plain.groupBy("src").agg(F.count(F.lit(1)).alias("core")).withColumnRenamed("src", "v")
    rounds = _Rounds()
    est = rounds.settle(
        vertices.join(degrees, "v", "left").select("v", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    )
    while True:
        gathered = (
            plain.join(est.withColumnRenamed("v", "dst").withColumnRenamed("core", "value"), "dst")
            .groupBy("src", "value")
            .agg(F.count(F.lit(1)).alias("times"))
            .groupBy("src")
            .agg(F.sort_array(F.collect_list(F.struct("value", "times")), asc=False).alias("ncs"))
        )
        updated = est.join(gathered.withColumnRenamed("src", "v"), "v", "left").select(
            "v",
            F.least(F.col("core"), F.coalesce(_h_index(F.col("ncs")), F.lit(0))).cast("int").alias("core"),
            F.col("core").alias("_old"),
        )
        updated = rounds.settle(updated)
        changed = updated.where(F.col("core") != F.col("_old")).count()
        rounds.release_previous()
        est = updated.select("v", "core")
        if changed == 0:
            return est


# Triangles --------------------------------------------------------------------------


def _triangles_within(table: pa.Table) -> pa.Table:
    """(h, triangles) of one group of three blocks, from its edges (x, y, bx, by, blocks)."""
    x, y, bx, by = (table.column(c).to_numpy() for c in ("x", "y", "bx", "by"))
    ids, first, ends = np.unique(np.concatenate((x, y)), return_index=True, return_inverse=True)
    n, block = len(ids), np.concatenate((bx, by))[first]
    order = np.argsort(np.bincount(ends, minlength=n), kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    ends, ids, block = rank[ends].reshape(2, -1), ids[order], block[order]
    edges = np.unique(ends.min(axis=0) * n + ends.max(axis=0))
    low, high = edges // n, edges % n
    # Every edge meets the later edges of its lower end.
    partners = np.searchsorted(low, low, "right") - np.arange(len(low)) - 1
    upto = np.concatenate(([0], np.cumsum(partners)))
    uniform = len(set(table.column("blocks")[0].as_py())) == 1
    found, start = np.zeros(n, np.int64), 0
    while start < len(low):
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] + WEDGES, "right")) - 1)
        one = np.repeat(np.arange(start, stop), partners[start:stop])
        other = one + 1 + np.arange(len(one)) - (upto[one] - upto[start])
        third = high[one] * n + high[other]
        closed = edges[np.minimum(np.searchsorted(edges, third), len(edges) - 1)] == third
        corners = np.array([low[one[closed]], high[one[closed]], high[other[closed]]])
        if not uniform:  # triangles inside one block are counted in that block's own group
            p, q, r = block[corners]
            corners = corners[:, (p != q) | (q != r)]
        found += np.bincount(corners.ravel(), minlength=n)
        start = stop
    return pa.table({"h": ids, "triangles": found})


def triangle_counts(edges: DataFrame, vertices: DataFrame, group_edges: int = GROUP_EDGES) -> DataFrame:
    """(v, triangles): triangles of three distinct, pairwise joined vertices holding v.

    Vertices are dealt over blocks by hash, and every group of three blocks gets
    the edges between them, about ``group_edges`` at most. So each edge is moved
    once per block, and paths of two edges, of which there may be far more than
    edges, are only ever looked at inside a task. There, edges lead from the vertex
    of lower degree to that of higher, so that a hub has few paths of its own.
    """
    plain = edges.where(F.col("src") < F.col("dst")).select(F.xxhash64("src").alias("x"), F.xxhash64("dst").alias("y"))
    blocks = max(4, math.ceil(math.sqrt(6 * plain.count() / group_edges)))
    dealt = plain.withColumns({"bx": F.pmod("x", F.lit(blocks)), "by": F.pmod("y", F.lit(blocks))})
    dealt = dealt.withColumn("third", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    groups = dealt.select("x", "y", "bx", "by", F.sort_array(F.array("bx", "by", "third")).alias("blocks")).groupBy("blocks")
    counts = groups.applyInArrow(_triangles_within, "h long, triangles long").groupBy("h").agg(F.sum("triangles").alias("triangles"))
    return vertices.join(counts, F.xxhash64("v") == F.col("h"), "left").select("v", F.coalesce("triangles", F.lit(0)).alias("triangles"))


# PageRank ---------------------------------------------------------------------------


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int | None = None) -> DataFrame:
    """(v, rank) solving rank(v) = (1 - d) / N + d * sum(rank(u) / deg(u)) over u linked to v.

    ``edges`` carry every link (src -> dst), self-links included, and each
    vertex's degree is its number of links. Power iteration starts from the
    uniform vector, which already gives each connected component its final
    total mass, and stops when no rank moves by more than ``tolerance``
    times the teleport share (1 - d) / N, the smallest rank possible; the
    remaining error is then below about 6 * tolerance relative to any rank.
    Errors shrink by the factor ``damping`` a round, which bounds the rounds;
    ``max_rounds`` sets another limit. Passing it raises ``NotSettled``.
    """
    if max_rounds is None:
        max_rounds = 100 + int(4 * (math.log(max(1.0, 1 / tolerance)) + 50) / -math.log(damping)) if damping > 0 else 2
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("rank"))
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("deg"))
    links = edges.join(degree, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    base = (1.0 - damping) / n
    rounds = _Rounds()
    ranks = rounds.settle(vertices.select("v", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_rounds):
        contrib = (
            links.join(ranks.withColumnRenamed("v", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
            .withColumnRenamed("dst", "v")
        )
        updated = ranks.join(contrib, "v", "left").select(
            "v",
            (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        updated = rounds.settle(updated)
        delta = updated.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        rounds.release_previous()
        ranks = updated.select("v", "rank")
        if delta is None or delta <= tolerance * base:
            links.unpersist()
            return ranks
    raise NotSettled(f"ranks still move by {delta} after {max_rounds} rounds")


# Label propagation ---------------------------------------------------------------


def label_propagation(edges: DataFrame, vertices: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(v, community): every vertex takes the label most common among its neighbours.

    Its own label counts half a neighbour's. Ties go to the label it has, then to
    the first in a pseudo-random order of that round. Half of the
    vertices, by a hash that changes every round, vote at a time, so that
    neighbours do not swap labels for ever. It ends when a vote of all would
    change nothing; passing ``max_rounds`` raises ``NotSettled``. A vertex
    without neighbours keeps its own name.
    """
    plain = simple_edges(edges).union(vertices.select("v", "v")).distinct()
    rounds = _Rounds()
    labels = rounds.settle(vertices.select("v", F.col("v").alias("label")))
    for number in range(max_rounds):
        votes = (
            plain.join(labels.withColumnRenamed("v", "dst"), "dst")
            .groupBy("src", "label")
            .agg(F.sum(F.when(F.col("src") == F.col("dst"), 0.5).otherwise(1.0)).alias("votes"))
            .join(labels.select(F.col("v").alias("src"), F.col("label").alias("own")), "src")
        )
        order = F.struct((-F.col("votes")).alias("few"), (F.col("label") != F.col("own")).alias("other"), F.xxhash64("label", F.lit(number)), "label")
        best = votes.groupBy(F.col("src").alias("v")).agg(F.min(order)["label"].alias("best"))
        voting = F.pmod(F.xxhash64("v", F.lit(number)), F.lit(2)) == 0
        updated = rounds.settle(
            labels.join(best, "v").select(
                "v", F.when(voting, F.col("best")).otherwise(F.col("label")).alias("label"),
                (F.col("best") != F.col("label")).alias("_moves"),
            )
        )
        moves = updated.where("_moves").count()
        rounds.release_previous()
        labels = updated.select("v", "label")
        if moves == 0:
            return labels.withColumnRenamed("label", "community")
    raise NotSettled(f"{moves} vertices still change their label after {max_rounds} rounds")
