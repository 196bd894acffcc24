"""Connected components of a graph of any size, from its edges.

Each round contracts the graph: every vertex joins the one that comes first in
some order among those at most two edges away, and the edges between the merged
groups form the next round's smaller graph. A star closes at once, whichever of
its vertices comes first. Every other round takes a new pseudo-random order, so
rounds grow with the logarithm of the graph's size, not with its longest path;
the rounds between take the vertices' own order. Every round is written as a table
in the shared job folder, so a lost executor costs at most one round and a
vertex with very many edges is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex with an edge, from undirected (src, dst).

    ``component`` is the smallest vertex reachable from v, v included. Edges
    with a null end are ignored; a vertex that only has an edge to itself is
    a component of its own.
    """
    edges = stored(
        edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(), "edges"
    )
    loops = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    left = edges.where(F.col("src") != F.col("dst"))
    merges: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.select("dst", "src"))
        salt = F.lit(len(merges))
        order = lambda end: F.struct((F.xxhash64(end, salt) if len(merges) % 2 else F.lit(0)).alias("order"), F.col(end).alias("to"))
        near = both.groupBy("src").agg(F.min(order("dst")).alias("first")).select(F.col("src").alias("dst"), F.least("first", order("src")).alias("first"))
        merge = stored(both.join(near, "dst").groupBy(F.col("src").alias("v")).agg(F.min("first")["to"].alias("to")), "merge")
        ends = left
        for end in ("src", "dst"):
            ends = ends.join(merge.withColumnRenamed("v", end), end).drop(end).withColumnRenamed("to", end)
        left = stored(ends.where(F.col("src") != F.col("dst")).distinct(), "edges")
        merges.append(merge)
    if not merges:
        return loops.select("v", F.col("v").alias("component"))
    final = merges.pop()
    while merges:
        later = final.select(F.col("v").alias("to"), F.col("to").alias("last"))
        final = merges.pop().join(later, "to", "left").select("v", F.coalesce("last", "to").alias("to"))
    final = stored(final, "groups")
    names = stored(final.groupBy("to").agg(F.min("v").alias("component")), "names")
    found = final.join(names, "to").select("v", "component")
    return loops.join(found, "v", "left").select("v", F.coalesce("component", "v").alias("component"))
