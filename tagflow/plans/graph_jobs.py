"""Jobs on the co-occurrence graph of popular hashtags in the posts table.

The graph is that of the hashtag pairs: popular raw tags that share a post,
every tag paired with itself. Iterative jobs keep their rounds under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import graph as G
from tagflow.operators import hashtags as H
from tagflow.plans.hashtag_jobs import hashtag_pairs
from tagflow.session import checkpoint_root

MIN_COUNT = H.DEFAULT_MIN_COUNT


def _graph(spark: SparkSession, tables_dir: str, min_count: int):
    checkpoint_root(spark)
    pairs = hashtag_pairs(spark, tables_dir, min_count).checkpoint(eager=True)
    return G.edges_of(pairs), G.vertices_of(pairs)


def hashtag_components(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, component, size): connected components, named by their smallest tag."""
    edges, vertices = _graph(spark, tables_dir, min_count)
    comps = G.component_sizes(G.connected_components(edges, vertices))
    return comps.select(F.col("v").alias("tag"), "component", F.col("size").cast("long").alias("size"))


def hashtag_hop_distance(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                         source: str = "StormWatch") -> DataFrame:
    """(tag, hops) from ``source`` to every reachable popular tag."""
    edges, _ = _graph(spark, tables_dir, min_count)
    return G.hop_distances(edges, source).select(F.col("v").alias("tag"), "hops")


def hashtag_core_numbers(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, core): core number of every popular tag (self-links ignored)."""
    edges, vertices = _graph(spark, tables_dir, min_count)
    return G.core_numbers(edges, vertices).select(F.col("v").alias("tag"), F.col("core").cast("int"))


def hashtag_triangle_counts(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, triangles): triangles of distinct co-occurring popular tags holding each tag."""
    edges, vertices = _graph(spark, tables_dir, min_count)
    tri = G.triangle_counts(edges, vertices)
    return tri.select(F.col("v").alias("tag"), F.col("triangles").cast("long"))


def hashtag_pagerank(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                     damping: float = 0.85) -> DataFrame:
    """(tag, rank): PageRank over the related lists, self-links included."""
    edges, vertices = _graph(spark, tables_dir, min_count)
    return G.pagerank(edges, vertices, damping).select(F.col("v").alias("tag"), "rank")


def hashtag_label_propagation(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, community, size): communities found by label propagation."""
    edges, vertices = _graph(spark, tables_dir, min_count)
    comms = G.label_propagation(edges, vertices)
    sizes = comms.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return comms.join(sizes, "community").select(F.col("v").alias("tag"), "community", "size")


