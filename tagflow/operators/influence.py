"""Directed graphs of accounts: whose posts spread, and who reach one another by mentions.

Graphs are iterated with joins; every round is written to the shared job folder
or kept in executors' memory, and the driver sees a number a round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators.graph import NotSettled, _Rounds
from tagflow.session import checkpoint_root, stored

#: A repost begins with the name of the account that wrote the post.
REPOST = r"^[ \t\n\x0B\f\r]*RT @([A-Za-z0-9_]+):"
#: An account name after an '@' that does not itself follow a name's character.
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
DAMPING = 0.85
#: Steps of an iteration between two looks at its progress, and looks after which ranks are given up.
STEPS, MAX_ROUNDS = 4, 500


def repost_weights(posts: DataFrame) -> DataFrame:
    """(src, dst, weight): how many distinct posts ``src`` reposted of ``dst``, itself aside."""
    reposts = posts.where("screen_name is not null").select(
        F.col("screen_name").alias("src"), F.regexp_extract("text", REPOST, 1).alias("dst"), "status_id"
    ).where("dst != '' and src != dst")
    return reposts.distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def influence_ranks(weights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """(v, rank) on a directed graph with weighted links (src, dst, weight); ranks sum to 1.

    An account passes its rank on by the shares of its links; the rank of those
    that link to nobody is spread over all. That is the solution x of
    x(v) = 1 + damping * sum(x(u) * share(u, v)), divided by its total, so the
    rounds need no total. Each step adds what arrived in the step before and sends it on.
    Once at most ``tolerance`` arrives anywhere, all that is still to come is at
    most ``tolerance`` times x.
    """
    checkpoint_root(weights.sparkSession)
    out = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = stored(weights.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")), "links")
    vertices = shares.select(F.col("src").alias("v")).union(shares.select("dst")).distinct()
    # A vertex keeps its rank over a link to itself, without a share.
    links = stored(shares.unionByName(vertices.select(F.col("v").alias("src"), F.col("v").alias("dst"), F.lit(None).cast("double").alias("share"))), "links")
    rounds = _Rounds()
    state = rounds.settle(vertices.select("v", F.lit(1.0).alias("rank"), F.lit(1.0).alias("arrived")))
    own = F.col("share").isNull()
    for _ in range(MAX_ROUNDS):
        for _ in range(STEPS):
            sent = links.join(state.withColumnRenamed("v", "src"), "src").select(
                F.col("dst").alias("v"), F.when(own, F.col("rank")).otherwise(0.0).alias("rank"),
                F.when(own, 0.0).otherwise(F.col("arrived") * F.col("share") * damping).alias("arrived"),
            )
            state = sent.groupBy("v").agg(F.sum(F.col("rank") + F.col("arrived")).alias("rank"), F.sum("arrived").alias("arrived"))
        state = rounds.settle(state)
        most, total = state.agg(F.max("arrived"), F.sum("rank")).first()
        rounds.release_previous()
        if most is None or most <= tolerance:
            return state.select("v", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))
    raise NotSettled(f"ranks still move by {most}")


def account_influence_rank(posts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(screen_name, rank) of every account that reposts others or is reposted."""
    return influence_ranks(repost_weights(posts), damping).withColumnRenamed("v", "screen_name")


# Circles -----------------------------------------------------------------------


def mention_links(posts: DataFrame) -> DataFrame:
    """Distinct (src, dst): ``src`` mentions ``dst``, itself aside."""
    named = posts.where("screen_name is not null")
    links = named.select(F.col("screen_name").alias("src"), F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("dst"))
    return links.where("src != dst").distinct()


def _trimmed(links: DataFrame) -> DataFrame:
    """Links less those from vertices that nothing reaches or to vertices that reach nothing."""
    into, out = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
    return links.join(into, "src", "left_semi").join(out, "dst", "left_semi")


def _spread(values: DataFrame, links: DataFrame, combine: Callable[[str], Column]) -> DataFrame:
    """(v, value) once every vertex has ``combine`` of its own value and of all that reach it."""
    # A vertex keeps its value over a link to itself.
    links = stored(links.select("src", "dst").union(values.select("v", "v")), "links")
    rounds = _Rounds()
    values = rounds.settle(values)
    while True:
        new = values
        for _ in range(STEPS):
            new = links.join(new.withColumnRenamed("v", "src"), "src").groupBy(F.col("dst").alias("v")).agg(combine("value").alias("value"))
        new = rounds.settle(new)
        settled = new.join(values.withColumnRenamed("value", "old"), "v").where("value != old").isEmpty()
        rounds.release_previous()
        values = new
        if settled:
            return values


def _numbered(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(v, name) with a number for every vertex, busiest first, and the links between numbers.

    Numbers compare and combine faster than names. A vertex is as busy as the
    smaller of its numbers of links in and out.
    """
    ends = links.select(F.col("src").alias("name"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("dst", F.lit(0), F.lit(1))
    )
    busy = ends.groupBy("name").agg(F.least(F.sum("out"), F.sum("into")).alias("busy"))
    order = [F.col("busy").desc(), F.col("name")]
    ranked = busy.repartitionByRange(*order).sortWithinPartitions(*order)
    names = stored(ranked.select(F.monotonically_increasing_id().alias("v"), "name"), "vertices")
    for end in ("src", "dst"):
        links = links.join(names.select(F.col("v").alias(f"{end}_v"), F.col("name").alias(end)), end)
    return names, stored(links.select(F.col("src_v").alias("src"), F.col("dst_v").alias("dst")), "links")


def circles(links: DataFrame) -> DataFrame:
    """(v, circle) of vertices of a directed graph (src, dst): all that share a circle with another one, and some alone in theirs.

    Two vertices share a circle when each reaches the other. ``circle`` is the
    smallest of its vertices. Every vertex takes the busiest one that reaches it; those
    that reach that one in turn are its circle, so the first look finds the large circle that most
    such graphs have. Circles
    found are taken out, as are links between vertices that took different ones, which no
    circle crosses, and the rest goes on.
    """
    checkpoint_root(links.sparkSession)
    names, left = _numbered(stored(_trimmed(_trimmed(links)), "links"))
    found: DataFrame | None = None
    while not left.isEmpty():
        vertices = left.select(F.col("src").alias("v")).union(left.select("dst")).distinct()
        first = _spread(vertices.select("v", F.col("v").alias("value")), left, F.min)
        ends = lambda end: first.select(F.col("v").alias(end), F.col("value").alias(f"{end}_first"))
        inside = stored(left.join(ends("src"), "src").join(ends("dst"), "dst").where("src_first = dst_first"), "links")
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        reached = _spread(first.select("v", (F.col("v") == F.col("value")).cast("int").alias("value")), back, F.max)
        own = stored(first.join(reached.where("value = 1").select("v"), "v", "left_semi"), "circles")
        found = own if found is None else found.unionByName(own)
        gone = own.select("v")
        rest = inside.select("src", "dst").join(gone.withColumnRenamed("v", "src"), "src", "left_anti")
        left = stored(_trimmed(_trimmed(rest.join(gone.withColumnRenamed("v", "dst"), "dst", "left_anti"))), "links")
    if found is None:
        return links.select(F.col("src").alias("v"), F.col("dst").alias("circle")).where(F.lit(False))
    named = stored(found.join(names, "v").select("value", F.col("name").alias("v")), "circles")
    return named.join(named.groupBy("value").agg(F.min("v").alias("circle")), "value").select("v", "circle")


def mention_circles(posts: DataFrame) -> DataFrame:
    """(screen_name, circle, size) of every account in a circle of mentions with another one."""
    own = circles(mention_links(posts))
    sizes = own.groupBy("circle").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return own.join(sizes, "circle").select(F.col("v").alias("screen_name"), "circle", "size")
