"""Replies: who draws them, and the conversations that they form.

A post is a distinct status id, however many rows it has. Popular posts draw very
many replies; joins on the replied post are plain equi-joins, which adaptive
execution splits where one post's replies fill a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at, utc_date
from tagflow.session import stored


def account_reply_counts(posts: DataFrame) -> DataFrame:
    """(screen_name, day, replies): distinct replies that an account's posts drew, by the reply's UTC day.

    Replies to posts that are not in the table, or of unreadable time, count for
    nothing. A replied post seen under several names gives each of them the reply.
    """
    day = utc_date(parse_created_at("created_at"))
    replies = posts.select(F.col("reply_to_status_id").alias("post"), F.col("status_id").alias("reply"), day.alias("day"))
    replies = replies.where("post is not null and day is not null").distinct()
    authors = posts.where("screen_name is not null").select(F.col("status_id").alias("post"), "screen_name").distinct()
    found = replies.join(authors, "post").groupBy("screen_name", "day", "reply").agg(F.lit(1))
    return found.groupBy("screen_name", "day").agg(F.count(F.lit(1)).alias("replies"))


def thread_roots(parents: DataFrame) -> DataFrame:
    """(id, root, steps) of every id with a parent, from (id, parent), unique by id.

    The root is the first id without a parent, ``steps`` away. Every round doubles
    the distance that each id looks ahead, so rounds grow with the logarithm of
    the longest chain. An id whose chain runs into a circle has no root and is left
    out: once a round finds no new root, only such ids remain, since a chain that
    is longer than the distance passes through ids whose chain just fits.
    """
    ids = stored(parents.select("id", F.col("parent").alias("at"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done")), "replies")
    finished = 0
    while True:
        ahead = ids.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        looked = ids.where("not done").join(ahead, "at", "left").select(
            "id", F.coalesce("next", "at").alias("at"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("ends", F.lit(True)).alias("done"),
        )
        ids = stored(ids.where("done").unionByName(looked), "reply-roots")
        now = ids.where("done").count()
        if now == finished:
            return ids.where("done").select("id", F.col("at").alias("root"), "steps")
        finished = now


def conversation_threads(posts: DataFrame) -> DataFrame:
    """(root_status_id, posts, accounts, depth) of every conversation with a reply.

    Posts with one root belong together, also where the root itself is missing.
    ``posts`` and ``accounts`` count what is in the table, ``depth`` is the
    longest way from a post to the root. Where a post's rows name several posts
    that it answers, the smallest counts.
    """
    replied = posts.where("reply_to_status_id is not null")
    parents = replied.groupBy(F.col("status_id").alias("id")).agg(F.min("reply_to_status_id").alias("parent"))
    replies = thread_roots(parents)
    depths = replies.groupBy("root").agg(F.max("steps").cast("int").alias("depth"))
    members = replies.select("id", "root").unionByName(depths.select(F.col("root").alias("id"), "root"))
    seen = posts.select(F.col("status_id").alias("id"), "screen_name").distinct().join(members, "id")
    count = lambda what, name: seen.where(F.col(what).isNotNull()).groupBy("root", what).agg(F.lit(1)).groupBy("root").agg(F.count(F.lit(1)).alias(name))
    found = depths.join(count("id", "posts"), "root").join(count("screen_name", "accounts"), "root", "left")
    return found.select(F.col("root").alias("root_status_id"), "posts", F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"), "depth")
