"""Posts in the order of time: sessions, earlier readings and uses close to each other.

An account may write a large share of all posts. Its timeline is therefore cut by
hour or day first, each piece is worked on by itself, and what passes from one
piece to the next is one small row a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at, parse_moment, utc_date
from tagflow.operators.hashtags import clean_occurrences

SESSION_GAP_SECONDS = 1800
MEETING_SECONDS = 60
MIN_MEETINGS = 3
_MICROS = 1_000_000


def _hour(ts) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def posting_sessions(posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(screen_name, session_start, session_end, posts): runs of posts at most ``gap_seconds`` apart.

    A gap of exactly that length does not end a session. Rows without a name or
    a time of day are left out; a status id counts once a session. Sessions are
    found within each hour and then merged, so a feed that never pauses costs its
    account one row an hour in the merging step.
    """
    rows = posts.select("screen_name", parse_moment("created_at").alias("ts"), "status_id")
    rows = rows.where("screen_name is not null and ts is not null").distinct().withColumn("hour", _hour("ts"))
    # A session window takes in what begins exactly at its end.
    pieces = rows.groupBy("screen_name", "hour", F.session_window("ts", f"{gap_seconds} seconds").alias("_w"))
    pieces = pieces.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    lasting = (F.unix_micros("last") - F.unix_micros("first") + gap_seconds * _MICROS).cast("decimal(20,0)") / _MICROS
    reach = F.make_interval(secs=lasting.cast("decimal(18,6)"))
    sessions = pieces.groupBy("screen_name", F.session_window("first", reach).alias("_w")).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end")
    ).drop("_w")
    touched = sessions.withColumn("hour", F.explode(F.sequence(_hour("session_start"), _hour("session_end"))))
    found = rows.join(touched, ["screen_name", "hour"]).where("ts between session_start and session_end")
    key = ["screen_name", "session_start", "session_end"]
    return found.groupBy(*key, "status_id").agg(F.lit(1)).groupBy(*key).agg(F.count(F.lit(1)).alias("posts"))


def followers_before(posts: DataFrame) -> DataFrame:
    """(status_id, screen_name, created_ts, read_at, followers_before), one row for each row of posts.

    The reading is the author's latest one strictly before the row's time, the
    highest if several share that time. Within a day it is found in order of
    time; for the first rows of a day it is the last reading of the days before.
    """
    rows = posts.select("status_id", "screen_name", parse_created_at("created_at").alias("created_ts"), "followers_count")
    known = F.col("screen_name").isNotNull() & F.col("created_ts").isNotNull()
    none = F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("count"))
    reading = F.when(F.col("followers_count").isNotNull(), F.struct(F.col("created_ts").alias("at"), F.col("followers_count").cast("long").alias("count")))
    timed = rows.where(known).withColumns({"day": utc_date("created_ts"), "reading": reading})
    sooner = Window.partitionBy("screen_name", "day").orderBy(F.unix_micros("created_ts")).rangeBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy("screen_name", "day").agg(F.max("reading").alias("last"))
    earlier = Window.partitionBy("screen_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("screen_name", "day", F.max("last").over(earlier).alias("carried"))
    found = timed.withColumn("same_day", F.max("reading").over(sooner)).join(carried, ["screen_name", "day"])
    found = found.withColumn("found", F.coalesce("same_day", "carried")).unionByName(rows.where(~known).withColumn("found", none), allowMissingColumns=True)
    return found.select("status_id", "screen_name", "created_ts", F.col("found.at").alias("read_at"), F.col("found.count").alias("followers_before"))


def coordinated_accounts(posts: DataFrame, window_seconds: int = MEETING_SECONDS, min_meetings: int = MIN_MEETINGS) -> DataFrame:
    """(account_a, account_b, meetings, tags): pairs that repeatedly use one hashtag within ``window_seconds``.

    A meeting is a tag and the UTC date of the earlier use. Uses are joined within
    slots of the window's length and with the next slot, so a tag found in most
    posts is spread over as many keys as there are slots. Accounts that use
    too few tags on too few days to reach ``min_meetings`` are left out before.
    """
    rows = posts.select("screen_name", parse_moment("created_at").alias("ts"), "text").where("screen_name is not null and ts is not null")
    uses = clean_occurrences(rows, keep=("screen_name", "ts")).distinct()
    length = F.lit(window_seconds * _MICROS).cast("long")
    micros = F.unix_micros("ts")
    # The earlier use of a meeting lies on the day of the own use or of the window before it.
    days = F.array_distinct(F.array(utc_date("ts"), utc_date(F.timestamp_micros(micros - length))))
    chances = uses.select("screen_name", "tag", F.explode(days).alias("day")).distinct()
    able = chances.groupBy("screen_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_meetings).select("screen_name")
    slots = uses.join(able, "screen_name", "left_semi").select("screen_name", "tag", "ts", F.floor(micros / length).alias("slot"))
    first = slots.select(F.col("screen_name").alias("one"), "tag", F.col("ts").alias("t1"), F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    second = slots.select(F.col("screen_name").alias("two"), "tag", F.col("ts").alias("t2"), "slot")
    near = (F.col("one") != F.col("two")) & (F.unix_micros("t2") - F.unix_micros("t1")).between(F.lit(0), length)
    met = first.join(second, ["tag", "slot"]).where(near).select(
        F.least("one", "two").alias("account_a"), F.greatest("one", "two").alias("account_b"), "tag", utc_date("t1").alias("day")
    )
    pair = ["account_a", "account_b"]
    by_tag = met.distinct().groupBy(*pair, "tag").agg(F.count(F.lit(1)).alias("days"))
    found = by_tag.groupBy(*pair).agg(F.sum("days").alias("meetings"), F.count(F.lit(1)).alias("tags"))
    return found.where(F.col("meetings") >= min_meetings)
