"""Account operators: activity, follower snapshots, gains and the growth report.

A follower reading is the pair (created_ts, followers_count). Pairs compare
by time, then by count, with null below any value, which is exactly Spark's
struct ordering. The first snapshot is the lowest pair and the last the
highest, so a row with unreadable time is the first reading, and on equal
times the lowest count is first and the highest last.

Both snapshots come from one two-phase aggregate: each task keeps only its
per-account minimum and maximum, so a very busy account costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.text import mentions
from tagflow.functions.time import creation_time, parse_created_at, utc_date

DEFAULT_K = 1000
DEFAULT_ACTIVE_K = 1000

# Above this many rows a top-k side is joined with a shuffle instead of a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def verified_posts(posts: DataFrame) -> DataFrame:
    """Rows whose author was flagged verified on that row (false and null dropped)."""
    return posts.where(F.col("verified") == F.lit(True))


def verified_post_readings(posts: DataFrame) -> DataFrame:
    """(status_id, screen_name, created_ts, followers_count) of verified rows."""
    return verified_posts(posts).select(
        "status_id", "screen_name", parse_created_at("created_at").alias("created_ts"), "followers_count"
    )


def posts_per_account(posts: DataFrame) -> DataFrame:
    """(screen_name, posts): rows per screen name, null name as one group."""
    return posts.groupBy("screen_name").agg(F.count(F.lit(1)).alias("posts"))


def _mentions_per_row(posts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., account, times): one row per distinct account a post
    mentions, with how many times it does. Posts without a mention explode to
    nothing, so the mention pattern runs once per post."""
    m = posts.select(*keys, mentions("text").alias("_m"))
    pairs = F.transform(
        F.array_distinct("_m"),
        lambda a: F.struct(a.alias("account"), F.size(F.filter("_m", lambda x: x == a)).alias("times")),
    )
    return m.select(*keys, F.explode(pairs).alias("_p")).select(
        *keys, F.col("_p.account").alias("account"), F.col("_p.times").cast("long").alias("times")
    )


def _mention_totals(per_row: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per-row mention counts: every mention, and each row once."""
    return per_row.groupBy(*keys, "account").agg(
        F.sum("times").alias("mentions"),
        F.count(F.lit(1)).alias("posts"),
    )


def daily_mention_counts(posts: DataFrame) -> DataFrame:
    """(day, account, mentions, posts): how often each account is mentioned per
    UTC day, counting every mention and, separately, each row once.

    Rows with an unreadable creation time are left out. Each row first turns
    its mentions into one (account, times) pair per distinct account, so both
    counts come out of a single aggregate that is combined map-side per
    (day, account) before the shuffle: a heavily mentioned account costs one
    partial row per task, not one row per mention.
    """
    dated = posts.select(utc_date(parse_created_at("created_at")).alias("day"), "text").where(
        F.col("day").isNotNull()
    )
    return _mention_totals(_mentions_per_row(dated, ["day"]), ["day"])


def mention_pairs(posts: DataFrame) -> DataFrame:
    """(author, account, mentions, posts): how often each author mentions each
    account, every mention counted and each post once.

    Authors are screen names in lower case, the form mentions take, so the
    result joins with itself to follow mentions both ways. Rows without a
    screen name are left out. Pairs come only from a post's own mentions, and
    the aggregate combines map-side, so a prolific author or a much-mentioned
    account costs one partial row per task and partner.
    """
    authored = posts.where(F.col("screen_name").isNotNull()).select(
        F.lower("screen_name").alias("author"), "text"
    )
    return _mention_totals(_mentions_per_row(authored, ["author"]), ["author"])


def hourly_posting_profile(posts: DataFrame) -> DataFrame:
    """(screen_name, hour, posts, share): each named account's posts per UTC
    hour of day (0-23, only hours with posts) and their share of the
    account's posts with a readable time.

    Counts combine map-side per (account, hour); the per-account total is a
    window over at most 24 rows, however much the account writes.
    """
    hours = posts.where(F.col("screen_name").isNotNull()).select(
        "screen_name", F.pmod(F.floor(F.unix_seconds(parse_created_at("created_at")) / 3600), F.lit(24)).cast("int").alias("hour")
    ).where(F.col("hour").isNotNull())
    counts = hours.groupBy("screen_name", "hour").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("screen_name"))
    return counts.withColumn("share", F.col("posts") / total)


def snapshot_struct(created_ts="created_ts", followers="followers_count") -> F.Column:
    """A follower reading as an orderable pair: by time, then count, nulls lowest."""
    ts = F.col(created_ts) if isinstance(created_ts, str) else created_ts
    fc = F.col(followers) if isinstance(followers, str) else followers
    return F.struct(ts.alias("created_ts"), fc.alias("followers_count"))


def follower_gain(end, start) -> F.Column:
    """Last count minus first count; null when either is null, may be negative."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return e - s


def active_flag(posts) -> F.Column:
    """1 when the activity lookup matched (a non-null count), else 0."""
    c = F.col(posts) if isinstance(posts, str) else posts
    return c.isNotNull().cast("int")


def _reading(posts: DataFrame) -> F.Column:
    return snapshot_struct(creation_time(posts), F.col("followers_count"))


def snapshots(posts: DataFrame, key: str = "screen_name") -> DataFrame:
    """(key, first, last) readings of verified accounts, in one aggregate.

    With the default key, rows without a screen name are left out.
    """
    rows = verified_posts(posts)
    if key == "screen_name":
        rows = rows.where(F.col("screen_name").isNotNull())
    reading = _reading(posts)
    return rows.groupBy(key).agg(F.min(reading).alias("first"), F.max(reading).alias("last"))


def first_snapshots(posts: DataFrame) -> DataFrame:
    """(screen_name, created_ts, followers_count) of each verified account's lowest reading."""
    s = verified_posts(posts).where(F.col("screen_name").isNotNull())
    return s.groupBy("screen_name").agg(F.min(_reading(posts)).alias("r")).select("screen_name", "r.*")


def last_snapshots(posts: DataFrame) -> DataFrame:
    """(screen_name, created_ts, followers_count) of each verified account's highest reading."""
    s = verified_posts(posts).where(F.col("screen_name").isNotNull())
    return s.groupBy("screen_name").agg(F.max(_reading(posts)).alias("r")).select("screen_name", "r.*")


def follower_gains(posts: DataFrame) -> DataFrame:
    """(screen_name, start_count, end_count, gain): last minus first in time.

    The gain may be zero (one reading) or negative, and is null when either
    count is null.
    """
    s = snapshots(posts)
    start = F.col("first.followers_count")
    end = F.col("last.followers_count")
    return s.select("screen_name", start.alias("start_count"), end.alias("end_count"),
                    follower_gain(end, start).alias("gain"))


def snapshot_join(last: DataFrame, first: DataFrame) -> DataFrame:
    """(screen_name, end_count, start_count) from separately computed last and
    first snapshots. ``follower_gains`` takes both in one aggregate instead;
    this join serves snapshots that were stored apart."""
    return last.select("screen_name", F.col("followers_count").alias("end_count")).join(
        first.select("screen_name", F.col("followers_count").alias("start_count")), "screen_name", "inner"
    )


def follower_gains_by_user(posts: DataFrame) -> DataFrame:
    """(user_id, start_count, end_count, gain, handles), keyed by the stable account id.

    Every verified row counts, whatever its screen name; ``handles`` is the
    number of distinct non-null screen names among those rows.
    """
    reading = _reading(posts)
    agg = verified_posts(posts).groupBy("user_id").agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.count_distinct("screen_name").alias("handles"),
    )
    start = F.col("first.followers_count")
    end = F.col("last.followers_count")
    return agg.select(
        "user_id", start.alias("start_count"), end.alias("end_count"), (end - start).alias("gain"), "handles"
    )


def daily_follower_counts(posts: DataFrame, key: str = "screen_name") -> DataFrame:
    """(key, day, followers_count) at the end of each UTC day an account posted.

    Uses verified rows with a non-null key and a readable time; the day's
    highest (time, count) reading decides. The key is the screen name by
    default; keying by ``user_id`` keeps one curve per account across renames.
    The aggregate combines map-side, so a prolific account costs one partial
    row per task and day.
    """
    rows = (
        verified_posts(posts)
        .where(F.col(key).isNotNull())
        .select(key, parse_created_at("created_at").alias("created_ts"), "followers_count")
        .where(F.col("created_ts").isNotNull())
    )
    last = F.max(F.struct("created_ts", "followers_count")).alias("r")
    return (
        rows.groupBy(key, utc_date("created_ts").alias("day"))
        .agg(last)
        .select(key, "day", F.col("r.followers_count").alias("followers_count"))
    )


def most_active_accounts(activity: DataFrame, active_k: int = DEFAULT_ACTIVE_K) -> DataFrame:
    """(screen_name, posts, rank): the active_k names with most rows, ties by name, null last."""
    order = [F.desc("posts"), F.asc_nulls_last("screen_name")]
    top = activity.orderBy(*order).limit(active_k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_follower_gainers(gains: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(screen_name, gain, rank): the k largest gains, null gains last, ties by name."""
    order = [F.desc_nulls_last("gain"), F.asc("screen_name")]
    top = gains.select("screen_name", "gain").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def gainer_activity_flags(gainers: DataFrame, active: DataFrame, active_k: int = DEFAULT_ACTIVE_K) -> DataFrame:
    """(screen_name, gain, posts, is_active) for each top gainer.

    ``active`` is a top-k of at most ``active_k`` rows, so it is broadcast when
    that bound is small enough.
    """
    looked_up = gainers.select("screen_name", "gain").join(
        _bounded_broadcast(active.select("screen_name", "posts"), active_k), "screen_name", "left"
    )
    return looked_up.select("screen_name", "gain", "posts", active_flag("posts").alias("is_active"))


def follower_growth_report(posts: DataFrame, k: int = DEFAULT_K, active_k: int = DEFAULT_ACTIVE_K) -> DataFrame:
    """(screen_name, gain, is_active): the k top verified gainers, flagged when
    also among the active_k most active names."""
    gainers = top_follower_gainers(follower_gains(posts), k)
    active = most_active_accounts(posts_per_account(posts), active_k)
    flags = gainer_activity_flags(gainers, active, active_k)
    return flags.select("screen_name", "gain", "is_active")
