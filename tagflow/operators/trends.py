"""Trend operators: posts mentioning a term, daily distinct accounts and rolling means.

The rolling mean runs over the days present, not calendar days: a frame of
``preceding`` rows looks back over earlier days that had matching rows, and
absent days are skipped rather than counted as zero. The daily series has
one row per day, so its size follows the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.time import creation_time, parse_created_at, utc_date, utc_day_start

DEFAULT_TERM = "#StormWatch"
DEFAULT_CODE = "US"
DEFAULT_PRECEDING = 7

# A watch list larger than this is matched by an equi-join on text grams
# instead of being broadcast and tested against every post.
WATCH_BROADCAST_LIMIT = 10_000
# Longest gram used to match terms; longer grams give fewer candidates.
MAX_TERM_GRAM = 8


def mentions(text: Column | str, term: str) -> Column:
    """Case-sensitive substring test; null text never matches."""
    c = F.col(text) if isinstance(text, str) else text
    return c.contains(F.lit(term))


def placed_in(code: str) -> Column:
    """country_code or place_type equals the code exactly; one true side suffices."""
    return (F.col("country_code") == F.lit(code)) | (F.col("place_type") == F.lit(code))


def posts_mentioning(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """(status_id, screen_name, created_at, text) of rows whose text contains the term."""
    return posts.where(mentions("text", term)).select("status_id", "screen_name", "created_at", "text")


def posts_in_country(posts: DataFrame, code: str = DEFAULT_CODE) -> DataFrame:
    """(status_id, screen_name, country_code, place_type) of rows placed in the country."""
    return posts.where(placed_in(code)).select("status_id", "screen_name", "country_code", "place_type")


def daily_distinct_users(posts: DataFrame, term: str = DEFAULT_TERM, code: str | None = DEFAULT_CODE) -> DataFrame:
    """(day, users): distinct non-null screen names per UTC day among matching rows.

    ``day`` is the UTC midnight timestamp; an unreadable time forms a null
    day of its own. ``code=None`` applies no place filter.
    """
    kept = posts.where(mentions("text", term))
    if code is not None:
        kept = kept.where(placed_in(code))
    dated = kept.select(utc_day_start(creation_time(posts)).alias("day"), "screen_name")
    return dated.groupBy("day").agg(F.count_distinct("screen_name").alias("users"))


def rolling_mean(series: DataFrame, value: str, preceding: int = DEFAULT_PRECEDING, by: list[str] | None = None,
                 order: str = "day", name: str = "rolling_average") -> DataFrame:
    """Adds the mean of ``value`` over this row and up to ``preceding`` earlier rows.

    Rows are ordered by ``order`` (nulls first) within each ``by`` group.
    """
    w = Window.orderBy(F.asc_nulls_first(order)).rowsBetween(-preceding, 0)
    if by:
        w = Window.partitionBy(*by).orderBy(F.asc_nulls_first(order)).rowsBetween(-preceding, 0)
    return series.withColumn(name, F.avg(F.col(value).cast("double")).over(w))


def topic_trend(posts: DataFrame, term: str = DEFAULT_TERM, code: str | None = DEFAULT_CODE,
                preceding: int = DEFAULT_PRECEDING) -> DataFrame:
    """(day, rolling_average) of the daily distinct accounts mentioning the term."""
    daily = daily_distinct_users(posts, term, code)
    return rolling_mean(daily, "users", preceding).select("day", "rolling_average")


def topic_trend_by_country(posts: DataFrame, term: str = DEFAULT_TERM,
                           preceding: int = DEFAULT_PRECEDING) -> DataFrame:
    """(country_code, day, users, rolling_average) for every stored country code.

    Rows without a country code or with an unreadable time are left out.
    """
    kept = posts.where(mentions("text", term) & F.col("country_code").isNotNull())
    dated = kept.select(
        "country_code", utc_day_start(parse_created_at("created_at")).alias("day"), "screen_name"
    ).where(F.col("day").isNotNull())
    daily = dated.groupBy("country_code", "day").agg(F.count_distinct("screen_name").alias("users"))
    return rolling_mean(daily, "users", preceding, by=["country_code"]).select(
        "country_code", "day", "users", "rolling_average"
    )


def daily_active_accounts(posts: DataFrame, preceding: int = DEFAULT_PRECEDING) -> DataFrame:
    """(day, accounts, rolling_average): distinct posting names per UTC date, all rows."""
    dated = posts.select(utc_date(parse_created_at("created_at")).alias("day"), "screen_name").where(
        F.col("day").isNotNull()
    )
    daily = dated.groupBy("day").agg(F.count_distinct("screen_name").alias("accounts"))
    return rolling_mean(daily, "accounts", preceding).select("day", "accounts", "rolling_average")


def variable_frame_mean(series: DataFrame, by: str, value: str, preceding: str) -> DataFrame:
    """Rolling mean whose frame length comes from a column, per ``by`` group.

    Each row is numbered within its group, then sent to the positions it is a
    frame member of (itself and the next ``preceding`` rows): exactly
    ``preceding + 1`` copies per row, joined back on (group, position).
    """
    w = Window.partitionBy(by).orderBy(F.asc_nulls_first("day"))
    numbered = series.withColumn("_pos", F.row_number().over(w))
    members = numbered.select(
        by,
        F.explode(F.sequence(F.col("_pos"), F.col("_pos") + F.col(preceding))).alias("_pos"),
        F.col(value).cast("double").alias("_v"),
    )
    frames = members.groupBy(by, "_pos").agg(F.avg("_v").alias("rolling_average"))
    return numbered.join(frames, [by, "_pos"]).drop("_pos")


def _term_matches_by_grams(rows: DataFrame, w: DataFrame) -> DataFrame:
    """Rows joined with every watch whose term occurs in their text, with no
    cross join.

    With k the length of the shortest non-empty term (at most MAX_TERM_GRAM),
    each post emits its k-character grams with their positions, plus an empty
    gram that empty terms match. Grams equi-join each term's first k
    characters, and a candidate is kept when the text holds the whole term at
    that position. Work is linear in text length however long the watch list
    is, and a common gram's partition is split by adaptive skew handling.
    """
    shortest = w.where(F.length("_term") > 0).agg(F.min(F.length("_term"))).first()[0]
    k = min(int(shortest or 1), MAX_TERM_GRAM)
    positions = F.when(F.length("text") >= k, F.sequence(F.lit(1), F.length("text") - k + 1)).otherwise(
        F.array().cast("array<int>")
    )
    grams = F.transform(positions, lambda p: F.struct(p.alias("pos"), F.substring("text", p, k).alias("gram")))
    empty_gram = F.array(F.struct(F.lit(1).alias("pos"), F.lit("").alias("gram")))
    keyed = rows.where(F.col("text").isNotNull()).select("*", F.explode(F.concat(empty_gram, grams)).alias("_g"))
    terms = w.where(F.col("_term").isNotNull()).withColumn(
        "_prefix", F.when(F.length("_term") == 0, F.lit("")).otherwise(F.substring("_term", 1, k))
    )
    joined = keyed.join(terms, F.col("_g.gram") == F.col("_prefix"))
    whole = F.expr("substring(text, _g.pos, length(_term))") == F.col("_term")
    return joined.where(whole).drop("_g", "_prefix")


def multi_topic_trends(posts: DataFrame, watches: DataFrame, watch_count: int | None = None,
                       broadcast_limit: int = WATCH_BROADCAST_LIMIT) -> DataFrame:
    """(watch_id, day, rolling_average) for every watch row at once.

    A watch is (term, country_code or null for everywhere, preceding). When
    ``watch_count`` (the watch list's measured row count) is at most
    ``broadcast_limit``, the list is broadcast and every post is tested
    against every watch in a single scan. A longer or uncounted list is
    matched by an equi-join on text grams instead, so no plan pairs every
    post with every watch.
    """
    w = watches.select(
        "watch_id", F.col("term").alias("_term"), F.col("country_code").alias("_code"), "preceding"
    )
    rows = posts.select("text", "screen_name", "created_at", "country_code", "place_type")
    placed = F.col("_code").isNull() | (F.col("country_code") == F.col("_code")) | (
        F.col("place_type") == F.col("_code")
    )
    if watch_count is not None and watch_count <= broadcast_limit:
        matched = rows.join(F.broadcast(w), F.col("text").contains(F.col("_term")) & placed, "inner")
    else:
        matched = _term_matches_by_grams(rows, w).where(placed)
    daily = matched.select(
        "watch_id", "preceding", utc_day_start(parse_created_at("created_at")).alias("day"), "screen_name"
    ).groupBy("watch_id", "preceding", "day").agg(F.count_distinct("screen_name").alias("users"))
    out = variable_frame_mean(daily, "watch_id", "users", "preceding")
    return out.select("watch_id", "day", "rolling_average")


def retweet_share_by_day(posts: DataFrame) -> DataFrame:
    """(day, posts, retweets, retweet_share) per UTC day.

    A row is a retweet when is_retweet is true, or, where the flag is
    missing, when its text starts with "RT @". Rows with an unreadable
    creation time are left out. One aggregate, combined map-side per day.
    """
    flag = F.coalesce(F.col("is_retweet"), F.col("text").startswith("RT @"), F.lit(False))
    daily = (
        posts.select(utc_date(parse_created_at("created_at")).alias("day"), flag.alias("_rt"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.col("_rt").cast("long")).alias("retweets"))
    )
    return daily.withColumn("retweet_share", F.col("retweets") / F.col("posts"))
