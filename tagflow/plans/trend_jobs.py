"""Trend jobs over the posts table: mentions, daily distinct accounts and rolling means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at, utc_date
from tagflow.operators import trends as T
from tagflow.operators.hashtags import daily_occurrences
from tagflow.operators import approx as X
from tagflow.session import new_run_dir
from tagflow.sources.csv import read_csv, write_single_csv
from tagflow.sources.lines import parse_post_lines
from tagflow.sources.tables import line_source, posts_of, topic_watch_of

TERM = T.DEFAULT_TERM
CODE = T.DEFAULT_CODE
PRECEDING = T.DEFAULT_PRECEDING

TREND_SCHEMA = "day timestamp, rolling_average double"


def post_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(status_id, created_ts, day): every post's creation time and its UTC date."""
    posts = posts_of(spark, tables_dir)
    ts = parse_created_at("created_at")
    return posts.select("status_id", ts.alias("created_ts")).withColumn("day", utc_date("created_ts"))


def posts_mentioning(spark: SparkSession, tables_dir: str, term: str = TERM) -> DataFrame:
    return T.posts_mentioning(posts_of(spark, tables_dir), term)


def posts_in_country(spark: SparkSession, tables_dir: str, code: str = CODE) -> DataFrame:
    return T.posts_in_country(posts_of(spark, tables_dir), code)


def daily_distinct_users(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE) -> DataFrame:
    return T.daily_distinct_users(posts_of(spark, tables_dir), term, code)


def trend(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE,
          preceding: int = PRECEDING) -> DataFrame:
    """(day, rolling_average), not yet written anywhere."""
    return T.topic_trend(posts_of(spark, tables_dir), term, code, preceding)


def topic_trend(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE,
                preceding: int = PRECEDING, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Writes the trend as one headerless CSV file in day order and returns the rows read back.

    Pass ``mode='overwrite'`` to replace an earlier run's file in ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "topic-trend")
    write_single_csv(trend(spark, tables_dir, term, code, preceding), out, [F.asc_nulls_first("day")], mode=mode)
    return read_csv(spark, out, TREND_SCHEMA)


def topic_trend_from_json_lines(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE,
                                preceding: int = PRECEDING, out_dir: str | None = None, mode: str = "errorifexists",
                                source_format: str = "table") -> DataFrame:
    """The topic trend of a collector's raw JSON lines, written as one CSV file and read back.

    Lines that are not one JSON object are skipped. ``source_format="text"``
    takes ``tables_dir`` as a folder of JSON-lines text files.
    """
    posts = parse_post_lines(line_source(spark, tables_dir, source_format))
    out = out_dir or new_run_dir(spark, "topic-trend")
    write_single_csv(T.topic_trend(posts, term, code, preceding), out, [F.asc_nulls_first("day")], mode=mode)
    return read_csv(spark, out, TREND_SCHEMA)


def multi_topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(watch_id, day, rolling_average) for every row of the topic_watch table."""
    watches = topic_watch_of(spark, tables_dir)
    return T.multi_topic_trends(posts_of(spark, tables_dir), watches, watch_count=watches.count())


def topic_trend_by_country(spark: SparkSession, tables_dir: str, term: str = TERM,
                           preceding: int = PRECEDING) -> DataFrame:
    return T.topic_trend_by_country(posts_of(spark, tables_dir), term, preceding)


def daily_active_accounts_rolling(spark: SparkSession, tables_dir: str, preceding: int = PRECEDING) -> DataFrame:
    return T.daily_active_accounts(posts_of(spark, tables_dir), preceding)


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE) -> DataFrame:
    return X.approx_daily_distinct_users(posts_of(spark, tables_dir), term, code)


def approx_topic_trend(spark: SparkSession, tables_dir: str, term: str = TERM, code: str = CODE,
                       preceding: int = PRECEDING) -> DataFrame:
    return X.approx_topic_trend(posts_of(spark, tables_dir), term, code, preceding)


def approx_distinct_accounts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_accounts_by_country(posts_of(spark, tables_dir))


def approx_distinct_tags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_tags_per_day(daily_occurrences(posts_of(spark, tables_dir)))


def retweet_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, posts, retweets, retweet_share): how much of each day is amplification."""
    return T.retweet_share_by_day(posts_of(spark, tables_dir))
