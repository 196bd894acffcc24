"""Hashtag jobs over the posts table of a tables folder.

Each job takes a SparkSession and the folder holding the tables, plus the
job's parameters, and returns a DataFrame; nothing runs until the caller
acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import hashtags as H
from tagflow.session import new_run_dir
from tagflow.sources.csv import read_tag_report, write_tag_report
from tagflow.sources.tables import posts_of

MIN_COUNT = H.DEFAULT_MIN_COUNT


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens of every post, as the hashtag passes see them."""
    return H.post_tokens(posts_of(spark, tables_dir))


def hashtag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every post that start with '#'."""
    return H.post_hashtag_tokens(posts_of(spark, tables_dir))


def clean_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hashtags of every post (counting-pass form)."""
    return H.post_clean_hashtags(posts_of(spark, tables_dir))


def raw_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtags of every post (relation-pass form)."""
    return H.post_raw_hashtags(posts_of(spark, tables_dir))


def hashtag_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned hashtag occurrence: (status_id, tag)."""
    return H.clean_occurrences(posts_of(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, n) over every cleaned occurrence."""
    return H.hashtag_counts(H.clean_occurrences(posts_of(spark, tables_dir), keep=()))


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, n, accounts): uses of every cleaned tag and how many accounts used it."""
    return H.hashtag_reach(posts_of(spark, tables_dir))


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, first_seen, status_id, screen_name): the first post that used each tag."""
    return H.hashtag_first_seen(posts_of(spark, tables_dir))


def popular_hashtags(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, n) of tags used at least min_count times."""
    return H.popular_hashtags(hashtag_counts(spark, tables_dir), min_count)


def popular_tag_occurrences(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Raw occurrences equal to a popular tag: (status_id, tag)."""
    posts = posts_of(spark, tables_dir)
    return H.popular_tag_occurrences(posts, popular_hashtags(spark, tables_dir, min_count))


def hashtag_pairs(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct (tag, related_tag) pairs of popular raw tags sharing a post, self-pairs included."""
    posts = posts_of(spark, tables_dir)
    return H.hashtag_pairs(posts, popular_hashtags(spark, tables_dir, min_count))


def related_hashtags(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, related) with related sorted by code point, the tag itself included."""
    return H.related_hashtags(hashtag_pairs(spark, tables_dir, min_count))


def posts_report(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The two-pass report (tag, n, related) over the posts table."""
    return H.hashtag_report(posts_of(spark, tables_dir), min_count)


def posts_hashtag_report(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                         out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Writes the posts-table report as CSV and returns the rows read back.

    Without ``out_dir`` the report goes to a fresh folder under the session's
    checkpoint root. Pass ``mode='overwrite'`` to replace an earlier run's report.
    """
    out = out_dir or new_run_dir(spark, "posts-hashtag-report")
    write_tag_report(posts_report(spark, tables_dir, min_count), f"{out}/report", mode=mode)
    return read_tag_report(spark, f"{out}/report")


def hashtag_degrees(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag, n, degree) of popular tags in the co-occurrence graph."""
    popular = popular_hashtags(spark, tables_dir, min_count)
    return H.hashtag_degrees(popular, H.hashtag_pairs(posts_of(spark, tables_dir), popular))


def tag_degree_histogram(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(degree, tags): number of popular tags per degree."""
    return H.degree_histogram(hashtag_degrees(spark, tables_dir, min_count))


def weighted_hashtag_cooccurrence(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag_a, tag_b, posts): rows sharing two different popular cleaned tags."""
    posts = posts_of(spark, tables_dir)
    return H.weighted_cooccurrence(posts, popular_hashtags(spark, tables_dir, min_count))


def daily_hashtag_pairs(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(day, tag_a, tag_b, posts): rows of each UTC day sharing two different popular cleaned tags."""
    return H.daily_hashtag_pairs(posts_of(spark, tables_dir), popular_hashtags(spark, tables_dir, min_count))


def hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, tag, n): cleaned occurrences per UTC date."""
    return H.hashtag_daily_counts(posts_of(spark, tables_dir))


def trending_hashtags_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(day, rank, tag, n): the k most used tags of each day."""
    return H.trending_by_day(hashtag_daily_counts(spark, tables_dir), k)



def tag_burst_days(spark: SparkSession, tables_dir: str, preceding: int = 7, factor: float = 3.0,
                   min_n: int = 10) -> DataFrame:
    """(day, tag, n, trailing_mean, ratio): days a tag burst above its own recent use."""
    return H.burst_days(hashtag_daily_counts(spark, tables_dir), preceding, factor, min_n)


def account_top_tags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(screen_name, rank, tag, n): each account's k most used tags."""
    return H.account_top_tags(posts_of(spark, tables_dir), k)


def hashtag_similarity(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(tag_a, tag_b, shared, jaccard): how alike two popular tags are by the posts they share."""
    posts = posts_of(spark, tables_dir)
    return H.hashtag_similarity(posts, popular_hashtags(spark, tables_dir, min_count))
