"""Delivery-quality and approximate-statistics jobs over the posts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import accounts as A
from tagflow.operators import approx as X
from tagflow.operators import hashtags as H
from tagflow.operators import quality as Q
from tagflow.session import new_run_dir
from tagflow.sources.batch_table import BatchTable
from tagflow.sources.tables import posts_of, shard_scan


def repeated_status_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_status_ids(posts_of(spark, tables_dir))


def screen_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.screen_name_changes(posts_of(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lateness_seconds: int = Q.DEFAULT_LATENESS_SECONDS) -> DataFrame:
    return Q.late_arrivals(posts_of(spark, tables_dir), lateness_seconds)


def posts_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.posts_quality_report(posts_of(spark, tables_dir))


def shard_file_scan(spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Posts of the chosen shard files (all by default) with creation times parsed."""
    return shard_scan(posts_of(spark, tables_dir), files)


def latest_post_versions(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upserts the posts table into a versions table keyed by status_id and reads it back.

    Running it again on the same ``table_dir`` changes nothing. Without one the table is created in a fresh folder under the
    session's checkpoint root.
    """
    table = BatchTable(spark, table_dir or new_run_dir(spark, "post-versions"))
    Q.upsert_post_versions(table, posts_of(spark, tables_dir))
    return Q.read_post_versions(table)


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return X.approx_top_hashtags(H.clean_occurrences(posts_of(spark, tables_dir), keep=()), k)


def hashtag_count_quantiles(spark: SparkSession, tables_dir: str,
                            probabilities: Sequence[float] = X.DEFAULT_PROBABILITIES) -> DataFrame:
    counts = H.hashtag_counts(H.clean_occurrences(posts_of(spark, tables_dir), keep=()))
    return X.hashtag_count_quantiles(counts, probabilities)


def follower_gain_quantiles(spark: SparkSession, tables_dir: str,
                            probabilities: Sequence[float] = X.DEFAULT_GAIN_PROBABILITIES) -> DataFrame:
    return X.follower_gain_quantiles(A.follower_gains(posts_of(spark, tables_dir)), probabilities)
