"""Model jobs over the posts table: behaviour clusters, topic forecasts, tag embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import models as M
from tagflow.operators.hashtags import DEFAULT_MIN_COUNT
from tagflow.operators.trends import DEFAULT_CODE, DEFAULT_TERM
from tagflow.sources.tables import posts_of


def account_activity_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Accounts with their behaviour features and a k-means cluster."""
    return M.account_activity_clusters(posts_of(spark, tables_dir), k)


def topic_volume_forecast(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, code: str = DEFAULT_CODE,
                          horizon: int = 7) -> DataFrame:
    """Observed and forecast daily distinct accounts mentioning the term."""
    return M.topic_volume_forecast(posts_of(spark, tables_dir), term, code, horizon)


def hashtag_embeddings(spark: SparkSession, tables_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                       vector_size: int = 16) -> DataFrame:
    """A co-occurrence vector per popular tag."""
    return M.hashtag_embeddings(posts_of(spark, tables_dir), min_count, vector_size)
