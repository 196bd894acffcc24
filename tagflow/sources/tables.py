"""Readers of the standard tables, always with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at
from tagflow.schemas import POST_LINES_SCHEMA, POSTS_SCHEMA, TOPIC_WATCH_SCHEMA
from tagflow.session import table_path


def read_posts(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Post records from Parquet files or folders."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(POSTS_SCHEMA).parquet(*paths)


def read_post_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw JSON post lines stored as a table (source_file, line_no, arrived_at, line)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(POST_LINES_SCHEMA).parquet(*paths)


def read_json_line_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw JSON-lines text files as (source_file, line) rows, one per line.

    Files are split across tasks like any text input; the file name is taken
    from the scan's metadata column.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return raw.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def read_topic_watch(spark: SparkSession, path: str) -> DataFrame:
    """Topics to follow: watch_id, term, country_code, preceding, note."""
    return spark.read.schema(TOPIC_WATCH_SCHEMA).parquet(path)


def posts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, table_path(tables_dir, "posts"))


def post_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_post_lines(spark, table_path(tables_dir, "post_lines"))


def topic_watch_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_watch(spark, table_path(tables_dir, "topic_watch"))


SHARD_COLUMNS = [
    "status_id",
    "screen_name",
    "created_at",
    "created_ts",
    "text",
    "verified",
    "followers_count",
    "country_code",
    "place_type",
    "source_file",
]


def shard_scan(posts: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Posts of the chosen shard files as one table, creation times parsed.

    ``files`` lists source_file names; None keeps every file. The file filter
    is an IN predicate that the Parquet scan can push down.
    """
    if files is not None:
        posts = posts.where(F.col("source_file").isin(list(files)))
    return posts.withColumn("created_ts", parse_created_at("created_at")).select(*SHARD_COLUMNS)


def line_source(spark: SparkSession, source: str, source_format: str = "table") -> DataFrame:
    """Raw lines from a tables folder's post_lines, or from a folder of JSON-lines text files."""
    if source_format == "text":
        return read_json_line_files(spark, source)
    if source_format != "table":
        raise ValueError(f"unknown line source format {source_format!r}")
    return post_lines_of(spark, source)
