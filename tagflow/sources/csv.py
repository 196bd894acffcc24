"""Headerless CSV reports: popular-tag counts, the hashtag report and single-file reports.

Fields holding a comma, quote or line break are quoted and quotes are
doubled, so tags such as ``a,b`` or ``say"hi`` come back intact. White space
at the edges of a field is kept as written (Spark trims it by default).
Readers use a declared schema and read every part file of the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.text import related_tags_text, split_related_text

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# An empty string is written quoted, so it reads back as '' rather than null.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}

TAG_COUNTS_SCHEMA = "tag string, n bigint"
TAG_REPORT_TEXT_SCHEMA = "tag string, n bigint, related_text string"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the rows as headerless CSV part files into ``path``."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads every CSV part file of ``path`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_tag_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Saves (tag, n) rows, one line per tag."""
    write_csv(counts.select("tag", "n"), path, mode)


def read_tag_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, TAG_COUNTS_SCHEMA)


def write_tag_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Saves (tag, n, related) with the related tags joined by single spaces."""
    write_csv(report.select("tag", "n", related_tags_text("related").alias("related_text")), path, mode)


def read_tag_report(spark: SparkSession, path: str) -> DataFrame:
    """Loads a saved report, splitting the related tags on single spaces."""
    text = read_csv(spark, path, TAG_REPORT_TEXT_SCHEMA)
    return text.select("tag", "n", split_related_text("related_text").alias("related"))


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    mode: str = "errorifexists",
) -> None:
    """Writes a bounded report as exactly one headerless CSV file, rows in order.

    The rows are gathered into one partition, so use this only for reports
    whose size is bounded (a top-k, a day series). The caller opts into
    ``mode='overwrite'`` to replace what the folder held before.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode(mode).options(**WRITE_OPTIONS).csv(path)
