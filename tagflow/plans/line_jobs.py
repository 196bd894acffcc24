"""Jobs over raw JSON post lines: parsing, quarantine and the two-pass hashtag report.

The hashtag report job reads lines from an input location (the post_lines
table, or a folder of JSON-lines text files) and writes two CSV outputs into
an output folder: ``counts`` (popular tags and their counts) and ``report``
(tag, count, related tags joined by spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import hashtags as H
from tagflow.session import new_run_dir, table_path
from tagflow.sources.csv import (
    read_tag_counts,
    read_tag_report,
    write_tag_counts,
    write_tag_report,
)
from tagflow.sources.lines import parse_post_lines, quarantine_lines, tolerant_scan
from tagflow.sources.tables import post_lines_of, read_json_line_files, read_post_lines

MIN_COUNT = H.DEFAULT_MIN_COUNT


def json_lines_tolerant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, line_no, text, screen_name) of every line, never failing."""
    return tolerant_scan(post_lines_of(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the lines that are not JSON objects to a quarantine table and reads it back."""
    out = out_dir or new_run_dir(spark, "quarantine")
    quarantine_lines(post_lines_of(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def load_post_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes typed posts to ``out_dir/posts`` and bad lines to ``out_dir/quarantine``.

    Each output is its own scan of the lines, pruned to the columns it needs;
    both writes are plain appends of new folders, so a failed run leaves no
    partial table behind its folder name.
    """
    parsed = parse_post_lines(lines)
    parsed.write.mode("errorifexists").parquet(f"{out_dir}/posts")
    quarantine_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/posts"), spark.read.parquet(f"{out_dir}/quarantine")


def posts_from_json_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses post lines into a typed posts table (bad lines quarantined) and returns the table."""
    out = out_dir or new_run_dir(spark, "posts-from-lines")
    posts, _ = load_post_lines(spark, post_lines_of(spark, tables_dir), out)
    return posts


def _line_texts(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    if source_format == "table":
        lines = read_post_lines(spark, source)
    elif source_format == "text":
        lines = read_json_line_files(spark, source)
    else:
        raise ValueError(f"unknown line source format {source_format!r}")
    return tolerant_scan(lines, keep=())


def run_hashtag_report(
    spark: SparkSession,
    source: str,
    out_dir: str,
    min_count: int = MIN_COUNT,
    source_format: str = "table",
    clean_edges: bool = False,
    include_self: bool = True,
    mode: str = "errorifexists",
) -> DataFrame:
    """The two-pass hashtag job from an input location to an output folder.

    Writes ``out_dir/counts`` (popular tags with counts) and
    ``out_dir/report`` as CSV, then returns the report read back. Pass
    ``mode='overwrite'`` to replace the output of an earlier run.
    """
    texts = _line_texts(spark, source, source_format)
    counts = H.popular_hashtags(H.hashtag_counts(H.clean_occurrences(texts, keep=())), min_count)
    write_tag_counts(counts, f"{out_dir}/counts", mode=mode)
    popular = read_tag_counts(spark, f"{out_dir}/counts")
    related = H.related_hashtags(H.hashtag_pairs(texts, popular, clean_edges=clean_edges))
    if not include_self:
        from pyspark.sql import functions as F

        related = related.select("tag", F.array_remove("related", F.col("tag")).alias("related"))
    report = popular.join(related, "tag").select("tag", "n", "related")
    write_tag_report(report, f"{out_dir}/report", mode=mode)
    return read_tag_report(spark, f"{out_dir}/report")


def report_of_lines(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                    clean_edges: bool = False, include_self: bool = True) -> DataFrame:
    """The report (tag, n, related) of the post_lines table, not written anywhere."""
    texts = _line_texts(spark, table_path(tables_dir, "post_lines"), "table")
    return H.hashtag_report(texts, min_count, clean_edges=clean_edges, include_self=include_self)


def hashtag_report(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                   out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Runs the two-pass job on the post_lines table; returns the written report.

    Pass ``mode='overwrite'`` to replace an earlier run's output in ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "hashtag-report")
    return run_hashtag_report(spark, table_path(tables_dir, "post_lines"), out, min_count, mode=mode)


def hashtag_report_clean_edges(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The report with punctuation stripped in both passes."""
    return report_of_lines(spark, tables_dir, min_count, clean_edges=True)


def hashtag_report_without_self(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The report with self-relations removed."""
    return report_of_lines(spark, tables_dir, min_count, include_self=False)


def ranked_hashtag_report(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                          k: int = 500) -> DataFrame:
    """(tag, n, related, rank): the k most popular report rows."""
    return H.ranked_report(report_of_lines(spark, tables_dir, min_count), k)


def word_cloud_frequencies(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                           k: int = 50) -> DataFrame:
    """(tag, frequency) of the k most popular tags."""
    return H.word_cloud_frequencies(report_of_lines(spark, tables_dir, min_count), k)


def tag_degree_chart(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT, k: int = 50) -> DataFrame:
    """(tag, n, degree, rank): the k most popular tags re-ordered by degree."""
    texts = _line_texts(spark, table_path(tables_dir, "post_lines"), "table")
    popular = H.popular_hashtags(H.hashtag_counts(H.clean_occurrences(texts, keep=())), min_count)
    return H.degree_chart(H.hashtag_degrees(popular, H.hashtag_pairs(texts, popular)), k)


def tag_report_csv_roundtrip(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                             out_dir: str | None = None) -> DataFrame:
    """Writes the report as CSV and reads every part file back."""
    out = out_dir or new_run_dir(spark, "tag-report-csv")
    write_tag_report(report_of_lines(spark, tables_dir, min_count), out)
    return read_tag_report(spark, out)


def tag_counts_csv_roundtrip(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT,
                             out_dir: str | None = None) -> DataFrame:
    """Writes the popular tag counts of the posts table as CSV and reads every part back."""
    from tagflow.plans.hashtag_jobs import popular_hashtags

    out = out_dir or new_run_dir(spark, "tag-counts-csv")
    write_tag_counts(popular_hashtags(spark, tables_dir, min_count), out)
    return read_tag_counts(spark, out)
