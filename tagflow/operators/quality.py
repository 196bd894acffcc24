"""Delivery-quality operators: repeats, re-fetches, renamed accounts, late posts.

Whole-row comparisons group on every column at once, which treats nulls as
equal, so "distinct rows" means exact repeats collapse and anything else
stays apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at, whole_seconds_between

DEFAULT_LATENESS_SECONDS = 24 * 3600


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``_copies`` = how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_rows(posts: DataFrame) -> DataFrame:
    """Each distinct row of the ids in more than one row, with ``_copies``.

    Ids are counted first, so whole rows are shuffled only where an id repeats.
    """
    again = posts.groupBy(F.col("status_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return distinct_rows_with_copies(posts.join(again, F.col("status_id").eqNullSafe(F.col("_id")), "left_semi"))


def repeated_status_ids(posts: DataFrame) -> DataFrame:
    """(status_id, copies, versions, first_ingested, last_ingested) of ids in more than one row."""
    return repeated_rows(posts).groupBy("status_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def screen_name_changes(posts: DataFrame) -> DataFrame:
    """(user_id, screen_names, posts) for ids seen under two or more non-null names."""
    per_user = posts.groupBy("user_id").agg(
        F.sort_array(F.collect_set("screen_name")).alias("screen_names"),
        F.count(F.lit(1)).alias("posts"),
    )
    return per_user.where(F.size("screen_names") >= 2)


def late_arrivals(posts: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """(status_id, created_ts, ingested_at, delay_seconds, source_file) of rows
    ingested more than ``lateness_seconds`` after they were created."""
    dated = posts.select(
        "status_id", parse_created_at("created_at").alias("created_ts"), "ingested_at", "source_file"
    )
    late_micros = F.unix_micros("ingested_at") - F.unix_micros("created_ts")
    return dated.where(late_micros > F.lit(lateness_seconds * 1_000_000)).select(
        "status_id",
        "created_ts",
        "ingested_at",
        whole_seconds_between("created_ts", "ingested_at").alias("delay_seconds"),
        "source_file",
    )


def posts_quality_report(posts: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Per shard file: rows, repeated rows and rows with each kind of defect."""
    created = parse_created_at("created_at")
    late = (F.unix_micros("ingested_at") - F.unix_micros(created)) > F.lit(lateness_seconds * 1_000_000)
    files = posts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull() | (F.col("text") == "")).alias("null_text"),
        F.count_if(created.isNull()).alias("bad_created_at"),
        F.count_if(F.col("screen_name").isNull()).alias("null_screen_name"),
        F.count_if(F.col("verified").isNull()).alias("null_verified"),
        F.count_if(F.col("followers_count").isNull()).alias("null_followers"),
        F.count_if(late).alias("late_rows"),
    )
    repeated = repeated_rows(posts).groupBy(F.col("source_file").alias("_file")).agg(F.sum(F.col("_copies") - 1).alias("_again"))
    return files.join(repeated, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file", "rows", F.coalesce("_again", F.lit(0)).cast("long").alias("repeated_rows"),
        "null_text", "bad_created_at", "null_screen_name", "null_verified", "null_followers", "late_rows",
    )


# Current version of each post ----------------------------------------------

VERSION_COLUMNS = ["user_id", "screen_name", "created_at", "text"]
#: A versions table is merged into one batch when it holds this many.
LOADS_BEFORE_MERGE = 8


def _version_rows(posts: DataFrame) -> DataFrame:
    """One mergeable row per post and shard file: its greatest version and number of rows."""
    version = F.struct("ingested_at", "followers_count", "retweet_count", "favourite_count", *VERSION_COLUMNS)
    return posts.groupBy("status_id", "source_file").agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("versions"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merges (status_id, source_file, v, versions) rows into one per post and file.

    The winner is the greatest version struct: latest ingested_at, then the
    largest followers, retweet and favourite counts, nulls lowest. A file that
    is loaded again brings the rows it had, so its count is the largest seen,
    not the sum. Rows can thus be merged in any order, and merged again.
    """
    return versions.groupBy("status_id", "source_file").agg(F.max("v").alias("v"), F.max("versions").alias("versions"))


def current_versions(merged: DataFrame) -> DataFrame:
    """One row per post from its merged versions: the greatest over all files, and the rows of all files."""
    return merged.groupBy("status_id").agg(F.max("v").alias("v"), F.sum("versions").alias("versions")).select(
        "status_id",
        "v.user_id",
        "v.screen_name",
        "v.created_at",
        "v.text",
        "v.followers_count",
        "v.retweet_count",
        "v.ingested_at",
        "versions",
    )


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One current row per status_id, the latest delivery winning, with its version count."""
    return current_versions(_version_rows(posts))


def upsert_post_versions(table, posts: DataFrame, batch: int | None = None) -> None:
    """Merges whole shard files into a batch-log table keyed by status_id.

    Only the load's own merged rows are written; readers merge all loads, so an
    older delivery never replaces a newer one, and a load that is run again
    changes nothing. Each load has an id of its own unless ``batch`` names it.
    Every few loads, all are merged into one.
    """
    table.write(_version_rows(posts), table.new_batch() if batch is None else batch)
    table.fold(merge_versions, at_least=LOADS_BEFORE_MERGE)


def read_post_versions(table) -> DataFrame:
    """The current table: all committed loads merged."""
    return current_versions(merge_versions(table.read().drop("batch")))
