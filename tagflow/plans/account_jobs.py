"""Account jobs over the posts table: activity, snapshots, gains and the growth report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import accounts as A
from tagflow.operators import approx, influence, replies, timelines
from tagflow.session import new_run_dir
from tagflow.sources.csv import read_csv, write_single_csv
from tagflow.sources.lines import parse_post_lines
from tagflow.sources.tables import line_source, posts_of

K = A.DEFAULT_K
ACTIVE_K = A.DEFAULT_ACTIVE_K

GROWTH_REPORT_SCHEMA = "screen_name string, gain bigint, is_active int"


def growth_report_order():
    """Largest gain first (null gains last), then screen name."""
    return [F.desc_nulls_last("gain"), F.asc("screen_name")]


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, account, mentions, posts): @-mentions of each account per UTC day."""
    return A.daily_mention_counts(posts_of(spark, tables_dir))


def mention_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(author, account, mentions, posts): who mentions whom, and how often."""
    return A.mention_pairs(posts_of(spark, tables_dir))


def hourly_posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, hour, posts, share): when in the UTC day each account posts."""
    return A.hourly_posting_profile(posts_of(spark, tables_dir))


def verified_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(status_id, screen_name, created_ts, followers_count) of verified rows."""
    return A.verified_post_readings(posts_of(spark, tables_dir))


def posts_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, posts) over all rows."""
    return A.posts_per_account(posts_of(spark, tables_dir))


def most_active_accounts(spark: SparkSession, tables_dir: str, active_k: int = ACTIVE_K) -> DataFrame:
    """(screen_name, posts, rank) of the active_k busiest names."""
    return A.most_active_accounts(posts_per_account(spark, tables_dir), active_k)


def first_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest reading of each verified account."""
    return A.first_snapshots(posts_of(spark, tables_dir))


def last_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of each verified account."""
    return A.last_snapshots(posts_of(spark, tables_dir))


def follower_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, start_count, end_count, gain) of every verified account."""
    return A.follower_gains(posts_of(spark, tables_dir))


def top_follower_gainers(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """(screen_name, gain, rank) of the k largest gains."""
    return A.top_follower_gainers(follower_gains(spark, tables_dir), k)


def follower_gains_by_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, start_count, end_count, gain, handles) keyed by the stable id."""
    return A.follower_gains_by_user(posts_of(spark, tables_dir))


def daily_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, day, followers_count) at the end of each day a verified account posted."""
    return A.daily_follower_counts(posts_of(spark, tables_dir))


def account_follower_curves_by_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, day, followers_count): daily follower counts keyed by the
    stable account id, so a renamed account keeps one growth curve."""
    return A.daily_follower_counts(posts_of(spark, tables_dir), key="user_id")


def gainer_activity_flags(spark: SparkSession, tables_dir: str, k: int = K, active_k: int = ACTIVE_K) -> DataFrame:
    """(screen_name, gain, posts, is_active) for each top gainer."""
    gainers = top_follower_gainers(spark, tables_dir, k)
    active = most_active_accounts(spark, tables_dir, active_k)
    return A.gainer_activity_flags(gainers, active, active_k)


def growth_report(spark: SparkSession, tables_dir: str, k: int = K, active_k: int = ACTIVE_K) -> DataFrame:
    """(screen_name, gain, is_active), not yet written anywhere."""
    return A.follower_growth_report(posts_of(spark, tables_dir), k, active_k)


def write_growth_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the report as one headerless CSV file, largest gain first."""
    write_single_csv(report, path, growth_report_order(), mode=mode)


def read_growth_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, GROWTH_REPORT_SCHEMA)


def follower_growth_report(spark: SparkSession, tables_dir: str, k: int = K, active_k: int = ACTIVE_K,
                           out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Builds the growth report, writes it as one CSV file and returns the rows read back.

    Without ``out_dir`` the file goes to a fresh folder under the session's
    checkpoint root. Pass ``mode='overwrite'`` to replace an earlier run's file.
    """
    out = out_dir or new_run_dir(spark, "follower-growth-report")
    write_growth_report(growth_report(spark, tables_dir, k, active_k), out, mode)
    return read_growth_report(spark, out)


def follower_growth_from_json_lines(spark: SparkSession, tables_dir: str, k: int = K, active_k: int = ACTIVE_K,
                                    out_dir: str | None = None, mode: str = "errorifexists",
                                    source_format: str = "table") -> DataFrame:
    """The growth report of a collector's raw JSON lines, written as one CSV file and read back.

    Lines that are not one JSON object are skipped. ``source_format="text"``
    takes ``tables_dir`` as a folder of JSON-lines text files.
    """
    posts = parse_post_lines(line_source(spark, tables_dir, source_format))
    out = out_dir or new_run_dir(spark, "follower-growth-report")
    write_growth_report(A.follower_growth_report(posts, k, active_k), out, mode)
    return read_growth_report(spark, out)


def single_file_report_write(spark: SparkSession, tables_dir: str, k: int = K, active_k: int = ACTIVE_K,
                             out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Writes the growth report as exactly one CSV file and reads it back.

    Pass ``mode='overwrite'`` to replace whatever ``out_dir`` held before.
    Without ``out_dir`` the folder is a fresh one made for this run, which is
    written twice: the second output alone is left.
    """
    report = growth_report(spark, tables_dir, k, active_k)
    if out_dir is None:
        out_dir, mode = new_run_dir(spark, "single-file-report"), "overwrite"
        write_growth_report(report, out_dir)
    write_growth_report(report, out_dir, mode)
    return read_growth_report(spark, out_dir)


def account_reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, day, replies): replies that each account's posts drew."""
    return replies.account_reply_counts(posts_of(spark, tables_dir))


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(root_status_id, posts, accounts, depth) of each conversation."""
    return replies.conversation_threads(posts_of(spark, tables_dir))


def posting_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = timelines.SESSION_GAP_SECONDS) -> DataFrame:
    """(screen_name, session_start, session_end, posts): runs of posts without a longer pause."""
    return timelines.posting_sessions(posts_of(spark, tables_dir), gap_seconds)


def followers_at_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the last follower count known for its author before it."""
    return timelines.followers_before(posts_of(spark, tables_dir))


def coordinated_accounts(spark: SparkSession, tables_dir: str, window_seconds: int = timelines.MEETING_SECONDS,
                         min_meetings: int = timelines.MIN_MEETINGS) -> DataFrame:
    """(account_a, account_b, meetings, tags): pairs that keep using a hashtag at the same time."""
    return timelines.coordinated_accounts(posts_of(spark, tables_dir), window_seconds, min_meetings)


def account_influence_rank(spark: SparkSession, tables_dir: str, damping: float = influence.DAMPING) -> DataFrame:
    """(screen_name, rank): who is reposted by accounts that are reposted themselves."""
    return influence.account_influence_rank(posts_of(spark, tables_dir), damping)


def mention_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, circle, size): accounts that reach one another by following mentions."""
    return influence.mention_circles(posts_of(spark, tables_dir))


def distinct_accounts_by_span(spark: SparkSession, tables_dir: str, spans: Sequence[tuple[date, date]] | None = None,
                              summaries_dir: str | None = None) -> DataFrame:
    """(span_start, span_end, accounts): estimated distinct accounts of spans of days, both ends included.

    One small summary a day is written first, to the new folder
    ``summaries_dir`` if given; spans are answered from those alone. By default they are all calendar
    weeks and months with a post.
    """
    out = summaries_dir or new_run_dir(spark, "daily-accounts")
    approx.daily_account_sketches(posts_of(spark, tables_dir)).write.parquet(out)
    sketches = spark.read.parquet(out)
    asked = approx.calendar_spans(sketches) if spans is None else spark.createDataFrame(list(spans), "span_start date, span_end date")
    return approx.distinct_accounts_by_span(sketches, asked)
