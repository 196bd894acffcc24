"""Sources and sinks: declared-schema table readers, JSON-line parsing, CSV reports and batch-log tables."""

from tagflow.sources.csv import (
    read_csv,
    read_tag_counts,
    read_tag_report,
    write_csv,
    write_single_csv,
    write_tag_counts,
    write_tag_report,
)
from tagflow.sources.tables import (
    post_lines_of,
    posts_of,
    read_json_line_files,
    read_post_lines,
    read_posts,
    read_topic_watch,
    shard_scan,
    topic_watch_of,
)

__all__ = [
    "post_lines_of",
    "posts_of",
    "read_csv",
    "read_json_line_files",
    "read_post_lines",
    "read_posts",
    "read_tag_counts",
    "read_tag_report",
    "read_topic_watch",
    "shard_scan",
    "topic_watch_of",
    "write_csv",
    "write_single_csv",
    "write_tag_counts",
    "write_tag_report",
]
