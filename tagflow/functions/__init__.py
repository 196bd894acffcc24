"""Column-level building blocks: tokens and hashtags, creation times, JSON lines."""
from tagflow.functions.text import (
    clean_hashtags,
    clean_tag,
    hashtag_tokens,
    raw_hashtags,
    related_tags_text,
    split_related_text,
    strip_trailing_punctuation,
    tokens,
)
from tagflow.functions.time import parse_created_at, utc_date, utc_day_start, whole_seconds_between

__all__ = [
    "clean_hashtags",
    "clean_tag",
    "hashtag_tokens",
    "parse_created_at",
    "raw_hashtags",
    "related_tags_text",
    "split_related_text",
    "strip_trailing_punctuation",
    "tokens",
    "utc_date",
    "utc_day_start",
    "whole_seconds_between",
]
