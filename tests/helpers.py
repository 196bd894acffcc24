"""Small builders of test tables with the production schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagflow.schemas import POST_LINES_SCHEMA, POSTS_SCHEMA

_BASE_TIME = dt.datetime(2023, 2, 1, 12, 0, 0)


def posts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Posts with every column of the posts schema; unspecified columns take neutral values."""
    defaults = {
        "status_id": None,
        "user_id": 1,
        "screen_name": "someone",
        "created_at": "2023-02-01T12:00:00Z",
        "text": "",
        "verified": False,
        "followers_count": 0,
        "friends_count": 0,
        "retweet_count": 0,
        "favourite_count": 0,
        "is_retweet": False,
        "is_quote": False,
        "reply_to_status_id": None,
        "lang": "en",
        "source": "Web Client",
        "country_code": None,
        "place_type": None,
        "place_full_name": None,
        "ingested_at": _BASE_TIME,
        "source_file": "part-00000.json",
    }
    full = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row["status_id"] = 1000 + i
        row.update(r)
        full.append(tuple(row[f.name] for f in POSTS_SCHEMA.fields))
    return spark.createDataFrame(full, POSTS_SCHEMA)


def lines_df(spark: SparkSession, lines: list[str], source_file: str = "raw/part-00000.json") -> DataFrame:
    rows = [(source_file, i + 1, _BASE_TIME + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, POST_LINES_SCHEMA)
