"""Declared schemas of the input tables and of the typed rows parsed from JSON lines.

Reading with a declared schema avoids an inference pass over the data and
keeps column types stable when a shard happens to lack a field.
"""

from pyspark.sql import types as T

# One delivered post record.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favourite_count", T.LongType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("is_quote", T.BooleanType()),
        T.StructField("reply_to_status_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("place_full_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# One line of a raw JSON-lines file, with where it came from.
POST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Topics to follow: a literal term, an optional country and a frame length.
TOPIC_WATCH_SCHEMA = T.StructType(
    [
        T.StructField("watch_id", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("preceding", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

# Fields read from a JSON post line. Fields whose JSON type decides their
# value (a boolean versus the string "TRUE", an integer versus a digit string)
# are read as variants and typed afterwards.
LINE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.VariantType()),
        T.StructField("screen_name", T.VariantType()),
        T.StructField("text", T.VariantType()),
        T.StructField("verified", T.VariantType()),
        T.StructField("followers_count", T.VariantType()),
        T.StructField("country_code", T.VariantType()),
        T.StructField("place_type", T.VariantType()),
        T.StructField("lang", T.VariantType()),
    ]
)

# Typed post rows parsed from lines, keyed by where the line came from.
PARSED_LINE_COLUMNS = [
    "source_file",
    "line_no",
    "status_id",
    "user_id",
    "screen_name",
    "created_ts",
    "text",
    "verified",
    "followers_count",
    "country_code",
    "place_type",
    "lang",
]
