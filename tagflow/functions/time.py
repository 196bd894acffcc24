"""Column functions for creation times.

Sources write ``created_at`` in several forms. Only ISO-8601 is accepted:
``YYYY-MM-DD``, optionally followed by 'T' or one space and ``HH:MM:SS`` with
an optional fraction, then optionally 'Z' or an offset ``+HH:MM``/``-HH:MM``.
No zone means UTC and a date alone means midnight UTC; white space around the
value is ignored. Everything else (the legacy ``Wed Feb 01 09:30:00 +0000
2023`` form, ``N/A``, empty) reads as null rather than failing the job.

Days are computed from epoch seconds, so they are UTC days whatever the
session time zone is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_8601 = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?$"

SECONDS_PER_DAY = 86400

# White space ignored around a value: the ASCII white-space characters.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(created_at) -> Column:
    """ISO-8601 string to timestamp; anything else gives null.

    One validating match, then a cast of the value with 'Z' supplied when no
    zone is given (and midnight when no time is given), so the result does
    not depend on the session time zone.
    """
    s = F.trim(_col(created_at), F.lit(WHITE_SPACE))
    zoned = s.endswith(F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    normalised = (
        F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(zoned, s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(ISO_8601), normalised.try_cast("timestamp"))


def _epoch_day(ts) -> Column:
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)


def utc_day_start(ts) -> Column:
    """The UTC midnight that starts the timestamp's day, as a timestamp."""
    return F.timestamp_seconds(_epoch_day(ts) * SECONDS_PER_DAY)


def utc_date(ts) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from start to end, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def creation_time(posts: DataFrame) -> Column:
    """When each post was made: ``created_ts`` where it is parsed already, else from ``created_at``."""
    return F.col("created_ts") if "created_ts" in posts.columns else parse_created_at("created_at")


def parse_moment(created_at) -> Column:
    """Like ``parse_created_at``, but null for a date without a time of day."""
    s = F.trim(_col(created_at), F.lit(WHITE_SPACE))
    return F.when(F.length(s) > 10, parse_created_at(created_at))
