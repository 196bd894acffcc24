"""Small shared operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Selects ``columns`` (source name to output name) in the given order.

    Reports use it to give their columns presentation names, such as
    ``{"gain": "Foll. Gained"}``; Catalyst prunes everything else from the scan.
    """
    return df.select(*[F.col(source).alias(name) for source, name in columns.items()])


def parted_by_keys(rows: DataFrame, keys: DataFrame, on: list[str], places: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """(rows that may equal one of ``keys`` in the columns ``on``, rows that surely equal none).

    For joins of long rows with few keys: only the first part has to be moved to
    meet the keys. A bitmap of hashed keys tells the parts, so a few rows of the
    first part have no key. It takes a few MB however many keys there are, and is
    sent to every executor. The columns ``on`` have the same types on both sides.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(places))
    bitmaps = (
        keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    )
    # In parts of 64 bytes, since the join copies one for every row.
    parts = bitmaps.select("_bucket", "_marks", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_part"))
    marks = parts.select("_bucket", "_part", F.substring("_marks", F.col("_part") * 64 + 1, F.lit(64)).alias("_marks"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.substring("_marks", F.floor(bit % 512 / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), bit % 8) == 1
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_part": F.floor(bit / 512).cast("int")})
    found = placed.join(F.broadcast(marks.where(F.bitmap_count("_marks") > 0)), ["_bucket", "_part"], "left")
    known = F.coalesce(marked, F.lit(False))
    return found.where(known).select(*rows.columns), found.where(~known).select(*rows.columns)
