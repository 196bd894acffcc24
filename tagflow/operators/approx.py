"""Approximate operators: distinct counts by HyperLogLog++, quantiles by
Greenwald-Khanna sketches, heavy hitters by partial aggregation.

Each keeps a small, fixed-size sketch per group and merges sketches across
tasks, so memory does not grow with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.time import parse_created_at, utc_date, utc_day_start
from tagflow.operators.trends import DEFAULT_CODE, DEFAULT_PRECEDING, DEFAULT_TERM, mentions, placed_in, rolling_mean
from tagflow.session import stored

# Relative standard deviation of the distinct-count sketches (about 16 KB each).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the value count.
QUANTILE_ACCURACY = 10_000

# Slots of the sketch of frequent tags.
TRACKED_TAGS = 1 << 15
# Daily account sketches have 2 to this power registers: 16 KB at most, 0.7 % standard error.
SKETCH_BITS = 14

DEFAULT_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)
DEFAULT_GAIN_PROBABILITIES = (0.01, 0.1, 0.5, 0.9, 0.99)


def approx_distinct(col: str, rsd: float = DISTINCT_RSD):
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_daily_distinct_users(posts: DataFrame, term: str = DEFAULT_TERM, code: str | None = DEFAULT_CODE,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """(day, users) with users estimated; the set of days is exact."""
    kept = posts.where(mentions("text", term))
    if code is not None:
        kept = kept.where(placed_in(code))
    dated = kept.select(utc_day_start(parse_created_at("created_at")).alias("day"), "screen_name")
    return dated.groupBy("day").agg(approx_distinct("screen_name", rsd).alias("users"))


def approx_topic_trend(posts: DataFrame, term: str = DEFAULT_TERM, code: str | None = DEFAULT_CODE,
                       preceding: int = DEFAULT_PRECEDING, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(day, rolling_average) over estimated daily distinct accounts."""
    daily = approx_daily_distinct_users(posts, term, code, rsd)
    return rolling_mean(daily, "users", preceding).select("day", "rolling_average")


def approx_distinct_accounts_by_country(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(country_code, accounts): estimated distinct names per stored country code."""
    return posts.groupBy("country_code").agg(approx_distinct("screen_name", rsd).alias("accounts"))


def approx_distinct_tags_per_day(daily_occurrences: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(day, tags): estimated distinct tags per day from (day, tag) occurrences."""
    return daily_occurrences.groupBy("day").agg(approx_distinct("tag", rsd).alias("tags"))


def approx_top_hashtags(occurrences: DataFrame, k: int = 100, tracked: int = TRACKED_TAGS) -> DataFrame:
    """(tag, n) for the k most used tags, ties by tag.

    A sketch of at most ``tracked`` tags a task finds the frequent ones, and only
    those are counted, so neither memory nor shuffles grow with the number of
    different tags. A sketch of m slots holds every tag used more than 7 / m of the time.
    Where the k-th tag found is rarer than that, too many tags are about equally
    frequent for a sketch to tell them apart, and all are counted.
    """
    sketch = F.call_function("approx_top_k", F.col("tag"), F.lit(tracked), F.lit(tracked))
    found = occurrences.agg(sketch.alias("items"), F.count(F.lit(1)).alias("uses"))
    found = stored(found.select(F.explode("items.item").alias("tag"), "uses"), "frequent-tags")
    # At most as many rows as the sketch has.
    counts = occurrences.join(F.broadcast(found), "tag").groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.first("uses").alias("uses"))
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    rarest = top.agg(F.min("n").alias("n"), F.first("uses").alias("uses"), F.count(F.lit(1)).alias("rows")).first()
    if rarest["rows"] < k or rarest["n"] * tracked < 7 * rarest["uses"]:
        top = occurrences.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("tag")).limit(k)
    return top.select("tag", F.col("n").cast("double").alias("n"))


# Distinct accounts over spans of days ----------------------------------------------


def daily_account_sketches(posts: DataFrame) -> DataFrame:
    """(day, sketch): the accounts that posted on each UTC day, as a sketch of bounded size.

    Rows without a name or a readable time are left out.
    """
    rows = posts.select(utc_date(parse_created_at("created_at")).alias("day"), "screen_name").where("day is not null and screen_name is not null")
    return rows.groupBy("day").agg(F.hll_sketch_agg("screen_name", F.lit(SKETCH_BITS)).alias("sketch"))


def calendar_spans(days: DataFrame) -> DataFrame:
    """(span_start, span_end) of every week from Monday to Sunday and every month that holds one of the days."""
    week, month = F.trunc("day", "week"), F.trunc("day", "month")
    span = lambda first, last: F.struct(first.alias("span_start"), last.alias("span_end"))
    spans = F.array(span(week, F.date_add(week, 6)), span(month, F.last_day("day")))
    return days.select(F.inline(spans)).distinct()


def distinct_accounts_by_span(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """(span_start, span_end, accounts): estimated distinct accounts of each span, from the daily sketches alone."""
    days = spans.distinct().withColumn("day", F.explode(F.sequence("span_start", "span_end")))
    merged = days.join(sketches, "day", "left").groupBy("span_start", "span_end").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("span_start", "span_end", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("accounts"))


def approx_quantiles(values: DataFrame, col: str, probabilities: Sequence[float], out: str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(p, out): one row per probability, each value taken from the data.

    One sketch aggregate computes all probabilities together; the tiny result
    is exploded next to its probabilities.
    """
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    zipped = q.select(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias(out)).alias("z"))
    return zipped.select(F.explode("z").alias("z")).select(F.col("z.p").alias("p"), F.col(f"z.{out}").alias(out))


def hashtag_count_quantiles(counts: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES) -> DataFrame:
    """(p, n): approximate quantiles of per-tag counts."""
    return approx_quantiles(counts, "n", probabilities, "n")


def follower_gain_quantiles(gains: DataFrame,
                            probabilities: Sequence[float] = DEFAULT_GAIN_PROBABILITIES) -> DataFrame:
    """(p, gain): approximate quantiles of non-null follower gains."""
    return approx_quantiles(gains.where(F.col("gain").isNotNull()), "gain", probabilities, "gain")

