"""Learned views of the corpus: account behaviour clusters, topic forecasts and tag embeddings.

All three learn from DataFrames built by the other operators, so feature
building is distributed and only model parameters reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.text import clean_hashtags
from tagflow.functions.time import SECONDS_PER_DAY, creation_time, parse_created_at, utc_date
from tagflow.operators.hashtags import clean_occurrences, hashtag_counts, popular_hashtags, tag_post_counts, weighted_cooccurrence
from tagflow.operators.trends import daily_distinct_users
from tagflow.session import stored

ACTIVITY_FEATURES = ["log_posts", "tags_per_post", "retweet_share", "link_share", "hour_spread", "log_posts_per_day"]


def account_activity(posts: DataFrame) -> DataFrame:
    """Per account (stable user_id): volume, hashtags per post, reposts, links and timing.

    ``screen_name`` is the handle of the account's latest delivered row.
    """
    ts = parse_created_at("created_at")
    rows = posts.select(
        "user_id",
        "screen_name",
        "ingested_at",
        F.size(clean_hashtags("text")).alias("_tags"),
        F.col("is_retweet").cast("double").alias("_rt"),
        F.coalesce(F.col("text").contains("http"), F.lit(False)).cast("double").alias("_link"),
        F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int").alias("_hour"),
        utc_date(ts).alias("_day"),
    )
    agg = rows.groupBy("user_id").agg(
        F.max_by("screen_name", "ingested_at").alias("screen_name"),
        F.count(F.lit(1)).alias("posts"),
        F.avg("_tags").alias("tags_per_post"),
        F.avg("_rt").alias("retweet_share"),
        F.avg("_link").alias("link_share"),
        # Distinct hours as a 24-bit mask: exact, and a plain hash aggregate.
        F.bit_count(F.bit_or(F.coalesce(F.expr("shiftleft(1L, _hour)"), F.lit(0)))).cast("long")
        .alias("active_hours"),
        F.approx_count_distinct("_day", 0.02).alias("active_days"),
    )
    return agg.select(
        "*",
        F.log1p("posts").alias("log_posts"),
        (F.col("active_hours") / F.lit(24.0)).alias("hour_spread"),
        F.log1p(F.col("posts") / F.greatest(F.col("active_days"), F.lit(1))).alias("log_posts_per_day"),
    ).fillna(0.0, subset=["tags_per_post", "retweet_share", "link_share"])


def account_activity_clusters(posts: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30,
                              far: float = 6.0, habit: int = 10) -> DataFrame:
    """(user_id, screen_name, posts, tags_per_post, retweet_share, link_share,
    active_hours, active_days, cluster): k-means over standardised behaviour
    features, so that accounts of like behaviour share one.

    An account of at least ``habit`` posts that is more than ``far`` standard deviations from the mean in any
    feature, such as a feed or a spammer, is kept out of the k clusters, which a few of
    those would otherwise bend. Its cluster is k plus the place in
    ACTIVITY_FEATURES, from 0, of the feature in which it is furthest out.
    """
    features = account_activity(posts).persist(StorageLevel.MEMORY_AND_DISK)
    assembled = VectorAssembler(inputCols=ACTIVITY_FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled).withColumn("out", F.transform(vector_to_array("features"), F.abs))
    furthest = F.array_max("out")
    apart = (furthest > far) & (F.col("posts") >= habit)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="nearest").fit(scaled.where(~apart))
    cluster = F.when(apart, k + F.array_position("out", furthest) - 1).otherwise(F.col("nearest"))
    out = model.transform(scaled).select(
        "user_id", "screen_name", "posts", "tags_per_post", "retweet_share", "link_share",
        "active_hours", "active_days", cluster.cast("int").alias("cluster"),
    )
    return out


def topic_volume_forecast(posts: DataFrame, term: str, code: str | None, horizon: int = 7) -> DataFrame:
    """(day, users, fitted, is_forecast): daily distinct accounts mentioning the
    term, a least-squares fit of trend plus weekday, and ``horizon`` forecast
    days (users null there).

    Days run from the term's first use to the last day with any post, and one
    without the term counts 0. Fits are never below 0. A term that nobody uses
    has no rows. Posts dated more than a day after they were collected are left
    out, since one of them would add all the days up to its date.
    """
    spark = posts.sparkSession
    if "ingested_at" in posts.columns:
        ahead = F.unix_seconds(creation_time(posts)) - F.unix_seconds("ingested_at")
        posts = posts.where(F.coalesce(ahead <= SECONDS_PER_DAY, F.lit(True)))
    epoch_day = lambda ts: F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("long")
    daily = daily_distinct_users(posts, term, code).where(F.col("day").isNotNull())
    daily = stored(daily.select(epoch_day("day").alias("t"), "users"), "topic-days")
    first = daily.agg(F.min("t")).first()[0]
    if first is None:
        return spark.createDataFrame([], "day timestamp, users double, fitted double, is_forecast boolean")
    last = posts.agg(F.max(epoch_day(creation_time(posts)))).first()[0]
    days = spark.range(first, last + horizon + 1).withColumnRenamed("id", "t").join(daily, "t", "left").select(
        "t",
        F.when(F.col("t") <= last, F.coalesce("users", F.lit(0))).cast("double").alias("users"),
        (F.col("t") > last).alias("is_forecast"),
        *[(F.pmod("t", F.lit(7)) == i).cast("double").alias(f"weekday{i}") for i in range(1, 7)],
    )
    assembler = VectorAssembler(inputCols=["t", *[f"weekday{i}" for i in range(1, 7)]], outputCol="features")
    rows = assembler.transform(days)
    model = LinearRegression(featuresCol="features", labelCol="users", predictionCol="fit").fit(rows.where(~F.col("is_forecast")))
    return model.transform(rows).select(
        F.timestamp_seconds(F.col("t") * SECONDS_PER_DAY).alias("day"), "users",
        F.greatest("fit", F.lit(0.0)).alias("fitted"), "is_forecast",
    )


def _products(rows: DataFrame, left: str, right: str, size: int) -> np.ndarray:
    """The sum over all rows of the outer product of two array columns."""
    sums = [F.sum(F.col("x") * F.col(right)[j]) for j in range(size)]
    found = rows.select(F.posexplode(left).alias("i", "x"), right).groupBy("i").agg(*sums).orderBy("i").collect()
    return np.array([r[1:] for r in found])


def _times_inverse_root(vector: str, square: np.ndarray) -> F.Column:
    """An array column times the inverse root of a symmetric matrix, along the axes where that exists."""
    values, axes = np.linalg.eigh((square + square.T) / 2)
    sure = values > 1e-9 * values.max()
    root = (axes[:, sure] / np.sqrt(values[sure])) @ axes[:, sure].T
    return F.array(*[sum(F.col(vector)[i] * float(x) for i, x in enumerate(column)) for column in root.T])


def hashtag_embeddings(posts: DataFrame, min_count: int, vector_size: int = 16, rounds: int = 4) -> DataFrame:
    """(tag, vector): a vector per popular cleaned tag; tags used in the same posts lie close together.

    Two tags are alike by the cosine of the sets of posts that hold them,
    shared / sqrt(posts(a) * posts(b)), and the product of their vectors comes as
    near to it as ``vector_size`` dimensions allow. The table of likenesses is
    factorised by subspace iteration: each round multiplies it with the vectors
    in one join and makes their dimensions independent again. The driver sees
    only sums of products, vector_size squared numbers a round, and the result
    doesn't depend on how the input is cut into files.
    """
    popular = stored(popular_hashtags(hashtag_counts(clean_occurrences(posts, keep=())), min_count), "popular-tags")
    if popular.isEmpty():
        return posts.sparkSession.createDataFrame([], "tag string, vector array<double>")
    single = stored(tag_post_counts(posts, popular), "tag-posts")
    pairs = weighted_cooccurrence(posts, popular).withColumnRenamed("posts", "shared")
    for end in ("tag_a", "tag_b"):
        pairs = pairs.join(single.withColumnsRenamed({"tag": end, "posts": f"{end}_posts"}), end)
    pairs = pairs.select("tag_a", "tag_b", (F.col("shared") / F.sqrt(F.col("tag_a_posts") * F.col("tag_b_posts"))).alias("alike"))
    alike = stored(
        pairs.union(pairs.select("tag_b", "tag_a", "alike")).union(single.select("tag", "tag", F.lit(1.0))), "tag-likeness"
    )

    def multiplied(vectors: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("alike") * F.col("vector")[i]) for i in range(vector_size)]
        met = alike.join(vectors.withColumnRenamed("tag", "tag_b"), "tag_b")
        return met.groupBy(F.col("tag_a").alias("tag")).agg(F.array(*sums).alias("vector"))

    start = F.array(*[F.xxhash64("tag", F.lit(i)) / F.lit(2.0**63) for i in range(vector_size)])
    vectors = single.select("tag", start.alias("vector"))
    for _ in range(rounds):
        found = stored(multiplied(vectors), "tag-vectors")
        vectors = found.select("tag", _times_inverse_root("vector", _products(found, "vector", "vector", vector_size)).alias("vector"))
    both = stored(multiplied(vectors).join(vectors.withColumnRenamed("vector", "before"), "tag"), "tag-vectors")
    return both.select("tag", _times_inverse_root("vector", _products(both, "before", "vector", vector_size)).alias("vector"))
