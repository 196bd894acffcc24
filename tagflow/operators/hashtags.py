"""Hashtag operators: occurrences, counts, the popular set and the co-occurrence graph.

The two-pass report works like this:

1. Count cleaned hashtags per tag (every occurrence, every row) and keep the
   popular ones, ``n >= min_count``. Counting is a two-phase aggregate, so
   each task combines its own occurrences before the shuffle and a hot tag
   costs one row per task, not one per occurrence.
2. Relate popular tags that share a row. By default the relation pass uses
   raw tags (nothing stripped), so ``#a!`` adds to the count of ``a`` but
   relates nothing, and every tag is related to itself.

Pairs are built from each row's own distinct tags. Rows with the same tags are
one set from the start, and a set is cut to its popular tags before they are
paired, so a long post of rare tags makes no pairs. The popular set is joined as a
plain semi-join, and adaptive execution broadcasts it when its measured size
allows; its size is bounded by occurrences / min_count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.text import clean_hashtags, hashtag_tokens, raw_hashtags
from tagflow.functions.text import tokens as text_tokens
from tagflow.functions.time import parse_created_at, utc_date

DEFAULT_MIN_COUNT = 1000


# Per-row arrays --------------------------------------------------------------


def post_tokens(posts: DataFrame) -> DataFrame:
    """(status_id, tokens) for every row."""
    return posts.select("status_id", text_tokens("text").alias("tokens"))


def post_hashtag_tokens(posts: DataFrame) -> DataFrame:
    """(status_id, hashtag_tokens) for every row."""
    return posts.select("status_id", hashtag_tokens("text").alias("hashtag_tokens"))


def post_clean_hashtags(posts: DataFrame) -> DataFrame:
    """(status_id, tags): cleaned hashtags of every row, in order."""
    return posts.select("status_id", clean_hashtags("text").alias("tags"))


def post_raw_hashtags(posts: DataFrame) -> DataFrame:
    """(status_id, raw_tags): raw hashtags of every row, in order."""
    return posts.select("status_id", raw_hashtags("text").alias("raw_tags"))


# Occurrences and counts -----------------------------------------------------


def clean_occurrences(df: DataFrame, keep: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """One row per cleaned hashtag occurrence: the ``keep`` columns and ``tag``.

    The cleaned array is exploded, so the punctuation strip runs once per
    tag. Exploding raw tags and filtering afterwards would run it twice,
    because the optimizer inlines the stripped tag into the filter.
    """
    return df.select(*keep, F.explode(clean_hashtags("text")).alias("tag"))


def raw_occurrences(df: DataFrame, keep: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """One row per raw hashtag occurrence (bare '#' gives '')."""
    return df.select(*keep, F.explode(raw_hashtags("text")).alias("tag"))


def hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """(tag, n): occurrences per tag, case-sensitive."""
    return occurrences.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """(tag, n, accounts): occurrences of each cleaned tag and the number of
    distinct screen names that used it (rows without a name add to n only).

    The (tag, account) pairs are de-duplicated map-side before the first
    shuffle and the per-tag totals are combined map-side before the second,
    so a tag in every post costs one partial row per task and account.
    """
    occ = clean_occurrences(posts, keep=("screen_name",))
    per_account = occ.groupBy("tag", "screen_name").agg(F.count(F.lit(1)).alias("_c"))
    return per_account.groupBy("tag").agg(
        F.sum("_c").alias("n"),
        F.count("screen_name").alias("accounts"),
    )


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """(tag, first_seen, status_id, screen_name): the earliest post using each
    cleaned tag, by creation time, then the smaller status_id, then the
    smaller name, with null ids and names last.

    Rows with an unreadable creation time are left out. The earliest post is
    the minimum of one ordering struct, combined map-side per tag, so a tag in
    every post costs one partial row per task.
    """
    dated = posts.select(
        parse_created_at("created_at").alias("created_ts"), "status_id", "screen_name", "text"
    ).where(F.col("created_ts").isNotNull())
    occ = clean_occurrences(dated, keep=("created_ts", "status_id", "screen_name"))
    first = F.min(
        F.struct(
            "created_ts",
            F.col("status_id").isNull().alias("_id_null"),
            "status_id",
            F.col("screen_name").isNull().alias("_name_null"),
            "screen_name",
        )
    ).alias("_f")
    return occ.groupBy("tag").agg(first).select(
        "tag",
        F.col("_f.created_ts").alias("first_seen"),
        F.col("_f.status_id").alias("status_id"),
        F.col("_f.screen_name").alias("screen_name"),
    )


def popular_hashtags(counts: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Tags whose count reaches the threshold (inclusive)."""
    return counts.where(F.col("n") >= F.lit(min_count))


def popular_tag_semi_join(tags: DataFrame, popular: DataFrame, on: str = "tag") -> DataFrame:
    """Rows of ``tags`` whose ``on`` column is a popular tag.

    A plain semi-join: adaptive execution broadcasts the popular set when its
    measured size allows and otherwise shuffles both sides, splitting a
    skewed tag's partition.
    """
    return tags.join(popular.select(F.col("tag").alias(on)), on, "left_semi")


def attach_popularity(related: DataFrame, popular: DataFrame) -> DataFrame:
    """(tag, n, related): adds each tag's count to its related list."""
    return popular.select("tag", "n").join(related, "tag").select("tag", "n", "related")


def popular_tag_occurrences(df: DataFrame, popular: DataFrame) -> DataFrame:
    """Raw occurrences that equal a popular tag exactly: (status_id, tag)."""
    return popular_tag_semi_join(raw_occurrences(df), popular).select("status_id", "tag")


# Pairs and relations --------------------------------------------------------


def popular_tag_sets(df: DataFrame, popular: DataFrame, clean_edges: bool = True) -> DataFrame:
    """(tags, rows): the popular tags of every distinct set of tags in a row, and how many rows have the set."""
    tags = clean_hashtags("text") if clean_edges else raw_hashtags("text")
    sets = df.select(F.sort_array(F.array_distinct(tags)).alias("row_tags")).where(F.size("row_tags") > 0)
    sets = sets.groupBy("row_tags").agg(F.count(F.lit(1)).alias("rows"))
    found = popular_tag_semi_join(sets.select("row_tags", "rows", F.explode("row_tags").alias("tag")), popular)
    return found.groupBy("row_tags", "rows").agg(F.collect_list("tag").alias("tags")).select("tags", "rows")


def hashtag_pairs(
    df: DataFrame,
    popular: DataFrame,
    clean_edges: bool = False,
    include_self: bool = True,
) -> DataFrame:
    """Distinct (tag, related_tag) pairs of popular tags sharing a row.

    Every popular tag found is paired with itself unless ``include_self`` is
    False. The result is symmetric.
    """
    sets = popular_tag_sets(df, popular, clean_edges)
    pairs = sets.select(F.explode("tags").alias("tag"), "tags").select("tag", F.explode("tags").alias("related_tag"))
    if not include_self:
        pairs = pairs.where(F.col("tag") != F.col("related_tag"))
    return pairs.distinct()


def related_hashtags(pairs: DataFrame) -> DataFrame:
    """(tag, related): each tag's distinct related tags in code-point order.

    Pairs are already distinct, so a tag's list is bounded by the number of
    popular tags however often the tag occurs.
    """
    return pairs.groupBy("tag").agg(F.sort_array(F.collect_list("related_tag")).alias("related"))


def hashtag_report(
    df: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
    clean_edges: bool = False,
    include_self: bool = True,
) -> DataFrame:
    """(tag, n, related) for popular tags.

    ``df`` needs a ``text`` column. With ``clean_edges`` both passes use
    cleaned tags, so every popular tag gets a row. With ``include_self=False``
    a tag is never related to itself and a tag that shares no row with another
    popular tag keeps a row with an empty list.
    """
    counts = hashtag_counts(clean_occurrences(df, keep=()))
    popular = popular_hashtags(counts, min_count)
    related = related_hashtags(hashtag_pairs(df, popular, clean_edges=clean_edges))
    if not include_self:
        # Every tag with an occurrence in the relation pass is paired with
        # itself, so dropping that entry keeps the tag with an empty list.
        related = related.select("tag", F.array_remove("related", F.col("tag")).alias("related"))
    return attach_popularity(related, popular)


def hashtag_degree(related) -> "F.Column":
    """Number of related tags, the tag itself included."""
    r = F.col(related) if isinstance(related, str) else related
    return F.size(r).cast("long")


def hashtag_degrees(popular: DataFrame, pairs: DataFrame) -> DataFrame:
    """(tag, n, degree): degree is the number of distinct related tags, the tag itself included."""
    degrees = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("degree"))
    return popular.select("tag", "n").join(degrees, "tag").select("tag", "n", "degree")


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """(degree, tags): how many tags have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("tags"))


def weighted_cooccurrence(df: DataFrame, popular: DataFrame) -> DataFrame:
    """(tag_a, tag_b, posts): rows holding both of two different popular cleaned tags.

    Each row contributes its distinct popular tags once; pairs are unordered
    with tag_a < tag_b in code-point order.
    """
    sets = popular_tag_sets(df, popular)
    pairs = sets.select(F.explode("tags").alias("tag_a"), "tags", "rows").select("tag_a", F.explode("tags").alias("tag_b"), "rows")
    return pairs.where(F.col("tag_a") < F.col("tag_b")).groupBy("tag_a", "tag_b").agg(F.sum("rows").alias("posts"))


def daily_hashtag_pairs(posts: DataFrame, popular: DataFrame) -> DataFrame:
    """(day, tag_a, tag_b, posts): each UTC day's rows that hold both of two different popular cleaned tags.

    Rows of unreadable time pair nothing. A day's rows with the same tags are
    one set from the start.
    """
    dated = posts.select(utc_date(parse_created_at("created_at")).alias("day"), F.sort_array(F.array_distinct(clean_hashtags("text"))).alias("row_tags"))
    sets = dated.where("day is not null and size(row_tags) > 1").groupBy("day", "row_tags").agg(F.count(F.lit(1)).alias("rows"))
    found = popular_tag_semi_join(sets.withColumn("tag", F.explode("row_tags")), popular)
    sets = found.groupBy("day", "row_tags", "rows").agg(F.collect_list("tag").alias("tags")).where(F.size("tags") > 1)
    pairs = sets.select("day", F.explode("tags").alias("tag_a"), "tags", "rows").select("day", "tag_a", F.explode("tags").alias("tag_b"), "rows")
    return pairs.where(F.col("tag_a") < F.col("tag_b")).groupBy("day", "tag_a", "tag_b").agg(F.sum("rows").alias("posts"))


# Ranked views ----------------------------------------------------------------


def ranked_report(report: DataFrame, k: int = 500) -> DataFrame:
    """The k most popular rows (n descending, tag ascending) with a 1-based rank.

    The cut is a top-k (each task keeps its best k), and only those k rows
    are numbered.
    """
    from pyspark.sql import Window

    top = report.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("tag"))
    return top.withColumn("rank", F.row_number().over(w))


def word_cloud_frequencies(report: DataFrame, k: int = 50) -> DataFrame:
    """(tag, frequency): the k most popular tags with their count as a float."""
    return ranked_report(report, k).select("tag", F.col("n").cast("double").alias("frequency"))


def degree_chart(degrees: DataFrame, k: int = 50) -> DataFrame:
    """(tag, n, degree, rank): the k most popular of (tag, n, degree) re-ordered by degree.

    Degrees count related tags among all popular tags, not only the k kept.
    """
    from pyspark.sql import Window

    top = ranked_report(degrees, k).select("tag", "n", "degree")
    w = Window.orderBy(F.desc("degree"), F.desc("n"), F.asc("tag"))
    return top.withColumn("rank", F.row_number().over(w))


# Daily views -----------------------------------------------------------------


def daily_occurrences(posts: DataFrame) -> DataFrame:
    """(day, tag) per cleaned occurrence; rows with unreadable time are left out."""
    dated = posts.select(utc_date(parse_created_at("created_at")).alias("day"), "text").where(F.col("day").isNotNull())
    return clean_occurrences(dated, keep=("day",))


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """(day, tag, n): occurrences of every cleaned tag per UTC day."""
    return daily_occurrences(posts).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))


def top_per_group(counts: DataFrame, group: list[str], k: int, item: str = "tag", n: str = "n") -> DataFrame:
    """(group..., rank, item, n): the k largest ``n`` of each group, ties by item.

    Each group's candidates are first cut to items in the group's top k within
    their own hash bucket, so no task ranks the whole of a big group: a group
    holding most rows sends at most k rows per bucket to its final ranking.
    """
    from pyspark.sql import Window

    order = [F.desc(n), F.asc(item)]
    bucket = F.pmod(F.xxhash64(item), F.lit(64))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    candidates = counts.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*group, "rank", item, n)


def trending_by_day(daily_counts: DataFrame, k: int = 10) -> DataFrame:
    """(day, rank, tag, n): the k most used tags of each day, ties by tag."""
    return top_per_group(daily_counts, ["day"], k)


def burst_days(daily_counts: DataFrame, preceding: int = 7, factor: float = 3.0, min_n: int = 10) -> DataFrame:
    """(day, tag, n, trailing_mean, ratio): days on which a tag was used at
    least ``min_n`` times and at least ``factor`` times its mean over up to
    ``preceding`` earlier days on which it was used.

    A tag's first day has no trailing mean and is never a burst. The window
    is partitioned by tag over daily counts, so a partition holds one row per
    day the tag was used, however many posts carry it.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("tag").orderBy("day").rowsBetween(-preceding, -1)
    scored = daily_counts.withColumn("trailing_mean", F.avg("n").over(w))
    scored = scored.withColumn("ratio", F.col("n") / F.col("trailing_mean"))
    return scored.where(
        (F.col("n") >= F.lit(min_n)) & (F.col("ratio") >= F.lit(factor))
    ).select("day", "tag", "n", "trailing_mean", "ratio")


def account_top_tags(posts: DataFrame, k: int = 5) -> DataFrame:
    """(screen_name, rank, tag, n): each named account's k most used cleaned
    tags, ties by tag. Counts combine map-side per (account, tag)."""
    occ = clean_occurrences(posts.where(F.col("screen_name").isNotNull()), keep=("screen_name",))
    counts = occ.groupBy("screen_name", "tag").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, ["screen_name"], k)


# Similarity ------------------------------------------------------------------


def tag_post_counts(df: DataFrame, popular: DataFrame) -> DataFrame:
    """(tag, posts): rows holding each popular cleaned tag, each row once."""
    tags = df.select(F.explode(F.array_distinct(clean_hashtags("text"))).alias("tag"))
    return tags.join(popular.select("tag"), "tag", "left_semi").groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_similarity(df: DataFrame, popular: DataFrame) -> DataFrame:
    """(tag_a, tag_b, shared, jaccard) for popular cleaned tags sharing a row.

    jaccard = shared / (posts(a) + posts(b) - shared), where posts counts the
    rows holding a tag; it is 1 for tags that always occur together.
    """
    shared = weighted_cooccurrence(df, popular).withColumnRenamed("posts", "shared")
    single = tag_post_counts(df, popular)
    a = single.select(F.col("tag").alias("tag_a"), F.col("posts").alias("pa"))
    b = single.select(F.col("tag").alias("tag_b"), F.col("posts").alias("pb"))
    joined = shared.join(a, "tag_a").join(b, "tag_b")
    jaccard = F.col("shared") / (F.col("pa") + F.col("pb") - F.col("shared"))
    return joined.select("tag_a", "tag_b", "shared", jaccard.cast("double").alias("jaccard"))
