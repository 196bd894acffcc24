"""Hand-computed cases for the hashtag graph, follower growth and rolling trends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.operators import accounts as A
from tagflow.operators import hashtags as H
from tagflow.operators import quality as Q
from tagflow.operators import trends as T

from helpers import posts_df

GRAPH_POSTS = ["#a #b", "#a #c!", "#b #c, #rare", "#d #d", "#a! #e", "#e"]


def _report(spark, **kwargs):
    posts = posts_df(spark, [{"text": t} for t in GRAPH_POSTS])
    rows = H.hashtag_report(posts, min_count=2, **kwargs).collect()
    return {r.tag: (r.n, r.related) for r in rows}


def test_report_counts_cleaned_tags_and_relates_raw_tags(spark):
    # c is popular but never bare, so it has no row; rare is below the threshold.
    assert _report(spark) == {"a": (3, ["a", "b"]), "b": (2, ["a", "b"]), "d": (2, ["d"]), "e": (2, ["e"])}


def test_report_with_clean_edges(spark):
    assert _report(spark, clean_edges=True) == {
        "a": (3, ["a", "b", "c", "e"]),
        "b": (2, ["a", "b", "c"]),
        "c": (2, ["a", "b", "c"]),
        "d": (2, ["d"]),
        "e": (2, ["a", "e"]),
    }


def test_report_without_self(spark):
    assert _report(spark, include_self=False) == {"a": (3, ["b"]), "b": (2, ["a"]), "d": (2, []), "e": (2, [])}


def test_pairs_are_symmetric_and_unchanged_by_partitioning(spark):
    posts = posts_df(spark, [{"text": t} for t in GRAPH_POSTS * 3])
    popular = H.popular_hashtags(H.hashtag_counts(H.clean_occurrences(posts, keep=())), 2)
    pairs = {(r.tag, r.related_tag) for r in H.hashtag_pairs(posts, popular).collect()}
    assert pairs == {(b, a) for a, b in pairs}
    spread = posts.repartition(7)
    again = {(r.tag, r.related_tag) for r in H.hashtag_pairs(spread, popular).collect()}
    assert again == pairs


def test_weighted_cooccurrence_counts_rows_once(spark):
    posts = posts_df(spark, [{"text": t} for t in ["#a #b #a", "#a #b", "#b #c", "#c #a!", "#a"]])
    popular = H.popular_hashtags(H.hashtag_counts(H.clean_occurrences(posts, keep=())), 2)
    got = {(r.tag_a, r.tag_b): r.posts for r in H.weighted_cooccurrence(posts, popular).collect()}
    assert got == {("a", "b"): 2, ("b", "c"): 1, ("a", "c"): 1}


def test_degree_chart_orders_top_tags_by_degree(spark):
    report = spark.createDataFrame(
        [("a", 10, ["a", "b"]), ("b", 9, ["a", "b", "c", "d"]), ("c", 9, ["b", "c", "d"]), ("d", 1, ["b", "c", "d"])],
        "tag string, n long, related array<string>",
    )
    degrees = report.select("tag", "n", H.hashtag_degree("related").alias("degree"))
    got = [(r.tag, r.degree, r.rank) for r in H.degree_chart(degrees, k=3).orderBy("rank").collect()]
    assert got == [("b", 4, 1), ("c", 3, 2), ("a", 2, 3)]


def test_trending_by_day_breaks_ties_by_tag(spark):
    day = dt.date(2023, 2, 1)
    rows = [(day, f"t{i:03d}", 5) for i in range(300)] + [(day, "zz", 6), (dt.date(2023, 2, 2), "x", 1)]
    counts = spark.createDataFrame(rows, "day date, tag string, n long")
    got = [(r.day, r.rank, r.tag) for r in H.trending_by_day(counts, k=3).orderBy("day", "rank").collect()]
    assert got == [(day, 1, "zz"), (day, 2, "t000"), (day, 3, "t001"), (dt.date(2023, 2, 2), 1, "x")]


def test_first_seen_orders_by_time_then_id_then_name_nulls_last(spark):
    early, late = "2023-02-01T10:00:00Z", "2023-02-01T11:00:00Z"
    posts = posts_df(spark, [
        {"status_id": 9, "screen_name": "b", "created_at": late, "text": "#a #b"},
        {"status_id": None, "screen_name": "z", "created_at": early, "text": "#a"},
        {"status_id": 5, "screen_name": "y", "created_at": early, "text": "#a! #c"},
        {"status_id": 5, "screen_name": None, "created_at": early, "text": "#c"},
        {"status_id": 5, "screen_name": "x", "created_at": early, "text": "#c"},
        {"status_id": 1, "screen_name": "w", "created_at": "junk", "text": "#a #b #c"},
        {"status_id": None, "screen_name": None, "created_at": late, "text": "#d"},
    ])
    got = {r.tag: (r.first_seen, r.status_id, r.screen_name) for r in H.hashtag_first_seen(posts).collect()}
    e, la = dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 2, 1, 11)
    assert got == {"a": (e, 5, "y"), "b": (la, 9, "b"), "c": (e, 5, "x"), "d": (la, None, None)}


def test_retweet_share_falls_back_to_text_only_without_flag(spark):
    day1, day2 = "2023-02-01T10:00:00Z", "2023-02-02T10:00:00Z"
    posts = posts_df(spark, [
        {"created_at": day1, "is_retweet": True, "text": "plain"},
        {"created_at": day1, "is_retweet": False, "text": "RT @a: flag wins"},
        {"created_at": day1, "is_retweet": None, "text": "RT @a: no flag"},
        {"created_at": day1, "is_retweet": None, "text": None},
        {"created_at": day2, "is_retweet": None, "text": "rt @a lower case"},
        {"created_at": "junk", "is_retweet": True, "text": "RT @a"},
    ])
    got = sorted((str(r.day), r.posts, r.retweets, r.retweet_share) for r in T.retweet_share_by_day(posts).collect())
    assert got == [("2023-02-01", 4, 2, 0.5), ("2023-02-02", 1, 0, 0.0)]


def test_burst_days_compare_with_earlier_present_days_only(spark):
    d = [dt.date(2023, 2, i) for i in range(1, 8)]
    rows = [
        (d[0], "a", 50),  # first day: no trailing mean, never a burst
        (d[1], "a", 10), (d[2], "a", 10), (d[5], "a", 91),  # mean of 50, 10, 10 is 23.33
        (d[0], "b", 2), (d[1], "b", 9),  # ratio 4.5 but below min_n
        (d[0], "c", 4), (d[6], "c", 12),  # exactly factor times the mean
    ]
    counts = spark.createDataFrame(rows, "day date, tag string, n long")
    got = sorted((r.day, r.tag, r.n, round(r.ratio, 6)) for r in H.burst_days(counts, preceding=7, factor=3.0, min_n=10).collect())
    assert got == [(d[5], "a", 91, round(91 / (70 / 3), 6)), (d[6], "c", 12, 3.0)]


def test_gram_matching_equals_substring_test(spark):
    texts = ["#abc and #ab", "ab", "a", "", None, "xx#abcxx#abc", "éé#ab", "#AB"]
    posts = posts_df(spark, [{"screen_name": f"u{i}", "text": t} for i, t in enumerate(texts)])
    rows = posts.select("text", "screen_name", "created_at", "country_code", "place_type")
    watches = spark.createDataFrame(
        [(1, "#ab", None, 0), (2, "#abc", None, 0), (3, "", None, 0), (4, "a", None, 0), (5, None, None, 0),
         (6, "é#", None, 0)],
        "watch_id int, _term string, _code string, preceding int",
    )
    got = {(r.screen_name, r.watch_id) for r in T._term_matches_by_grams(rows, watches).collect()}
    expected = {
        (f"u{i}", wid)
        for i, t in enumerate(texts)
        for wid, term in [(1, "#ab"), (2, "#abc"), (3, ""), (4, "a"), (6, "é#")]
        if t is not None and term in t
    }
    assert got == expected


def test_account_top_tags_rank_within_each_account(spark):
    texts = [("ann", "#x #y #y"), ("ann", "#z #x"), ("ann", "#w"), ("bob", "#q"), (None, "#x #x #x")]
    posts = posts_df(spark, [{"screen_name": n, "text": t} for n, t in texts])
    got = sorted((r.screen_name, r.rank, r.tag, r.n) for r in H.account_top_tags(posts, k=2).collect())
    assert got == [("ann", 1, "x", 2), ("ann", 2, "y", 2), ("bob", 1, "q", 1)]


T1 = "2023-02-01T10:00:00Z"
T2 = "2023-02-05T10:00:00Z"
ACCOUNT_ROWS = [
    ("ann", True, T1, 100), ("ann", True, T1, 90), ("ann", True, T2, 150), ("ann", True, T2, 160),
    ("eve", True, "junk", 5), ("eve", True, T1, 20), ("eve", True, T2, 30),
    ("cy", True, T1, 7),
    ("bob", True, T1, 50), ("bob", True, T2, 40),
    ("dee", False, T1, 1), ("dee", False, T1, 2), ("dee", False, T1, 3), ("dee", False, T1, 4), ("dee", False, T1, 5),
    (None, True, T1, 1), (None, True, T2, 999),
]


def _accounts(spark):
    return posts_df(spark, [
        {"screen_name": n, "verified": v, "created_at": c, "followers_count": f} for n, v, c, f in ACCOUNT_ROWS
    ])


def test_follower_growth_report(spark):
    got = {r.screen_name: (r.gain, r.is_active) for r in A.follower_growth_report(_accounts(spark), 10, 2).collect()}
    assert got == {"ann": (70, 1), "eve": (25, 0), "cy": (0, 0), "bob": (-10, 0)}


def test_snapshots_order_by_time_then_count_with_null_lowest(spark):
    first = {r.screen_name: r.followers_count for r in A.first_snapshots(_accounts(spark)).collect()}
    last = {r.screen_name: r.followers_count for r in A.last_snapshots(_accounts(spark)).collect()}
    assert first == {"ann": 90, "eve": 5, "cy": 7, "bob": 50}
    assert last == {"ann": 160, "eve": 30, "cy": 7, "bob": 40}


def test_most_active_puts_null_name_last_on_ties(spark):
    posts = posts_df(spark, [{"screen_name": n} for n in ["a", "b", None, None, "b", "a"]])
    got = [(r.screen_name, r.posts, r.rank) for r in A.most_active_accounts(A.posts_per_account(posts), 3).collect()]
    assert sorted(got, key=lambda r: r[2]) == [("a", 2, 1), ("b", 2, 2), (None, 2, 3)]


def test_gains_by_user_id_join_renamed_handles(spark):
    posts = posts_df(spark, [
        {"user_id": 7, "screen_name": "old", "verified": True, "created_at": T1, "followers_count": 10},
        {"user_id": 7, "screen_name": "new__x", "verified": True, "created_at": T2, "followers_count": 25},
        {"user_id": 7, "screen_name": None, "verified": True, "created_at": T2, "followers_count": 20},
    ])
    row = A.follower_gains_by_user(posts).first()
    assert (row.user_id, row.start_count, row.end_count, row.gain, row.handles) == (7, 10, 25, 15, 2)


# Daily counts recovered from a published rolling-average series (days run
# 2020-03-29 .. 2020-04-30 with April 13 and 27 absent).
RECOVERED = [217, 146, 175, 166, 154, 162, 180, 161, 165, 118, 108, 84, 126, 69, 73, 190, 192, 144, 161, 111, 88,
             104, 117, 99, 116, 279, 127, 93, 102, 95, 72]


def _series(spark):
    start = dt.datetime(2020, 3, 29)
    days = [start + dt.timedelta(days=i) for i in range(33)]
    days = [d for d in days if d.date() not in (dt.date(2020, 4, 13), dt.date(2020, 4, 27))]
    return spark.createDataFrame(list(zip(days, RECOVERED)), "day timestamp, users long")


@pytest.mark.parametrize(
    "row, day, value",
    [(1, "2020-03-29", 217.0), (3, "2020-03-31", 179.33333333333334), (8, "2020-04-05", 170.125),
     (9, "2020-04-06", 163.625), (16, "2020-04-14", 116.625), (31, "2020-04-30", 122.875)],
)
def test_rolling_mean_golden(spark, row, day, value):
    rows = T.rolling_mean(_series(spark), "users", 7).orderBy("day").collect()
    assert len(rows) == 31
    got = rows[row - 1]
    assert got.day.date().isoformat() == day
    assert got.rolling_average == pytest.approx(value, rel=1e-12)


def test_variable_frame_mean_equals_fixed_window(spark):
    series = _series(spark)
    fixed = {r.day: r.rolling_average for r in T.rolling_mean(series, "users", 3).collect()}
    varied = series.withColumn("w", F.lit(1)).withColumn("p", F.lit(3))
    got = {r.day: r.rolling_average for r in T.variable_frame_mean(varied, "w", "users", "p").collect()}
    assert got == pytest.approx(fixed)


def test_topic_trend_keeps_null_day_first_and_counts_only_named_users(spark):
    posts = posts_df(spark, [
        {"text": "#StormWatch2023", "screen_name": "a", "country_code": "US", "created_at": "2023-02-02T01:00:00Z"},
        {"text": "(#StormWatch)", "screen_name": None, "country_code": None, "place_type": "US",
         "created_at": "2023-02-03T01:00:00Z"},
        {"text": "#stormwatch", "screen_name": "b", "country_code": "US", "created_at": "2023-02-02T02:00:00Z"},
        {"text": "#StormWatch", "screen_name": "c", "country_code": "us", "created_at": "2023-02-02T02:00:00Z"},
        {"text": "#StormWatch", "screen_name": "d", "country_code": "US", "created_at": "N/A"},
    ])
    daily = {r.day: r.users for r in T.daily_distinct_users(posts).collect()}
    assert daily == {None: 1, dt.datetime(2023, 2, 2): 1, dt.datetime(2023, 2, 3): 0}
    trend = [(r.day, r.rolling_average) for r in T.topic_trend(posts).collect()]
    assert trend == [(None, 1.0), (dt.datetime(2023, 2, 2), 1.0), (dt.datetime(2023, 2, 3), 2 / 3)]


def test_repeats_are_compared_whole_where_an_id_repeats(spark):
    posts = posts_df(spark, [
        {"status_id": 1, "text": "a"}, {"status_id": 1, "text": "a"}, {"status_id": 1, "text": "b"},
        {"status_id": None, "text": None}, {"status_id": None, "text": None}, {"status_id": 2, "screen_name": None, "text": "c"},
        {"status_id": 3, "source_file": None, "created_at": "N/A", "text": "d"},
        {"status_id": 3, "source_file": None, "created_at": "N/A", "text": "d"},
    ])
    ids = {r.status_id: (r.copies, r.versions) for r in Q.repeated_status_ids(posts).collect()}
    assert ids == {1: (3, 2), None: (2, 1), 3: (2, 1)}
    report = {r.source_file: r for r in Q.posts_quality_report(posts).collect()}
    first, unnamed = report["part-00000.json"], report[None]
    assert (first.rows, first.repeated_rows, first.null_text, first.null_screen_name, first.bad_created_at) == (6, 2, 2, 1, 0)
    assert (unnamed.rows, unnamed.repeated_rows, unnamed.bad_created_at) == (2, 1, 2)


def test_pairs_of_popular_tags_by_distinct_sets(spark):
    rare = " ".join(f"#rare{i}" for i in range(50))
    posts = posts_df(spark, [{"text": t} for t in ("#a #b", "#b #a #a", f"#a #c {rare}", "#b", "#a! #b", None)])
    popular = spark.createDataFrame([("a", 5), ("b", 4), ("c", 3)], "tag string, n long")
    pairs = {(r.tag, r.related_tag) for r in H.hashtag_pairs(posts, popular).collect()}
    assert pairs == {("a", "a"), ("b", "b"), ("c", "c"), ("a", "b"), ("b", "a"), ("a", "c"), ("c", "a")}
    degrees = {r.tag: (r.n, r.degree) for r in H.hashtag_degrees(popular, H.hashtag_pairs(posts, popular)).collect()}
    assert degrees == {"a": (5, 3), "b": (4, 2), "c": (3, 2)}
    shared = {(r.tag_a, r.tag_b): r.posts for r in H.weighted_cooccurrence(posts, popular).collect()}
    assert shared == {("a", "b"): 3, ("a", "c"): 1}


def test_snapshot_join_equals_the_fused_aggregate(spark):
    posts = _accounts(spark)
    joined = A.snapshot_join(A.last_snapshots(posts), A.first_snapshots(posts))
    got = {r.screen_name: A_gain for r in joined.collect() for A_gain in [r.end_count - r.start_count]}
    fused = {r.screen_name: r.gain for r in A.follower_gains(posts).collect()}
    assert got == fused


def test_project_columns_renames_in_order(spark):
    from tagflow.operators.common import project_columns

    df = spark.createDataFrame([("a", 3, 1)], "screen_name string, gain long, is_active int")
    out = project_columns(df, {"screen_name": "screen_name", "gain": "Foll. Gained", "is_active": "IsActive"})
    assert out.columns == ["screen_name", "Foll. Gained", "IsActive"]
    assert out.first()["Foll. Gained"] == 3
