"""Approximate jobs stay within their error allowances of the exact answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.operators import accounts as A
from tagflow.operators import approx as X
from tagflow.operators import hashtags as H
from tagflow.operators import trends as T
from tagflow.plans import account_jobs
from tagflow.sources.tables import posts_of

from conftest import data_dir
from helpers import posts_df


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def posts(request, spark):
    return posts_of(spark, data_dir(request.param))


def _within(est, exact, rel):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


def test_daily_distinct_users(posts):
    exact = {r.day: r.users for r in T.daily_distinct_users(posts, "#StormWatch", "US").collect()}
    est = {r.day: r.users for r in X.approx_daily_distinct_users(posts, "#StormWatch", "US").collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_topic_trend(posts):
    exact = {r.day: r.rolling_average for r in T.topic_trend(posts).collect()}
    est = {r.day: r.rolling_average for r in X.approx_topic_trend(posts).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_distinct_accounts_by_country(posts):
    exact = {r.country_code: r.n for r in posts.groupBy("country_code").agg(F.count_distinct("screen_name").alias("n")).collect()}
    est = {r.country_code: r.accounts for r in X.approx_distinct_accounts_by_country(posts).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[c], exact[c], 0.05) for c in exact)


def test_distinct_tags_per_day(posts):
    occ = H.daily_occurrences(posts)
    exact = {r.day: r.n for r in occ.groupBy("day").agg(F.count_distinct("tag").alias("n")).collect()}
    est = {r.day: r.tags for r in X.approx_distinct_tags_per_day(occ).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_top_hashtags(posts):
    counts = {r.tag: r.n for r in H.hashtag_counts(H.clean_occurrences(posts, keep=())).collect()}
    k = 100
    kth = sorted(counts.values(), reverse=True)[k - 1]
    got = {r.tag: r.n for r in X.approx_top_hashtags(H.clean_occurrences(posts, keep=()), k).collect()}
    assert len(got) <= k
    assert all(_within(n, counts[t], 0.01) for t, n in got.items())
    assert all(t in got for t, n in counts.items() if n >= 1.02 * kth)
    assert not any(counts[t] < 0.98 * kth for t in got)


@pytest.mark.parametrize("kind", ["counts", "gains"])
def test_quantiles_are_actual_values_within_rank_error(posts, kind):
    if kind == "counts":
        values = sorted(r.n for r in H.hashtag_counts(H.clean_occurrences(posts, keep=())).collect())
        rows = X.hashtag_count_quantiles(H.hashtag_counts(H.clean_occurrences(posts, keep=()))).collect()
        got = [(r.p, r.n) for r in rows]
    else:
        gains = A.follower_gains(posts)
        values = sorted(r.gain for r in gains.collect() if r.gain is not None)
        got = [(r.p, r.gain) for r in X.follower_gain_quantiles(gains).collect()]
    size = len(values)
    previous = None
    for p, v in sorted(got):
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(rank - p * size) <= 0.01 * size + 1 for rank in ranks)
        assert previous is None or v >= previous
        previous = v


def test_top_tags_are_counted_only_where_the_sketch_found_them(spark):
    """A few frequent tags among very many rare ones, and tags that are all equally rare."""
    rare = spark.range(300_000).select(F.concat(F.lit("rare"), "id").alias("tag"))
    often = spark.range(60_000).select(F.concat(F.lit("often"), F.floor(F.sqrt(F.col("id") % 100))).alias("tag"))
    got = {r.tag: r.n for r in X.approx_top_hashtags(rare.union(often), 5, tracked=1000).collect()}
    assert got == {f"often{i}": 600.0 * (2 * i + 1) for i in range(5, 10)}
    flat = X.approx_top_hashtags(rare.union(rare.limit(3)), 3, tracked=1000).collect()
    assert [r.n for r in flat] == [2.0, 2.0, 2.0]


def test_distinct_accounts_of_spans(spark, scratch):
    """Weeks and months from stored daily sketches, and spans chosen by the caller, one of them without posts."""
    first = dt.date(2023, 2, 1)
    days = [(first + dt.timedelta(days=d), f"user{(d * 97 + i * i) % 5000}") for d in range(40) for i in range(400)]
    rows = [{"created_at": day.isoformat(), "screen_name": name} for day, name in days]
    rows += [{"created_at": "N/A"}, {"created_at": "2022-01-01", "screen_name": None}]
    folder = f"{scratch}/tables"
    posts_df(spark, rows + rows[:500]).write.parquet(f"{folder}/posts.parquet")
    exact = lambda a, b: len({name for day, name in days if a <= day <= b})
    got = account_jobs.distinct_accounts_by_span(spark, folder, summaries_dir=f"{scratch}/days").collect()
    weeks = {(d - dt.timedelta(days=d.weekday()), d + dt.timedelta(days=6 - d.weekday())) for d, _ in days}
    assert {(r.span_start, r.span_end) for r in got} == weeks | {(dt.date(2023, 2, 1), dt.date(2023, 2, 28)), (dt.date(2023, 3, 1), dt.date(2023, 3, 31))}
    assert all(_within(r.accounts, exact(r.span_start, r.span_end), 0.05) for r in got)
    assert spark.read.parquet(f"{scratch}/days").selectExpr("count(*)", "max(length(sketch))").first()[1] < 20_000
    asked = [(first, first), (dt.date(2021, 1, 1), dt.date(2021, 1, 31))]
    chosen = {r.span_start: r.accounts for r in account_jobs.distinct_accounts_by_span(spark, folder, asked).collect()}
    assert chosen[dt.date(2021, 1, 1)] == 0 and _within(chosen[first], exact(first, first), 0.05)
