"""Physical plans stay in the JVM, avoid Cartesian products and prune the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tagflow.plans import account_jobs, hashtag_jobs, line_jobs, quality_jobs, trend_jobs

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = {
    "hashtag_counts": hashtag_jobs.hashtag_counts,
    "hashtag_pairs": hashtag_jobs.hashtag_pairs,
    "posts_report": hashtag_jobs.posts_report,
    "weighted_hashtag_cooccurrence": hashtag_jobs.weighted_hashtag_cooccurrence,
    "trending_hashtags_by_day": hashtag_jobs.trending_hashtags_by_day,
    "report_of_lines": line_jobs.report_of_lines,
    "growth_report": account_jobs.growth_report,
    "follower_gains_by_user_id": account_jobs.follower_gains_by_user_id,
    "trend": trend_jobs.trend,
    "multi_topic_trends": trend_jobs.multi_topic_trends,
    "posts_quality_report": quality_jobs.posts_quality_report,
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian_product(spark, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan, plan


def test_account_activity_reads_only_the_name_column(spark):
    plan = plan_of(account_jobs.posts_per_account(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<screen_name:string>" in plan


def test_growth_report_aggregates_partially_before_shuffle(spark):
    plan = plan_of(account_jobs.growth_report(spark, data_dir("sf0.01")))
    assert plan.count("partial_") >= 2  # map-side combine for both aggregates
    assert "TakeOrderedAndProject" in plan  # bounded top-k, not a global sort


def test_shard_and_trend_filters_reach_the_scan(spark):
    plan = plan_of(quality_jobs.shard_file_scan(spark, data_dir("sf0.01"), files=["part-00001.json", "part-00002.json"]))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(source_file" in line for line in pushed), plan
    trend = plan_of(trend_jobs.trend(spark, data_dir("sf0.01")))
    assert "StringContains(text,#StormWatch)" in trend


def test_multi_topic_watch_list_is_broadcast(spark):
    plan = plan_of(trend_jobs.multi_topic_trends(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" in plan and "BuildRight" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_long_watch_lists_match_by_gram_equi_join(spark, folder):
    from tagflow.operators import trends as T
    from tagflow.sources.tables import posts_of, topic_watch_of

    posts, watches = posts_of(spark, data_dir(folder)), topic_watch_of(spark, data_dir(folder))
    by_grams = T.multi_topic_trends(posts, watches, watch_count=watches.count(), broadcast_limit=0)
    plan = plan_of(by_grams)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    broadcast = T.multi_topic_trends(posts, watches, watch_count=watches.count())
    key = ["watch_id", "day"]
    assert by_grams.orderBy(key).collect() == broadcast.orderBy(key).collect()
