"""Cases worked out by hand: what counts as one JSON object, tables stored as
folders, damaged logs, and graphs that used to end unfinished."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from helpers import lines_df
from tagflow.operators import graph as G
from tagflow.plans import account_jobs, trend_jobs


def test_reports_from_raw_lines(spark, scratch):
    def line(name, day, followers, text="", code="US"):
        return (f'{{"screen_name":"{name}","created_at":"2023-02-{day:02d}T10:00:00Z","followers_count":{followers},'
                f'"verified":true,"text":"{text}","country_code":"{code}"}}')

    lines = [line("a", 1, 10, "#StormWatch"), line("a", 3, 25), line("b", 1, 5, "x #StormWatch"), line("b", 2, 4, "#StormWatch"), "no post"]
    lines_df(spark, lines).write.parquet(f"{scratch}/post_lines.parquet")
    for _ in range(2):  # the second run replaces the first one's output
        growth = account_jobs.follower_growth_from_json_lines(spark, scratch, active_k=1, out_dir=f"{scratch}/g", mode="overwrite")
        trend = trend_jobs.topic_trend_from_json_lines(spark, scratch, out_dir=f"{scratch}/t", mode="overwrite")
    assert sorted(map(tuple, growth.collect())) == [("a", 15, 1), ("b", -1, 0)]
    assert sorted(map(tuple, trend.collect())) == [(dt.datetime(2023, 2, 1), 2.0), (dt.datetime(2023, 2, 2), 1.5)]


def _graph(spark, edges):
    both = [*edges, *((b, a) for a, b in edges)]
    df = spark.createDataFrame(both, "src string, dst string")
    return df, df.selectExpr("src as v").distinct()


def test_long_chain_is_one_component(spark):
    edges, vertices = _graph(spark, [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(260)])
    found = G.connected_components(edges, vertices).collect()
    assert len(found) == 261 and {r.component for r in found} == {"n000"}


def test_pagerank_says_when_it_has_not_settled(spark):
    edges, vertices = _graph(spark, [("a", "b"), ("b", "c")])
    with pytest.raises(G.NotSettled):
        G.pagerank(edges, vertices, max_rounds=1)


def test_communities_of_a_pair_and_of_two_dense_groups(spark):
    edges, vertices = _graph(spark, [("x", "y")])
    assert len({r.community for r in G.label_propagation(edges, vertices).collect()}) == 1
    groups = [[f"{g}{i}" for i in range(5)] for g in "pq"]
    dense = [(a, b) for g in groups for a in g for b in g if a < b]
    edges, vertices = _graph(spark, [*dense, ("p0", "q0")])
    label = {r.v: r.community for r in G.label_propagation(edges, vertices).collect()}
    assert len({label[v] for v in groups[0]}) == 1 and len({label[v] for v in groups[1]}) == 1
    assert label["p1"] != label["q1"]
