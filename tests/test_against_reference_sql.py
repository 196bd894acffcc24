"""Every exact job equals its reference SQL run by DuckDB over the same tables.

Runs on sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys. The popularity threshold is lowered so the hashtag graph is
not empty at these scales.
"""

from __future__ import annotations

import pytest
from tagflow.plans import graph_jobs as G
from tagflow.plans import hashtag_jobs as H
from tagflow.plans import line_jobs as L
from tagflow.plans import reference_sql as R
from tagflow.plans import trend_jobs as T

from conftest import assert_same_rows, data_dir, duckdb_views

MIN = {"sf0.01": 60, "odd": 60}

THRESHOLDED = {
    "popular_hashtags": H.popular_hashtags,
    "popular_tag_occurrences": H.popular_tag_occurrences,
    "hashtag_pairs": H.hashtag_pairs,
    "related_hashtags": H.related_hashtags,
    "posts_hashtag_report": H.posts_hashtag_report,
    "hashtag_degrees": H.hashtag_degrees,
    "tag_degree_histogram": H.tag_degree_histogram,
    "weighted_hashtag_cooccurrence": H.weighted_hashtag_cooccurrence,
    "daily_hashtag_pairs": H.daily_hashtag_pairs,
    "hashtag_report": L.hashtag_report,
    "hashtag_report_clean_edges": L.hashtag_report_clean_edges,
    "hashtag_report_without_self": L.hashtag_report_without_self,
    "ranked_hashtag_report": L.ranked_hashtag_report,
    "word_cloud_frequencies": L.word_cloud_frequencies,
    "tag_degree_chart": L.tag_degree_chart,
    "tag_counts_csv_roundtrip": L.tag_counts_csv_roundtrip,
    "tag_report_csv_roundtrip": L.tag_report_csv_roundtrip,
    "hashtag_components": G.hashtag_components,
    "hashtag_triangle_counts": G.hashtag_triangle_counts,
    "hashtag_similarity": H.hashtag_similarity,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return request.param, path, duckdb_views(path)


@pytest.mark.parametrize("name", sorted(THRESHOLDED))
def test_thresholded_job(spark, folder, name):
    label, path, con = folder
    min_count = MIN[label]
    sql = R.hashtag_sql(min_count=min_count)[name]
    expected = con.execute(sql).fetchall()
    assert_same_rows(THRESHOLDED[name](spark, path, min_count=min_count), expected)


def test_hop_distance(spark, folder):
    label, path, con = folder
    min_count = MIN[label]
    source = con.execute(R.hashtag_sql(min_count=min_count)["popular_hashtags"] + " ORDER BY n DESC LIMIT 1").fetchone()
    if source is None:
        pytest.skip("no popular tag")
    sql = R.hashtag_sql(min_count=min_count, source=source[0])["hashtag_hop_distance"]
    got = G.hashtag_hop_distance(spark, path, min_count=min_count, source=source[0])
    assert_same_rows(got, con.execute(sql).fetchall())
