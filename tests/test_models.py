"""Learned views serve their purpose: alike tags lie close, forecasts are sane, hours are UTC."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from helpers import posts_df
from tagflow.operators import models as M


def test_tags_that_share_most_posts_are_closest(spark):
    texts = ["#a #b"] * 9 + ["#a"] + ["#c #d"] * 6 + ["#c #a"] * 2 + ["#d"] * 3 + ["#rare #a"]
    posts = posts_df(spark, [{"text": t} for t in texts])
    found = []
    for parts in (1, 5):
        rows = M.hashtag_embeddings(posts.repartition(parts), min_count=3).collect()
        vectors = {r.tag: np.array(r.vector) for r in rows}
        assert set(vectors) == set("abcd") and all(len(v) == 16 for v in vectors.values())
        found.append({x + y: vectors[x] @ vectors[y] for x in "abcd" for y in "abcd"})
    assert found[0] == pytest.approx(found[1], abs=1e-6)
    alike = found[0]
    assert alike["ab"] == pytest.approx(9 / (13 * 9) ** 0.5, abs=1e-6) and alike["aa"] == pytest.approx(1)
    assert alike["cd"] > alike["ac"] > alike["bd"] == pytest.approx(0, abs=1e-6)
    assert M.hashtag_embeddings(posts, min_count=99).count() == 0


def test_spam_and_feeds_do_not_share_a_cluster_with_people(spark):
    # Made-up accounts: 120 people, half of whom only post links, one that writes many tags and one that posts all day.
    rows = [{"user_id": u, "text": "http://x" if u % 2 else "hello #a", "created_at": f"2020-01-{d:02d}T{u % 24:02d}:00:00Z"}
            for u in range(120) for d in range(1, 3 + u % 5)]
    rows += [{"user_id": 500, "text": "#a #b #c #d #e #f #g #h #i #j #k", "created_at": f"2020-01-{d:02d}T05:00:00Z"} for d in range(1, 13)]
    rows += [{"user_id": 600, "text": "news", "created_at": f"2020-01-{1 + i % 9:02d}T{i % 24:02d}:00:00Z"} for i in range(900)]
    got = {r.user_id: r.cluster for r in M.account_activity_clusters(posts_df(spark, rows), k=2).collect()}
    links, talk = {got[u] for u in range(1, 120, 2)}, {got[u] for u in range(0, 120, 2)}
    assert len(got) == 122 and len(links) == len(talk) == 1 and links != talk and links | talk == {0, 1}
    assert got[500] == 2 + M.ACTIVITY_FEATURES.index("tags_per_post") and got[600] > 2 and got[600] != got[500]


def test_forecast_counts_absent_days_as_zero(spark):
    day = "2023-02-{:02}T23:30:00Z".format
    rows = [{"text": "#storm", "screen_name": f"u{i}", "created_at": day(d)} for d in (1, 2, 3, 5) for i in range(10 - d)]
    rows += [{"text": "other", "created_at": day(20)}, {"text": "#storm", "created_at": "N/A"}, {"text": "#storm", "created_at": "2099-01-01T00:00:00Z"}]
    posts = posts_df(spark, [{**r, "ingested_at": dt.datetime(2023, 2, 21)} for r in rows])
    got = M.topic_volume_forecast(posts, "#storm", None, horizon=5).orderBy("day").collect()
    assert [r.users for r in got] == [9, 8, 7, 0, 5] + [0] * 15 + [None] * 5
    assert [r.is_forecast for r in got] == [False] * 20 + [True] * 5 and all(r.fitted >= 0 for r in got)
    assert M.topic_volume_forecast(posts, "#unused", None).count() == 0


def test_activity_hours_are_utc_in_any_session(spark):
    posts = posts_df(spark, [{"created_at": f"2023-02-0{d}T{h}:30:00Z"} for d, h in ((1, "23"), (2, "00"), (3, "23"))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = M.account_activity(posts).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.active_hours, row.active_days) == (2, 3)
