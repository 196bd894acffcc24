"""Sessions, earlier readings and meetings against plain Python. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tagflow.operators import timelines as T

from helpers import posts_df

START = dt.datetime(2023, 2, 1, 22, 0, 0)
NAMES = [None, "a", "A", "b", "feed"]


def stamp(ts):
    return ts.isoformat() + "Z"


def made_posts(seed, n=400, spread=200_000, tags=("#x", "#y!", "none")):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = START + dt.timedelta(seconds=rng.randrange(spread), microseconds=rng.choice([0, 0, 1, 999_999]))
        rows.append({
            "status_id": rng.randrange(n), "screen_name": rng.choice(NAMES), "followers_count": rng.choice([None, *range(9)]),
            "created_at": rng.choice([stamp(ts)] * 12 + [None, "N/A", "2023-02-02"]), "text": " ".join(rng.choices(tags, k=2)),
        })
    return rows + rng.sample(rows, 30)


def moment(row):
    return dt.datetime.fromisoformat(row["created_at"][:-1]) if len(row["created_at"] or "") > 10 else None


def sessions(rows, gap):
    own = defaultdict(set)
    for r in rows:
        if r["screen_name"] is not None and moment(r) is not None:
            own[r["screen_name"]].add((moment(r), r["status_id"]))
    out = []
    for name, posts in own.items():
        run = []
        for ts, i in sorted(posts):
            if run and ts - run[-1][0] > dt.timedelta(seconds=gap):
                out.append((name, run[0][0], run[-1][0], len({i for _, i in run})))
                run = []
            run.append((ts, i))
        out.append((name, run[0][0], run[-1][0], len({i for _, i in run})))
    return sorted(out)


@pytest.mark.parametrize("gap", [60, 1800, 7200])
def test_sessions_match_sorted_posts(spark, gap):
    rows = made_posts(gap)
    assert sorted(map(tuple, T.posting_sessions(posts_df(spark, rows), gap).collect())) == sessions(rows, gap)


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    half = dt.timedelta(minutes=30)
    times = [START, START + half, START + 2 * half, START + 3 * half + dt.timedelta(microseconds=1)]
    rows = [{"created_at": stamp(t)} for t in times]
    got = sorted(T.posting_sessions(posts_df(spark, rows)).collect())
    assert [(r.session_start, r.session_end, r.posts) for r in got] == [(times[0], times[2], 3), (times[3], times[3], 1)]


def test_a_feed_without_pauses_is_one_session_over_days(spark):
    rows = [{"created_at": stamp(START + dt.timedelta(minutes=20 * i)), "status_id": i // 2} for i in range(300)]
    only = T.posting_sessions(posts_df(spark, rows)).collect()
    assert [(r.session_start, r.posts) for r in only] == [(START, 150)]


def test_followers_before_match_a_nested_loop(spark):
    rows = made_posts(5, spread=400_000)
    rows += [{**r, "followers_count": 50} for r in rows[:20]]  # readings that share a time
    at = lambda r: moment(r) or (dt.datetime(2023, 2, 2) if r["created_at"] == "2023-02-02" else None)
    expected = []
    for r in rows:
        earlier = [
            (at(o), o["followers_count"]) for o in rows
            if o["screen_name"] == r["screen_name"] and o["followers_count"] is not None and at(o) is not None and at(r) is not None and at(o) < at(r)
        ] if r["screen_name"] is not None else []
        expected.append((r["status_id"], r["screen_name"], at(r), *(max(earlier) if earlier else (None, None))))
    got = T.followers_before(posts_df(spark, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("least", [1, 3])
def test_meetings_match_all_pairs_of_uses(spark, least):
    rows = made_posts(least, n=500, spread=300_000, tags=("#x", "#y!", "#z", "#x"))
    midnight = dt.datetime(2023, 2, 3)
    for day in range(3):  # exactly a minute apart, across midnight, and just beyond
        t = midnight + dt.timedelta(days=day)
        rows += [{"screen_name": n, "created_at": stamp(t + dt.timedelta(seconds=s)), "text": "#late"} for n, s in (("p", -30), ("q", 30), ("r", 30.000001))]
    uses = {(r["screen_name"], tag.strip("#!"), moment(r)) for r in rows if r["screen_name"] and moment(r) for tag in r["text"].split() if tag[0] == "#"}
    met = defaultdict(set)
    for a, tag, t in uses:
        for b, other, u in uses:
            if tag == other and a != b and t <= u <= t + dt.timedelta(seconds=60):
                met[min(a, b), max(a, b)].add((tag, t.date()))
    expected = sorted((*pair, len(m), len({t for t, _ in m})) for pair, m in met.items() if len(m) >= least)
    got = sorted(map(tuple, T.coordinated_accounts(posts_df(spark, rows), 60, least).collect()))
    assert got == expected and ("p", "q", 3, 1) in got and ("p", "r", 3, 1) not in got


def test_a_tag_in_most_posts_is_spread_over_slots(spark):
    posts = posts_df(spark, [{"text": "#everywhere"}])
    plan = T.coordinated_accounts(posts)._jdf.queryExecution().optimizedPlan().toString()
    assert "slot" in plan and "Cartesian" not in plan
