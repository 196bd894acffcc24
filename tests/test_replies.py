"""Replies and conversations against plain Python. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tagflow.operators import replies as R

from helpers import posts_df


def threads(rows):
    parent, names = {}, defaultdict(set)
    for r in rows:
        names[r["status_id"]].add(r["screen_name"])
        if r["reply_to_status_id"] is not None:
            parent[r["status_id"]] = min(parent.get(r["status_id"], r["reply_to_status_id"]), r["reply_to_status_id"])
    found = defaultdict(list)
    for post in parent:
        at, steps = post, 0
        while at in parent and steps <= len(parent):
            at, steps = parent[at], steps + 1
        if at not in parent:
            found[at].append((post, steps))
    return sorted(
        (root, len([p for p in {root, *(p for p, _ in own)} if p in names]),
         len(set().union(*(names[p] for p in {root, *(p for p, _ in own)} if p in names)) - {None}), max(s for _, s in own))
        for root, own in found.items()
    )


@pytest.mark.parametrize("seed", range(3))
def test_threads_with_circles_and_deleted_roots(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(120):  # a chain longer than any number of rounds, and random trees
        rows.append({"status_id": i, "reply_to_status_id": i - 1, "screen_name": f"a{i % 3}"})
    for i in range(200, 400):
        to = rng.choice([None, rng.randint(200, i), rng.randint(500, 520), rng.randint(200, 399)])
        rows.append({"status_id": i, "reply_to_status_id": to, "screen_name": rng.choice([None, "A", "a", "b"])})
    rows += [{"status_id": 700, "reply_to_status_id": 701, "screen_name": "x"}, {"status_id": 701, "reply_to_status_id": 700, "screen_name": "x"},
             {"status_id": 702, "reply_to_status_id": 700, "screen_name": "x"}, {"status_id": 703, "reply_to_status_id": 703, "screen_name": "x"}]
    rows += rng.sample(rows, 40)
    rows.append({**rows[200], "reply_to_status_id": 510, "screen_name": "renamed"})
    rng.shuffle(rows)
    assert sorted(map(tuple, R.conversation_threads(posts_df(spark, rows)).collect())) == threads(rows)


def test_no_replies(spark):
    assert R.conversation_threads(posts_df(spark, [{"status_id": 1}])).count() == 0
    assert R.account_reply_counts(posts_df(spark, [])).count() == 0


def test_reply_counts_worked_out_by_hand(spark):
    post = {"status_id": 1, "screen_name": "ann"}
    reply = {"status_id": 2, "reply_to_status_id": 1, "screen_name": "bob", "created_at": "2023-02-01T23:30:00-01:00"}
    rows = [
        post, {**post, "screen_name": "ann__2"}, post, reply, reply,  # delivered twice; the author renamed
        {**reply, "status_id": 3, "created_at": "2023-02-02"}, {**reply, "status_id": 4, "created_at": "N/A"},
        {**reply, "status_id": 5, "reply_to_status_id": 99}, {"status_id": 6, "screen_name": None}, {**reply, "status_id": 7, "reply_to_status_id": 6},
        {**reply, "status_id": 8, "reply_to_status_id": 8, "created_at": "2023-02-01T00:00:00"},
    ]
    second = dt.date(2023, 2, 2)
    assert sorted(map(tuple, R.account_reply_counts(posts_df(spark, rows)).collect())) == [
        ("ann", second, 2), ("ann__2", second, 2), ("bob", dt.date(2023, 2, 1), 1),
    ]
