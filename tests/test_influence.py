"""Directed graphs of accounts against numpy and plain Python. All posts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tagflow.operators import influence as I

from helpers import posts_df


def solved(weights, damping=0.85):
    names = sorted({n for pair in weights for n in pair})
    at, n = {v: i for i, v in enumerate(names)}, len(names)
    move = np.zeros((n, n))
    for (u, v), w in weights.items():
        move[at[v], at[u]] = w
    total = move.sum(axis=0)
    move = np.where(total > 0, move / np.maximum(total, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - damping * move, np.full(n, (1 - damping) / n))
    return dict(zip(names, rank))


@pytest.mark.parametrize("seed", range(3))
def test_ranks_solve_the_linear_system(spark, seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(40)]
    weights, rows = {}, []
    for status in range(300):
        u, v = rng.choice(names[:25]), rng.choice(names[10:] + ["hub"] * 20)
        rows.append({"status_id": status, "screen_name": u, "text": rng.choice(["", " \n"]) + f"RT @{v}: text"})
        if u != v:
            weights[u, v] = weights.get((u, v), 0) + 1
    rows += rows[:50] + [{"screen_name": None, "text": "RT @n1: x"}, {"text": "see RT @n1: x"}, {"text": "RT @n1 x"}, {"text": None}]
    got = {r.screen_name: r.rank for r in I.account_influence_rank(posts_df(spark, rows)).collect()}
    want = solved(weights)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    assert all(got[v] == pytest.approx(want[v], rel=1e-4) for v in want)


def test_nobody_reposts(spark):
    assert I.account_influence_rank(posts_df(spark, [{"text": "RT @someone: my own"}])).count() == 0
    assert I.mention_circles(posts_df(spark, [{"text": "@someone @other"}])).count() == 0


def circles(links):
    names = {n for pair in links for n in pair}
    reach = {v: {v} for v in names}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            if not reach[v] <= reach[u]:
                reach[u] |= reach[v]
                changed = True
    own = {v: {u for u in reach[v] if v in reach[u]} for v in names}
    return sorted((v, min(c), len(c)) for v, c in own.items() if len(c) > 1)


@pytest.mark.parametrize("seed,links", [(0, 30), (1, 45), (2, 60), (3, 90)])
def test_circles_match_plain_python(spark, seed, links):
    rng = random.Random(seed)
    pairs = {(f"v{rng.randrange(40)}", f"v{rng.randrange(40)}") for _ in range(links)} | {("z", "z"), ("Z", "z")}
    pairs |= {(f"ring{i}", f"ring{(i + 1) % 25}") for i in range(25)}
    rows = [{"screen_name": u, "text": f"x@y hi,@{v}! @"} for u, v in pairs] * 2
    expected = circles({(u, v) for u, v in pairs if u != v})
    assert sorted(map(tuple, I.mention_circles(posts_df(spark, rows)).collect())) == expected
    turned = [{"screen_name": v, "text": f"@{u}"} for u, v in pairs]
    assert sorted(map(tuple, I.mention_circles(posts_df(spark, turned)).collect())) == expected
