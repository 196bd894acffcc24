"""The prefix trie against a plain dictionary of beginnings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tagflow.llm import conversation_trie as T

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    members, ends = {}, {}
    for conv_id, turns, *_ in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in below)
    return sorted(
        (min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children.get(p, [])), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
        for p, own in members.items()
    )


def conversations(n, seed, turns=6, words=3):
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "a b", "a  b", "hello there\nyou"][:words]))
    return [(i * 3, [say() for _ in range(rng.randint(0, turns))], "clash") for i in range(n)]


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_nodes_match_plain_python(spark, shard_turns):
    rows = conversations(150, 1) + conversations(40, 2, turns=2) + [(1000 + i, [("user", "hot turn")] * (i % 3 + 1), "x") for i in range(60)]
    rows += [(5000, None, "x"), (5001, [], "x"), (-4, [("user", "x")] * 300, "x"), (5002, [("user", "long " * 50_000)], "x")]
    got = T.nodes(spark.createDataFrame(rows, SCHEMA), shard_turns).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1], r[7])) == sorted(expected(rows), key=lambda r: (r[0], r[1], r[7]))


def test_no_conversations(spark):
    assert T.nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_find_close_matches_a_stack():
    rng = np.random.default_rng(3)
    for _ in range(200):
        length = rng.integers(0, 9, rng.integers(1, 30))
        shared = np.array([0, *[rng.integers(0, min(a, b) + 1) for a, b in zip(length, length[1:])]])
        bits, _ = T.parentheses(length, shared)
        stack, close = [], {}
        for i, bit in enumerate(bits.tolist()):
            if bit:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.flatnonzero(bits == 1)
        assert not stack and T.find_close(bits, opens).tolist() == [close[i] for i in opens.tolist()]
