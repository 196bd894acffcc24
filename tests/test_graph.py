"""Graph algorithms against brute-force computations on small graphs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tagflow.operators import graph as G
from tagflow.session import checkpoint_root


def _graph(spark, edges: set[tuple[str, str]], isolated: set[str]):
    """Symmetric pairs with self-pairs, as the hashtag pairs come."""
    vertices = {v for e in edges for v in e} | isolated
    pairs = {(a, b) for a, b in edges} | {(b, a) for a, b in edges} | {(v, v) for v in vertices}
    df = spark.createDataFrame(sorted(pairs), "tag string, related_tag string")
    return G.edges_of(df), G.vertices_of(df), vertices, pairs


def _random_graph(seed: int, n: int = 18, p: float = 0.2):
    rnd = random.Random(seed)
    names = [f"t{i:02d}" for i in range(n)]
    edges = {(a, b) for a, b in itertools.combinations(names, 2) if rnd.random() < p}
    used = {v for e in edges for v in e}
    return edges, set(names) - used


def _neighbours(pairs):
    nb: dict[str, set[str]] = {}
    for a, b in pairs:
        nb.setdefault(a, set()).add(b)
    return nb


@pytest.fixture(scope="module", params=[1, 2, 3])
def graph(request, spark):
    checkpoint_root(spark)
    edges, isolated = _random_graph(request.param)
    return _graph(spark, edges, isolated)


def test_components(graph):
    e, v, vertices, pairs = graph
    nb = _neighbours(pairs)
    expected = {}
    for x in vertices:
        seen, stack = {x}, [x]
        while stack:
            for y in nb[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        expected[x] = (min(seen), len(seen))
    got = {r.v: (r.component, r.size) for r in G.component_sizes(G.connected_components(e, v)).collect()}
    assert got == expected


def test_hop_distances(graph):
    e, _, vertices, pairs = graph
    nb = _neighbours(pairs)
    source = sorted(vertices)[0]
    dist, queue = {source: 0}, [source]
    for x in queue:
        for y in nb[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    assert {r.v: r.hops for r in G.hop_distances(e, source).collect()} == dist
    assert G.hop_distances(e, "not-a-vertex").count() == 0


def test_core_numbers(graph):
    e, v, vertices, pairs = graph
    nb = {x: s - {x} for x, s in _neighbours(pairs).items()}
    degree = {x: len(nb[x]) for x in vertices}
    core, left, k = {}, set(vertices), 0
    while left:
        k = max(k, min(degree[x] for x in left))
        peel = [x for x in left if degree[x] <= k]
        while peel:
            x = peel.pop()
            if x not in left:
                continue
            core[x] = k
            left.discard(x)
            for y in nb[x]:
                if y in left:
                    degree[y] -= 1
                    if degree[y] <= k:
                        peel.append(y)
    assert {r.v: r.core for r in G.core_numbers(e, v).collect()} == core


def test_triangles_between_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(G, "WEDGES", 7)
    edges, alone = _random_graph(5, n=30, p=0.3)
    e, v, vertices, pairs = _graph(spark, edges, alone)
    nb = _neighbours(pairs)
    want = {a: sum(c in nb[b] for b, c in itertools.combinations(sorted(nb[a] - {a}), 2)) for a in vertices}
    for group_edges in (20, 10**6):
        assert {r.v: r.triangles for r in G.triangle_counts(e, v, group_edges).collect()} == want


def test_triangles(graph):
    e, v, vertices, pairs = graph
    nb = {x: s - {x} for x, s in _neighbours(pairs).items()}
    tri = {x: 0 for x in vertices}
    for a, b, c in itertools.combinations(sorted(vertices), 3):
        if b in nb[a] and c in nb[a] and c in nb[b]:
            for x in (a, b, c):
                tri[x] += 1
    got = {r.v: r.triangles for r in G.triangle_counts(e, v).collect()}
    assert got == tri
    assert sum(got.values()) % 3 == 0


def test_pagerank_solves_the_linear_system(graph):
    e, v, vertices, pairs = graph
    nb = _neighbours(pairs)
    order = sorted(vertices)
    idx = {x: i for i, x in enumerate(order)}
    n, d = len(order), 0.85
    m = np.zeros((n, n))
    for u in order:
        for w in nb[u]:
            m[idx[w], idx[u]] += 1.0 / len(nb[u])
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.v: r.rank for r in G.pagerank(e, v, d).collect()}
    for x in order:
        assert got[x] == pytest.approx(exact[idx[x]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_label_propagation_stays_inside_components(graph):
    e, v, _, _ = graph
    comps = {r.v: r.component for r in G.connected_components(e, v).collect()}
    labels = {r.v: r.community for r in G.label_propagation(e, v).collect()}
    assert set(labels) == set(comps)
    for x, label in labels.items():
        assert comps[label] == comps[x]
