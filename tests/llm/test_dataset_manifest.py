"""The dataset manifest against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tagflow.llm import dataset_manifest as M

SCHEMA = "doc_id long, lang string, text string, proof string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return levels


def siblings(levels, index):
    found = []
    for level in levels[:-1]:
        other = index ^ 1
        found += level[other : other + 1]
        index //= 2
    return found


def leaf(row):
    enc = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha(enc(row[0]) + enc(row[1]) + enc(row[2]))


def expected(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    trees = {}
    for part, own in parts.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[part] = levels_of([leaf(r) for r in own])
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    top = levels_of([trees[p][-1][0] for p in names])
    out = []
    for at, part in enumerate(names):
        for i, row in enumerate(parts[part]):
            steps = siblings(trees[part], i) + siblings(top, at)
            out.append((row[0], leaf(row), trees[part][-1][0], top[-1][0], sha("".join(steps))))
    return sorted(out, key=repr)


def found(spark, rows, levels):
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("proof", "index_")
    leaves = docs.withColumn("leaf", M.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = M.proven(leaves, "lang", "doc_id", levels).withColumn("folded", M.folded("leaf", "proof"))
    assert got.where("folded != root or index_ != 'x'").count() == 0
    return got.select("doc_id", "leaf", "subroot", "root", M.proof_digest("proof"))


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_match_whole_trees(spark, levels):
    rows = [(i * 7 % 101, ["en", "de", None, "é"][min(i % 11, 3)], f"text {i}" if i % 5 else None, "x") for i in range(90)]
    rows += [(None, "en", "no id", "x"), (3, "fr", "alone", "x"), (5, "en", "", "x"), (5, "en", "", "x"), (5, "en", "w " * 50_000, "x")]
    got = found(spark, rows, levels).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_empty_table_and_single_row(spark):
    assert found(spark, [], 12).count() == 0
    only = found(spark, [(1, None, None, "x")], 12).first()
    assert only.leaf == only.subroot == only.root == sha("1:1--")


def test_changed_leaf_leads_elsewhere(spark):
    tree = levels_of([sha(str(i)) for i in range(5)])
    leaves = spark.createDataFrame([(i, "a", sha(str(i))) for i in range(5)], "k int, part string, leaf string")
    proof = {r.k: r.proof for r in M.proven(leaves, "part", "k").collect()}
    assert all(M.fold(sha(str(i)), proof[i]) == tree[-1][0] for i in range(5))
    assert M.fold(sha("other"), proof[2]) != tree[-1][0]


def test_log_places_are_gapless():
    for size in (1, 2, 3, 5, 8, 13, 64, 77):
        places = [p for p, _ in M.completed([sha(str(i)) for i in range(size)], 0, 0, size)]
        assert places == list(range(len(places)))
