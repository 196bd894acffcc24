"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Every row has a leaf digest. The leaves of a part, such as a language, form a
binary tree in the order of their keys, and the parts' roots form one more tree.
A tree is an append-only log: a node is written once the last leaf below it is,
so its place follows from numbers alone. ``last`` being the index of that leaf,
the nodes complete before it are 2 * last less the one bits of last, and the
nodes that it completes follow by level. Builders each take an aligned run of
leaves and write their stretch of the log without seeing any other; the tops of
their runs are the leaves of the next builders. A proof looks its siblings up by
place.

Digests are lower-case hexadecimal SHA-256, and a node is the digest of the text
of its children's digests. A node without a sibling is hashed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagflow.llm.ordering import numbered
from tagflow.session import stored

#: Levels that one builder adds, over 2 to this power leaves.
LEVELS = 12
#: Marks in a proof: the sibling that follows stands left or right; there is none.
LEFT, RIGHT, ALONE = "<", ">", "."


class Manifest(NamedTuple):
    """``log`` has the nodes of every part's tree, ``start`` being the place of the first of
    ``digests``; ``leaves`` are the rows with their ``index`` and their part's ``size``.
    ``levels`` are those that one builder added."""

    log: DataFrame
    leaves: DataFrame
    levels: int


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: for each value '-' if null, else its UTF-8 length, ':' and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(size: int) -> int:
    return (size - 1).bit_length()


def log_place(last, level):
    """The place in the log of the node at ``level`` whose last leaf is ``last``; columns or integers."""
    ones = F.bit_count(last) if isinstance(last, Column) else np.bitwise_count(last).astype(np.int64)
    return 2 * last - ones + level


def completed(nodes: list[str], first: int, base: int, size: int, most: int = LEVELS) -> Iterator[tuple[int, str]]:
    """(place, digest) of the nodes over an aligned run of a tree's nodes, in the order of completion.

    ``nodes`` stand at level ``base``, the first of them at index ``first``;
    they are given back too if they are leaves. ``size`` is the tree's leaves, and
    at most ``most`` levels are added.
    """
    levels = min(most, _height(size) - base)
    waiting = [""] * levels
    for i, node in enumerate(nodes):
        place = int(log_place(min((first + i + 1) << base, size) - 1, base))
        if base == 0:
            yield place, node
        for level in range(levels):
            right = i >> level & 1
            if not right and i < len(nodes) - 1:
                waiting[level] = node
                break
            node = _digest(waiting[level] + node if right else node)
            yield place + level + 1, node


def _builder(part: str, base: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    """Turns a builder's nodes into its runs of the log."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        first, size = rows.column("index")[0].as_py(), rows.column("size")[0].as_py()
        starts, runs = [], []
        for place, node in completed(rows.column("node").to_pylist(), first, base, size, levels):
            if not runs or place != starts[-1] + len(runs[-1]):
                starts.append(place)
                runs.append([])
            runs[-1].append(bytes.fromhex(node))
        n = len(runs)
        return pa.table({
            part: pa.repeat(rows.column(part)[0], n), "start": pa.array(starts, pa.int64()),
            "digests": pa.array([b"".join(r) for r in runs], pa.binary()),
            "block": pa.array([None] * (n - 1) + [first >> levels], pa.int64()), "size": pa.repeat(pa.scalar(size, pa.int64()), n),
        })

    return build


def _log(leaves: DataFrame, part: str, levels: int) -> DataFrame:
    """(part, start, digests, block, size): runs of nodes; ``block`` is null but in the run that ends with a builder's top."""
    kind = leaves.schema[part].dataType.simpleString()
    nodes = leaves.select(part, "index", "size", F.col("leaf").alias("node"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    log, base = None, 0
    while log is None or largest > 1 << base:
        blocks = nodes.groupBy(part, F.shiftright("index", levels).alias("_block"))
        band = stored(blocks.applyInArrow(_builder(part, base, levels), f"{part} {kind}, start long, digests binary, block long, size long"), "tree-nodes")
        log = band if log is None else log.unionByName(band.withColumn("block", F.lit(None).cast("long")))
        base += levels
        top = F.lower(F.hex(F.substring("digests", -32, 32)))
        nodes = band.where(F.col("block").isNotNull() & (F.col("size") > 1 << base)).select(part, F.col("block").alias("index"), "size", top.alias("node"))
    return log


def manifest(leaves: DataFrame, part: str, key: str, levels: int = LEVELS) -> Manifest:
    """The trees over ``leaves``, one for each value of ``part``, from (part, key, leaf) and any other columns.

    A tree's leaves ascend by ``key``, nulls first; rows of one key ascend by
    ``leaf``. Null is a part like any other.
    """
    rows = numbered(leaves, part, [key, "leaf"])
    return Manifest(_log(rows, part, levels), rows, levels)


def roots(made: Manifest, part: str) -> DataFrame:
    """(part, leaf): the root of each part's tree, which is the log's last node."""
    end = F.col("start") + F.octet_length("digests") / 32
    last = 2 * F.col("size") - 1 - F.bit_count(F.col("size") - 1) + _height_of("size")
    return made.log.where(end == last).select(part, F.lower(F.hex(F.substring("digests", -32, 32))).alias("leaf"))


def _height_of(size: str) -> Column:
    return F.when(F.col(size) > 1, F.length(F.bin(F.col(size) - 1))).otherwise(0)


def _above(made: Manifest, part: str) -> DataFrame:
    """(part, block, start, digests, above): each builder's stretch of the log, and the proof of its top."""
    blocks = made.log.where("block is not null")
    shift = lambda way, value, by: F.call_function(f"shift{way}", value, by)
    level, own = F.col("level"), shift("right", F.col("block"), F.col("level") - made.levels)
    levels = F.when(_height_of("size") > made.levels, F.sequence(F.lit(made.levels), _height_of("size") - 1))
    steps = blocks.select(part, "block", "size", F.explode(levels).alias("level")).withColumn("other", own.bitwiseXOR(F.lit(1).cast("long")))
    begin = shift("left", F.col("other"), level)
    last = F.least(shift("left", F.col("other") + 1, level), F.col("size")) - 1
    steps = steps.select(part, "block", "level", F.when(begin < F.col("size"), log_place(last, level)).alias("place"), (F.col("other") < own).alias("left"))
    # Every sibling is the last node of its run of the log or lies in a run of upper nodes.
    upper = made.log.withColumn("first", F.when(F.col("block").isNotNull(), F.octet_length("digests") / 32 - 1).otherwise(0).cast("int"))
    one = F.posexplode(F.transform(F.sequence("first", (F.octet_length("digests") / 32 - 1).cast("int")),
                                   lambda i: F.lower(F.hex(F.substring(F.col("digests"), i * 32 + 1, F.lit(32))))))
    upper = upper.select(F.col(part).alias("_part"), "start", "first", one.alias("i", "node"))
    upper = upper.select("_part", (F.col("start") + F.col("first") + F.col("i")).alias("_place"), "node")
    found = steps.join(upper, F.col(part).eqNullSafe(F.col("_part")) & (F.col("place") == F.col("_place")), "left")
    text = F.when(F.col("node").isNull(), ALONE).otherwise(F.concat(F.when(F.col("left"), LEFT).otherwise(RIGHT), "node"))
    proofs = found.groupBy(F.col(part).alias("_part"), F.col("block").alias("_block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("level", text.alias("text")))), lambda s: s["text"]), "").alias("above")
    )
    return blocks.join(proofs, F.col(part).eqNullSafe(F.col("_part")) & (F.col("block") == F.col("_block")), "left").select(
        part, "block", "start", "digests", F.coalesce("above", F.lit("")).alias("above")
    )


def siblings(index: np.ndarray, size: int, start: int, digests: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """The proofs of leaves of one builder up to its top, from its stretch of the log, which begins at ``start``."""
    out = np.full(len(index), "", object)
    for level in range(min(levels, _height(size))):
        other = (index >> level) ^ 1
        there = other << level < size
        place = log_place(np.minimum((other + 1) << level, size) - 1, level) - start
        mark = np.where(other < index >> level, LEFT, RIGHT).astype(object)
        out += np.where(there, mark + digests[np.where(there, place, 0)], ALONE)
    return out


def proofs(made: Manifest, part: str, beyond: DataFrame | None = None) -> DataFrame:
    """The leaves' columns and ``proof``: the steps from the leaf to its part's root.

    ``beyond`` has (part, further, ...): steps that follow for all leaves of a
    part, and columns to add to them.
    """
    blocks = _above(made, part)
    more: list[str] = []
    if beyond is not None:
        more = [c for c in beyond.columns if c not in (part, "further")]
        named = beyond.withColumnRenamed(part, "_part")
        blocks = blocks.join(named, F.col(part).eqNullSafe(F.col("_part"))).withColumn("above", F.concat("above", "further"))
    blocks = blocks.select(part, "block", "start", "digests", "above", *more)
    kept, levels = [c for c in made.leaves.columns if c not in ("index", "size")], made.levels

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        index, size = rows.column("index").to_numpy(), rows.column("size")[0].as_py()
        own = block.slice(0, 1).to_pylist()[0]
        raw = own["digests"].hex()
        digests = np.array([raw[i : i + 64] for i in range(0, len(raw), 64)], object)
        steps = siblings(index, size, own["start"], digests, levels) + own["above"]
        out = rows.select(kept)
        for name in more:
            out = out.append_column(name, pa.repeat(block.column(name)[0], len(index)))
        return out.append_column("proof", pa.array(steps, pa.string()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in [*(made.leaves.schema[c] for c in kept), *(blocks.schema[c] for c in more)]]
    left = made.leaves.withColumn("block", F.shiftright("index", levels)).groupBy(part, "block")
    return left.cogroup(blocks.groupBy(part, "block")).applyInArrow(prove, ", ".join([*fields, "proof string"]))


def proven(leaves: DataFrame, part: str, key: str, levels: int = LEVELS) -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (their part's root), ``root`` (the dataset's) and ``proof``.

    ``leaves`` has (part, key, leaf) and any other columns. The parts' roots, in
    the order of the parts with null first, form the tree that leads to ``root``.
    """
    made = manifest(leaves, part, key, levels)
    parts = roots(made, part).withColumn("all", F.lit(0))
    top = manifest(parts, "all", part, levels)
    beyond = proofs(top, "all").join(roots(top, "all").select("all", F.col("leaf").alias("root")), "all")
    return proofs(made, part, beyond.select(part, F.col("leaf").alias("subroot"), "root", F.col("proof").alias("further")))


def proof_digest(proof: str) -> Column:
    """One digest over all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.translate(proof, LEFT + RIGHT + ALONE, ""), 256)


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf digest leads to by the steps of a proof."""
    at = 0
    while at < len(proof):
        mark, other = proof[at], proof[at + 1 : at + 65]
        if mark == ALONE:
            leaf, at = _digest(leaf), at + 1
        else:
            leaf, at = _digest(other + leaf if mark == LEFT else leaf + other), at + 65
    return leaf


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """``fold`` for columns."""
    return pd.Series([fold(a, b) for a, b in zip(leaf, proof)], dtype=object)
