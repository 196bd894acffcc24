"""A prefix trie of conversations, kept as balanced parentheses.

Conversations that begin with the same turns share those turns' nodes. Distinct
conversations are sorted by their turns' codes and cut into shards of bounded
size; a shard writes its trie as one bit for every opening and closing of a node,
in depth-first order. With the excess (nodes open at each bit) everything else is
arithmetic on arrays: the close of a node is the first later bit where the excess
falls below its own, found over minima of blocks of doubling size; its leaves are
the pairs "open, close" between the two; members and savings are differences of
running sums.

A trie cut between two shards leaves the path to the cut in both. Each shard is
told the last conversation of the shard before it, counts nothing twice, and the
nodes on such shared spines are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.words import mix
from tagflow.session import stored

#: Turns in one shard, unless a single conversation is longer.
SHARD_TURNS = 1 << 17
WORD = r"[^\x20\x09-\x0D]+"
_U = np.uint64


# The encoding ------------------------------------------------------------------


def shared_turns(codes: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it, from the codes of all in turn."""
    begin = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(codes)) - begin[owner]
    before = np.append(0, length[:-1])[owner]
    other = np.where(depth < before, begin[np.maximum(owner - 1, 0)] + depth, 0)
    differs = (depth >= before) | (codes[other] != codes).any(axis=1) if len(codes) else np.zeros(0, bool)
    shared = length.copy()
    np.minimum.at(shared, owner[differs], depth[differs])
    if len(shared):
        shared[0] = 0
    return shared


def parentheses(length: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits, at): the trie of sorted conversations, 1 opening and 0 closing a node, and where each
    conversation's own last node opens. The first bit opens the root and the last closes it."""
    closes = np.append(0, length[:-1] - shared[1:]) if len(length) else length
    opens = length - shared
    runs = np.stack((closes, opens), axis=1).ravel()
    bits = np.repeat(np.tile(np.array([0, 1], np.int8), len(length)), runs)
    bits = np.concatenate(([1], bits, np.zeros((length[-1] if len(length) else 0) + 1))).astype(np.int8)
    return bits, np.cumsum(runs)[1::2]


def find_close(bits: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing bit of each opening one: the first later bit with a smaller excess."""
    minima = [np.cumsum(bits.astype(np.int64) * 2 - 1)]
    below = minima[0][opens]
    while len(minima[-1]) > 1:
        if len(minima[-1]) % 2:
            minima[-1] = np.append(minima[-1], np.iinfo(np.int64).max)
        minima.append(np.minimum(minima[-1][::2], minima[-1][1::2]))
    at, level = opens + 1, np.full(len(opens), -1)
    left = np.arange(len(opens))
    for k, least in enumerate(minima):  # up, past the blocks that hold no such bit
        level[left[least[at[left]] < below[left]]] = k
        left = left[level[left] < 0]
        second = left[at[left] % 2 == 0]
        at[second] += 1
        level[second[least[at[second]] < below[second]]] = k
        left = left[level[left] < 0]
        at[left] = (at[left] + 1) // 2
    for k in range(len(minima) - 1, 0, -1):  # down, into the first half that holds one
        inside = np.flatnonzero(level >= k)
        at[inside] *= 2
        at[inside] += minima[k - 1][at[inside]] >= below[inside]
    return at


def least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` in each range [start, end), none of them empty."""
    tables = [values]
    while 2 ** len(tables) <= len(values):
        half = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    size = np.frexp((end - start).astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    for k, table in enumerate(tables):
        own = size == k
        out[own] = np.minimum(table[start[own]], table[end[own] - 2**k])
    return out


def path_ids(codes: np.ndarray) -> np.ndarray:
    """Two integers that identify each node of one conversation, the root first, in any shard."""
    depth = np.arange(1, len(codes) + 1, dtype=_U)[:, None]
    steps = np.cumsum(mix(codes ^ mix(depth)), axis=0, dtype=_U)
    return np.concatenate((np.zeros((1, 2), _U), steps))


# Spark jobs --------------------------------------------------------------------


def coded(conversations: DataFrame) -> DataFrame:
    """(conv_id, a, b, path): each turn as two hashes of its role and text and its number of words.

    ``a`` and ``b`` identify the whole conversation.
    """
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    turn = lambda t: F.struct(
        F.xxhash64(text(t, "role"), text(t, "text")).alias("a"), F.xxhash64(text(t, "text"), text(t, "role"), F.lit(1)).alias("b"),
        F.regexp_count(text(t, "text"), F.lit(WORD)).alias("words"),
    )
    none = F.array().cast("array<struct<a:bigint,b:bigint,words:int>>")
    rows = conversations.select("conv_id", F.coalesce(F.transform("turns", turn), none).alias("path"))
    return rows.select("conv_id", F.xxhash64("path.a").alias("a"), F.xxhash64("path.b", F.lit(1)).alias("b"), "path")


def endings(paths: DataFrame) -> DataFrame:
    """(a, b, conv_id, members, ends_sha256) for each distinct conversation.

    The digest is over the ascending ids of all conversations alike, joined by
    commas. They pass through one task in order, which keeps one digest only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "conv_id", "members", "ends_sha256"]
        current, digest = None, None

        def record(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "ends_sha256" else pa.int64()) for c, n in zip(zip(*rows), names)], names)

        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(a)]):
                if start == end:
                    continue
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                key = (int(a[start]), int(b[start]))
                if current is not None and current[:2] == key:
                    digest.update(b"," + text)
                    current = (*current[:3], current[3] + end - start)
                else:
                    if current is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (*key, int(ids[start]), end - start), hashlib.sha256(text)
            if done:
                yield record(done)
        if current is not None:
            yield record([(*current, digest.hexdigest())])

    ids = paths.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ids.mapInArrow(run, "a long, b long, conv_id long, members long, ends_sha256 string")


def _pairs(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The two hashes of every turn of a column of paths."""
    turns = column.flatten()
    return np.stack([turns.field(n).to_numpy(zero_copy_only=False).view(_U) for n in ("a", "b")], axis=1)


def encoded(distinct: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie as a table of shards, from (path, conv_id, members, ends_sha256).

    ``bits`` are the parentheses, one byte each, ``words`` the words of each node's
    turn; ``ends``, ``members``, ``ids`` and ``digests`` tell of each conversation
    the number of its node, how many are alike, the smallest id and the digest.
    ``first`` and ``last`` are the codes of the first and last conversation.
    """
    names = ["part", "shard", "bits", "words", "ends", "members", "ids", "digests", "first", "last"]

    def shard(part: int, number: int, rows: pa.Table) -> pa.RecordBatch:
        path = rows.column("path").combine_chunks()
        length, codes = np.diff(path.offsets.to_numpy()).astype(np.int64), _pairs(path)
        shared = shared_turns(codes, length)
        bits, at = parentheses(length, shared)
        depth = np.arange(len(codes)) - np.repeat(np.cumsum(length) - length, length)
        words = path.flatten().field("words").to_numpy(zero_copy_only=False)[depth >= np.repeat(shared, length)]
        columns = [
            bits, np.append(0, words).astype(np.int64), np.cumsum(bits, dtype=np.int64)[at] - 1,
            rows.column("members").to_numpy(), rows.column("conv_id").to_numpy(),
        ]
        digests = "".join(rows.column("ends_sha256").to_pylist()).encode()
        edges = [codes[: length[0]].tobytes(), codes[len(codes) - length[-1] :].tobytes()]
        values = [part, number, *(c.tobytes() for c in columns), digests, *edges]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, held, turns = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            size = np.cumsum(np.diff(batch.column("path").offsets.to_numpy()))
            start = 0
            while start < batch.num_rows:
                before = size[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(size, before + shard_turns - turns, "right")))
                held.append(batch.slice(start, end - start))
                turns += int(size[end - 1] - before)
                start = end
                if turns >= shard_turns or start < batch.num_rows:
                    yield shard(part, number, pa.Table.from_batches(held))
                    number, held, turns = number + 1, [], 0
        if held:
            yield shard(part, number, pa.Table.from_batches(held))

    # Ranges are cut by the first turns only, so that their bounds stay small.
    ordered = distinct.repartitionByRange(F.slice("path", 1, 32)).sortWithinPartitions("path")
    return ordered.mapInArrow(
        run, "part long, shard long, " + ", ".join(f"{n} binary" for n in names[2:])
    )


def shard_nodes(row: dict, before: bytes | None) -> dict[str, np.ndarray]:
    """The nodes of one shard, given the codes of the last conversation of the shard before it.

    Nodes on the path of the last conversation, and those that the shard before
    has as well, carry an identity in ``a`` and ``b``; their figures are shares that add up.
    """
    read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
    bits, words, ends, members, ids = read("bits", np.int8), read("words"), read("ends"), read("members"), read("ids")
    first, last = read("first", _U).reshape(-1, 2), read("last", _U).reshape(-1, 2)
    opens = np.flatnonzero(bits == 1)
    close = find_close(bits, opens)
    number = np.arange(len(opens))
    stop = number + (close - opens + 1) // 2
    depth = np.cumsum(bits.astype(np.int64) * 2 - 1)[opens] - 1

    inherited = 0  # nodes that the shard before has as well, the root included
    leaf = (bits[opens + 1] == 0).astype(np.int64)
    if before is not None:
        other = np.frombuffer(before, _U).reshape(-1, 2)
        n = min(len(first), len(other))
        same = (first[:n] == other[:n]).all(axis=1)
        inherited = 1 + (n if same.all() else int(np.argmin(same)))
        if inherited == 1 + len(other):  # that conversation goes on here: it was no leaf
            leaf[inherited - 1] -= 1

    def below(own: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(own))
        return total[stop] - total[number]

    n_convs = below(np.bincount(ends, members, len(opens)).astype(np.int64))
    known = number < inherited
    by_depth = np.argsort(depth, kind="stable")
    key = depth * len(opens) + number
    parent = by_depth[np.maximum(np.searchsorted(key[by_depth], key - len(opens), "right") - 1, 0)]
    smallest = least_between(ids, np.searchsorted(ends, number), np.searchsorted(ends, stop))
    identity, named = np.zeros((len(opens), 2), _U), np.zeros(len(opens), bool)
    for at, codes in ((number[:inherited], first[: max(inherited - 1, 0)]), (number[close >= len(bits) - len(last) - 1], last)):
        if len(at):
            identity[at], named[at] = path_ids(codes), True
    digests = np.full(len(opens), None, object)
    digests[ends] = [row["digests"][i : i + 64].decode() for i in range(0, len(row["digests"]), 64)]
    masked = lambda values, there: pa.array(values.view(np.int64), mask=~there)
    up = named[parent] & (number > 0)
    return {
        "a": masked(identity[:, 0].copy(), named), "b": masked(identity[:, 1].copy(), named),
        "up_a": masked(identity[parent, 0], up), "up_b": masked(identity[parent, 1], up),
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=number == 0), "n_convs": n_convs,
        "n_children": np.bincount(parent[(number > 0) & ~known], minlength=len(opens)).astype(np.int64), "n_leaves": below(leaf),
        "saved_tokens": below((n_convs - ~known) * words), "ends_sha256": pa.array(digests, pa.string()),
    }


def nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, from (conv_id, turns).

    ``turns`` is an array of (role, text); null is no turn, and a null role or text
    is empty. ``conv_id`` is an integer. The row of a node names the smallest id that
    begins so, the node's depth in turns (0: the root, which all share), its
    parent's smallest id, its conversations, its children, the leaves below it
    (itself included), the words saved below it where each shared turn is kept
    once, and a digest of the ids of the conversations that end there.
    """
    paths = stored(coded(conversations), "coded-conversations")
    whole = paths.groupBy("a", "b").agg(F.first("path").alias("path"))
    shards = stored(encoded(endings(paths).join(whole, ["a", "b"]), shard_turns), "trie-shards")
    # One row for each shard, whatever the number of conversations.
    edges = shards.select("part", "shard", F.lag("last").over(Window.orderBy("part", "shard")).alias("before"))

    def run(rows: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        return pa.table(shard_nodes(row, row["before"]))

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["a", "b", "up_a", "up_b", "conv_id", "depth", "parent_conv_id", *figures]
    found = stored(
        shards.join(edges, ["part", "shard"]).groupBy("part", "shard")
        .applyInArrow(run, ", ".join(f"{c} long" for c in columns) + ", ends_sha256 string"),
        "trie-nodes",
    )
    spines = found.where("a is not null").groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures], F.max("ends_sha256").alias("ends_sha256"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
    )
    parents = spines.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("depth") + 1, F.col("conv_id").alias("above"))
    parents = parents.toDF("up_a", "up_b", "depth", "above")
    own = found.where("a is null").drop("a", "b")
    merged = spines.withColumn("parent_conv_id", F.lit(None).cast("long")).select(own.columns)
    every = own.unionByName(merged).join(parents, ["up_a", "up_b", "depth"], "left")
    return every.select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *figures,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
