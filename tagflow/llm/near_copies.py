"""Near-duplicate documents by DartMinHash signatures of their word shingles.

A document is a weighted set: its runs of five words, each weighing as often as
it occurs. Hashed darts are thrown at every element's region of the plane of
weight by rank, the same darts in every document that holds the element. Each
dart names a coordinate of the signature, and the coordinate keeps the dart of
lowest rank. Two signatures then agree in a coordinate with a probability equal
to the weighted Jaccard similarity, and a document costs about as many darts as
it has words, however long the signature.

Signatures are joined by bands. Within a bucket of one band every text is first
compared with one text only, the first or last by id, which joins most copies
by few pairs. An exact comparison of the two texts decides, and connected texts
form a group. Where a bucket then still holds several groups, all its texts of
different groups are compared exactly, block by block inside tasks. A task joins
groups as it finds links, so it gives back fewer links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.words import SLICE_BYTES, Words, mix, slices, windows, words_of
from tagflow.operators.common import parted_by_keys
from tagflow.operators.components import connected_components
from tagflow.session import TEXT_BATCH_BYTES, stored

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
#: Shingles of one bucket's texts that a task compares with each other or with as many others.
BLOCK = 1 << 19
#: Bytes of text that cost as much memory as the darts of a text without words.
DARTS_BYTES = 6000
_U = np.uint64
_NONE = np.iinfo(np.uint64).max
#: P(at most i darts) in a region of unit area, as a share of the 64-bit range.
_AT_MOST = np.array(np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880)]) * 2.0**64 * (1 - 1e-12), np.uint64)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text is one run."""
    first, code = windows(words, size)
    count = words.counts()
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.cumsum(count) - count
    whole = np.zeros(len(short), _U)
    for i in range(size - 1):
        more = count[short] > i
        whole[more] = mix(whole[more] + words.hash[begin[short[more]] + i] + _U(i + 1))
    return np.concatenate((words.text[first], short)), np.concatenate((code, whole))


def weighed(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, weight) of the distinct elements of each text."""
    _, at, times = np.unique(mix(code ^ mix(text.astype(_U) + _U(1))), return_index=True, return_counts=True)
    return text[at], code[at], times.astype(float)


def signatures(n: int, text: np.ndarray, code: np.ndarray, weight: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of each of ``n`` weighted sets, ``size`` integers each.

    Elements have positive weights. Darts are thrown for ranks up to where about
    size * (ln(size) + 2) darts hit a set, then for the next ranks in sets with
    a coordinate still empty. A set without elements keeps the largest integer.
    """
    total = np.bincount(text, weight, n)
    low = np.zeros(n, np.int64)
    high = np.ceil(size * (np.log(size) + 2) / np.maximum(total, 1e-9)).astype(np.int64)
    best = np.full(n * size, _NONE, _U)
    left = total > 0
    while left.any():
        mine = np.flatnonzero(left[text])
        wide = np.ceil(weight[mine]).astype(np.int64)
        cells = wide * (high - low)[text[mine]]
        owner = np.repeat(mine, cells)
        cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
        wide = np.repeat(wide, cells)
        column, row = cell % wide, cell // wide + low[text[owner]]
        seed = mix(code[owner] ^ mix((row.astype(_U) << _U(24)) + column.astype(_U) + _U(7)))
        darts = np.searchsorted(_AT_MOST, seed, "right")
        hit = np.repeat(np.arange(len(seed)), darts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[hit] + number.astype(_U) * _U(0x9E3779B97F4A7C15) + _U(1))
        owner, column, row = owner[hit], column[hit], row[hit]
        place = mix(dart)
        inside = column + (place >> _U(32)).astype(float) / 2.0**32 < weight[owner]
        rank = (row.astype(_U) << _U(40)) + (dart >> _U(24))
        coordinate = text[owner] * size + (place & _U(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(best, coordinate[inside], rank[inside])
        left &= (best.reshape(n, size) == _NONE).any(axis=1)
        low, high = high, 2 * high
    return best.reshape(n, size)


def similarity(a: pa.Array, b: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts; 0 if neither has words."""
    sides = [shingles(words_of(x, lower=True), size) for x in (a, b)]
    text = np.concatenate([t for t, _ in sides])
    code = mix(np.concatenate([c for _, c in sides]) ^ mix(text.astype(_U) + _U(1)))
    _, at, element = np.unique(code, return_index=True, return_inverse=True)
    split = len(sides[0][0])
    times = [np.bincount(x, minlength=len(at)) for x in (element[:split], element[split:])]
    both = np.bincount(text[at], np.minimum(*times), len(a))
    either = np.bincount(text[at], np.maximum(*times), len(a))
    return both / np.maximum(either, 1)


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, a, b, bands, shingles): ``a`` and ``b`` together identify the text's
    words, letter case of A-Z aside; ``bands`` hash the signature band by band, and
    ``shingles`` counts the runs of words. A text without words has nulls in the first three."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES // 2, each=DARTS_BYTES):
                words = words_of(part.column("text"), lower=True)
                count = words.counts()
                text, run_code = shingles(words)
                sets = signatures(words.n, *weighed(text, run_code))
                code = np.full((words.n, BANDS), np.arange(1, BANDS + 1), _U)
                for i in range(ROWS):
                    code = mix(code + sets[:, i::ROWS])
                place = (np.arange(len(words.text)) - np.repeat(np.cumsum(count) - count, count)).astype(_U)
                ids = []
                for salt in (_U(3), _U(5)):
                    running = np.concatenate(([_U(0)], np.cumsum(mix(words.hash ^ mix(place * salt + salt)), dtype=_U)))
                    end = np.cumsum(count)
                    ids.append(pa.array((running[end] - running[end - count]).view(np.int64), mask=count == 0))
                offsets = pa.array(np.arange(words.n + 1) * BANDS, pa.int32(), mask=np.append(count == 0, False))
                bands = pa.ListArray.from_arrays(offsets, pa.array(code.ravel().view(np.int64)))
                runs = pa.array(np.bincount(text, minlength=words.n))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *ids, bands, runs], names=["doc_id", "a", "b", "bands", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, a long, b long, bands array<long>, shingles long")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, first, last, size) of the buckets with several texts, from (id, bands)."""
    rows = texts.select("id", F.explode("bands").alias("bucket"))
    return rows.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("size")).where("size > 1")


def candidate_pairs(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Distinct (low, high) ids of texts that share a band, one at most per text and bucket.

    Half of the buckets compare their texts with the smallest id in them, half
    with the largest, so that a text unlike one of them still meets others.
    """
    rows = texts.select("id", F.explode("bands").alias("bucket"))
    chosen = F.when(F.col("bucket") % 2 == 0, F.col("first")).otherwise(F.col("last"))
    met = rows.join(buckets, "bucket").select("id", chosen.alias("other")).where("id != other")
    return met.select(F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")).distinct()


def elements(docs: DataFrame) -> DataFrame:
    """(doc_id, elements): the shingles of each text as distinct integers, a repeated one with its number.

    The similarity of two texts is then that of two plain sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), lower=True)
                text, code = shingles(words)
                order = np.lexsort((code, text))
                text, code = text[order], code[order]
                new = np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[: len(text)]
                place = np.arange(len(text))
                number = place - np.maximum.accumulate(np.where(new, place, 0))
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=words.n)))
                found = mix(code + number.astype(_U) * _U(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))],
                    names=["doc_id", "elements"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, elements array<long>")


def joining_links(scope: np.ndarray, group: np.ndarray, size: np.ndarray, code: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between sets of one ``scope`` that are at least ``threshold`` alike and join two groups.

    ``size`` counts each set's elements, which follow each other in ``code``. Each
    set meets the sets that share an element with it. Those of a scope's largest
    group are met by the others only.
    """
    of_group, times = np.unique(mix(scope.view(_U) ^ mix(group.view(_U))), return_inverse=True, return_counts=True)[1:]
    order = np.lexsort((of_group, -times[of_group], scope))
    largest = order[np.append(True, scope[order[1:]] != scope[order[:-1]])[: len(order)]]
    others = np.flatnonzero(~np.isin(of_group, of_group[largest]))
    owner = np.repeat(np.arange(len(size)), size)
    key = mix(code.view(_U) ^ mix(scope[owner].view(_U)))
    order = np.argsort(key, kind="stable")
    key, holder = key[order], owner[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    first = np.flatnonzero(new)
    run = np.empty(len(key), np.int64)
    run[order] = np.cumsum(new) - 1  # which run of equal elements each element is in
    stop = np.append(first[1:], len(key))
    group, begin, links = group.copy(), np.append(0, np.cumsum(size)), []
    for i in others.tolist():
        own = run[begin[i] : begin[i + 1]]
        count = stop[own] - first[own]
        own, count = own[count > 1], count[count > 1]
        if not len(own):
            continue
        at = np.arange(count.sum()) + np.repeat(first[own] - (np.cumsum(count) - count), count)
        both = np.bincount(holder[at], minlength=len(size))
        near = np.flatnonzero(both >= threshold * (size[i] + size - both))
        for j in near[(group[near] != group[i]) & (both[near] > 0)].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def unsettled_links(texts: DataFrame, buckets: DataFrame, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(low, high) ids of texts at least ``threshold`` alike that share a band and join two groups.

    ``texts`` has (id, bands, shingles, component). In each bucket that holds several
    groups, a group of many shingles is dealt over blocks of its own and the small groups
    over blocks of theirs; every pair of blocks that may hold two groups is compared by itself.
    """
    rows = texts.select("id", "component", F.col("shingles").alias("size"), F.explode("bands").alias("bucket"))
    # A bucket of two has been compared already.
    crowded = rows.join(buckets.where("size > 2").select("bucket"), "bucket")
    parts = crowded.groupBy("bucket", "component").agg(F.sum("size").alias("size"))
    large, blocks = F.col("size") > BLOCK, lambda size: F.ceil(size / BLOCK).cast("int")
    small = F.sum(F.when(~large, F.col("size")).otherwise(0))
    sums = parts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), small.alias("small"), (F.sum(F.when(large, blocks(F.col("size"))).otherwise(0)) + blocks(small) > 1).alias("several")
    ).where("groups > 1")
    parts = stored(parts.join(sums, "bucket").select(
        "bucket", "component", F.when(large, F.col("component")).alias("alone"), blocks(F.when(large, F.col("size")).otherwise(F.col("small"))).alias("blocks"),
        "several", "size",
    ), "mixed-buckets")
    label = F.struct("alone", F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int").alias("block"))
    members = stored(crowded.select("id", "bucket", "component").join(parts.drop("size"), ["bucket", "component"]).select(
        "id", "bucket", F.xxhash64("component").alias("group"), label.alias("label"), "several"
    ), "members")
    labels = members.select("bucket", "label", "several").distinct()
    pairs = labels.join(labels.select("bucket", F.col("label").alias("other")), "bucket").where("label <= other")
    pairs = pairs.where(F.coalesce(F.col("label.alone") != F.col("other.alone"), F.lit(True)))
    tasks = (parts.agg(F.sum("size")).first()[0] or 0) // BLOCK + 1
    # Small buckets share a task.
    task = F.when(F.col("several"), F.xxhash64("bucket", "label", "other")).otherwise(F.pmod("bucket", F.lit(tasks)))
    pairs = pairs.withColumn("task", task)
    sides = pairs.select("bucket", "task", F.explode(F.array_distinct(F.array("label", "other"))).alias("label"))
    ids = members.select(F.col("id").alias("doc_id")).distinct()
    found = stored(elements(docs.join(ids, "doc_id", "left_semi")), "elements", TEXT_BATCH_BYTES).withColumnRenamed("doc_id", "id")
    tiles = members.join(sides, ["bucket", "label"]).select("id", "bucket", "group", "task").join(found, "id")

    def compare(tile: pa.Table) -> pa.Table:
        sets = tile.column("elements").combine_chunks()
        size, code = np.diff(sets.offsets.to_numpy()).astype(np.int64), sets.flatten().to_numpy()
        # A task may hold several buckets; a link found in one joins the groups in all.
        links = joining_links(tile.column("bucket").to_numpy(), tile.column("group").to_numpy(), size, code, threshold)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({name: tile.column("id").take(pa.array(ends[:, k])) for k, name in enumerate(("one", "two"))})

    kind = texts.schema["id"].dataType.simpleString()
    links = tiles.groupBy("task").applyInArrow(compare, f"one {kind}, two {kind}")
    return links.select(F.least("one", "two").alias("low"), F.greatest("one", "two").alias("high")).distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The (low, high) pairs whose texts are at least ``threshold`` alike, compared exactly."""
    texts = docs.select("doc_id", "text")
    both = (
        pairs.join(texts.withColumnsRenamed({"doc_id": "low", "text": "low_text"}), "low")
        .join(texts.withColumnsRenamed({"doc_id": "high", "text": "high_text"}), "high")
        .select("low", "high", "low_text", "high_text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ("low_text", "high_text")):
                alike = similarity(part.column("low_text"), part.column("high_text")) >= threshold
                yield part.select(["low", "high"]).filter(pa.array(alike))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(run, f"low {kind}, high {kind}")


def near_copy_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, group_id, kept) for every document.

    ``group_id`` is the smallest doc_id reachable over links between documents at
    least ``threshold`` alike, and the document with that id is kept. Texts with
    the same words are one text from the start. A null text or one without words
    is in a group of its own.
    """
    ids = stored(signed(docs), "signatures", TEXT_BATCH_BYTES)
    first = [F.min_by(x, "doc_id").alias(x) for x in ("bands", "shingles")]
    texts = stored(ids.where("a is not null").groupBy("a", "b").agg(F.min("doc_id").alias("id"), *first), "texts")
    buckets = stored(shared_buckets(texts), "buckets")

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        """``groups`` with those that ``links`` join named after the smallest id."""
        names = groups.select("id", "component")
        ends = links.join(names.toDF("low", "src"), "low").join(names.toDF("high", "dst"), "high").select("src", "dst")
        new = connected_components(ends).toDF("component", "smallest")
        return stored(groups.join(new, "component", "left").withColumn("component", F.coalesce("smallest", "component")).drop("smallest"), "groups")

    pairs = stored(candidate_pairs(texts, buckets), "pairs")
    # Every text that shares a bucket is in a pair; no other is compared.
    ends = pairs.select(F.explode(F.array("low", "high")).alias("doc_id"))
    compared = stored(parted_by_keys(docs.select("doc_id", "text"), ends, ["doc_id"])[0], "compared")
    alike = stored(similar_pairs(pairs, compared, threshold), "alike", TEXT_BATCH_BYTES)
    groups = joined(texts.withColumn("component", F.col("id")), alike)
    more = stored(unsettled_links(groups, buckets, compared, threshold), "links", TEXT_BATCH_BYTES)
    if not more.isEmpty():
        groups = joined(groups, more)
    named = groups.select("a", "b", F.col("component").alias("group_id"))
    found = ids.select("doc_id", "a", "b").join(named, ["a", "b"], "left")
    return found.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")).withColumn(
        "kept", F.col("doc_id") == F.col("group_id")
    )
