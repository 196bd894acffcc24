"""Scoring texts by a compression-style language model, and by word frequencies.

The model predicts a text by yes-or-no decisions, a few for a common byte and more
for a rare one. Several predictors look at different contexts (the last one to
four bytes, the word so far), each hashed with the decisions already known of the
current byte into a table of counts. Logistic mixing combines them: their
predictions are weighed in the log-odds domain by weights that two gates select,
the place in the tree of decisions and how often the word so far has been seen,
and a last table corrects the mix where it has been wrong before. The cost of all
decisions is the text's probability.

Everything is learned from every training text: each task fills tables of counts
of fixed size and learns weights and corrections from the same texts on the way.
Counts are added up and weights averaged piece by piece on the cluster. The
tables' size is fixed, which bounds what is broadcast to score all texts.

A text is its words, lower-cased in A-Z, each followed by a space, then an end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.words import LOWER, in_text, mix, powers, raw_bytes, slices, words_of
from tagflow.session import stored

_U = np.uint64
ORDERS = (1, 2, 3, 4)
TABLES = len(ORDERS) + 1
#: Each context's table has 2**bits slots of two counts; the word so far comes last.
BITS = (16, 18, 20, 21, 22)
#: Sightings of the word so far that part one gate from the next.
LEVELS = (0.5, 2.5, 8.5, 40.5, 400.5)
NODES = 255
GATES = NODES * (len(LEVELS) + 1)
PIECE = 1024
#: Pieces of counts that leave a task at once, 8 kB each.
SENT = 500
#: Text handled at once: each of its bytes takes about a hundred while it is worked on.
SLICE_BYTES = 1 << 20
#: Distinct places after which the weights move.
BATCH = 1 << 14
#: Distinct places that a task gathers before it counts them.
GATHERED = 1 << 20
RATE = 0.3
PRIOR = 0.4
STEPS = 24
_PAD = max(ORDERS)
_END, _SPACE = 0x0A, 0x20
#: Bytes by how common they are in running text. The order sets the speed, not what can be scored.
_COMMON = b" eatinoshrdlucmgfpwybv,.k\nxjqz"


def _decisions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, answer, how many) of the decisions that lead to each byte, by a Huffman tree."""
    rank = {b: i for i, b in enumerate(_COMMON)}
    heap = [(2 ** (-rank[b] / 5) if b in rank else 0.004, b, [b]) for b in range(256)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    for node in range(NODES):
        pair = [heapq.heappop(heap), heapq.heappop(heap)]
        for answer, (_, _, below) in enumerate(pair):
            for b in below:
                paths[b].append((node, answer))
        heapq.heappush(heap, (pair[0][0] + pair[1][0], 256 + node, pair[0][2] + pair[1][2]))
    size = np.array([len(p) for p in paths])
    steps = np.zeros((2, size.max(), 256), np.int64)
    for b, path in enumerate(paths):
        steps[:, : len(path), b] = np.array(path[::-1]).T
    return steps[0], steps[1], size


_NODE, _ANSWER, _SIZE = _decisions()


class Stream(NamedTuple):
    """The bytes to predict, each with the text it belongs to, the four bytes before
    it (``last``) and a hash of the word so far (``word``)."""

    text: np.ndarray
    byte: np.ndarray
    last: np.ndarray
    word: np.ndarray

    def some(self, which) -> Stream:
        return Stream(*(x[which] for x in self))

    def key(self) -> np.ndarray:
        """One number for each place's contexts and byte."""
        return self.word * _U(0xD6E8FEB86659FD93) + (self.last << _U(8)) + self.byte.astype(_U)

    def contexts(self) -> np.ndarray:
        """The hash of every table's context."""
        orders = [mix((self.last & _U((1 << 8 * n) - 1)) + (_U(n) << _U(56))) for n in ORDERS]
        return np.array([*orders, mix(self.word + _U(99))])


    def by_size(self) -> np.ndarray:
        """The order in which ``_steps`` takes places: those with most decisions first."""
        return np.argsort(-_SIZE[self.byte].astype(np.int8), kind="stable")


class Mixer(NamedTuple):
    """``weights`` by gate and table; ``correct`` by node and step of the mixed log-odds."""

    weights: np.ndarray
    correct: np.ndarray


def stream_of(texts: pa.Array) -> Stream:
    """Every byte to predict of every text, with its contexts, which never reach into another text."""
    words = words_of(texts, lower=True)
    data, _ = raw_bytes(texts)
    size = words.end - words.start
    count = words.counts()
    total = np.bincount(words.text, size + 1, words.n).astype(np.int64) + 1 + _PAD
    begin = np.cumsum(total) - total
    out = np.full(int(total.sum()), _END, np.uint8)
    before = np.cumsum(size + 1) - (size + 1)
    first_word = np.cumsum(count) - count
    own = np.concatenate((before, [0]))[np.minimum(first_word, len(before))]
    to = before - own[words.text] + begin[words.text] + _PAD
    place = np.repeat(to - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    source = np.repeat(words.start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    out[place] = LOWER[data[source]]
    out[to + size] = _SPACE
    scored = np.ones(len(out), bool)
    scored[(begin[:, None] + np.arange(_PAD)).ravel()] = False
    last = np.zeros(len(out), np.uint32)
    for back in range(1, _PAD + 1):
        last[back:] |= out[:-back].astype(np.uint32) << np.uint32(8 * (back - 1))
    up, down = powers(len(out))
    running = np.zeros(len(out) + 1, _U)
    running[1:] = out
    running[1:] += _U(1)
    running[1:] *= up
    running = np.cumsum(running, out=running)[:-1]
    parted = np.concatenate(([True], (out[:-1] == _SPACE) | (out[:-1] == _END)))[: len(out)]
    start = np.flatnonzero(parted)
    size = np.diff(np.append(start, len(out)))
    word = (running - np.repeat(running[start], size)) * np.repeat(down[start], size)
    return Stream(np.repeat(np.arange(words.n), total - _PAD), out[scored], last[scored].astype(_U), word[scored])


def distinct(stream: Stream) -> tuple[Stream, np.ndarray, np.ndarray]:
    """(one place for each distinct context and byte, how often it occurs, which one each place is).

    Places meet in a table by hash, where the last one written leads all equal
    ones; places that met an unequal leader try again with another hash.
    """
    key = stream.key()
    lead, left = np.empty(len(key), np.int32), np.arange(len(key), dtype=np.int32)
    table, salt = np.zeros(1 << 20, np.int32), 0x9E3779B97F4A7C15
    while len(left):
        own = key[left]
        slot = ((own ^ (own >> _U(29))) * _U(salt) >> _U(44)).astype(np.int32)
        table[slot] = left
        found = table[slot]
        same = key[found] == own
        lead[left[same]] = found[same]
        left, salt = left[~same], (salt * 0xBF58476D1CE4E5B9 | 1) % (1 << 64)
    leads = lead == np.arange(len(key))
    which = (np.cumsum(leads) - 1)[lead]
    return stream.some(leads), np.bincount(which), which


def _steps(stream: Stream, bits: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each decision in turn: its node, its answer, and its slot for every context.

    The places come in the order of ``by_size``; each round covers those at the
    front that have a decision left.
    """
    contexts = stream.contexts()
    left = np.bincount(_SIZE[stream.byte], minlength=len(_NODE) + 1)[::-1].cumsum()[::-1]
    shift = np.array([[64 - b] for b in bits], _U)
    begin = np.cumsum([0, *(1 << b for b in bits[:-1])])[:, None]
    for i, n in enumerate(left[1:].tolist()):
        if n:
            node = _NODE[i][stream.byte[:n]]
            slots = ((contexts[:, :n] + (node + 1).astype(_U) * _U(0xD6E8FEB86659FD93)) * _U(0x9E3779B97F4A7C15)) >> shift
            yield node, _ANSWER[i][stream.byte[:n]], slots.astype(np.int64) + begin


def _inputs(counts: np.ndarray, node: np.ndarray, slots: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(each context's log-odds that the answer is 1, the gate); ``own`` is an answer to leave out of the counts."""
    both = np.take(counts.view(_U).ravel(), slots)  # a slot's two counts are read as one number
    no, yes = (both & _U(0xFFFFFFFF)).astype(np.float32), (both >> _U(32)).astype(np.float32)
    if own is not None:
        yes -= own.astype(np.float32)
        no -= (1 - own).astype(np.float32)
    seen, gate = no[-1] + yes[-1], node * (len(LEVELS) + 1)
    for level in LEVELS:
        gate += seen > level
    yes += np.float32(PRIOR)
    no += np.float32(PRIOR)
    yes /= no
    return np.log(yes, out=yes), gate


def _mixed(x: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The weighted sum of the log-odds ``x``; ``weights`` has a row for each table."""
    odds = np.take(weights[0], gate) * x[0]
    for own, w in zip(x[1:], weights[1:]):
        odds += np.take(w, gate) * own
    return odds


def _step(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.int64)


class Learner:
    """Learns a mixer online, batch after batch of distinct places.

    ``sums`` holds numbers that may be added up over many learners; ``mixer``
    makes one mixer of them. A gate's weights count by the evidence behind them.
    """

    SHAPES = ((TABLES, GATES), (1, GATES), (NODES, STEPS, 2))

    def __init__(self):
        self.weights = np.full((TABLES, GATES), 1.0 / TABLES)
        self.evidence, self.tally = np.zeros((1, GATES)), np.zeros((NODES, STEPS, 2))

    def learn(self, places: Stream, times: np.ndarray, counts: np.ndarray, bits: tuple[int, ...]) -> None:
        """Learns from places that are in ``counts``. Each is left out of the counts that
        predict it, so that the weights suit texts the counts have not seen."""
        for start in range(0, len(places.byte), BATCH):
            part = places.some(slice(start, start + BATCH))
            order = part.by_size()
            often = times[start : start + BATCH][order].astype(np.float32)
            for node, answer, slots in _steps(part.some(order), bits):
                x, gate = _inputs(counts, node, slots, answer)
                odds, n = _mixed(x, self.weights.astype(np.float32), gate), often[: len(node)]
                chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                miss = (answer.astype(np.float32) - chance) * n
                slope = np.array([np.bincount(gate, miss * own, GATES) for own in x])
                power = np.bincount(gate, n * chance * (1 - chance) * np.einsum("ti,ti->i", x, x), GATES)
                self.weights += RATE * slope / (power + 1)
                self.evidence += power
                self.tally += np.bincount((node * STEPS + _step(odds)) * 2 + answer, n, self.tally.size).reshape(self.tally.shape)

    def sums(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.weights * self.evidence, self.evidence, self.tally)])

    @classmethod
    def mixer(cls, sums: np.ndarray) -> Mixer:
        parts = np.split(sums, np.cumsum([np.prod(x) for x in cls.SHAPES])[:-1])
        weights, evidence, tally = (x.reshape(shape) for x, shape in zip(parts, cls.SHAPES))
        weights = np.where(evidence > 0, weights / np.where(evidence > 0, evidence, 1), 1.0 / TABLES)
        middle = (np.arange(STEPS) + 0.5) * 24 / STEPS - 12
        expected = 1 / (1 + np.exp(-middle))
        return Mixer(weights, (tally[..., 1] + 20 * expected) / (tally.sum(axis=2) + 20))


class Scorer:
    """Costs of bytes under fixed counts and weights.

    A byte's cost depends on its contexts alone, so recent costs are kept in a
    table by hash, and only contexts that are not in it are worked out.
    """

    def __init__(self, counts: np.ndarray, bits: tuple[int, ...], mixer: Mixer, kept_bits: int = 21):
        self.counts, self.bits, self.mixer = counts, bits, mixer
        self.shift = _U(64 - kept_bits)
        self.key, self.cost = np.zeros(1 << kept_bits, _U), np.full(1 << kept_bits, np.nan)

    def _work_out(self, places: Stream) -> np.ndarray:
        order, cost = places.by_size(), np.zeros(len(places.byte))
        for node, answer, slots in _steps(places.some(order), self.bits):
            x, gate = _inputs(self.counts, node, slots)
            odds = _mixed(x, self.mixer.weights, gate)
            mixed = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
            chance = (mixed + self.mixer.correct[node, _step(odds)]) / 2
            cost[: len(node)] += np.log10(np.where(answer == 1, chance, 1 - chance))
        out = np.empty_like(cost)
        out[order] = cost
        return out

    def log10_probability(self, stream: Stream, n: int) -> np.ndarray:
        """The log10 probability of each of the stream's ``n`` texts."""
        places, _, which = distinct(stream)
        key = places.key()
        slot = ((key ^ (key >> _U(29))) * _U(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        cost = np.where(self.key[slot] == key, self.cost[slot], np.nan)
        new = np.flatnonzero(np.isnan(cost))
        for some in np.array_split(new, len(new) // (1 << 15) + 1):
            cost[some] = self._work_out(places.some(some))
        self.key[slot[new]] = key[new]
        self.cost[slot[new]] = cost[new]
        return np.bincount(stream.text, cost[which], n)


@lru_cache(maxsize=1)
def _worker_scorer(counts: Broadcast, bits: tuple[int, ...], weights: bytes, correct: bytes) -> Scorer:
    """The scorer that a worker keeps from one task to the next."""
    mixer = Mixer(np.frombuffer(weights).reshape(TABLES, GATES), np.frombuffer(correct).reshape(NODES, STEPS))
    return Scorer(counts.value, bits, mixer)


class Counter:
    """Counts of contexts, in the flat form of counts[slot, answer], and a learner of the same texts.

    Places of several slices are gathered first, so that what they share is counted once.
    """

    def __init__(self, bits: tuple[int, ...]):
        self.bits, self.counts, self.learner = bits, np.zeros(2 * sum(1 << b for b in bits), np.uint32), Learner()
        self.waiting: list[tuple[Stream, np.ndarray]] = []

    def add(self, texts: pa.Array) -> None:
        places, times, _ = distinct(stream_of(texts))
        self.waiting.append((places._replace(text=np.zeros(len(times), np.uint8)), times))
        if sum(len(t) for _, t in self.waiting) > GATHERED:
            self.count()

    def count(self) -> None:
        if not self.waiting:
            return
        streams, times = zip(*self.waiting)
        self.waiting = []
        streams = Stream(*map(np.concatenate, zip(*streams)))
        places, first, which = distinct(streams)
        times = np.bincount(which, np.concatenate(times), len(first)).astype(np.int64)
        del streams, which
        parts = [slice(i, i + 8 * BATCH) for i in range(0, len(times), 8 * BATCH)]
        for part in parts:
            order = places.some(part).by_size()
            own_times = times[part][order].astype(np.uint32)
            for _, answer, slots in _steps(places.some(part).some(order), self.bits):
                for own in slots:
                    np.add.at(self.counts, 2 * own + answer, own_times[: len(answer)])
        self.learner.learn(places, times, self.counts.reshape(-1, 2), self.bits)


def _learned(docs: DataFrame, bits: tuple[int, ...]) -> tuple[np.ndarray, Mixer]:
    """(counts[slot, answer], mixer) from all documents; a count stops at the largest 32-bit integer.

    Both travel in pieces of equal size: counts as integers under numbers from 0,
    a learner's sums as floats under numbers below 0.
    """
    kind = lambda piece: np.dtype("<u4" if piece >= 0 else "<f8")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _worker_scorer.cache_clear()  # a worker may still hold the tables of an earlier corpus
        counter = Counter(bits)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                counter.add(part.column("text"))
        counter.count()
        pieces = counter.counts.astype("<u4", copy=False).reshape(-1, 2 * PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        for some in np.array_split(used, len(used) // SENT + 1):
            raw = pa.array([pieces[i].tobytes() for i in some], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), raw], names=["piece", "sums"])
        sums = counter.learner.sums().astype("<f8")
        raw = [sums[i : i + PIECE].tobytes() for i in range(0, len(sums), PIECE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, -1 - len(raw), -1), pa.int64()), pa.array(raw, pa.binary())], names=["piece", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, raw in zip(batch.column("piece").to_pylist(), batch.column("sums")):
                own = np.frombuffer(raw.as_buffer(), kind(piece))
                sums[piece] = sums[piece] + own if piece in sums else own.astype(np.int64 if piece >= 0 else float)
        total = [(np.minimum(x, 0xFFFFFFFF) if i >= 0 else x).astype(kind(i)).tobytes() for i, x in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(total, pa.binary())], names=["piece", "sums"])

    schema = "piece long, sums binary"
    pieces = docs.select("text").mapInArrow(fill, schema).repartition("piece").mapInArrow(add, schema)
    counts = np.zeros((sum(1 << b for b in bits) // PIECE, 2 * PIECE), np.uint32)
    sums = np.zeros(sum(int(np.prod(x)) for x in Learner.SHAPES))
    for piece, raw in stored(pieces, "contexts").toLocalIterator():
        if piece >= 0:
            counts[piece] = np.frombuffer(raw, kind(piece))
        else:
            sums[(-1 - piece) * PIECE :][:PIECE] = np.frombuffer(raw, kind(piece))
    return counts.reshape(-1, 2), Learner.mixer(sums)


def _word_sums(docs: DataFrame) -> DataFrame:
    """(row, words, known, own_words, log_counts), summed over all documents with one ``row`` key.

    A task lists each word once with the documents that hold it, so a word in
    every text costs one row per slice. ``own_words`` credits each distinct
    training word to one document, for the size of the vocabulary.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _worker_scorer.cache_clear()  # its tables take as much memory as the word lists
        for batch in batches:
            for part in slices(batch, size=3 << 20):
                words = words_of(part.column("text"), lower=True)
                _, at, times = np.unique(in_text(words.text, words.hash), return_index=True, return_counts=True)
                order = np.argsort(words.hash[at], kind="stable")
                text, word, times = words.text[at][order], words.hash[at][order], times[order]
                if not len(word):
                    continue
                start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                trained = np.add.reduceat(np.where(part.column("held_out").to_numpy(False)[text], 0, times), start)
                offsets = pa.array(np.append(start, len(word)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[start].view(np.int64)), pa.array(trained, pa.int64()),
                     pa.ListArray.from_arrays(offsets, part.column("row").take(pa.array(text))),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                    names=["word", "trained", "rows", "times"],
                )

    listed = docs.select("row", "held_out", "text").mapInArrow(
        index, "word long, trained long, rows array<long>, times array<int>"
    )
    same = Window.partitionBy("word").orderBy(F.element_at("rows", 1))
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = listed.select(
        F.sum("trained").over(everywhere).alias("c"), (F.row_number().over(same) == 1).alias("first"), "rows", "times"
    )
    each = counted.select(
        F.log10(F.col("c") + 0.1).alias("log_count"), (F.col("c") > 0).alias("is_known"), "first",
        F.posexplode(F.arrays_zip("rows", "times")).alias("i", "use"),
    )
    times = F.col("use.times").cast("long")
    return each.groupBy(F.col("use.rows").alias("row")).agg(
        F.sum(times).alias("words"),
        F.sum(F.when(F.col("is_known"), times).otherwise(0)).alias("known"),
        F.count_if(F.col("is_known") & F.col("first") & (F.col("i") == 0)).alias("own_words"),
        F.sum(times * F.col("log_count")).alias("log_counts"),
    )


def scored(docs: DataFrame, held_out, bits: tuple[int, ...] = BITS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte).

    Learns from the documents where the column ``held_out`` is false and scores all.
    ``base_score`` is the log10 probability of the words and an end by smoothed
    frequencies of the training words, ``score`` that by the mixing model, and
    ``bits_per_byte`` the latter over the bytes of the normalised text. A null
    or empty text is an end alone. Without training texts every count is zero.
    Every row counts and is scored by itself, also where several have one ``doc_id``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted, mixer = _learned(docs.where(~F.col("held_out")), bits)
    counts = spark.sparkContext.broadcast(counted)
    weights, correct = (x.tobytes() for x in mixer)
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text", "held_out"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _worker_scorer(counts, bits, weights, correct)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES // 2):
                stream = stream_of(part.column("text"))
                n = part.num_rows
                logs = scorer.log10_probability(stream, n)
                per_byte = -logs * np.log2(10) / np.bincount(stream.text, minlength=n)
                tokens = np.bincount(stream.text, (stream.byte == _SPACE) | (stream.byte == _END), n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("held_out"), pa.array(tokens), pa.array(logs), pa.array(per_byte)],
                    names=["row", "doc_id", "held_out", "n_tokens", "score", "bits_per_byte"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.mapInArrow(score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, score double, bits_per_byte double")
    # Equal rows share a key and the sums of all of them: each takes its part.
    part = F.coalesce((F.col("n_tokens") - 1) / F.col("words"), F.lit(0.0))
    both = stored(
        scores.join(_word_sums(docs), "row", "left").select(
            "doc_id", "held_out", "n_tokens", "score", "bits_per_byte",
            *(F.coalesce(F.col(c) * part, F.lit(0.0)).alias(c) for c in ("known", "own_words", "log_counts")),
        ),
        "scores",
    )
    total = both.agg(
        F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)).alias("n"),
        F.count_if(~F.col("held_out")).alias("ends"),
        F.coalesce(F.round(F.sum("own_words")), F.lit(0.0)).alias("v"),
    ).first()
    # The end is a token of every text, so its count is that of the training texts.
    end, vocabulary = float(np.log10(total["ends"] + 0.1)), total["v"] + (total["ends"] > 0)
    all_words = float(np.log10(total["n"] + 0.1 * (vocabulary + 1)))
    return both.select(
        "doc_id", "held_out", "n_tokens", (F.round("known").cast("long") + int(total["ends"] > 0)).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.lit(end) - F.col("n_tokens") * F.lit(all_words)).alias("base_score"), "score", "bits_per_byte",
    )
