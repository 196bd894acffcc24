"""Words of many texts at once, as numpy arrays over an Arrow batch's bytes.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Nothing is
turned into Python strings: each word is its place in the batch and a 64-bit
hash, so a text costs a few vector operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of ``n`` texts: ``text`` is each word's text, ``hash`` its 64-bit hash,
    ``start`` and ``end`` its place in the texts' bytes."""

    n: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, every output bit depending on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_known_powers = np.zeros((2, 0), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base and of its inverse modulo 2**64.

    A worker keeps as many as texts of one slice have asked for; a longer text gets its own.
    """
    global _known_powers
    if n <= _known_powers.shape[1]:
        return _known_powers[:, :n]
    size = (n >> 20) + 1 << 20
    found = np.empty((2, size), np.uint64)
    found[:] = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    found[:, 0] = 1
    np.cumprod(found, axis=1, out=found)
    if size <= SLICE_BYTES:
        _known_powers = found
    return found[:, :n]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, columns: tuple[str, ...] = ("text",), size: int = SLICE_BYTES, each: int = 0) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``size`` bytes of text, so that a batch of
    long texts needs no more memory at once than one of short texts. A longer
    text comes alone and whole. Work that costs memory for every row, however
    short, counts ``each`` bytes for it."""
    at = sum(raw_bytes(batch.column(c))[1] for c in columns) + each * np.arange(batch.num_rows + 1)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def words_of(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Every word of every text, in order. ``lower`` lower-cases A-Z first;
    ``breaks`` marks the bytes that part words."""
    data, at = raw_bytes(texts)
    return words_in(LOWER[data] if lower else data, at, breaks)


def words_in(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = SPACE, cuts: np.ndarray | None = None) -> Words:
    """The words of the texts that ``raw_bytes`` gave, parted further before the bytes at ``cuts``."""
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)  # a text's first byte starts a word even after another text's last
    edge[at] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    total[1:] = data
    total[1:] += np.uint64(1)
    total[1:] *= up
    np.cumsum(total, out=total)
    code = mix((total[end] - total[start]) * down[start])
    text = np.searchsorted(at, start, "right") - 1
    return Words(len(at) - 1, text, code, start, end)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``size`` words that lies in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for i in range(size):
        code = code * np.uint64(_BASE) + words.hash[i : i + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return first, mix(code[first])


def in_text(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """One code for each text and coded item. Texts are numbered far from the codes of
    short words, or "a" in one text could meet "|" in another."""
    return mix(code ^ mix(text.astype(np.uint64) + np.uint64(0xD6E8FEB86659FD93)))


def repeated(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs elsewhere in its text, occurs earlier in its text) for each coded item."""
    key = in_text(text, code)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order[1:]] = same
    any_other = again.copy()
    any_other[order[:-1]] |= same
    return any_other, again
