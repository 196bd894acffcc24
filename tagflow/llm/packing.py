"""Packing of tokenised documents without crossing documents.

A document's tokens are cut by powers of two: as many pieces of the longest
sequence length as fit, then one piece for every binary digit of the rest.
Every piece is a sequence of its own, so no sequence holds two documents and
none needs padding. Sequences of one length form a bucket, from which batches
of equal shape are drawn.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagflow.llm.words import LOWER, Words, raw_bytes, slices, words_in
from tagflow.session import TEXT_BATCH_BYTES, stored

MAX_LENGTH = 2048
END_ID = 1
#: Text handled at once: each of its bytes takes about forty while it is worked on.
SLICE_BYTES = 1 << 20
#: Distinct words that a worker remembers; beyond it, it keeps those that came again.
REMEMBERED = 400_000
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[ord(c) for c in string.ascii_letters]] = True
_MARK[[ord(c) for c in string.punctuation]] = True


def split_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """The piece lengths of a document of n tokens, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


class WordTokenizer:
    """Token ids of many texts, each distinct word tokenised once.

    For tokenizers that part words at white space and drop it: there the ids
    of a text are those of its words in turn. The three steps of the tokenizer
    run one by one, so that each works on distinct input only. Where the tokenizer
    parts letters from punctuation and ignores case, so does the memory of words:
    "Word", "word" and "word," are then one word to learn.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tok = self.tokenizer
        self.parts_marks = tok.pre_tokenizer is not None and all(
            [p for p, _ in tok.pre_tokenizer.pre_tokenize_str("ab" + c)] == ["ab", c] for c in string.punctuation
        )
        self.ignores_case = tok.normalizer is not None and tok.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.forget()

    def forget(self) -> None:
        self.codes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.again = np.zeros(0, np.uint32), np.zeros(0, bool)

    def _keep_common(self) -> None:
        """Forgets the words that have not come again since they were learnt or last kept."""
        keep = np.flatnonzero(self.again)
        if len(keep) > REMEMBERED // 2:  # too many to leave room for new ones
            return self.forget()
        self.ids, size = self._ids_at(keep), self.size[keep]
        self.codes, self.at, self.size = self.codes[keep], np.cumsum(size) - size, size
        self.again = np.zeros(len(keep), bool)

    def _ids_at(self, place: np.ndarray) -> np.ndarray:
        """The ids of the words at these places of the memory, in turn."""
        at, size = self.at[place], self.size[place]
        begin = np.cumsum(size) - size
        return self.ids[np.arange(size.sum()) + np.repeat(at - begin, size)]

    def _tokenise(self, words: list[str]) -> list[list[int]]:
        tok = self.tokenizer
        if any(a in w for a in self.added for w in words if a[0] in w):
            return [e.ids for e in tok.encode_batch_fast(words, add_special_tokens=False)]
        if tok.normalizer is not None:
            plain = tok.normalizer.normalize_str(" ".join(words)).split(" ")
            if len(plain) != len(words):
                plain = [tok.normalizer.normalize_str(w) for w in words]
        else:
            plain = words
        whole = lambda w: self.parts_marks and w.isascii() and w.isalpha()
        parts = {w: [w] if whole(w) else [p for p, _ in tok.pre_tokenizer.pre_tokenize_str(w)] for w in set(plain)}
        ids = {p: [t.id for t in tok.model.tokenize(p)] for p in {p for ps in parts.values() for p in ps}}
        return [[i for p in parts[w] for i in ids[p]] for w in plain]

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        sizes, parts = [], [self.ids]
        for i in range(0, len(words), 1000):  # arrays at once, since lists of all words take many times their room
            found = self._tokenise(words[i : i + 1000])
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            parts.append(np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(parts)
        place = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, place, codes)
        self.at, self.size = np.insert(self.at, place, at), np.insert(self.size, place, size)
        self.again = np.insert(self.again, place, False)

    def _words(self, data: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
        """The units to tokenise, and the bytes in which they stand."""
        raw = data.tobytes().lower()
        if any(a.lower().encode() in raw for a in self.added):  # such a token is recognised in its exact form only
            return words_in(data, at), data
        following = np.append(data[1:], np.uint8(0))
        if self.ignores_case:  # a letter before an accent of its own keeps its case, which may decide how they combine
            data = np.where(following < 0x80, LOWER[data], data)
        cuts = np.flatnonzero(_LETTER[data] & _MARK[following]) + 1 if self.parts_marks else None
        return words_in(data, at, cuts=cuts), data

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, number of ids of each text)."""
        data, at = raw_bytes(texts)
        words, data = self._words(data, at)
        codes, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED:
            self._keep_common()
        known = np.zeros(len(codes), bool)
        if len(self.codes):
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[place] == codes
            self.again[place[known]] = True
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            self._learn(codes[~known], [raw[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist())])
        place = np.searchsorted(self.codes, codes)[inverse]
        return self._ids_at(place), np.bincount(words.text, self.size[place], words.n).astype(np.int64)


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def packed(docs: DataFrame, tokenizer_file: str, longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset), one row per piece.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` the document's tokens before it, ``doc_tokens`` all its
    tokens with the end id that closes every document. An empty or null text
    is the end id alone. ``longest`` is a power of two. Rows of one length
    follow each other within a batch, and ``length`` names a sequence's bucket.
    """
    if longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition.value)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, size = tokenizer.encode(part.column("text"))
                stream = np.insert(ids, np.cumsum(size), end_id).astype("<u4")
                size = size + 1
                lengths = [split_lengths(int(n), longest) for n in size]
                row = np.repeat(np.arange(len(size)), [len(x) for x in lengths])
                length = np.array([x for own in lengths for x in own], np.int64)
                ends = np.cumsum(length)
                order = np.argsort(-length, kind="stable")
                begin = (ends - length)[order]
                raw = stream.tobytes()
                pieces = [raw[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), length[order].tolist())]
                row = row[order]
                start = begin - (np.cumsum(size) - size)[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length[order]),
                     pa.array(pieces, pa.binary()), pa.array(size[row])],
                    names=names,
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"
    )
    placed = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return stored(placed, "pieces", TEXT_BATCH_BYTES)
