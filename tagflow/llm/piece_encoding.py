"""SentencePiece encoding and decoding by a batched Viterbi search.

Pieces never reach over the start of a word, so a text is encoded word by word
and each distinct word once. Words of one length advance together: at every
character, the hashes of all substrings that end there are looked up among the
sorted hashes of the pieces, and the best way to get there is kept with the
length of its last piece. A character that no piece covers becomes its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tagflow.llm.words import mix, slices

_U = np.uint64
_MARK = "▁"
_SEGMENT = re.compile(" *[^ ]+| +")
#: What an uncovered character costs beyond the least likely piece.
UNKNOWN_COST = 10.0
#: Distinct words that a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_000_000


def piece_scores(model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """The log probability of every ordinary piece; -inf for control, byte and unused pieces.

    Models of merges store each piece's rank, negated, in place of a log
    probability. Word frequencies fall about as 1 / rank, and so do these.
    """
    n = model.get_piece_size()
    score = np.array([model.get_score(i) for i in range(n)])
    other = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)])
    ordinary = score[~other]
    if len(ordinary) and (ordinary == np.round(ordinary)).all():
        score = -np.log(2.0 - np.minimum(score, 0))
    return np.where(other, -np.inf, score)


class PieceEncoder:
    """Ids of texts for one SentencePiece model with byte pieces and plain white space."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        score = piece_scores(self.model)
        ids = np.flatnonzero(np.isfinite(score))
        self.pieces = [self.model.id_to_piece(i) for i in range(len(score))]
        self.longest = max(len(self.pieces[i]) for i in ids)
        code = np.array([self._hashes(np.array([[ord(c) for c in self.pieces[i]]]), 0)[-1][0] for i in ids], _U)
        order = np.argsort(code)
        self.code, self.id, self.score = code[order], ids[order], score[ids][order]
        self.unknown = self.score.min() - UNKNOWN_COST
        self.byte = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.of_byte = {i: b for b, i in enumerate(self.byte)}
        self.known: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def _hashes(chars: np.ndarray, start: int) -> list[np.ndarray]:
        """The hash of every row's characters from ``start`` up to each later place."""
        code, out = np.zeros(len(chars), _U), []
        for column in chars.T[start:]:
            code = mix(code + column.astype(_U) + _U(1))
            out.append(code)
        return out

    def _search(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last piece's length, its id) on the best way to each place of each row; id -1 is an uncovered character."""
        rows, n = chars.shape
        best = np.full((n + 1, rows), -np.inf)
        best[0] = 0
        back, piece = np.ones((n + 1, rows), np.int64), np.full((n + 1, rows), -1)
        for start in range(n):
            # All ways to ``start`` are known here: extend each by the pieces that begin there.
            uncovered = best[start] + self.unknown
            better = uncovered > best[start + 1]
            best[start + 1][better], back[start + 1][better], piece[start + 1][better] = uncovered[better], 1, -1
            for size, code in enumerate(self._hashes(chars[:, : start + self.longest], start), 1):
                at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
                total = np.where(self.code[at] == code, best[start] + self.score[at], -np.inf)
                better = total > best[start + size]
                best[start + size][better], back[start + size][better] = total[better], size
                piece[start + size][better] = self.id[at[better]]
        return back, piece

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for n, same in by_length.items():
            step = max(1, 2_000_000 // n)
            for some in (same[i : i + step] for i in range(0, len(same), step)):
                text = "".join(some).replace(" ", _MARK)
                chars = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), n)
                back, piece = (x.T.tolist() for x in self._search(chars))
                for word, length, ids in zip(some, back, piece):
                    out, at = [], n
                    while at:
                        own = ids[at]
                        if own >= 0:
                            out.append(own)
                        else:
                            out.extend(self.byte[b] for b in reversed(word[at - 1].replace(" ", _MARK).encode()))
                        at -= length[at]
                    self.known[word] = tuple(reversed(out))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. A space is put before a text, as the model expects; an empty text has no ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [_SEGMENT.findall(" " + t) if t else [] for t in texts]
        new = set().union(*words) - self.known.keys()
        self._learn(sorted(new))
        return [[i for w in own for i in self.known[w]] for own in words]

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` turned into ``ids``."""
        raw = b"".join(bytes((self.of_byte[i],)) if i in self.of_byte else self.pieces[i].encode() for i in ids)
        return raw.decode(errors="replace").replace(_MARK, " ")[1:]


@lru_cache(maxsize=1)
def _worker_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded): each text's piece ids and the text they decode to.

    A null text counts as empty. The only texts that do not come back as they
    were are those that already hold the model's own mark for a space (U+2581),
    which comes back as a space.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model.value)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
