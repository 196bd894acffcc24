"""Token ids of a corpus as Parquet files that are read in part.

Documents are written in ascending order of their ids, each as a list of token
ids. There are far fewer different tokens than tokens, so the lists are
dictionary encoded, which packs an id into the bits that its number needs; the
columns that rise from row to row are delta encoded. Row groups have a set size and
small pages, and the page index that Spark writes names the smallest and largest
document of every page. A reader that filters by document opens the pages that hold
it, and one that selects counts alone never reads a token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tagflow.llm.packing import WordTokenizer
from tagflow.llm.words import SPACE, Words, raw_bytes, slices, words_in

END_ID = 0
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 128 << 10
SCHEMA = "part int, before long, n_tokens long, ids array<int>"
_NONE = np.zeros(256, bool)
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


# How byte-level tokenizers write bytes as characters: visible ones of Latin-1 as themselves, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WRITTEN = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to white space, Unicode's included."""
    found = SPACE[data]
    lead = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    if len(lead):
        after = np.concatenate((data, np.zeros(2, np.uint8)))
        one, two, three = data[lead], after[lead + 1], after[lead + 2]
        short = lead[(one == 0xC2) & np.isin(two, (0x85, 0xA0))]
        general = (one == 0xE2) & (two == 0x80) & ((three >= 0x80) & (three <= 0x8A) | np.isin(three, (0xA8, 0xA9, 0xAF)))
        other = (one == 0xE1) & (two == 0x9A) & (three == 0x80) | (one == 0xE2) & (two == 0x81) & (three == 0x9F)
        long = lead[general | other | (one == 0xE3) & (two == 0x80) & (three == 0x80)]
        for at, size in ((short, 2), (long, 3)):
            for i in range(size):
                found[at + i] = True
    return found


class ByteTokenizer(WordTokenizer):
    """Token ids of many texts for byte-level tokenizers, which keep white space.

    Such a tokenizer joins a space to the word after it and never joins a letter
    to a following mark. Texts are cut where it cuts in any case, and each distinct
    unit is tokenised once. Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.added = []

    def _tokenise(self, words: list[str]) -> list[list[int]]:
        cut, tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        found = []
        for word in words:
            letters = word[1:] if word[0] == " " else word
            if letters.isalpha() and max(letters) < "\u0250":  # plain words need no cutting
                parts = [word.encode().decode("latin-1").translate(_WRITTEN)]
            else:
                parts = [part for part, _ in cut(word)]
            found.append([t.id for part in parts for t in tokens(part)])
        return found

    def _words(self, data: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
        space = white_space(data)
        lead = (data & 0xC0) != 0x80  # the first byte of a character
        edge = np.zeros(len(data), bool)
        first = at[:-1][at[:-1] < len(data)]
        edge[first] = True
        before = np.append(False, space[:-1]) if len(data) else space
        start = np.flatnonzero(space & (~before | edge))  # of a run of white space
        word = np.flatnonzero(~space & before & ~edge)  # the first byte after such a run
        # The last character of the run before a word stands apart from the rest of the run.
        last = word - 1
        while (inside := ~lead[last]).any():
            last[inside] -= 1
        alone = word[data[word - 1] != 0x20]
        following = np.append(data[1:], np.uint8(0))
        marks = np.flatnonzero(_LETTER[data] & _MARK[following]) + 1
        return words_in(data, at, _NONE, np.concatenate((start, last, alone, marks))), data


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
          row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Writes the token ids of (doc_id, text) to the new folder ``path``.

    A null text is empty, and ``end_id`` closes every document. Files ascend by
    doc_id, null first, in the order of their names; rows that repeat an id follow each other.
    ``part`` numbers the files and ``before`` counts a file's ids before the document.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, before = _worker_tokenizer(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, size=1 << 20):
                ids, size = tokenizer.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(size), end_id).astype(np.int32)
                ends = np.append(0, np.cumsum(size + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(size), part, np.int32)), pa.array(before + ends[:-1]),
                     pa.array(size + 1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    names=["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "_text"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).repartitionByRange(*order).sortWithinPartitions(*order)
    options = {
        "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true",
        **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "before", "n_tokens")},
    }
    rows.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}").write.options(**options).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts all ids before it in the corpus.

    Filters on ``doc_id`` skip pages, and columns not selected are not read.
    """
    rows = spark.read.parquet(path)
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    offsets = F.broadcast(sizes.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    return rows.join(offsets, "part").select("doc_id", (F.col("_offset") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The checksum of each list of token ids as little-endian unsigned 32-bit integers."""
    at = ids.offsets.to_numpy()
    values = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4"))
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())
