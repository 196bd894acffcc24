"""Token files against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagflow.llm import token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b\n\n\nc  ", "  x  y 　z　", "x  y  z ",
    "it's 'tis we'll'd  's", "Word, word. WORD!? 12,5 a1b2", "😀 é\r\n\tß", "<|endoftext|> x", "é à,", "\x1c a\x1c\x1c b", "a​b",
]


def tokenizer():
    t = Tokenizer.from_file(FILE)
    t.encode_special_tokens = True
    return t


def test_ids_are_those_of_whole_texts():
    rng = random.Random(5)
    pieces = ["a", "B", "'s", "'", " ", "  ", "\n", "\t", " ", "　", " ", "é", "漢字", "7", ",", "…", "word", "\u0085", "\x1f", "😀"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(4000)]
    ids, size = token_files.ByteTokenizer(open(FILE).read()).encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(size)[:-1])
    for text, own, whole in zip(texts, parts, tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert own.tolist() == whole.ids, repr(text)


def test_files_hold_documents_in_order(spark, scratch):
    texts = ODD + ["long " * 60_000]
    rows = [((i * 7) % 40, t, i, "clash") for i, t in enumerate(texts)] + [(3, "again", 0, "x"), (3, "again", 0, "x"), (None, "no id", 0, "x")]
    path = f"{scratch}/ids"
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string, part int, ids string"), path, FILE)
    got = token_files.read(spark, path).orderBy("start").collect()
    place, encode = 0, tokenizer()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts_of = {}
    for doc_id, text, *_ in rows:
        texts_of.setdefault(doc_id, []).append([*encode.encode(text or "", add_special_tokens=False).ids, 0])
    for r in got:
        assert r.start == place and r.n_tokens == len(r.ids)
        assert r.ids in texts_of[r.doc_id]
        place += r.n_tokens
    crc = token_files.read(spark, path).select("ids", token_files.ids_crc32("ids").alias("c")).collect()
    assert all(r.c == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in crc)


def test_encodings_and_page_index(spark, scratch):
    path = f"{scratch}/ids"
    rows = [(i, f"text number {i} " * 20) for i in range(3000)]
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), path, FILE, row_group_bytes=1 << 16, page_bytes=1 << 12)
    largest = max(glob.glob(f"{path}/*.parquet"), key=os.path.getsize)
    meta = pq.ParquetFile(largest).metadata
    columns = {meta.row_group(0).column(i).path_in_schema: meta.row_group(0).column(i) for i in range(meta.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["ids.list.element"].has_dictionary_page
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index
    assert meta.num_row_groups > 1
    one = token_files.read(spark, path).where("doc_id = 1234").collect()
    assert len(one) == 1 and tokenizer().decode(one[0].ids[:-1]) == rows[1234][1]


def test_empty_table(spark, scratch):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", FILE)
    assert token_files.read(spark, f"{scratch}/none").count() == 0
