"""Jobs over a folder of tables: each applies one corpus operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import mixing_model, near_copies, packing, page_text, piece_encoding, quality_rules, secret_scan, similar_vectors
from tagflow.llm import token_files
from tagflow.session import new_run_dir, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality_rules.judged(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.packed(_table(spark, tables_dir, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one kept."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"))


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links and group of near copies within its label."""
    return similar_vectors.near_vector_groups(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    texts = page_text.main_texts(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the general kinds, a digest of their spans, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>"))
    base = F.filter("spans", lambda s: s["place"] < len(secret_scan.BASE_RULES))
    written = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == r.kind)).cast("long").alias(f"n_{r.kind}")
        for r in secret_scan.BASE_RULES
    ]
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(secret_scan.secret_spans(docs), ["doc_id", "text_hash"], "left").withColumn("spans", spans)
        .select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, learned from nine tenths of the documents, chosen by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return mixing_model.scored(docs, F.col("held_out"))


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of pieces, a checksum of their ids, and whether they decode to its text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_encoding.encoded(docs, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"),
        F.length("decoded").cast("long").alias("n_chars"), F.xxhash64("decoded").alias("decoded_hash"),
    )


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every document's place in the corpus's token files, its number of ids and their checksum, read back from the files."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    out = out_dir or new_run_dir(spark, "token-files")
    token_files.write(_table(spark, tables_dir, "documents"), out, file)
    return token_files.read(spark, out).select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))
