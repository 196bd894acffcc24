"""From raw documents to training sequences: filter, drop near copies, mask secrets, pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it leaves,
with the columns it got; the last returns packed sequences. ``run`` writes every
stage's result as a table in the shared job folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import near_copies, packing, quality_rules, secret_scan
from tagflow.llm.queries import WORD_TOKENIZER
from tagflow.operators.common import parted_by_keys
from tagflow.session import stored, table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    verdicts = stored(quality_rules.judged(docs, labels).select("doc_id", "kept"), "verdicts")
    # Whole rows are moved only where one may have to go.
    unsure, good = parted_by_keys(docs, verdicts.where("not kept"), ["doc_id"])
    return good.where("doc_id is not null").unionByName(unsure.join(verdicts.where("kept"), "doc_id", "left_semi"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, also where several rows have one doc_id."""
    rows = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_copies.near_copy_groups(rows.select(F.col("_key").alias("doc_id"), "text"))
    times = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_times"))
    # Whole rows are moved only where they are copies or repeated.
    copies = stored(times.where("not _kept or _times > 1"), "copies")
    unsure, single = parted_by_keys(rows, copies, ["_key"])
    left = unsure.join(copies.where("not _kept"), "_key", "left_anti").dropDuplicates(["_key"])
    return single.unionByName(left).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` following the text."""
    clean = secret_scan.masked(docs)
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
        clean = clean.withColumn("n_chars", length)
    return clean


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across documents."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
