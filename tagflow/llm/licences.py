"""Licences of files, by their own notices or their directory's licence file.

A notice is compared with the wording of known licences by the cosine of their
TF-IDF vectors, in which words that every licence uses weigh little and a name or
a version much. Every line and every paragraph that speaks of a licence is a
notice of its own; a licence file is also one as a whole. A file without a notice has
the licence of the nearest directory above it that holds a licence file.

Everything here is DataFrame functions; the only thing broadcast is the short
list of known wordings.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.licence_wordings import WORDINGS

THRESHOLD = 0.6
_WORD = r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"
_NOTICE = r"(?i)licen[cs]e|\bcc0\b"
#: A line without letters or digits, comment marks aside, parts paragraphs.
_GAP = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicen[cs]e)([-.][\w.-]+)?$"


def _weights(wordings: dict[str, list[str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """(licence, wording, word, weight of length-1 vectors), each known word's IDF, and that of an unknown word.

    A word is as common as the number of licences that use it in any wording.
    """
    counts = {(name, i): Counter(re.findall(_WORD, text.lower())) for name, texts in wordings.items() for i, text in enumerate(texts)}
    held = Counter(w for w, _ in {(w, name) for (name, _), own in counts.items() for w in own})
    idf = {w: math.log((1 + len(wordings)) / n) for w, n in held.items()}
    rows = []
    for (name, i), own in counts.items():
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in own.items()))
        rows += [(name, i, w, n * idf[w] / norm) for w, n in own.items()]
    return rows, idf, math.log(1 + len(wordings))


def notices(files: DataFrame, wordings: dict[str, list[str]] = WORDINGS, threshold: float = THRESHOLD) -> DataFrame:
    """(path, licence, similarity): the best known wording in each file that has one.

    Of equally similar licences, the first by name.
    """
    spark = files.sparkSession
    rows, idf, unknown = _weights(wordings)
    known = F.broadcast(spark.createDataFrame(rows, "licence string, wording int, word string, weight double"))
    rare = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    is_licence = F.col("path").rlike(_LICENCE_FILE)
    spoken = F.filter(F.array_union(F.split("text", "\n"), F.split("text", _GAP)), lambda part: part.rlike(_NOTICE))
    units = F.when(is_licence, F.array_union(F.array("text"), spoken)).otherwise(spoken)
    parts = files.where(F.col("text").rlike(_NOTICE) | (is_licence & F.col("text").isNotNull())).select("path", F.posexplode(units).alias("i", "part"))
    words = parts.select("path", "i", F.explode(F.regexp_extract_all(F.lower("part"), F.lit(f"({_WORD})"), F.lit(1))).alias("word"))
    terms = words.groupBy("path", "i", "word").agg(F.count(F.lit(1)).alias("n")).join(rare, "word", "left")
    terms = terms.withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    norm = terms.groupBy("path", "i").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dot = terms.join(known, "word").groupBy("path", "i", "licence", "wording").agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
    alike = dot.join(norm, ["path", "i"]).select("path", "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity"))
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("best")
    return (
        alike.where(F.col("similarity") >= threshold).groupBy("path").agg(best)
        .select("path", "best.licence", (-F.col("best.order")).alias("similarity"))
    )


def licensed(files: DataFrame, **how) -> DataFrame:
    """(path, licence, similarity, inherited_from) for every file of (path, text).

    ``inherited_from`` is the directory whose licence file decides, null where the
    file's own notice does; the top directory is ''. Without either, the licence
    is null, as it is for a null path. A null or empty text has no notice of its
    own. Paths part directories by '/' and are unique; of several licence files
    in one directory, the first by licence name decides.
    """
    own = notices(files, **how)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    by_folder = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.min("licence").alias("licence"))
    left = files.select("path").join(own, "path", "left_anti").where("path is not null")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    found = (
        left.select("path", F.posexplode(above).alias("depth", "folder")).join(by_folder, "folder")
        .groupBy("path").agg(F.max(F.struct("depth", "folder", "licence")).alias("near"))
        .select("path", F.col("near.licence").alias("from_above"), F.col("near.folder").alias("inherited_from"))
    )
    return (
        files.select("path").join(own, "path", "left").join(found, "path", "left")
        .select("path", F.coalesce("licence", "from_above").alias("licence"), "similarity", "inherited_from")
    )
