"""Quality rules whose cutoffs come with a guarantee on falsely rejected documents.

Every rule is a share of a text that is high in junk: symbols, exclamation
marks, capitals, repeated lines, repeated passages. Labelled documents decide
where each rule may cut. For a stratum (by default a language) and a rule, a
cutoff is certified when the exact binomial test on the labelled good documents
shows, at the chosen confidence, that it rejects at most the allowed share of
good documents. The tests of all strata and rules are corrected together
(Bonferroni); along one rule's cutoffs, from lenient to strict, rejections only
grow, so they are tested in that fixed order and stop at the first failure. Of
the certified cutoffs, the one taken rejects most bad documents for few good
ones, and the most lenient of equals.

A stratum with too few labels to certify anything keeps all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.words import SLICE_BYTES, SPACE, raw_bytes, repeated, slices, windows, words_of
from tagflow.session import TEXT_BATCH_BYTES, stored

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Shares are compared in steps of one part in STEPS.
STEPS = 1000
#: A good document lost weighs as much as this many bad ones kept.
GOOD_WEIGHT = 20.0

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims", "n_capitals")
#: Each rule's share: what it counts, out of what.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "exclaims": ("n_exclaims", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL, _EXCLAIM, _NEWLINE = _table(SYMBOLS), _table("!"), _table("\n")
_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the rules for every text; null counts as empty."""
    data, at = raw_bytes(texts)
    n = len(at) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[at[1:]] - total[at[:-1]]

    solid = ~SPACE[data]
    words = words_of(texts)
    first, code = windows(words, WINDOW)
    found, _ = repeated(words.text[first], code)
    cover = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(cover, first[found], 1)
    np.add.at(cover, first[found] + WINDOW, -1)
    in_repeat = np.cumsum(cover)[:-1] > 0
    lines = words_of(texts, breaks=_NEWLINE)
    letters = np.concatenate(([0], np.cumsum(solid)))
    has_word = letters[lines.end] > letters[lines.start]
    line_text = lines.text[has_word]
    _, again = repeated(line_text, lines.hash[has_word])
    return {
        "n_words": words.counts(),
        "word_chars": per_text(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(words.text[in_repeat], minlength=n),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_exclaims": per_text(_EXCLAIM[data]),
        "n_capitals": per_text(_CAPITAL[data]),
    }


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, counts...) of every document's whole text; a null stratum is ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES // 2):
                counts = measure_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("stratum"), *(pa.array(counts[k], pa.int64()) for k in _MEASURES)],
                    names=["doc_id", "stratum", *_MEASURES],
                )

    rows = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, stratum string, " + ", ".join(f"{k} long" for k in _MEASURES))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def share(rule: str) -> Column:
    """A rule's share in steps; 0 for a text without words."""
    part, whole = RULES[rule]
    return F.coalesce(F.floor(F.least(F.try_divide(F.col(part) * STEPS, F.col(whole)), F.lit(STEPS))), F.lit(0)).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial (n, p), summed exactly from its terms."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    rise = np.concatenate(([0.0], np.cumsum(np.log((n - i[:-1]) / (i[:-1] + 1.0)))))
    logs = rise + i * np.log(p) + (n - i) * np.log1p(-p)
    top = logs.max()
    return float(min(1.0, np.exp(top) * np.exp(logs - top).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, level: float) -> int | None:
    """The share above which documents go, or None if no cutoff is certified.

    ``good`` and ``bad`` count labelled documents by share in steps.
    """
    n = int(good.sum())
    lost = n - np.cumsum(good)  # good documents above each cutoff
    caught = bad.sum() - np.cumsum(bad)
    if n == 0 or binomial_tail(0, n, allowed) > level:
        return None
    lenient, strict = len(good) - 1, -1  # the tail only grows towards strict cutoffs: search for the last certified
    while lenient - strict > 1:
        middle = (lenient + strict) // 2
        if binomial_tail(int(lost[middle]), n, allowed) <= level:
            lenient = middle
        else:
            strict = middle
    gain = caught / max(1, bad.sum()) - GOOD_WEIGHT * lost / n
    gain[:lenient] = -np.inf
    best = len(gain) - 1 - int(np.argmax(gain[::-1]))
    return best if caught[best] > 0 else None


def certified_cutoffs(
    measures: DataFrame, labels: DataFrame, false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """(stratum, rule, cutoff) from documents labelled good (quality 1) or bad (quality 0).

    ``false_rejection`` bounds the share of a stratum's good documents that all
    rules together may reject, with ``confidence`` for all strata at once.
    Unlabelled documents, null labels and repeated labels of one document
    beyond the first value add nothing.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), share(r).alias("step")) for r in RULES)))
    bins = stored(
        measures.where(~base_failed()).join(known, "doc_id").select("stratum", "quality", shares.alias("s"))
        .groupBy("stratum", "s.rule", "s.step")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")),
        "shares",
    )
    tests = max(1, bins.select("stratum", "rule").distinct().count())
    allowed, level = false_rejection / len(RULES), (1 - confidence) / tests

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(rows["step"], rows[k], STEPS + 1) for k in ("good", "bad"))
        cutoff = choose_cutoff(good, bad, allowed, level)
        found = rows[["stratum", "rule"]].head(0 if cutoff is None else 1)
        return found.assign(cutoff=cutoff)

    return bins.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk: float) -> DataFrame:
    """(doc_id, counts..., base_failed, kept) for every document.

    ``kept`` is false when the base rules fail or any certified rule cuts.
    Empty, null and very short texts fail the base rules. ``risk`` goes to
    ``certified_cutoffs``.
    """
    measures = stored(measured(docs, stratum), "measures", TEXT_BATCH_BYTES)
    cutoffs = certified_cutoffs(measures, labels, **risk).groupBy("stratum").agg(
        *(F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"cut_{r}") for r in RULES)
    )
    over = F.lit(False)
    for r in RULES:
        over = over | F.coalesce(share(r) > F.col(f"cut_{r}"), F.lit(False))
    return (
        measures.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .select("doc_id", *_MEASURES, "base_failed", "kept")
    )
