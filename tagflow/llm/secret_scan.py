"""Finding secrets in texts through a trigram index of the corpus.

Every rule is a regular expression. From it follows a Boolean query over
trigrams that any match must contain: ``(secret|token)=`` needs all trigrams of
one of the two words. The index lists, for every trigram that the rules ask
for, the documents that hold it. Intersecting its postings gives each rule's
candidates, and only those are searched with the expression itself. A rule
without mandatory trigrams, such as a run of hexadecimal digits, is searched in
every text.

Everything here is DataFrame functions; the driver only reads the rules.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from re import _constants as C
from re import _parser as P
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.operators.common import parted_by_keys
from tagflow.session import stored


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials in general: assigned values, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key from its BEGIN line to its END line. Where that is missing, the key ends with its last line of base64;
#: only that line may be short. Line breaks may be written as escapes. Possessive groups keep long keys off Java's stack.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nr]|[^A-Za-z0-9-]){1,32}+(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+"
    r"(?:(?:\\[nr]|[^A-Za-z0-9-]){0,32}+[A-Za-z0-9+/]{40,}+={0,2}+)*+"
    r"(?:(?:\\[nr]|[\r\n])++[ \t\"'>]*+[A-Za-z0-9+/]++={0,2}+(?=[ \t\"']*(?:[\r\n\\]|\Z)))?+)"
)
#: Formats with a fixed mark of their own.
MARKED_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MARKED_RULES
#: Alternatives that one clause of a trigram query may hold.
_MOST = 64

#: A clause holds if all trigrams of one of its sets occur; a query, if all clauses hold.
Query = list[list[frozenset[str]]]


def _spelled(tokens) -> set[str] | None:
    """All strings that a parsed expression matches, lower-cased; None if they are too many."""
    out = {""}
    for kind, value in tokens:
        if kind is C.LITERAL:
            own = {chr(value).lower()}
        elif kind is C.AT:
            own = {""}
        elif kind is C.SUBPATTERN:
            own = _spelled(value[3])
        elif kind is C.BRANCH:
            parts = [_spelled(x) for x in value[1]]
            own = None if None in parts else set().union(*parts)
        elif kind is C.IN and all(k is C.LITERAL for k, _ in value):
            own = {chr(c).lower() for _, c in value}
        elif kind in (C.MAX_REPEAT, C.MIN_REPEAT) and value[1] == 1:
            own = _spelled(value[2])
            own = own and own | {""} if value[0] == 0 else own
        else:
            own = None
        if own is None or len(out) * len(own) > _MOST:
            return None
        out = {a + b for a in out for b in own}
    return out


def _clause(strings: set[str]) -> list[frozenset[str]]:
    """One string's trigrams must all occur; sets that contain another add nothing."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """The trigrams, lower-cased, that every match of ``pattern`` contains; [] if none are mandatory."""

    def walk(tokens) -> Query:
        clauses, run = [], {""}
        for token in tokens:
            own = _spelled([token])
            if own is not None and len(run) * len(own) <= _MOST:
                run = {a + b for a in run for b in own}
                continue
            clauses.append(_clause(run))
            run = own or {""}
            kind, value = token
            if own is None and kind is C.SUBPATTERN:
                clauses += walk(value[3])
            elif own is None and kind in (C.MAX_REPEAT, C.MIN_REPEAT) and value[0] > 0:
                clauses += walk(value[2])
        return [*clauses, _clause(run)]

    return [c for c in walk(P.parse(pattern)) if all(c)]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id): the documents whose lower-cased text holds each of ``trigrams``."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document satisfies."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def holds(query: Query) -> Column:
        every = lambda grams: reduce(and_, (F.array_contains("held", g) for g in sorted(grams)))
        return reduce(and_, (reduce(or_, map(every, clause)) for clause in query))

    kinds = F.array_compact(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(docs: DataFrame, rules: list[tuple[int, Rule]], wanted) -> DataFrame:
    """(doc_id, text_hash, place, kind, start, end) of all matches of the rules for which ``wanted(kind)`` holds.

    Rows that repeat both a doc_id and its text give their matches once.
    """

    def lengths(place: int, rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        cut = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"))
        each = F.transform(
            cut,
            lambda x: F.struct(
                F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("size"),
                (F.length(F.regexp_extract(x["hit"], rule.pattern, rule.group)) >= rule.least).alias("whole"),
            ),
        )
        found = F.when(wanted(rule.kind) & F.col("text").rlike(rule.pattern), each)
        return F.struct(F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), found.alias("cuts"))

    key = ["doc_id", "text_hash", "place"]
    by_rule = docs.select("doc_id", "text_hash", F.explode(F.array(*(lengths(i, r) for i, r in rules))).alias("r"))
    matched = by_rule.select("doc_id", "text_hash", "r.place", "r.kind", "r.cuts").where("cuts is not null").dropDuplicates(key)
    cuts = matched.select(*key, "kind", F.posexplode("cuts").alias("i", "cut"))
    before = Window.partitionBy(*key).orderBy("i")
    end = F.sum(F.col("cut.gap") + F.coalesce("cut.size", F.lit(0))).over(before)
    return (
        cuts.withColumn("end", end).where("cut.whole")
        .select(*key, "kind", (F.col("end") - F.col("cut.size")).alias("start"), "end")
    )


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, text_hash, spans) for every document with a secret.

    ``text_hash`` is the text's xxhash64. A doc_id has a row for each of its
    texts, however many rows repeat them.

    ``spans`` lists (start, place, kind, end) in code points, end exclusive,
    ordered by start, then by the rule's place in ``rules``. Each rule's matches
    are leftmost and do not overlap; those of two rules may. A null or empty
    text has no spans.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.length("text") > 0)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = [(i, r) for i, r in enumerate(rules) if queries[r.kind]]
    scanned = [(i, r) for i, r in enumerate(rules) if not queries[r.kind]]
    found = []
    if indexed:
        asked = {k: q for k, q in queries.items() if q}
        trigrams = sorted({g for q in asked.values() for clause in q for grams in clause for g in grams})
        # Few texts are candidates, and only those are moved.
        named = stored(candidates(postings(texts, trigrams), asked), "candidates")
        chosen = parted_by_keys(texts, named, ["doc_id"])[0].join(named, "doc_id")
        found.append(_matches(chosen, indexed, lambda kind: F.array_contains("kinds", kind)))
    if scanned:
        found.append(_matches(texts, scanned, lambda kind: F.lit(True)))
    spans = reduce(DataFrame.unionByName, found)
    return spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("spans"))


def masked(docs: DataFrame, mask: str = "<secret>", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask."""

    def add(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, (span["start"] - done["at"]).cast("int"))
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"].cast("int")).alias("at"), text.alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    found = stored(secret_spans(docs, rules).withColumnsRenamed({"text_hash": "_hash", "spans": "_spans"}), "spans")
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", begin, add, rest))
    unsure, without = parted_by_keys(docs.withColumn("_hash", F.xxhash64("text")), found, ["doc_id", "_hash"])
    masked_rows = unsure.join(found, ["doc_id", "_hash"], "left").withColumn("text", clean)
    return without.unionByName(masked_rows.select(*without.columns)).select(*docs.columns)
