"""Corpus operators against plain Python on small rows, odd ones included.

All texts, credentials and messages here are made up for the tests.
"""

from __future__ import annotations

import collections
import html
import math
import os
import random
import re
import textwrap
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tagflow.llm import licences, mixing_model, near_copies, packing, page_text, piece_encoding, quality_rules
from tagflow.llm import quoted_replies, secret_scan, similar_vectors
from tagflow.llm.licence_wordings import NOTICES, TEXTS, TITLES, WORDINGS
from tagflow.llm.words import slices
from tagflow.llm.words import words_of as found_words
from tagflow.operators.common import parted_by_keys

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")
ODD = [None, "", " \n\t", "a", "one two three four", "İstanbul ß  x　y", "same line\nsame line\n\nx", "😀 é\r\n", "w " * 3000]


def docs_df(spark, texts):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_texts(n, size=60, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=size)) for _ in range(n)]


def test_quality_measures(spark):
    texts = [*ODD, "a b c d e f a b c d e g # $$ !", "x\ny\nx\n x\nx", *random_texts(3)]
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judged(docs_df(spark, texts), none).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w, text = words_of(text), text or ""
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        times = collections.Counter(runs)
        covered = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if words_of(x)]
        expected = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and row.kept == (not row.base_failed)


def test_cutoffs_are_certified_and_spare_good_documents(spark):
    good = random_texts(900)
    junk = [" ".join(w + "###" for w in t.split()) for t in random_texts(60, seed=5)]
    docs = docs_df(spark, good + junk)
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(good)}) quality")
    kept = {r.doc_id for r in quality_rules.judged(docs, labels).where("kept").collect()}
    assert kept == set(range(len(good)))
    # 20 labels cannot certify a bound of one in a hundred.
    assert quality_rules.choose_cutoff(np.array([20, 0]), np.array([0, 9]), 0.01, 0.01) is None
    assert quality_rules.binomial_tail(1, 10, 0.2) == pytest.approx(0.8**10 + 10 * 0.2 * 0.8**9)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    a, b = rng.random(300) * 4 + 0.1, rng.random(300) * 4 + 0.1
    code = rng.integers(1, 2**63, 300).astype(np.uint64)
    text = np.repeat([0, 1], 300)
    sets = near_copies.signatures(2, text, np.tile(code, 2), np.concatenate((a, b)), size=2000)
    assert (sets[0] == sets[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05)


def test_near_copies_match_comparing_all_pairs(spark):
    rng = random.Random(7)
    base = random_texts(12, 120)
    edited = []
    for text in base[:6]:
        for changes in (1, 2, 12):
            w = text.split()
            for at in rng.sample(range(len(w)), changes):
                w[at] = f"new{at}"
            edited.append(" ".join(w))
    texts = [*ODD[:7], *base, *edited, base[0], base[0].upper(), "", *[base[7]] * 20]

    def runs(text):
        w = words_of(text.lower())
        return collections.Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else None

    sets = [runs(t or "") for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and sum((sets[i] & sets[j]).values()) >= 0.8 * sum((sets[i] | sets[j]).values()):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = near_copies.near_copy_groups(docs_df(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.group_id) for r in got) and len(got) == len(texts)


def test_near_copies_are_found_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 64 * 300)
    texts = []
    # Four words of 304 are a text's own, one of them shared with its copy: copies are 0.82 alike, all others 0.79 at most.
    for a in range(13):
        for b in range(12):
            words = [f"word{i}" for i in range(304)]
            for k in range(4):
                words[5 * (13 * k + (a + b * k) % 13) + 5] = f"own{a}x{b if k else b // 2}x{k}"
            texts.append(" ".join(words))
    random.Random(1).shuffle(texts)
    runs = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs_df(spark, texts)).collect()}
    assert len(set(group)) == 78 and got == dict(enumerate(group))


def test_texts_just_too_different_pass_on_no_pairs(spark):
    texts = []
    for i in range(400):  # any two differ in 2 * 16 of 300 runs and more: 0.79 alike
        words = [f"word{k}" for k in range(300)]
        for k in range(7):
            words[10 + 40 * k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    docs = docs_df(spark, texts)
    ids = near_copies.signed(docs).withColumnRenamed("doc_id", "id")
    buckets = near_copies.shared_buckets(ids)
    assert buckets.agg({"size": "max"}).first()[0] > 100
    assert near_copies.unsettled_links(ids.withColumn("component", F.col("id")), buckets, docs).count() == 0
    # With a lower threshold they are one group, and each of a few tasks joins it by fewer links than it has texts.
    links = near_copies.unsettled_links(ids.withColumn("component", F.col("id")), buckets, docs, 0.7).count()
    assert 399 <= links <= 4 * 399


def test_slices_bound_rows_as_well_as_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["short"] * 10_000})
    assert max(s.num_rows for s in slices(batch, each=near_copies.DARTS_BYTES)) < 1000
    assert sum(s.num_rows for s in slices(batch, each=near_copies.DARTS_BYTES)) == 10_000


def test_little_memory_stays_after_slices_of_several_sizes():
    tracemalloc.start()
    try:
        for size in (1_900_000, 3_000_000, 5_000_000):
            found_words(pa.array(["word " * (size // 5)]))
        assert tracemalloc.get_traced_memory()[0] < 60e6
    finally:
        tracemalloc.stop()


def test_long_texts_are_handled_in_small_batches(spark, monkeypatch):
    def checked(batch, *args, **options):
        assert batch.nbytes < 1_500_000
        return slices(batch, *args, **options)

    for module in (quality_rules, near_copies):
        monkeypatch.setattr(module, "slices", checked)
    texts = random_texts(200, size=4000)
    docs = docs_df(spark, [*texts, *(t + " more" for t in texts)]).coalesce(1)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judged(docs, labels).count() == 400
    assert near_copies.near_copy_groups(docs).where("kept").count() == 200
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_rows_without_a_key_are_not_moved(spark):
    rows = spark.range(-500, 3000).select(F.when(F.col("id") != 7, F.col("id")).alias("k"), F.col("id").alias("n"))
    keys = spark.range(-100, 100).select(F.col("id").alias("k"))
    for places in (1 << 9, 1 << 25):
        some, none = ({r.n for r in part.collect()} for part in parted_by_keys(rows, keys, ["k"], places))
        assert not some & none and len(some) + len(none) == 3500 and some >= {*range(-100, 100)} - {7}
    assert len(some) < 210
    docs = docs_df(spark, random_texts(40))  # made up for the test, the token too
    docs = docs.union(spark.createDataFrame([(99, "a token=abcdefgh", "en", "clash")], docs.schema))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = secret_scan.masked(docs)
        clean.collect()
        plan = clean._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "Union" in plan and {r.text for r in clean.where("doc_id = 99").collect()} == {"a <secret>"}


def test_secret_spans_and_mask(spark):
    key = "0123456789abcdef01234567"
    texts = [None, "", f"é😀 token = {key} x", "token=token:abcdefgh", "API_KEY: 'short' passwd=longenough", f"AKIA{'A' * 16} {key[:-1]}",
             "ghp_" + "a" * 36, "-----BEGIN RSA PRIVATE KEY-----", "asset cret token"]
    docs = docs_df(spark, texts)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.secret_spans(docs).collect()}
    expected = {}
    for i, text in enumerate(texts):
        found = []
        for place, rule in enumerate(secret_scan.RULES):
            found += [(m.start(), place, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        if found:
            expected[i] = [(kind, start, end) for start, _, kind, end in sorted(found)]
    assert got == expected
    clean = {r.doc_id: r.text for r in secret_scan.masked(docs).collect()}
    assert clean[0] is None and clean[2] == "é😀 <secret> x" and clean[8] == texts[8] and len(clean) == len(texts)
    assert secret_scan.trigram_query(r"ab+c?[0-9]") == []


def test_private_keys_are_masked_with_their_body(spark):
    # Made up for the test: no line is part of a real key.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Ab+/" * 16
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [
        f"{begin}\n{line}\n{line}\nAbc=\n{end}", f"{begin}\n{head}{line}\r\nAbc=\r\n{end}", f"{begin}\\n{line}\\nAbc=\\n{end}",
        f"{begin}\n{line}\n{line}\nAbc=", f"{begin}\n{head}{line}\nAbc=", f"{begin} {line} {line}", begin, f"{begin}\n" + f"{line}\n" * 5000 + end,
    ]
    docs = docs_df(spark, [f"é before {key}\nand after it" for key in keys])
    assert {r.text for r in secret_scan.masked(docs).collect()} == {"é before <secret>\nand after it"}


def test_repeated_rows_are_kept_once_and_masked_in_place(spark):
    # Made up for the test, the tokens too.
    first, second = random_texts(2)
    rows = [(1, f"{first} token=abcdefgh end")] * 3 + [(1, f"token=ijklmnop {second}"), (2, f"{first} token=abcdefgh end"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = [f"{first} <secret> end", f"<secret> {second}"]
    masked = collections.Counter((r.doc_id, r.text) for r in secret_scan.masked(docs).collect())
    assert masked == {(1, clean[0]): 3, (1, clean[1]): 1, (2, clean[0]): 1, (3, None): 2}
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, rows[0][1]), (1, rows[3][1]), (3, "")])


@given(st.lists(st.sampled_from("abc"), max_size=9), st.lists(st.sampled_from("abc"), max_size=9))
@settings(max_examples=200, deadline=None)
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in np.ndindex(len(a), len(b)):
        table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
    found = [a[i] for i in sorted(page_text.shared_lines(a, b))]
    rest = iter(b)
    assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_page_text(spark):
    article = "<nav><a>Home</a></nav><div class='ad'>Buy {0}</div><article><h1>T{0}</h1><p>a &amp; b<br>c<p>Same words</article><footer>f</footer>"
    open_page = "<div>Site name</div><p>Only here {0}</p><script>x='</p>'</script><div>All rights</div>"
    pages = [(i, f"http://h.example/a/{i}", article.format(i)) for i in range(3)]
    pages += [(10 + i, f"http://o.example/a/{i}", open_page.format(i)) for i in range(3)]
    pages += [(20, None, None), (21, "bad", ""), (22, "http://h.example/z", "<p>plain &lt;tag&gt;")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in page_text.main_texts(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got[1] == "T1\na & b c\nSame words" and got[11] == "Only here 1"
    assert got[20] == got[21] == "" and got[22] == html.unescape("plain &lt;tag&gt;") and len(got) == len(pages)


def test_word_frequencies_and_mixing_model(spark):
    texts = [*ODD, *random_texts(60, 80)]
    docs = docs_df(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    got = {r.doc_id: r for r in mixing_model.scored(docs, F.col("held_out"), bits=(12, 12, 14, 14, 14)).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(own)
        assert got[i].n_known == sum(counts[w] > 0 for w in own) and got[i].train_tokens == n and got[i].score < 0
    held = [got[i] for i in range(len(ODD), len(texts)) if i % 5 == 0]
    assert np.mean([r.bits_per_byte for r in held]) < 3  # eight letters at random cost three bits each


def test_rows_with_one_id_are_scored_apart(spark):
    rows = [(1, "a b b", False), (1, "a b b", False), (1, "a c", False), (1, "a c", True), (2, "", False), (None, "d a", True), (3, None, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    got = mixing_model.scored(docs, F.col("held_out"), bits=(12, 12, 12, 12, 12)).collect()
    tokens = [(t or "").split() + [None] for _, t, _ in rows]
    counts = collections.Counter(w for own, (_, _, held) in zip(tokens, rows) if not held for w in own)
    n, v = sum(counts.values()), len(counts)
    want = collections.Counter(
        (i, held, len(own), sum(counts[w] > 0 for w in own), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), 9))
        for own, (i, _, held) in zip(tokens, rows)
    )
    assert collections.Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in got) == want


def test_short_words_of_different_texts_are_told_apart(spark):
    texts = [chr(i) * (33 <= i < 127) for i in range(130)]
    texts[97], texts[124] = "| | |", "a"
    docs = docs_df(spark, texts).coalesce(1).withColumn("row", F.col("doc_id")).withColumn("held_out", F.lit(False))
    got = {r.row: r.words for r in mixing_model._word_sums(docs).collect()}
    assert got == {i: len(t.split()) for i, t in enumerate(texts) if t.split()}


def test_mixing_weights_come_from_every_text():
    texts, bits = [*ODD, *random_texts(900, 12)], (12, 12, 14, 14, 14)
    counters = [mixing_model.Counter(bits) for _ in range(2)]
    for i in range(0, len(texts), 100):
        counters[i // 100 % 2].add(pa.array(texts[i : i + 100], pa.string()))
    for c in counters:
        c.count()
    decisions = mixing_model._SIZE[mixing_model.stream_of(pa.array(texts, pa.string())).byte].sum()
    assert sum(c.learner.tally.sum() for c in counters) == decisions
    assert sum(int(c.counts.sum()) for c in counters) == decisions * mixing_model.TABLES
    mixer = mixing_model.Learner.mixer(sum(c.learner.sums() for c in counters))
    low, high = (f(*(c.learner.weights for c in counters)) for f in (np.minimum, np.maximum))
    seen = sum(c.learner.evidence for c in counters)[0] > 0
    assert (mixer.weights >= low - 1e-9)[:, seen].all() and (mixer.weights <= high + 1e-9)[:, seen].all()


@needs_tokenizers
def test_word_memory_gives_the_ids_of_whole_texts():
    definition = open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8").read()
    plain, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    accents = ["H\u0331a. h\u0331 É, é. E\u0301!", "it's IT'S a'sb x''s don't.", "a1b2,3. 4.5 .'s", "K. \u017f's ΑΣ, İ.", None, ""]
    special = [*accents, "<|endoftext|> x<|endoftext|>y", "<|ENDOFTEXT|>."]
    for texts in (accents, special, accents):
        ids, size = words.encode(pa.array(texts, pa.string()))
        parts = [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])]
        assert parts == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@needs_tokenizers
def test_word_memory_stays_small_and_keeps_common_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 100)
    definition = open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8").read()
    plain, words, learnt = Tokenizer.from_str(definition), packing.WordTokenizer(definition), []
    monkeypatch.setattr(words, "_tokenise", lambda new, f=words._tokenise: learnt.extend(new) or f(new))
    for i in range(40):
        text = "the common words " + " ".join(f"rare{i}x{k}" for k in range(20))
        assert words.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(words.codes) <= 100 + 23
    assert learnt.count("common") == 1
    many = [f"word{k}" for k in range(150)]  # all of them come again: too many to keep
    for _ in range(3):
        assert words.encode(pa.array([" ".join(many)]))[0].tolist() == plain.encode(" ".join(many), add_special_tokens=False).ids
        assert len(words.codes) <= 100 + 150


@needs_tokenizers
def test_packing_gets_long_texts_in_small_batches(spark, monkeypatch):
    def checked(batch, *args, **options):
        assert batch.nbytes < 1_500_000
        return slices(batch, *args, **options)

    monkeypatch.setattr(packing, "slices", checked)
    docs = docs_df(spark, ["word " * 60_000] * 12).coalesce(1)
    pieces = packing.packed(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert pieces.agg(F.sum("length")).first()[0] == 12 * 60_001


@needs_tokenizers
def test_packing_round_trip(spark):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD, "it's <|endoftext|> ΑΣ", *random_texts(3, 900)]
    rows = packing.packed(docs_df(spark, texts), file, longest=256).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(file)
    ids = collections.defaultdict(list)
    for r in rows:
        assert r.start == len(ids[r.doc_id]) and r.length <= 256 and r.length & (r.length - 1) == 0 and r.offset == 0
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert dict(ids) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


@needs_tokenizers
def test_piece_encoding_finds_the_best_way_and_comes_back(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    got = {r.doc_id: r for r in piece_encoding.encoded(docs_df(spark, ODD), file).collect()}
    assert [got[i].decoded for i in range(len(ODD))] == [t or "" for t in ODD]
    with open(file, "rb") as f:
        encoder = piece_encoding.PieceEncoder(f.read())
    score = dict(zip((encoder.pieces[i] for i in encoder.id), encoder.score))
    for word in ("unbelievable", "straße", "Donaudampf"):
        text = "▁" + word
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + score.get(text[s:end], encoder.unknown if end - s == 1 else -math.inf) for s in range(end)))
        assert sum(score[encoder.pieces[i]] for i in encoder.encode([word])[0]) == pytest.approx(best[-1])


def test_similar_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(5, 16))
    vectors = [(centre[i % 5] + rng.normal(size=16) * 0.25).tolist() for i in range(80)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100 + i, vectors[0], 0) for i in range(3)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [math.nan] + [1.0] * 15, 0), (203, vectors[0], None), (204, [None] + [1.0] * 15, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 200]
    links, group = collections.Counter(), {i: i for i, *_ in rows}
    for (i, x, a), (j, y, b) in combinations(usable, 2):
        if a == b and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links.update((i, j))
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.near_vector_groups(df).collect()}
    assert links and got == {i: (links[i], group[i]) for i, *_ in rows}


def test_vectors_of_different_lengths_are_not_compared(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0, 0.0], 0), (4, [0.9, 0.0, 0.1], 0), (5, [1.0, 0.0, 0.0], 1), (6, [2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.near_vector_groups(df).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_conversations_from_quotes(spark):
    rows = [("s", "m1", 1, "Shall we meet?\nOn Monday?"), ("s", "m2", 2, "Ann wrote:\n> Shall we meet?\n> On  Monday?\n\nYes"),
            ("s", "m3", 3, ">> shall we meet?\n>> On Monday?\n> Yes\nGood"), ("t", "m4", 2, "> Yes\nOther list"), ("s", "m5", 5, None)]
    df = spark.createDataFrame(rows + rows[:1], "scope string, message_id string, sent int, text string")
    got = {r.message_id: (r.conversation_id, r.reply_to, r.text) for r in quoted_replies.conversations(df).collect()}
    assert got == {"m1": ("m1", None, "Shall we meet?\nOn Monday?"), "m2": ("m1", "m1", "Yes"), "m3": ("m1", "m2", "Good"),
                   "m4": ("m4", None, "Other list"), "m5": ("m5", None, "")}


def replied_to(rows):
    """The message that each one answers, found by comparing it with every earlier message."""
    tidy = lambda text: " ".join(text.lower().split())
    said = {}
    for _, m, _, text in rows:
        runs = []
        for line in text.split("\n"):
            marks = re.match(r"(?:[ \t]*>)*", line)[0]
            level = marks.count(">")
            if not runs or runs[-1][0] != level:
                runs.append((level, []))
            runs[-1][1].append(re.sub("^ ", "", line[len(marks):]) if marks else line)
        said[m] = {(level, whole, tidy(unit)) for level, lines in runs for whole, pattern in ((True, r"\n\s*\n"), (False, r"\n"))
                   for unit in re.split(pattern, "\n".join(lines).strip()) if unit.strip()}
    found = {}
    for scope, m, sent, _ in rows:
        votes = collections.Counter()
        for level, whole, words in said[m]:
            writers = [(t, w) for s, w, t, _ in rows if s == scope and t < sent and (0, whole, words) in said[w]]
            if level and writers:
                votes[-level, whole, max(writers)] += len(words)
        if votes:
            (near, whole, _), _ = max(votes.items(), key=lambda v: v[0][:2])
            found[m] = max((n, writer) for (a, b, writer), n in votes.items() if (a, b) == (near, whole))[1][1]
    return found


@pytest.mark.parametrize("partitions", [1, 16])
def test_quotes_lead_to_the_last_message_that_wrote_them(spark, partitions):
    # Made-up messages of few phrases, so that most are said again and again.
    rng = random.Random(partitions)
    phrases = ["Yes", "Thanks", "On Monday", "See the plan\nIt is long", "No\n\nNever", "Who comes"]
    rows = []
    for i in range(150):
        earlier = [r for r in rows[-30:] if r[3]]
        text = "\n".join(rng.sample(phrases, rng.choice([1, 1, 2])))
        if earlier and rng.random() < 0.7:
            quoted = rng.choice(earlier)[3].split("\n")
            text = "\n".join("> " + line for line in quoted[: rng.choice([1, 9])]) + "\n" + text
        rows.append((rng.choice("sssst"), f"m{i:03d}", i // 2, text))
    df = spark.createDataFrame(rows, "scope string, message_id string, sent int, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # ranges must part groups
    try:
        got = {r.message_id: r.reply_to for r in quoted_replies.conversations(df).collect() if r.reply_to}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) > 50 and got == replied_to(rows)


def test_quotes_of_repeated_words_and_of_single_lines(spark):
    rows = [("s", "a", 1, "Tea?"), ("s", "b", 2, "> Tea?\nYes"), ("s", "c", 3, "Cake?\nOr bread?"), ("s", "d", 4, "> Or bread?\nYes"),
            ("s", "e", 5, "> Yes\nFine"), (None, "f", 6, "> Yes\nNo scope"), ("s", "g", None, "> Yes\nNo time")]
    df = spark.createDataFrame(rows, "scope string, message_id string, sent int, text string")
    got = {r.message_id: (r.reply_to, r.conversation_id) for r in quoted_replies.conversations(df).collect()}
    assert got == {"a": (None, "a"), "b": ("a", "a"), "c": (None, "c"), "d": ("c", "c"), "e": ("d", "c"), "f": (None, "f"), "g": (None, "g")}
    assert quoted_replies.conversations(df.limit(0)).count() == 0


def test_threads_lead_to_their_smallest_message(spark):
    rng = random.Random(5)
    ids = [f"{i:03d}" for i in rng.sample(range(300), 120)]
    parent = {ids[i]: ids[i - 1] for i in range(1, 40)}  # one long thread, then a wood of short ones and single messages
    parent |= {ids[i]: ids[rng.randrange(40, i)] for i in range(60, 110)}
    top = lambda m: top(parent[m]) if m in parent else m
    groups = collections.defaultdict(set)
    for m in {*parent, *parent.values()}:
        groups[top(m)].add(m)
    replies = spark.createDataFrame(list(parent.items()), "message_id string, reply_to string")
    got = quoted_replies.threads(replies).collect()
    assert sorted(map(tuple, got)) == sorted((m, min(g)) for g in groups.values() for m in g)


def test_licences_by_notice_and_by_nearest_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            ("a/b/c/y.py", "code\n# Licensed under the Apache License, Version 2.0."), ("a/b/c/z.py", None), (None, "x"), ("a/w.py", "a driving licence")]
    df = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.licence, r.inherited_from) for r in licences.licensed(df).collect()}
    assert got == {"LICENSE": ("MIT", None), "a/x.py": ("MIT", ""), "a/b/COPYING": ("GPL-3.0", None), "a/b/c/y.py": ("Apache-2.0", None),
                   "a/b/c/z.py": ("GPL-3.0", "a/b"), None: (None, None), "a/w.py": ("MIT", "")}


def licence_by_cosine(path, text):
    """The best wording of a file, from vectors over all words of all wordings and the text."""
    tokens = lambda t: collections.Counter(re.findall(r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]", t.lower()))
    used = {name: set().union(*map(tokens, texts)) for name, texts in WORDINGS.items()}
    idf = lambda w: math.log((1 + len(used)) / max(1, sum(w in own for own in used.values())))
    vector = lambda t: {w: n * idf(w) for w, n in tokens(t).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    parts = [p for p in {*text.split("\n"), *re.split(r"\n(?:[\W_]*\n)+", text)} if re.search(r"licen[cs]e|\bcc0\b", p, re.I)]
    if re.search("LICENSE$", path):
        parts.append(text)
    found = []
    for a in map(vector, parts):
        for name, texts in WORDINGS.items():
            for b in map(vector, texts):
                if any(w in b for w in a):
                    found.append((-round(sum(x * b.get(w, 0) for w, x in a.items()) / length(a) / length(b), 6), name))
    best = min(found, default=(0, None))
    return (best[1], -best[0]) if -best[0] >= 0.6 else (None, None)


def test_licence_texts_headers_and_identifiers(spark):
    # Made-up holders and files; the wording is wrapped and commented as people do.
    wrapped = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 70))
    rows, wanted = [], {}
    for name, text in TEXTS.items():
        rows.append((f"{name}/LICENSE", f"Copyright (c) 2019-2024 Jo Example\n\n{wrapped(text)}\n"))
    for name, (title, *_) in TITLES.items():
        rows.append((f"{name}/long/LICENSE", f"{wrapped(title)}\n\n1. Definitions\n\nA work is anything that a contributor wrote.\n"))
    for name, texts in NOTICES.items():
        rows += [(f"{name}/{i}.py", f"#!/bin/sh\n#\n{wrapped(text, '# ')}\n#\ncode = 1\n") for i, text in enumerate(texts)]
    rows += [(f"{name}/id.py", f"// SPDX-License-Identifier: {name}\nint x;") for name in WORDINGS]
    wanted = {path: path.split("/")[0] for path, _ in rows}
    rows += [("x.py", "a driving license and its fees"), ("y.py", "SPDX-License-Identifier: Unheard-1.0"), ("z/LICENSE", ""), ("w.py", None)]
    df = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.licence, r.similarity) for r in licences.notices(df).collect()}
    assert {path: name for path, (name, _) in got.items()} == wanted
    for path, text in rows[::3]:
        name, similarity = licence_by_cosine(path, text or "")
        assert got.get(path, (None, None)) == (name, pytest.approx(similarity, abs=1e-5) if name else None)
    assert licences.licensed(df.limit(0)).count() == 0


def test_empty_tables(spark):
    docs = docs_df(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert quality_rules.judged(docs, labels).count() == 0
    assert near_copies.near_copy_groups(docs).count() == 0
    assert secret_scan.secret_spans(docs).count() == 0
    assert similar_vectors.near_vector_groups(vectors).count() == 0
    assert mixing_model.scored(docs, F.lit(False), bits=(12, 12, 12, 12, 12)).count() == 0
    assert page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert mixing_model.stream_of(pa.array([], pa.string())).byte.size == 0
