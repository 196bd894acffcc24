"""Files in and out: tolerant line reading, quarantine, CSV round trips and single-file reports."""

from __future__ import annotations

import glob
import json
import os

from tagflow.plans import line_jobs
from tagflow.sources import csv as C

# Made-up raw lines for the test, including broken and non-object ones.
ODD_LINES = ["{bad", "{}", "[1]", '{"Text": "#x"}', '{"text": 5}', "null", "", "   ", "plain words",
             '{"text": "#a #b!", "screen_name": "ann"}\r', '{"text": "#a #b!", "screen_name": "ann"}\r']


AWKWARD_TAGS = ["a,b", 'say"hi', "émoji😷", "漢字", "nbsp in", "vt\u000b", "  ", "x" * 300, "1,000"]


def test_tag_counts_round_trip(spark, scratch):
    counts = spark.createDataFrame([(t, 1000 + i) for i, t in enumerate(AWKWARD_TAGS)], "tag string, n long")
    C.write_tag_counts(counts.repartition(3), f"{scratch}/counts")
    back = sorted((r.tag, r.n) for r in C.read_tag_counts(spark, f"{scratch}/counts").collect())
    assert back == sorted((r.tag, r.n) for r in counts.collect())


def test_tag_report_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [("a,b", 5, ["a,b", 'say"hi']), ('say"hi', 3, ['say"hi']), ("漢字", 2, ["漢字", "émoji😷"]), ("lonely", 1, [])],
        "tag string, n long, related array<string>",
    )
    C.write_tag_report(report, f"{scratch}/report")
    back = {r.tag: (r.n, r.related) for r in C.read_tag_report(spark, f"{scratch}/report").collect()}
    assert back == {"a,b": (5, ["a,b", 'say"hi']), 'say"hi': (3, ['say"hi']), "漢字": (2, ["émoji😷", "漢字"]),
                    "lonely": (1, [])}


def test_single_file_report_replaces_earlier_output(spark, scratch):
    out = f"{scratch}/single"
    first = spark.createDataFrame([("x", 1, 0), ("y", 5, 1)], "screen_name string, gain long, is_active int")
    second = spark.createDataFrame([("z", 7, 1), ("w", None, 0), ("v", 7, 0)],
                                   "screen_name string, gain long, is_active int")
    from tagflow.plans.account_jobs import read_growth_report, write_growth_report

    write_growth_report(first.repartition(4), out)
    write_growth_report(second.repartition(4), out, mode="overwrite")
    parts = [p for p in glob.glob(f"{out}/part-*") if not p.endswith(".crc")]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["v,7,0", "z,7,1", "w,,0"]
    assert sorted(read_growth_report(spark, out).collect(), key=str) == sorted(second.collect(), key=str)


def test_hashtag_job_reads_text_files_and_writes_both_outputs(spark, scratch):
    src = f"{scratch}/raw"
    os.makedirs(src)
    # Made-up posts, one JSON object per line, plus broken lines.
    posts = ["#a #b", "#a #c!", "#b #c, #rare", "#d #d", "#a! #e", "#e"]
    with open(f"{src}/part-00000.json", "w", encoding="utf-8") as fh:
        for t in posts:
            fh.write(json.dumps({"text": t, "screen_name": "u"}) + "\n")
        fh.write("{cut off\n[1]\n\n")
    out = f"{scratch}/out"
    report = line_jobs.run_hashtag_report(spark, src, out, min_count=2, source_format="text")
    got = {r.tag: (r.n, r.related) for r in report.collect()}
    assert got == {"a": (3, ["a", "b"]), "b": (2, ["a", "b"]), "d": (2, ["d"]), "e": (2, ["e"])}
    counts = {r.tag: r.n for r in C.read_tag_counts(spark, f"{out}/counts").collect()}
    assert counts == {"a": 3, "b": 2, "c": 2, "d": 2, "e": 2}
    again = line_jobs.run_hashtag_report(spark, src, out, min_count=3, source_format="text", mode="overwrite")
    assert {r.tag for r in again.collect()} == {"a"}
