"""Hand-computed cases for tokens, hashtags, creation times and JSON line fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagflow.functions import text as X
from tagflow.functions import time as TM

# (text, cleaned hashtags, raw hashtags)
HASHTAG_CASES = [
    ("#a #A #a", ["a", "A", "a"], ["a", "A", "a"]),
    ("#a!!! #b…", ["a", "b"], ["a!!!", "b…"]),
    ("#a_ #b_! #c!_", ["a_", "b_", "c!_"], ["a_", "b_!", "c!_"]),
    ("# ### #!?", [], ["", "##", "!?"]),
    ("##a #a#b", ["#a", "a#b"], ["#a", "a#b"]),
    ("(#a) x#b ＃c", [], []),
    ("#a,b", ["a,b"], ["a,b"]),
    ("#a$ #b€", ["a", "b€"], ["a$", "b€"]),
    ("#b!😷", ["b!😷"], ["b!😷"]),
    ("#a\t#b\n#c", ["a", "b", "c"], ["a", "b", "c"]),
    ("#a\u000b#b", ["a\u000b#b"], ["a\u000b#b"]),
    ("", [], []),
    (None, [], []),
    ("#a\u00a0#b", ["a\u00a0#b"], ["a\u00a0#b"]),
    ("#a!\U00010100", ["a!\U00010100"], ["a!\U00010100"]),
    ("#a!\u2028", ["a!\u2028"], ["a!\u2028"]),
    ("#x'\"()*+,-./:;<=>?@[\\]^`{|}~%&", ["x"], ["x'\"()*+,-./:;<=>?@[\\]^`{|}~%&"]),
    ("  #lead\r\n#crlf\f#ff  ", ["lead", "crlf", "ff"], ["lead", "crlf", "ff"]),
    ("#tag's #tag, #tag?!", ["tag's", "tag", "tag"], ["tag's", "tag,", "tag?!"]),
]


def test_clean_and_raw_hashtags(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in HASHTAG_CASES], "text string")
    got = df.select(X.clean_hashtags("text").alias("c"), X.raw_hashtags("text").alias("r")).collect()
    for (text, clean, raw), row in zip(HASHTAG_CASES, got):
        assert row["c"] == clean, text
        assert row["r"] == raw, text


def test_clean_occurrences_match_array_form(spark):
    from tagflow.operators.hashtags import clean_occurrences

    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(HASHTAG_CASES)], "status_id long, text string")
    exploded = sorted((r.status_id, r.tag) for r in clean_occurrences(df).collect())
    expected = sorted((i, tag) for i, (_, clean, _) in enumerate(HASHTAG_CASES) for tag in clean)
    assert exploded == expected


def test_tokens_split_only_on_five_separators(spark):
    text = " a\tb\nc\rd\fe  f g　h\u000bi j "
    row = spark.createDataFrame([(text,)], "text string").select(X.tokens("text").alias("t")).first()
    assert row["t"] == ["a", "b", "c", "d", "e", "f g　h\u000bi j"]


def test_hashtag_tokens_keep_tokens_starting_with_hash(spark):
    text = "(#a) x#b ＃c # ##a #a#b #ok"
    row = spark.createDataFrame([(text,)], "text string").select(X.hashtag_tokens("text").alias("t")).first()
    assert row["t"] == ["#", "##a", "#a#b", "#ok"]


# (text, mentioned names)
MENTION_CASES = [
    ("@Ann hi @bob_2: and @ann", ["ann", "bob_2", "ann"]),
    ("RT @Staise_fg: text", ["staise_fg"]),
    ("x@a a@b @c@d", ["c"]),
    ("@ @! (@a) @é", []),
    ("\t@tab\n@nl\r@cr\f@ff", ["tab", "nl", "cr", "ff"]),
    ("@a\u00a0@b", ["a"]),
    ("", []),
    (None, []),
]


def test_mentions(spark):
    df = spark.createDataFrame([(t,) for t, _ in MENTION_CASES], "text string")
    got = [r["m"] for r in df.select(X.mentions("text").alias("m")).collect()]
    assert got == [m for _, m in MENTION_CASES]


def test_daily_mention_counts_count_mentions_and_rows(spark):
    from tagflow.operators.accounts import daily_mention_counts

    rows = [
        ("2020-03-01T10:00:00Z", "@a @A @b"),
        ("2020-03-01T23:59:59Z", "@a"),
        ("2020-03-02T00:00:00Z", "@a @a"),
        ("not a time", "@a"),
        (None, "@a"),
        ("2020-03-02T01:00:00Z", None),
        ("2020-03-02T02:00:00Z", "no names"),
    ]
    df = spark.createDataFrame(rows, "created_at string, text string")
    got = sorted((str(r.day), r.account, r.mentions, r.posts) for r in daily_mention_counts(df).collect())
    assert got == [
        ("2020-03-01", "a", 3, 2),
        ("2020-03-01", "b", 1, 1),
        ("2020-03-02", "a", 2, 1),
    ]


def test_related_text_round_trip(spark):
    df = spark.createDataFrame([(["b", "a", "é"],), (["x"],), ([],)], "related array<string>")
    back = df.select(X.split_related_text(X.related_tags_text("related")).alias("r")).collect()
    assert [r["r"] for r in back] == [["a", "b", "é"], ["x"], []]


UTC = dt.timezone.utc

TIME_CASES = [
    ("2023-02-01T09:30:00Z", dt.datetime(2023, 2, 1, 9, 30)),
    ("2023-02-01 09:30:00", dt.datetime(2023, 2, 1, 9, 30)),
    ("2023-02-01T09:30:00.123Z", dt.datetime(2023, 2, 1, 9, 30, 0, 123000)),
    ("2023-02-01T11:30:00+02:00", dt.datetime(2023, 2, 1, 9, 30)),
    ("2023-02-01T07:30:00-02:00", dt.datetime(2023, 2, 1, 9, 30)),
    ("2023-02-01", dt.datetime(2023, 2, 1)),
    ("  2023-02-01T09:30:00Z\t", dt.datetime(2023, 2, 1, 9, 30)),
    ("Wed Feb 01 09:30:00 +0000 2023", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("2023-02-30T00:00:00Z", None),
    ("2023-2-1", None),
    ("2023-02-01T09:30Z", None),
    ("junk", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parse_created_at_is_iso_only_and_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
        got = df.select(F.unix_micros(TM.parse_created_at("s")).alias("us"),
                        TM.utc_date(TM.parse_created_at("s")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (s, want), row in zip(TIME_CASES, got):
        if want is None:
            assert row["us"] is None, s
        else:
            micros = int(want.replace(tzinfo=UTC).timestamp() * 1_000_000)
            assert row["us"] == micros, s
            assert row["d"] == want.date(), s


def test_utc_day_start_and_whole_seconds(spark):
    df = spark.createDataFrame([("2023-02-01T23:59:59.999Z", "2023-02-03T00:00:00.5Z")], "a string, b string")
    row = df.select(
        F.unix_seconds(TM.utc_day_start(TM.parse_created_at("a"))).alias("day"),
        TM.whole_seconds_between(TM.parse_created_at("a"), TM.parse_created_at("b")).alias("secs"),
    ).first()
    assert row["day"] == int(dt.datetime(2023, 2, 1, tzinfo=UTC).timestamp())
    assert row["secs"] == 86400 + 0  # 1 day, 0.500001 s, rounded down


JSON_CASES = [
    # line, is object, verified, followers_count, status_id, text
    ('{"status_id": 12, "verified": true, "followers_count": 5, "text": "hi"}', True, True, 5, 12, "hi"),
    ('{"verified": "TRUE", "followers_count": "123"}', True, True, 123, None, None),
    ('{"verified": "true", "followers_count": "1,234"}', True, False, None, None, None),
    ('{"verified": "FALSE", "followers_count": 12.5, "status_id": "77"}', True, False, None, None, None),
    ('{"verified": false, "followers_count": null, "text": 5}', True, False, None, None, "5"),
    ('{"verified": null}', True, None, None, None, None),
    ('{}', True, None, None, None, None),
    ('{"Text": "#x", "Verified": true}', True, None, None, None, None),
    (' {"text": "padded"} \r', True, None, None, None, "padded"),
    ('[1]', False, None, None, None, None),
    ('null', False, None, None, None, None),
    ('5', False, None, None, None, None),
    ('"s"', False, None, None, None, None),
    ('{bad', False, None, None, None, None),
    ('{"text": "cut', False, None, None, None, None),
    ('', False, None, None, None, None),
    ('   ', False, None, None, None, None),
    ('plain text', False, None, None, None, None),
]
