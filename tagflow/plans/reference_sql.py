"""Reference SQL for the exact jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, so tests can check
the Spark plan against an independent engine. The tables are expected as
views named ``posts``, ``post_lines`` and ``topic_watch``, in a session whose
time zone is UTC. Parameters are the jobs' defaults.

Shared fragments spell out the text and time rules once:

* tokens split on runs of space, tab, LF, CR and form feed;
* raw hashtags are tokens starting with '#', minus that '#';
* cleaned hashtags strip trailing punctuation: Unicode category P except '_'
  and except characters above U+FFFF, plus the ASCII symbols $ + < = > ^ ` | ~
  (together the 31 printable ASCII punctuation characters other than '_');
* creation times are ISO-8601, no zone meaning UTC, anything else null.
"""

from __future__ import annotations

_TOKENS = r"list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f]+'), lambda x: x <> '')"
_RAW = r"regexp_extract_all(coalesce(text, ''), '(?:^|[ \t\n\r\f])#([^ \t\n\r\f]*)', 1)"
_STRIP = r"'(?:[^\P{P}_\x{10000}-\x{10FFFF}]|[$+<=>^`|~])+$'"
_CLEAN = f"list_filter(list_transform({_RAW}, lambda x: regexp_replace(x, {_STRIP}, '')), lambda x: x <> '')"

_S = r"regexp_replace(created_at, '^\s+|\s+$', '', 'g')"
_ISO = r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?$'"
_CREATED_TS = (
    f"(CASE WHEN regexp_matches({_S}, {_ISO}) THEN try_cast("
    f"regexp_extract({_S}, {_ISO}, 1) || 'T' || coalesce(nullif(regexp_extract({_S}, {_ISO}, 2), ''), '00:00:00')"
    f" || coalesce(nullif(regexp_extract({_S}, {_ISO}, 3), ''), 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
)

_POSTS_TS = f"(SELECT *, {_CREATED_TS} AS created_ts FROM posts)"

_MIN_COUNT = 1000
_TERM = "#StormWatch"
_CODE = "US"

# True when the line is one JSON object (json_type is only asked of valid JSON).
_IS_OBJECT = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"

# Text of each line: '' unless the line is a JSON object.
_LINE_TEXT = (
    f"(SELECT source_file, line_no, CASE WHEN {_IS_OBJECT} "
    "THEN coalesce(json_extract_string(line, '$.text'), '') ELSE '' END AS text, "
    f"CASE WHEN {_IS_OBJECT} "
    "THEN json_extract_string(line, '$.screen_name') END AS screen_name FROM post_lines)"
)

# Hashtags ---------------------------------------------------------------------

POST_TOKENS = f"SELECT status_id, {_TOKENS} AS tokens FROM posts"

HASHTAG_TOKENS = (
    f"SELECT status_id, list_filter({_TOKENS}, lambda x: starts_with(x, '#')) AS hashtag_tokens FROM posts"
)

RAW_HASHTAGS = f"SELECT status_id, {_RAW} AS raw_tags FROM posts"

CLEAN_HASHTAGS = f"SELECT status_id, {_CLEAN} AS tags FROM posts"

HASHTAG_OCCURRENCES = f"SELECT status_id, unnest({_CLEAN}) AS tag FROM posts"

HASHTAG_COUNTS = f"SELECT tag, count(*) AS n FROM ({HASHTAG_OCCURRENCES}) GROUP BY tag"


HASHTAG_DAILY_COUNTS = f"""
SELECT CAST(created_ts AS DATE) AS day, tag, count(*) AS n
FROM (SELECT created_ts, unnest({_CLEAN}) AS tag FROM {_POSTS_TS}) WHERE created_ts IS NOT NULL
GROUP BY 1, 2
"""

TRENDING_HASHTAGS_BY_DAY = f"""
SELECT day, rank, tag, n FROM (
  SELECT day, tag, n, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM ({HASHTAG_DAILY_COUNTS})) WHERE rank <= 10
"""

# Lower-cased names after an '@' that starts a token.
_MENTIONS = (
    "list_transform(regexp_extract_all(text, '(?:^|[ \\t\\n\\r\\f])@([A-Za-z0-9_]+)', 1), lambda x: lower(x))"
)

MENTION_COUNTS = f"""
SELECT day, account, sum(times) AS mentions, count(*) AS posts FROM (
  SELECT rid, day, account, count(*) AS times FROM (
    SELECT row_number() OVER () AS rid, CAST(created_ts AS DATE) AS day, unnest({_MENTIONS}) AS account
    FROM {_POSTS_TS} WHERE created_ts IS NOT NULL)
  GROUP BY rid, day, account)
GROUP BY day, account
"""

MENTION_PAIRS = f"""
SELECT author, account, sum(times) AS mentions, count(*) AS posts FROM (
  SELECT rid, author, account, count(*) AS times FROM (
    SELECT row_number() OVER () AS rid, lower(screen_name) AS author, unnest({_MENTIONS}) AS account
    FROM posts WHERE screen_name IS NOT NULL)
  GROUP BY rid, author, account)
GROUP BY author, account
"""

HASHTAG_FIRST_SEEN = f"""
SELECT tag, f.created_ts AS first_seen, f.status_id AS status_id, f.screen_name AS screen_name FROM (
  SELECT tag, min({{'created_ts': created_ts, 'id_null': status_id IS NULL, 'status_id': status_id,
                    'name_null': screen_name IS NULL, 'screen_name': screen_name}}) AS f
  FROM (SELECT created_ts, status_id, screen_name, unnest({_CLEAN}) AS tag FROM {_POSTS_TS} WHERE created_ts IS NOT NULL)
  GROUP BY tag)
"""

TAG_BURST_DAYS = f"""
SELECT day, tag, n, trailing_mean, n / trailing_mean AS ratio FROM (
  SELECT day, tag, n, avg(n) OVER (PARTITION BY tag ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean
  FROM ({HASHTAG_DAILY_COUNTS}))
WHERE n >= 10 AND n / trailing_mean >= 3.0
"""

ACCOUNT_TOP_TAGS = f"""
SELECT screen_name, rank, tag, n FROM (
  SELECT screen_name, tag, n, CAST(row_number() OVER (PARTITION BY screen_name ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM (SELECT screen_name, tag, count(*) AS n
        FROM (SELECT screen_name, unnest({_CLEAN}) AS tag FROM posts WHERE screen_name IS NOT NULL) GROUP BY 1, 2))
WHERE rank <= 5
"""

RETWEET_SHARE_BY_DAY = f"""
SELECT day, count(*) AS posts, sum(CAST(rt AS BIGINT)) AS retweets, sum(CAST(rt AS BIGINT)) / count(*) AS retweet_share
FROM (SELECT CAST(created_ts AS DATE) AS day, coalesce(is_retweet, starts_with(text, 'RT @'), false) AS rt
      FROM {_POSTS_TS} WHERE created_ts IS NOT NULL)
GROUP BY day
"""

HOURLY_POSTING_PROFILE = f"""
SELECT screen_name, hour, posts, posts / sum(posts) OVER (PARTITION BY screen_name) AS share FROM (
  SELECT screen_name, CAST(hour(created_ts) AS INTEGER) AS hour, count(*) AS posts
  FROM {_POSTS_TS} WHERE screen_name IS NOT NULL AND created_ts IS NOT NULL GROUP BY 1, 2)
"""

HASHTAG_REACH = f"""
SELECT tag, count(*) AS n, count(DISTINCT screen_name) AS accounts
FROM (SELECT screen_name, unnest({_CLEAN}) AS tag FROM posts) GROUP BY tag
"""

# Raw lines --------------------------------------------------------------------

JSON_LINES_TOLERANT_SCAN = f"SELECT source_file, line_no, text, screen_name FROM {_LINE_TEXT}"

MALFORMED_LINE_QUARANTINE = (
    "SELECT source_file, line_no, line FROM post_lines "
    f"WHERE NOT {_IS_OBJECT}"
)

_LINE_CREATED = "json_extract_string(line, '$.created_at')"

POSTS_FROM_JSON_LINES = f"""
SELECT source_file, line_no,
  CASE WHEN json_type(line, '$.status_id') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(line, '$.status_id') AS BIGINT) END AS status_id,
  CASE WHEN json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(line, '$.user_id') AS BIGINT) END AS user_id,
  json_extract_string(line, '$.screen_name') AS screen_name,
  {_CREATED_TS.replace("created_at", _LINE_CREATED)} AS created_ts,
  json_extract_string(line, '$.text') AS text,
  CASE json_type(line, '$.verified')
       WHEN 'BOOLEAN' THEN CAST(json_extract_string(line, '$.verified') AS BOOLEAN)
       WHEN 'VARCHAR' THEN json_extract_string(line, '$.verified') = 'TRUE' END AS verified,
  CASE WHEN json_type(line, '$.followers_count') IN ('BIGINT', 'UBIGINT')
         OR (json_type(line, '$.followers_count') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(line, '$.followers_count'), '[0-9]+'))
       THEN try_cast(json_extract_string(line, '$.followers_count') AS BIGINT) END AS followers_count,
  json_extract_string(line, '$.country_code') AS country_code,
  json_extract_string(line, '$.place_type') AS place_type,
  json_extract_string(line, '$.lang') AS lang
FROM (SELECT * FROM post_lines WHERE {_IS_OBJECT})
"""


# Accounts ---------------------------------------------------------------------

VERIFIED_POSTS = f"SELECT status_id, screen_name, created_ts, followers_count FROM {_POSTS_TS} WHERE verified"

POSTS_PER_ACCOUNT = "SELECT screen_name, count(*) AS posts FROM posts GROUP BY screen_name"

MOST_ACTIVE_ACCOUNTS = f"""
SELECT screen_name, posts, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY posts DESC, screen_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({POSTS_PER_ACCOUNT})) WHERE rank <= 1000
"""


def _snapshot(key: str, key_filter: str) -> str:
    return f"""
    SELECT {key},
      first(followers_count ORDER BY created_ts ASC NULLS FIRST, followers_count ASC NULLS FIRST) AS start_count,
      first(followers_count ORDER BY created_ts DESC NULLS LAST, followers_count DESC NULLS LAST) AS end_count,
      first(created_ts ORDER BY created_ts ASC NULLS FIRST, followers_count ASC NULLS FIRST) AS start_ts,
      first(created_ts ORDER BY created_ts DESC NULLS LAST, followers_count DESC NULLS LAST) AS end_ts,
      count(DISTINCT screen_name) AS handles
    FROM {_POSTS_TS} WHERE verified {key_filter} GROUP BY {key}
    """


_SNAP = _snapshot("screen_name", "AND screen_name IS NOT NULL")

FIRST_SNAPSHOTS = f"SELECT screen_name, start_ts AS created_ts, start_count AS followers_count FROM ({_SNAP})"

LAST_SNAPSHOTS = f"SELECT screen_name, end_ts AS created_ts, end_count AS followers_count FROM ({_SNAP})"

FOLLOWER_GAINS = f"SELECT screen_name, start_count, end_count, end_count - start_count AS gain FROM ({_SNAP})"

FOLLOWER_GAINS_BY_USER_ID = (
    "SELECT user_id, start_count, end_count, end_count - start_count AS gain, handles "
    f"FROM ({_snapshot('user_id', '')})"
)

DAILY_FOLLOWER_COUNTS = f"""
SELECT screen_name, CAST(created_ts AS DATE) AS day,
  first(followers_count ORDER BY created_ts DESC, followers_count DESC NULLS LAST) AS followers_count
FROM {_POSTS_TS} WHERE verified AND screen_name IS NOT NULL AND created_ts IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_FOLLOWER_CURVES_BY_USER_ID = f"""
SELECT user_id, CAST(created_ts AS DATE) AS day,
  first(followers_count ORDER BY created_ts DESC, followers_count DESC NULLS LAST) AS followers_count
FROM {_POSTS_TS} WHERE verified AND user_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY 1, 2
"""

TOP_FOLLOWER_GAINERS = f"""
SELECT screen_name, gain, rank FROM (
  SELECT screen_name, gain, CAST(row_number() OVER (ORDER BY gain DESC NULLS LAST, screen_name) AS INTEGER) AS rank
  FROM ({FOLLOWER_GAINS})) WHERE rank <= 1000
"""

GAINER_ACTIVITY_FLAGS = f"""
SELECT g.screen_name, g.gain, a.posts, CAST(a.posts IS NOT NULL AS INTEGER) AS is_active
FROM ({TOP_FOLLOWER_GAINERS}) g LEFT JOIN ({MOST_ACTIVE_ACCOUNTS}) a USING (screen_name)
"""

FOLLOWER_GROWTH_REPORT = f"SELECT screen_name, gain, is_active FROM ({GAINER_ACTIVITY_FLAGS})"

# Trends -----------------------------------------------------------------------

POST_TIMESTAMPS = f"SELECT status_id, created_ts, CAST(created_ts AS DATE) AS day FROM {_POSTS_TS}"

POSTS_MENTIONING = (
    f"SELECT status_id, screen_name, created_at, text FROM posts WHERE contains(text, '{_TERM}')"
)

POSTS_IN_COUNTRY = (
    "SELECT status_id, screen_name, country_code, place_type FROM posts "
    f"WHERE country_code = '{_CODE}' OR place_type = '{_CODE}'"
)

DAILY_DISTINCT_USERS = f"""
SELECT date_trunc('day', created_ts) AS day, count(DISTINCT screen_name) AS users FROM {_POSTS_TS}
WHERE contains(text, '{_TERM}') AND (country_code = '{_CODE}' OR place_type = '{_CODE}') GROUP BY 1
"""

TOPIC_TREND = f"""
SELECT day, avg(users) OVER (ORDER BY day ASC NULLS FIRST ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
  AS rolling_average FROM ({DAILY_DISTINCT_USERS})
"""

MULTI_TOPIC_TRENDS = f"""
WITH daily AS (
  SELECT w.watch_id, any_value(w.preceding) AS preceding, date_trunc('day', p.created_ts) AS day,
         count(DISTINCT p.screen_name) AS users
  FROM {_POSTS_TS} p JOIN topic_watch w ON contains(p.text, w.term)
   AND (w.country_code IS NULL OR p.country_code = w.country_code OR p.place_type = w.country_code)
  GROUP BY w.watch_id, 3),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY watch_id ORDER BY day ASC NULLS FIRST) AS pos FROM daily)
SELECT a.watch_id, a.day, avg(b.users) AS rolling_average
FROM numbered a JOIN numbered b ON a.watch_id = b.watch_id AND b.pos BETWEEN a.pos - a.preceding AND a.pos
GROUP BY a.watch_id, a.day
"""

TOPIC_TREND_BY_COUNTRY = f"""
SELECT country_code, day, users,
  avg(users) OVER (PARTITION BY country_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
  AS rolling_average
FROM (SELECT country_code, date_trunc('day', created_ts) AS day, count(DISTINCT screen_name) AS users
      FROM {_POSTS_TS} WHERE contains(text, '{_TERM}') AND country_code IS NOT NULL AND created_ts IS NOT NULL
      GROUP BY 1, 2)
"""

DAILY_ACTIVE_ACCOUNTS_ROLLING = f"""
SELECT day, accounts,
  avg(accounts) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_average
FROM (SELECT CAST(created_ts AS DATE) AS day, count(DISTINCT screen_name) AS accounts
      FROM {_POSTS_TS} WHERE created_ts IS NOT NULL GROUP BY 1)
"""

SLIDING_WINDOW_HASHTAG_COUNTS = f"""
WITH occ AS (SELECT created_ts, unnest({_CLEAN}) AS tag FROM {_POSTS_TS} WHERE created_ts IS NOT NULL),
starts AS (SELECT time_bucket(INTERVAL 15 MINUTE, created_ts) - INTERVAL 15 MINUTE * k AS window_start, tag
           FROM occ, range(4) t(k))
SELECT window_start, tag, count(*) AS n FROM starts GROUP BY 1, 2
"""

# Delivery quality ---------------------------------------------------------------

REPEATED_STATUS_IDS = """
SELECT status_id, sum(copies) AS copies, count(*) AS versions,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_ingested, max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested
FROM (SELECT *, count(*) AS copies FROM posts GROUP BY ALL) GROUP BY status_id HAVING sum(copies) > 1
"""

SCREEN_NAME_CHANGES = """
SELECT user_id, list_sort(list(DISTINCT screen_name) FILTER (WHERE screen_name IS NOT NULL)) AS screen_names,
       count(*) AS posts
FROM posts GROUP BY user_id HAVING count(DISTINCT screen_name) >= 2
"""

LATE_ARRIVALS = f"""
SELECT status_id, created_ts, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
  CAST((epoch_us(ingested_at) - epoch_us(created_ts::TIMESTAMPTZ)) // 1000000 AS BIGINT) AS delay_seconds,
  source_file
FROM {_POSTS_TS}
WHERE epoch_us(ingested_at) - epoch_us(created_ts::TIMESTAMPTZ) > 86400000000
"""

POSTS_QUALITY_REPORT = f"""
WITH d AS (SELECT *, count(*) AS copies FROM posts GROUP BY ALL),
f AS (SELECT *, {_CREATED_TS} AS created_ts FROM d)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN text IS NULL OR text = '' THEN copies ELSE 0 END) AS BIGINT) AS null_text,
  CAST(sum(CASE WHEN created_ts IS NULL THEN copies ELSE 0 END) AS BIGINT) AS bad_created_at,
  CAST(sum(CASE WHEN screen_name IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_screen_name,
  CAST(sum(CASE WHEN verified IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_verified,
  CAST(sum(CASE WHEN followers_count IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_followers,
  CAST(sum(CASE WHEN epoch_us(ingested_at) - epoch_us(created_ts::TIMESTAMPTZ) > 86400000000
           THEN copies ELSE 0 END) AS BIGINT) AS late_rows
FROM f GROUP BY source_file
"""

LATEST_POST_VERSIONS = """
SELECT status_id, user_id, screen_name, created_at, text, followers_count, retweet_count,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY status_id) AS versions,
        row_number() OVER (PARTITION BY status_id ORDER BY ingested_at DESC, followers_count DESC NULLS LAST,
          retweet_count DESC NULLS LAST, favourite_count DESC NULLS LAST, user_id DESC NULLS LAST,
          screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST) AS rn
      FROM posts) WHERE rn = 1
"""

SHARD_FILE_SCAN = f"""
SELECT status_id, screen_name, created_at, created_ts, text, verified, followers_count, country_code, place_type,
       source_file FROM {_POSTS_TS}
"""

# Graph of popular hashtags --------------------------------------------------------

# Popular tags and their graph ----------------------------------------------------

def _pairs(source: str, tags: str, popular: str) -> str:
    """Distinct (tag, related_tag) of popular tags sharing a row of ``source``."""
    return f"""
    WITH rows AS (SELECT row_number() OVER () AS rid, {tags} AS tags FROM {source}),
    occ AS (SELECT DISTINCT rid, unnest(tags) AS tag FROM rows),
    pop AS (SELECT occ.* FROM occ JOIN ({popular}) p USING (tag))
    SELECT DISTINCT a.tag AS tag, b.tag AS related_tag FROM pop a JOIN pop b USING (rid)
    """


def _report(source: str, pass2_tags: str, min_count: int, include_self: bool = True) -> str:
    """(tag, n, related) of ``source``: counts from cleaned tags, relations from ``pass2_tags``."""
    counts = f"SELECT tag, count(*) AS n FROM (SELECT unnest({_CLEAN}) AS tag FROM {source}) GROUP BY tag"
    popular = f"SELECT tag, n FROM ({counts}) WHERE n >= {min_count}"
    pairs = _pairs(source, pass2_tags, popular)
    if include_self:
        related = f"SELECT tag, list_sort(list(related_tag)) AS related FROM ({pairs}) GROUP BY tag"
    else:
        related = (
            "SELECT tag, list_sort(coalesce(list(related_tag) FILTER (WHERE related_tag <> tag), [])) AS related "
            f"FROM ({pairs}) GROUP BY tag"
        )
    return f"SELECT p.tag, p.n, r.related FROM ({popular}) p JOIN ({related}) r USING (tag)"


def _top_by_count(report: str, k: int) -> str:
    return f"SELECT *, row_number() OVER (ORDER BY n DESC, tag) AS r FROM ({report}) QUALIFY r <= {k}"


def hashtag_sql(min_count: int = _MIN_COUNT, k: int = 500, chart_k: int = 50, source: str = "StormWatch") -> dict:
    """Reference SQL of the popular-tag jobs for a given threshold, keyed by job name."""
    counts = f"SELECT tag, count(*) AS n FROM ({HASHTAG_OCCURRENCES}) GROUP BY tag"
    popular = f"SELECT tag, n FROM ({counts}) WHERE n >= {min_count}"
    pairs = _pairs("posts", _RAW, popular)
    posts_report = _report("posts", _RAW, min_count)
    degrees = f"SELECT tag, n, CAST(len(related) AS BIGINT) AS degree FROM ({posts_report})"
    lines_report = _report(_LINE_TEXT, _RAW, min_count)
    edges = f"SELECT DISTINCT tag AS src, related_tag AS dst FROM ({pairs})"
    q = {
        "popular_hashtags": popular,
        "popular_tag_occurrences": (
            f"SELECT o.status_id, o.tag FROM (SELECT status_id, unnest({_RAW}) AS tag FROM posts) o "
            f"WHERE o.tag IN (SELECT tag FROM ({popular}))"
        ),
        "hashtag_pairs": pairs,
        "related_hashtags": f"SELECT tag, list_sort(list(related_tag)) AS related FROM ({pairs}) GROUP BY tag",
        "posts_hashtag_report": posts_report,
        "hashtag_degrees": degrees,
        "tag_degree_histogram": f"SELECT degree, count(*) AS tags FROM ({degrees}) GROUP BY degree",
        "daily_hashtag_pairs": f"""
            WITH held AS (
              SELECT DISTINCT rid, day, tag FROM (
                SELECT row_number() OVER () AS rid, CAST(created_ts AS DATE) AS day, unnest({_CLEAN}) AS tag
                FROM {_POSTS_TS} WHERE created_ts IS NOT NULL)
              WHERE tag IN (SELECT tag FROM ({popular})))
            SELECT a.day, a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
            FROM held a JOIN held b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2, 3""",
        "weighted_hashtag_cooccurrence": f"""
            WITH rows AS (SELECT row_number() OVER () AS rid, {_CLEAN} AS tags FROM posts),
            occ AS (SELECT DISTINCT rid, unnest(tags) AS tag FROM rows),
            pop AS (SELECT occ.* FROM occ JOIN ({popular}) p USING (tag))
            SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
            FROM pop a JOIN pop b ON a.rid = b.rid AND a.tag < b.tag GROUP BY a.tag, b.tag""",
        "hashtag_report": lines_report,
        "hashtag_report_clean_edges": _report(_LINE_TEXT, _CLEAN, min_count),
        "hashtag_report_without_self": _report(_LINE_TEXT, _RAW, min_count, include_self=False),
        "ranked_hashtag_report": (
            f"SELECT tag, n, related, CAST(r AS INTEGER) AS rank FROM ({_top_by_count(lines_report, k)})"
        ),
        "word_cloud_frequencies": (
            f"SELECT tag, CAST(n AS DOUBLE) AS frequency FROM ({_top_by_count(lines_report, chart_k)})"
        ),
        "tag_degree_chart": f"""
            SELECT tag, n, degree, CAST(row_number() OVER (ORDER BY degree DESC, n DESC, tag) AS INTEGER) AS rank
            FROM (SELECT tag, n, CAST(len(related) AS BIGINT) AS degree FROM ({_top_by_count(lines_report, chart_k)}))""",
        "streaming_popular_hashtags": f"""
            SELECT tag, ingested_at AS reached_at FROM (
              SELECT tag, ingested_at, row_number() OVER (PARTITION BY tag ORDER BY ingested_at) AS k
              FROM (SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, unnest({_CLEAN}) AS tag FROM posts))
            WHERE k = {min_count}""",
        "hashtag_components": f"""
            WITH RECURSIVE edges AS ({edges}),
            reach(tag, other) AS (
              SELECT src, dst FROM edges
              UNION
              SELECT r.tag, e.dst FROM reach r JOIN edges e ON r.other = e.src)
            SELECT tag, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
            FROM (SELECT tag, min(other) AS component FROM reach GROUP BY tag)""",
        "hashtag_hop_distance": f"""
            WITH RECURSIVE edges AS ({edges}),
            hops(tag, d) AS (
              SELECT DISTINCT src, 0 FROM edges WHERE src = '{source}'
              UNION
              SELECT e.dst, h.d + 1 FROM hops h JOIN edges e ON h.tag = e.src WHERE h.d < 64)
            SELECT tag, CAST(min(d) AS INTEGER) AS hops FROM hops GROUP BY tag""",
        "hashtag_triangle_counts": f"""
            WITH edges AS (SELECT src, dst FROM ({edges}) WHERE src <> dst),
            vertices AS (SELECT DISTINCT src AS tag FROM ({edges})),
            tri AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM edges a JOIN edges b ON a.dst = b.src
                    JOIN edges c ON c.src = a.src AND c.dst = b.dst WHERE a.src < a.dst AND a.dst < b.dst),
            member AS (SELECT x AS tag FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
            SELECT v.tag, CAST(count(m.tag) AS BIGINT) AS triangles
            FROM vertices v LEFT JOIN member m USING (tag) GROUP BY v.tag""",
    }
    q["hashtag_similarity"] = f"""
            WITH rows AS (SELECT row_number() OVER () AS rid, {_CLEAN} AS tags FROM posts),
            occ AS (SELECT DISTINCT rid, unnest(tags) AS tag FROM rows),
            pop AS (SELECT occ.* FROM occ JOIN ({popular}) p USING (tag)),
            single AS (SELECT tag, count(*) AS posts FROM pop GROUP BY tag),
            pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared
                      FROM pop a JOIN pop b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2)
            SELECT tag_a, tag_b, shared, CAST(shared AS DOUBLE) / (sa.posts + sb.posts - shared) AS jaccard
            FROM pairs JOIN single sa ON sa.tag = tag_a JOIN single sb ON sb.tag = tag_b"""
    q["hashtag_report_from_text_files"] = q["hashtag_report"]
    q["tag_counts_csv_roundtrip"] = q["popular_hashtags"]
    q["tag_report_csv_roundtrip"] = q["hashtag_report"]
    return q


_HASHTAGS = hashtag_sql()

POPULAR_HASHTAGS = _HASHTAGS["popular_hashtags"]
POPULAR_TAG_OCCURRENCES = _HASHTAGS["popular_tag_occurrences"]
HASHTAG_PAIRS = _HASHTAGS["hashtag_pairs"]
RELATED_HASHTAGS = _HASHTAGS["related_hashtags"]
POSTS_HASHTAG_REPORT = _HASHTAGS["posts_hashtag_report"]
HASHTAG_DEGREES = _HASHTAGS["hashtag_degrees"]
TAG_DEGREE_HISTOGRAM = _HASHTAGS["tag_degree_histogram"]
WEIGHTED_HASHTAG_COOCCURRENCE = _HASHTAGS["weighted_hashtag_cooccurrence"]
DAILY_HASHTAG_PAIRS = _HASHTAGS["daily_hashtag_pairs"]
HASHTAG_REPORT = _HASHTAGS["hashtag_report"]
HASHTAG_REPORT_CLEAN_EDGES = _HASHTAGS["hashtag_report_clean_edges"]
HASHTAG_REPORT_WITHOUT_SELF = _HASHTAGS["hashtag_report_without_self"]
RANKED_HASHTAG_REPORT = _HASHTAGS["ranked_hashtag_report"]
WORD_CLOUD_FREQUENCIES = _HASHTAGS["word_cloud_frequencies"]
TAG_DEGREE_CHART = _HASHTAGS["tag_degree_chart"]
STREAMING_POPULAR_HASHTAGS = _HASHTAGS["streaming_popular_hashtags"]
HASHTAG_COMPONENTS = _HASHTAGS["hashtag_components"]
HASHTAG_HOP_DISTANCE = _HASHTAGS["hashtag_hop_distance"]
HASHTAG_TRIANGLE_COUNTS = _HASHTAGS["hashtag_triangle_counts"]
HASHTAG_SIMILARITY = _HASHTAGS["hashtag_similarity"]

# Typed post lines as the ingest jobs keep them (also the incremental load).
INGESTED_POST_LINES = (
    "SELECT source_file, line_no, status_id, screen_name, created_ts, text, verified, followers_count "
    f"FROM ({POSTS_FROM_JSON_LINES})"
)

# Replies, timelines and directed graphs of accounts ---------------------------------

# A creation time with a time of day.
_MOMENT = f"(CASE WHEN length({_S}) > 10 THEN {_CREATED_TS} END)"

ACCOUNT_REPLY_COUNTS = f"""
SELECT p.screen_name, CAST(r.created_ts AS DATE) AS day, count(DISTINCT r.status_id) AS replies
FROM {_POSTS_TS} r JOIN posts p ON r.reply_to_status_id = p.status_id
WHERE p.screen_name IS NOT NULL AND r.created_ts IS NOT NULL GROUP BY 1, 2
"""

# Walks down from the roots, so replies in a circle are never reached.
CONVERSATION_THREADS = """
WITH RECURSIVE parents AS (
  SELECT status_id AS id, min(reply_to_status_id) AS parent FROM posts WHERE reply_to_status_id IS NOT NULL GROUP BY 1),
walk AS (
  SELECT DISTINCT parent AS id, parent AS root, 0 AS steps FROM parents WHERE parent NOT IN (SELECT id FROM parents)
  UNION ALL SELECT p.id, w.root, w.steps + 1 FROM parents p JOIN walk w ON p.parent = w.id)
SELECT root AS root_status_id, count(DISTINCT posts.status_id) AS posts, count(DISTINCT posts.screen_name) AS accounts,
  CAST(max(steps) AS INTEGER) AS depth
FROM walk LEFT JOIN posts ON posts.status_id = walk.id GROUP BY root
"""

POSTING_SESSIONS = f"""
WITH timed AS (SELECT screen_name, status_id, {_MOMENT} AS ts FROM posts WHERE screen_name IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY screen_name ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
  FROM timed WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY screen_name ORDER BY ts) AS session FROM marked)
SELECT screen_name, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT status_id) AS posts
FROM numbered GROUP BY screen_name, session
"""

FOLLOWERS_AT_POST = f"""
WITH rows AS (SELECT status_id, screen_name, created_ts, followers_count FROM {_POSTS_TS}),
readings AS (
  SELECT screen_name, created_ts, max(followers_count) AS followers FROM rows
  WHERE screen_name IS NOT NULL AND created_ts IS NOT NULL AND followers_count IS NOT NULL GROUP BY 1, 2),
latest AS (
  SELECT r.screen_name, r.created_ts, max(e.created_ts) AS read_at FROM (SELECT DISTINCT screen_name, created_ts FROM rows) r
  JOIN readings e ON e.screen_name = r.screen_name AND e.created_ts < r.created_ts GROUP BY 1, 2)
SELECT status_id, rows.screen_name, rows.created_ts, latest.read_at, readings.followers AS followers_before
FROM rows LEFT JOIN latest ON latest.screen_name = rows.screen_name AND latest.created_ts = rows.created_ts
LEFT JOIN readings ON readings.screen_name = latest.screen_name AND readings.created_ts = latest.read_at
"""

COORDINATED_ACCOUNTS = f"""
WITH uses AS (SELECT DISTINCT screen_name, ts, unnest(tags) AS tag FROM (
  SELECT screen_name, {_MOMENT} AS ts, {_CLEAN} AS tags FROM posts WHERE screen_name IS NOT NULL) WHERE ts IS NOT NULL),
met AS (
  SELECT DISTINCT least(a.screen_name, b.screen_name) AS account_a, greatest(a.screen_name, b.screen_name) AS account_b,
    a.tag, CAST(a.ts AS DATE) AS day
  FROM uses a JOIN uses b ON a.tag = b.tag AND b.ts >= a.ts AND b.ts <= a.ts + INTERVAL 60 SECOND AND a.screen_name <> b.screen_name)
SELECT account_a, account_b, count(*) AS meetings, count(DISTINCT tag) AS tags FROM met GROUP BY 1, 2 HAVING count(*) >= 3
"""

REPLY_DELAYS = f"""
WITH rows AS (
  SELECT status_id, reply_to_status_id, ts FROM (SELECT *, {_MOMENT} AS ts FROM posts)
  WHERE ts <= ingested_at AND ingested_at <= ts + INTERVAL 21 DAY)
SELECT DISTINCT r.status_id AS reply_id, p.status_id AS post_id, r.ts AS replied_at, p.ts AS posted_at,
  CAST(floor(epoch_us(r.ts - p.ts) / 1000000) AS BIGINT) AS delay_seconds
FROM rows r JOIN rows p ON r.reply_to_status_id = p.status_id AND r.ts >= p.ts AND r.ts <= p.ts + INTERVAL 7 DAY
"""

# Pairs of accounts that reach each other, from all that reach one another.
MENTION_CIRCLES = """
WITH RECURSIVE links AS (
  SELECT DISTINCT src, dst FROM (
    SELECT screen_name AS src, unnest(regexp_extract_all(' ' || text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS dst FROM posts)
  WHERE src <> dst),
reach AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
shared AS (SELECT a.src, a.dst FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src)
SELECT src AS screen_name, min(dst) AS circle, count(*) AS size FROM shared GROUP BY src HAVING count(*) > 1
"""
