"""Plain-SQL statements of what some jobs return, for checking them on another engine.

Each constant is DuckDB SQL over the stored tables registered as views under
their own names (index_hits, qa_sites, listing_pages, question_pages).
Character classes are spelled out so the SQL does not depend on the engine's
regex dialect.
"""

# Counter rule: suffixed decimal scaled in double arithmetic and truncated; plain integer; else 0.
_COUNTER = """CASE
      WHEN {c} IS NULL THEN NULL
      WHEN regexp_full_match({c}, '[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*[kmb]')
        THEN TRY_CAST(trunc(CAST(trim(left({c}, length({c}) - 1), ' ') AS DOUBLE)
             * CASE right({c}, 1) WHEN 'k' THEN 1000.0::DOUBLE WHEN 'm' THEN 1000000.0::DOUBLE
                                  ELSE 1000000000.0::DOUBLE END) AS BIGINT)
      WHEN regexp_full_match({c}, '[ ]*[+-]?[0-9]+[ ]*') THEN TRY_CAST(trim({c}, ' ') AS BIGINT)
      ELSE 0::BIGINT END"""

_BATCH_TEXT = (
    "trim(regexp_replace(regexp_replace({c}, '<[^>\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*>', '', 'g'), "
    "'[\\t-\\r ]+', ' ', 'g'), ' ')"
)
_STREAM_TEXT = (
    "trim(regexp_replace(regexp_replace({c}, '<[^>\\n]*>', '', 'g'), "
    "'[\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}"
    "\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'), ' ')"
)

PARSE_COUNTERS_SQL = f"""
SELECT index_name, hit_id,
  {_COUNTER.format(c="source.views")} AS views,
  {_COUNTER.format(c="source.num_answer")} AS num_answer,
  {_COUNTER.format(c="source.votes")} AS votes
FROM index_hits
"""

STRIP_HTML_BATCH_SQL = f"""
SELECT index_name, hit_id, {_BATCH_TEXT.format(c="source.content")} AS text FROM index_hits
"""

STRIP_HTML_STREAM_SQL = f"""
SELECT index_name, hit_id, {_STREAM_TEXT.format(c="source.content")} AS text FROM index_hits
"""

FIRST_TAG_SQL = """
SELECT index_name, hit_id, source.category[1] AS first_tag FROM index_hits
"""

EXPLODE_TAGS_SQL = """
SELECT index_name, hit_id, CAST(pos - 1 AS INTEGER) AS pos, tag
FROM (
  SELECT index_name, hit_id,
         generate_subscripts(source.category, 1) AS pos,
         unnest(source.category) AS tag
  FROM index_hits
  WHERE source IS NOT NULL AND source.category IS NOT NULL
)
"""

_COMPLETE = """source IS NOT NULL AND source.title IS NOT NULL AND source.content IS NOT NULL
  AND source.time IS NOT NULL AND source.category IS NOT NULL AND source.views IS NOT NULL
  AND source.num_answer IS NOT NULL AND source.votes IS NOT NULL AND source.solved IS NOT NULL"""

DROP_INCOMPLETE_SQL = f"""
SELECT index_name, hit_id FROM index_hits WHERE {_COMPLETE}
"""

FILTER_TAGGED_SQL = """
SELECT index_name, hit_id FROM index_hits WHERE len(source.category) > 0
"""

CLEAN_INDEXED_SQL = f"""
SELECT index_name, hit_id, source.title AS title,
  {_BATCH_TEXT.format(c="source.content")} AS content,
  source.time AS time, source.category AS category,
  {_COUNTER.format(c="source.views")} AS views,
  {_COUNTER.format(c="source.num_answer")} AS num_answer,
  {_COUNTER.format(c="source.votes")} AS votes,
  source.solved AS solved
FROM index_hits
WHERE {_COMPLETE} AND len(source.category) > 0
"""

SITE_MANIFEST_SQL = """
SELECT link,
  CASE WHEN regexp_full_match(trim(num_page, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(num_page, ' ') AS INTEGER) END
    AS num_page,
  NULLIF(status, '') AS status,
  NULLIF(name, '') AS name
FROM qa_sites
"""

EXPAND_MANIFEST_SQL = f"""
WITH manifest AS ({SITE_MANIFEST_SQL})
SELECT link, CAST(p AS INTEGER) AS page, link || '&page=' || CAST(p AS VARCHAR) AS url
FROM (SELECT link, unnest(range(1, num_page + 1)) AS p FROM manifest WHERE num_page >= 1)
"""

PENDING_LISTING_SQL = f"""
WITH expanded AS ({EXPAND_MANIFEST_SQL})
SELECT link, page, url FROM expanded
WHERE url NOT IN (SELECT url FROM listing_pages WHERE status = 200)
"""

# Host: the authority of an absolute URL, less user info and port, lower-cased.
_HOST = (
    "NULLIF(lower(regexp_replace(regexp_replace("
    "regexp_extract(url, '^([^:/?#]+:)?//([^/?#]*)', 2), '^.*@', ''), ':[0-9]*$', '')), '')"
)

FETCH_STATUS_SQL = f"""
WITH fetches AS (
  SELECT url, status, fetched_at, 'listing' AS kind FROM listing_pages
  UNION ALL
  SELECT url, status, fetched_at, 'question' AS kind FROM question_pages
)
SELECT {_HOST} AS host, kind, status,
  count(*) AS fetches, count(DISTINCT url) AS pages,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM fetches
GROUP BY ALL
"""


def _json_text(field: str) -> str:
    """A record field as Spark reads it into a string: strings decoded, other values as JSON text."""
    path = f"'$.{field}'"
    return (
        f"CASE json_type(t, {path}) WHEN 'VARCHAR' THEN json_extract_string(t, {path}) "
        f"WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(t, {path}) "
        f"WHEN 'BIGINT' THEN json_extract_string(t, {path}) WHEN 'UBIGINT' THEN json_extract_string(t, {path}) "
        f"ELSE CAST(json_extract(t, {path}) AS VARCHAR) END"
    )


def _records(source: str, keys: str) -> str:
    """Raw records from `source`, which yields `keys` and `raw` (one JSON text per row).

    Anything that is not one JSON object reads as eight nulls.
    """
    return f"""
SELECT {keys},
  CASE WHEN is_object THEN {_json_text("title")} END AS title,
  CASE WHEN is_object THEN {_json_text("content")} END AS content,
  CASE WHEN is_object THEN {_json_text("time")} END AS time,
  CASE WHEN is_object AND json_type(t, '$.category') = 'ARRAY'
       THEN from_json(json_extract(t, '$.category'), '["VARCHAR"]') END AS category,
  CASE WHEN is_object THEN {_json_text("views")} END AS views,
  CASE WHEN is_object THEN {_json_text("num_answer")} END AS num_answer,
  CASE WHEN is_object THEN {_json_text("votes")} END AS votes,
  CASE WHEN is_object THEN {_json_text("solved")} END AS solved
FROM (
  SELECT {keys}, CASE WHEN is_object THEN raw ELSE '{{}}' END AS t, is_object
  FROM (
    SELECT {keys}, raw,
      CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object
    FROM ({source})
  )
)
"""


# Shard lines as raw records: one trailing comma dropped, blank lines skipped.
ALL_SHARD_RECORDS_SQL = _records(
    "SELECT line_id, shard, raw FROM (SELECT line_id, shard, regexp_replace(line, ',$', '') AS raw FROM shard_lines) "
    "WHERE NOT regexp_full_match(raw, '[\\t-\\r ]*')",
    "line_id, shard",
)

# The same, for finished '.json' shard files only.
SHARD_RECORDS_SQL = f"""
SELECT * FROM ({ALL_SHARD_RECORDS_SQL}) WHERE shard LIKE '%.json'
"""

_RAW = "title, content, time, category, views, num_answer, votes, solved"

SCAN_TYPED_SQL = f"""
SELECT line_id, {_RAW} FROM ({ALL_SHARD_RECORDS_SQL})
"""

SCAN_JSON_FOLDER_SQL = f"""
SELECT shard, line_id, {_RAW} FROM ({SHARD_RECORDS_SQL})
"""

CLEAN_SHARDS_SQL = f"""
WITH r AS ({SHARD_RECORDS_SQL})
SELECT line_id, title,
  {_BATCH_TEXT.format(c="content")} AS content,
  time, category,
  {_COUNTER.format(c="views")} AS views,
  {_COUNTER.format(c="num_answer")} AS num_answer,
  {_COUNTER.format(c="votes")} AS votes,
  CASE solved WHEN 'true' THEN true WHEN 'false' THEN false END AS solved
FROM r
WHERE title IS NOT NULL AND content IS NOT NULL AND time IS NOT NULL AND category IS NOT NULL
  AND views IS NOT NULL AND num_answer IS NOT NULL AND votes IS NOT NULL AND solved IS NOT NULL
  AND len(category) > 0
"""

COUNT_CLEAN_SQL = f"""
SELECT count(*) AS n FROM ({CLEAN_SHARDS_SQL})
"""

TAG_DICTIONARY_SQL = f"""
SELECT DISTINCT unnest(category) AS category FROM ({CLEAN_SHARDS_SQL})
"""

COUNT_TAGS_SQL = f"""
SELECT count(*) AS n FROM ({TAG_DICTIONARY_SQL})
"""

TAG_COUNTS_SQL = f"""
WITH c AS ({CLEAN_SHARDS_SQL}),
per_row AS (SELECT DISTINCT line_id, unnest(category) AS tag FROM c),
firsts AS (SELECT category[1] AS tag, count(*) AS n FROM c WHERE category[1] IS NOT NULL GROUP BY 1)
SELECT p.tag, count(*) AS questions, coalesce(max(f.n), 0) AS first
FROM per_row p LEFT JOIN firsts f ON p.tag = f.tag
WHERE p.tag IS NOT NULL
GROUP BY p.tag
"""

TAG_CO_USAGE_SQL = f"""
WITH held AS (SELECT DISTINCT line_id, tag FROM (SELECT line_id, unnest(category) AS tag FROM ({CLEAN_SHARDS_SQL})) WHERE tag IS NOT NULL),
pairs AS (
  SELECT a.tag, b.tag AS companion, count(*) AS questions
  FROM held a JOIN held b ON a.line_id = b.line_id AND a.tag <> b.tag GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY tag ORDER BY questions DESC, companion) AS rank FROM pairs
"""

CAP_TRAINING_SQL = f"""
SELECT line_id, content, category[1] AS label_tag FROM ({CLEAN_SHARDS_SQL}) ORDER BY line_id LIMIT 20000
"""


# Topic messages decoded: UTF-8 JSON values; a null or undecodable value reads as eight nulls.
TOPIC_RECORDS_SQL = _records(
    'SELECT "partition", "offset", "timestamp", value, '
    "CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS raw FROM topic_messages",
    '"partition", "offset", "timestamp", value',
)

DECODE_TOPIC_SQL = f"""
SELECT "partition", "offset", {_RAW} FROM ({TOPIC_RECORDS_SQL})
"""

_STREAM_CLEAN = f"""
  title, {_STREAM_TEXT.format(c="content")} AS content, time, category,
  {_COUNTER.format(c="views")} AS views,
  {_COUNTER.format(c="num_answer")} AS num_answer,
  {_COUNTER.format(c="votes")} AS votes,
  CASE solved WHEN 'true' THEN true WHEN 'false' THEN false END AS solved"""

STREAM_CLEAN_SQL = f"""
SELECT "partition", "offset", {_STREAM_CLEAN} FROM ({TOPIC_RECORDS_SQL})
"""

STREAM_TAGS_SQL = f"""
SELECT DISTINCT unnest(category) AS category FROM ({TOPIC_RECORDS_SQL}) WHERE category IS NOT NULL
"""

STREAM_DEDUPE_SQL = f"""
SELECT "partition", "offset", {_STREAM_CLEAN}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN value IS NULL THEN '#' || "partition" || '/' || "offset" ELSE hex(value) END
    ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ({TOPIC_RECORDS_SQL})
)
WHERE rn = 1
"""

# The current documents of the search index, less their ids.
STREAM_INDEX_SQL = f"""
SELECT "partition", "offset", {_STREAM_CLEAN}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY title, time ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({TOPIC_RECORDS_SQL})
  WHERE title IS NOT NULL AND content IS NOT NULL AND time IS NOT NULL AND len(category) > 0
    AND views IS NOT NULL AND num_answer IS NOT NULL AND votes IS NOT NULL AND solved IS NOT NULL
)
WHERE rn = 1
"""

_HIT_RAW = (
    "source.title AS title, source.content AS content, source.time AS time, source.category AS category, "
    "source.views AS views, source.num_answer AS num_answer, source.votes AS votes, "
    "CASE WHEN source.solved THEN 'true' WHEN NOT source.solved THEN 'false' END AS solved"
)

EXPORT_INDEX_SQL = f"""
SELECT index_name, hit_id, {_HIT_RAW} FROM index_hits
"""

UNION_SOURCES_SQL = f"""
SELECT 'shard' AS origin, CAST(line_id AS VARCHAR) AS origin_id, {_RAW} FROM ({SHARD_RECORDS_SQL})
UNION ALL
SELECT 'index' AS origin, index_name || '/' || hit_id AS origin_id, {_HIT_RAW} FROM index_hits
"""

_BATCH_CLEAN = f"""
  title, {_BATCH_TEXT.format(c="content")} AS content, time, category,
  {_COUNTER.format(c="views")} AS views,
  {_COUNTER.format(c="num_answer")} AS num_answer,
  {_COUNTER.format(c="votes")} AS votes,
  CASE solved WHEN 'true' THEN true WHEN 'false' THEN false END AS solved"""

_KEEP = """title IS NOT NULL AND content IS NOT NULL AND time IS NOT NULL AND category IS NOT NULL
  AND views IS NOT NULL AND num_answer IS NOT NULL AND votes IS NOT NULL AND solved IS NOT NULL
  AND len(category) > 0"""

CLEAN_ALL_SQL = f"""
SELECT origin, origin_id, {_BATCH_CLEAN}
FROM (
  {UNION_SOURCES_SQL}
  UNION ALL
  SELECT 'topic' AS origin, CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR) AS origin_id, {_RAW}
  FROM ({TOPIC_RECORDS_SQL})
)
WHERE {_KEEP}
"""

INDEX_FIRST_TAGS_SQL = f"""
SELECT label_tag, rows,
  CAST(row_number() OVER (ORDER BY rows DESC, label_tag) - 1 AS DOUBLE) AS label
FROM (
  SELECT category[1] AS label_tag, count(*) AS rows FROM ({CLEAN_SHARDS_SQL})
  WHERE category[1] IS NOT NULL GROUP BY 1
)
"""

_RECORD_KEYS = "['title', 'content', 'time', 'category', 'views', 'num_answer', 'votes', 'solved']"

# Why a stored shard line is not a question record (null for a good line).
_LINE_REASON = f"""CASE
    WHEN regexp_full_match(raw, '[\\t-\\r ]*') THEN 'blank'
    WHEN NOT json_valid(raw) THEN 'not_json'
    WHEN json_type(CASE WHEN json_valid(raw) THEN raw ELSE 'null' END) <> 'OBJECT' THEN 'not_object'
    WHEN NOT list_has_any(json_keys(CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw ELSE '{{}}' END),
                          {_RECORD_KEYS}) THEN 'no_fields'
  END"""

QUARANTINE_SQL = f"""
SELECT line_id, shard, line_no, reason, line FROM (
  SELECT line_id, shard, line_no, line, {_LINE_REASON} AS reason
  FROM (SELECT *, regexp_replace(line, ',$', '') AS raw FROM shard_lines)
) WHERE reason IS NOT NULL
"""

SHARD_REPORT_SQL = f"""
WITH lines AS (
  SELECT s.line_id, s.shard, s.raw, {_LINE_REASON} AS reason
  FROM (SELECT *, regexp_replace(line, ',$', '') AS raw FROM shard_lines) s
),
records AS ({_records("SELECT line_id, shard, raw FROM lines WHERE NOT regexp_full_match(raw, '[\\t-\\r ]*')", "line_id, shard")}),
flags AS (
  SELECT l.shard, l.raw, l.reason IS NOT NULL AS bad,
    coalesce(r.title IS NOT NULL AND r.content IS NOT NULL AND r.time IS NOT NULL AND r.category IS NOT NULL
      AND r.views IS NOT NULL AND r.num_answer IS NOT NULL AND r.votes IS NOT NULL AND r.solved IS NOT NULL
      AND len(r.category) > 0, false) AS complete,
    l.reason IS NULL AND len(list_filter(json_keys(CASE WHEN l.reason IS NULL THEN l.raw ELSE '{{}}' END),
      lambda k: NOT list_contains({_RECORD_KEYS}, k))) > 0 AS extra
  FROM lines l LEFT JOIN records r ON l.line_id = r.line_id
)
SELECT shard, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad,
  count(*) - count(DISTINCT raw) AS repeated,
  count(*) FILTER (WHERE complete) AS complete, count(*) FILTER (WHERE extra) AS extra_keys
FROM flags GROUP BY shard
"""

# Canonical url for grouping question pages: fragment removed, query arguments sorted, scheme and
# host lower-cased.
_CANONICAL = """lower(regexp_extract(url, '^([^:/?#]+):', 1)) || '://' ||
  lower(regexp_extract(url, '^([^:/?#]+:)?//([^/?#]*)', 2)) ||
  regexp_extract(url, '^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)', 3) ||
  CASE WHEN regexp_extract(url, '^[^?#]*\\?([^#]*)', 1) <> '' THEN
    '?' || array_to_string(list_transform(
      list_sort(list_transform(string_split(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), '&'),
        lambda a: {'name': split_part(a, '=', 1),
           'value': CASE WHEN contains(a, '=') THEN substr(a, strpos(a, '=') + 1) ELSE '' END, 'raw': a})),
      lambda x: x.raw), '&')
  ELSE '' END"""

SITE_PROGRESS_SQL = f"""
WITH manifest AS ({SITE_MANIFEST_SQL}),
planned AS ({EXPAND_MANIFEST_SQL}),
done AS (SELECT DISTINCT url FROM listing_pages WHERE status = 200),
listing AS (
  SELECT p.link, count(*) AS planned_pages, count(d.url) AS fetched_pages
  FROM planned p LEFT JOIN done d ON p.url = d.url GROUP BY p.link
),
questions AS (
  SELECT host, count(*) AS question_pages FROM (
    SELECT DISTINCT {_HOST} AS host, {_CANONICAL} AS page FROM question_pages WHERE status = 200
  ) GROUP BY host
)
SELECT m.link, {_HOST.replace("url", "m.link")} AS host, m.status,
  coalesce(l.planned_pages, 0) AS planned_pages, coalesce(l.fetched_pages, 0) AS fetched_pages,
  coalesce(l.planned_pages, 0) - coalesce(l.fetched_pages, 0) AS pending_pages,
  coalesce(q.question_pages, 0) AS question_pages
FROM manifest m
LEFT JOIN listing l ON m.link = l.link
LEFT JOIN questions q ON {_HOST.replace("url", "m.link")} = q.host
"""

# Words: lower-cased content split at each single white-space character; trailing empty pieces
# dropped, empty content gives one empty word.
TOKENIZE_SQL = f"""
SELECT line_id,
  CASE WHEN content = '' THEN ['']
       ELSE list_slice(parts, 1, coalesce(list_max(list_transform(range(1, len(parts) + 1),
              lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0))
  END AS words
FROM (
  SELECT line_id, content, string_split_regex(lower(content), '[\\t\\n\\x0B\\f\\r ]') AS parts
  FROM ({CLEAN_SHARDS_SQL})
)
"""

DUPLICATE_QUESTIONS_SQL = f"""
SELECT title, time, count(*) AS copies,
  count(*) FILTER (WHERE origin = 'shard') AS shard,
  count(*) FILTER (WHERE origin = 'index') AS "index",
  count(*) FILTER (WHERE origin = 'topic') AS topic
FROM ({CLEAN_ALL_SQL})
GROUP BY title, time
HAVING count(*) > 1
"""

SHARD_COVERAGE_SQL = f"""
WITH manifest AS ({SITE_MANIFEST_SQL}),
sites AS (SELECT link, split_part({_HOST.replace("url", "link")}, '.', 1) AS site, num_page FROM manifest),
named AS (
  SELECT regexp_extract(shard, '^(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?$', 1) AS site,
    CAST(regexp_extract(shard, '^(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?$', 2) AS INTEGER) AS lo,
    CAST(regexp_extract(shard, '^(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?$', 3) AS INTEGER) AS hi,
    regexp_extract(shard, '^(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?$', 4) = '' AS finished
  FROM (SELECT DISTINCT shard FROM shard_lines)
  WHERE regexp_full_match(shard, '(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?')
),
files AS (
  SELECT site, count(*) FILTER (WHERE finished) AS finished_shards,
    count(*) FILTER (WHERE NOT finished) AS unfinished_shards
  FROM named GROUP BY site
),
covered AS (
  SELECT site, count(DISTINCT page) AS covered_pages FROM (
    SELECT n.site, unnest(range(greatest(n.lo, 1), least(n.hi, coalesce(s.num_page, 0)) + 1)) AS page
    FROM named n JOIN sites s ON n.site = s.site
    WHERE n.finished AND least(n.hi, coalesce(s.num_page, 0)) >= greatest(n.lo, 1)
  ) GROUP BY site
)
SELECT s.link, s.site, greatest(coalesce(s.num_page, 0), 0) AS planned_pages,
  coalesce(c.covered_pages, 0) AS covered_pages,
  greatest(coalesce(s.num_page, 0), 0) - coalesce(c.covered_pages, 0) AS missing_pages,
  coalesce(f.finished_shards, 0) AS finished_shards, coalesce(f.unfinished_shards, 0) AS unfinished_shards
FROM sites s LEFT JOIN files f ON s.site = f.site LEFT JOIN covered c ON s.site = c.site
"""

TAG_TRENDS_SQL = f"""
SELECT tag, month, count(*) AS questions FROM (
  SELECT DISTINCT line_id, regexp_extract(time, '^([0-9]{{4}}-[0-9]{{2}})', 1) AS month, unnest(category) AS tag
  FROM ({CLEAN_SHARDS_SQL})
  WHERE regexp_matches(time, '^[0-9]{{4}}-[0-9]{{2}}')
)
WHERE tag IS NOT NULL
GROUP BY tag, month
"""
