"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream consumed to the end must give what a table computation over all its
input gives, whatever the batching; these statements are that computation.
"""

from moodstream.plans import archive_sql as A
from moodstream.plans import chat_sql as C
from moodstream.plans import feed_sql as FS

_CHAT_TOPICS = "('chat.public', 'chat.public.eu', 'chat.support')"

CHAT_SENTIMENT_STREAM_SQL = C.SENTIMENT_HISTOGRAM_SQL

DEDUPE_STREAM_SQL = f"""
WITH {C.ALL_CTES}
SELECT CAST(k.sentiment AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM msg_class c WHERE c.topic IN {_CHAT_TOPICS} AND c.sentiment = k.sentiment)
            AS BIGINT) AS total
FROM range(5) k(sentiment)"""

ACCOUNT_TOTALS_STREAM_SQL = f"""
WITH {C.ALL_CTES}
SELECT {C.decoded('r.key')} AS account, c.sentiment, CAST(count(*) AS BIGINT) AS total
FROM topic_records r JOIN msg_class c USING (topic, "partition", "offset")
WHERE r.topic IN {_CHAT_TOPICS}
GROUP BY 1, 2"""

FEED_CAPTURE_STREAM_SQL = FS.DROP_IDLE_MARKERS_SQL

FEED_ARCHIVE_SQL = f"""
WITH {FS.ROUTED}, {FS.STATUSES}
SELECT line_id, status_id, created_at, user_id, text FROM statuses"""

FEED_KIND_STREAM_COUNTS_SQL = f"""
WITH {FS.ROUTED},
all_kinds AS (SELECT kind FROM routed UNION ALL SELECT 'idle' FROM feed_lines WHERE value = 'NO-TWEET')
SELECT kind, CAST(count(*) AS BIGINT) AS total FROM all_kinds GROUP BY kind"""

# Status lines numbered so that repeats stay apart, as ``cur`` for the class CTEs.
_FEED_CUR = f"""
{FS.ROUTED}, {FS.STATUSES},
cur AS (SELECT row_number() OVER () AS status_id, text FROM statuses)"""

FEED_SENTIMENT_STREAM_SQL = f"""
WITH {_FEED_CUR}, {C.WEIGHTS}, {A.STATUS_CLASS}
SELECT k.sentiment, k.name, CAST(count(c.sentiment) AS BIGINT) AS total
FROM (VALUES (0, 'very negative'), (1, 'negative'), (2, 'neutral'), (3, 'positive'), (4, 'very positive'))
     AS k(sentiment, name)
LEFT JOIN cls c ON c.sentiment = k.sentiment
GROUP BY k.sentiment, k.name"""


def _json_item_words(path: str, fields: list[str]) -> str:
    joined = " || ' ' || ".join(f"coalesce(json_extract_string(e, '$.{f}'), '')" for f in fields)
    return f"coalesce(flatten(list_transform(json_extract(j, '{path}[*]'), lambda e: {A.words_of(joined)})), [])"


_KEPT_LINES = f"""
{FS.ROUTED},
items AS (
  SELECT line_id, json_extract_string(j, '$.text') AS text, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS batch_id,
    list_distinct(list_concat(
      {A.words_of("json_extract_string(j, '$.text')")},
      {_json_item_words('$.entities.urls', ['expanded_url', 'display_url'])},
      {_json_item_words('$.entities.media', ['expanded_url', 'display_url'])},
      {_json_item_words('$.entities.hashtags', ['text'])},
      {_json_item_words('$.entities.user_mentions', ['screen_name'])})) AS words,
    CASE WHEN {FS.POINT_OK} THEN CAST(json_extract(j, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN {FS.POINT_OK} THEN CAST(json_extract(j, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat
  FROM routed WHERE kind = 'status'
),
ver AS (
  SELECT DISTINCT i.batch_id,
    (SELECT v.version_id FROM rule_versions v WHERE v.effective_from <= to_timestamp(i.batch_id)::TIMESTAMP
     ORDER BY v.effective_from DESC, v.version_id DESC LIMIT 1) AS version_id
  FROM items i
),
vterms AS (
  SELECT version_id, list_distinct({A.words_of('term')}) AS tw
  FROM (SELECT version_id, unnest(coalesce(terms, [])) AS term FROM rule_versions)
  WHERE len({A.words_of('term')}) > 0
),
vboxes AS (
  SELECT version_id, b.west AS west, b.south AS south, b.east AS east, b.north AS north
  FROM (SELECT version_id, unnest(coalesce(boxes, [])) AS b FROM rule_versions)
  WHERE b.west <= b.east AND b.south <= b.north
),
kept AS (
  SELECT i.batch_id, i.line_id, i.text, v.version_id
  FROM items i JOIN ver v USING (batch_id)
  WHERE EXISTS (SELECT 1 FROM vterms t WHERE t.version_id = v.version_id AND list_has_all(i.words, t.tw))
     OR EXISTS (SELECT 1 FROM vboxes b WHERE b.version_id = v.version_id
                AND i.lon BETWEEN b.west AND b.east AND i.lat BETWEEN b.south AND b.north)
)"""

LIVE_FILTER_UPDATE_SQL = f"WITH {_KEPT_LINES} SELECT batch_id, line_id, version_id FROM kept"

TRACKED_FEED_SENTIMENT_SQL = f"""
WITH {_KEPT_LINES},
cur AS (SELECT row_number() OVER () AS status_id, version_id, text FROM kept), {C.WEIGHTS}, {A.STATUS_CLASS}
SELECT v.version_id, CAST(k.sentiment AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM cls c WHERE c.version_id = v.version_id AND c.sentiment = k.sentiment) AS BIGINT) AS total
FROM rule_versions v, range(5) k(sentiment)"""
