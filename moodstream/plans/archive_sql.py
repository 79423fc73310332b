"""Reference SQL (DuckDB dialect) stating what the status-archive jobs return.

The Spark jobs match terms and boxes by equi-joins on words and grid cells;
this SQL compares every status with every rule directly (``list_has_all``,
``BETWEEN``), and picks current versions and longest sentences by window
ranking, so the two share no matching logic.
"""

from moodstream.plans.chat_sql import CLASS, TOKEN_RE, WEIGHTS, sentences, utf16_len

WORD_RE = r"[\p{L}\p{N}_]+"

CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY ingested_at DESC) AS rn FROM status_archive
  ) WHERE rn = 1
)"""

STATUS_CLASS = f"""
st_sents AS (
  SELECT status_id, generate_subscripts(ss, 1) AS pos, unnest(ss) AS sentence
  FROM (SELECT status_id, {sentences('text')} AS ss FROM cur)
),
st_long AS (
  SELECT status_id, sentence FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY {utf16_len('sentence')} DESC, pos) AS rn
    FROM st_sents
  ) WHERE rn = 1
),
st_tok AS (SELECT status_id, unnest(regexp_extract_all(lower(sentence), '{TOKEN_RE}')) AS token FROM st_long),
st_score AS (
  SELECT l.status_id, coalesce(sum(w.weight), 0) AS score
  FROM st_long l LEFT JOIN st_tok t USING (status_id) LEFT JOIN weights w USING (token)
  GROUP BY l.status_id
),
cls AS (
  SELECT c.*, CAST(CASE WHEN s.status_id IS NULL THEN 0 ELSE {CLASS} END AS INTEGER) AS sentiment,
         CASE WHEN c.text IS NULL THEN 'null' WHEN s.status_id IS NULL THEN 'empty' ELSE 'ok' END AS status
  FROM cur c LEFT JOIN st_score s USING (status_id)
)"""

SCORED = ",".join([CURRENT, WEIGHTS, STATUS_CLASS])


def words_of(expr: str) -> str:
    return f"coalesce(regexp_extract_all(lower({expr}), '{WORD_RE}'), [])"


def _item_words(items: str, fields: list[str]) -> str:
    joined = " || ' ' || ".join(f"coalesce(e.{f}, '')" for f in fields)
    return f"coalesce(flatten(list_transform({items}, lambda e: {words_of(joined)})), [])"


STATUS_WORDS = f"""
st_words AS (
  SELECT status_id, list_distinct(list_concat(
    {words_of('text')},
    {_item_words('entities.urls', ['expanded_url', 'display_url'])},
    {_item_words('entities.media', ['expanded_url', 'display_url'])},
    {_item_words('entities.hashtags', ['text'])},
    {_item_words('entities.user_mentions', ['screen_name'])})) AS words
  FROM cur
)"""

TERMS = f"""
terms AS (
  SELECT term_id, list_distinct({words_of('term')}) AS tw FROM watch_terms WHERE len({words_of('term')}) > 0
)"""

POINT = """
CASE WHEN len(coordinates.coordinates) = 2 AND coordinates.coordinates[1] IS NOT NULL
          AND coordinates.coordinates[2] IS NOT NULL THEN coordinates.coordinates[1] END AS lon,
CASE WHEN len(coordinates.coordinates) = 2 AND coordinates.coordinates[1] IS NOT NULL
          AND coordinates.coordinates[2] IS NOT NULL THEN coordinates.coordinates[2] END AS lat"""

BOXES = """
boxes AS (SELECT * FROM geo_boxes WHERE west <= east AND south <= north)"""

TRACK_TERMS_SQL = f"""
WITH {CURRENT}, {STATUS_WORDS}, {TERMS}
SELECT s.status_id, list_sort(list(t.term_id)) AS term_ids
FROM st_words s JOIN terms t ON list_has_all(s.words, t.tw)
GROUP BY s.status_id"""

WITHIN_BOXES_SQL = f"""
WITH {CURRENT}, {BOXES},
pts AS (SELECT status_id, {POINT} FROM cur)
SELECT p.status_id, p.lon, p.lat, list_sort(list(b.box_id)) AS box_ids
FROM pts p JOIN boxes b ON p.lon BETWEEN b.west AND b.east AND p.lat BETWEEN b.south AND b.north
GROUP BY p.status_id, p.lon, p.lat"""

TRACK_OR_LOCATE_SQL = f"""
WITH {CURRENT}, {STATUS_WORDS},
pts AS (SELECT status_id, created_at, {POINT} FROM cur),
ver AS (
  SELECT status_id, version_id FROM (
    SELECT p.status_id, v.version_id,
           row_number() OVER (PARTITION BY p.status_id ORDER BY v.effective_from DESC, v.version_id DESC) AS rn
    FROM pts p JOIN rule_versions v ON v.effective_from <= p.created_at
  ) WHERE rn = 1
),
vterms AS (
  SELECT version_id, list_distinct({words_of('term')}) AS tw
  FROM (SELECT version_id, unnest(coalesce(terms, [])) AS term FROM rule_versions)
  WHERE len({words_of('term')}) > 0
),
vboxes AS (
  SELECT version_id, b.west AS west, b.south AS south, b.east AS east, b.north AS north
  FROM (SELECT version_id, unnest(coalesce(boxes, [])) AS b FROM rule_versions)
  WHERE b.west <= b.east AND b.south <= b.north
),
flags AS (
  SELECT v.status_id, v.version_id,
         EXISTS (SELECT 1 FROM vterms t, st_words w
                 WHERE t.version_id = v.version_id AND w.status_id = v.status_id
                   AND list_has_all(w.words, t.tw)) AS by_term,
         EXISTS (SELECT 1 FROM vboxes b, pts p
                 WHERE b.version_id = v.version_id AND p.status_id = v.status_id
                   AND p.lon BETWEEN b.west AND b.east AND p.lat BETWEEN b.south AND b.north) AS by_box
  FROM ver v
)
SELECT status_id, version_id, by_term, by_box FROM flags WHERE by_term OR by_box"""

TERM_SENTIMENT_SQL = f"""
WITH {SCORED}, {STATUS_WORDS}, {TERMS},
hits AS (
  SELECT t.term_id, c.sentiment FROM terms t
  JOIN st_words s ON list_has_all(s.words, t.tw) JOIN cls c USING (status_id)
)
SELECT t.term_id, CAST(k.sentiment AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM hits h WHERE h.term_id = t.term_id AND h.sentiment = k.sentiment) AS BIGINT) AS n
FROM terms t, range(5) k(sentiment)"""

BOX_SENTIMENT_SQL = f"""
WITH {SCORED}, {BOXES},
pts AS (SELECT status_id, sentiment, {POINT} FROM cls),
hits AS (
  SELECT b.box_id, p.sentiment FROM boxes b
  JOIN pts p ON p.lon BETWEEN b.west AND b.east AND p.lat BETWEEN b.south AND b.north
)
SELECT b.box_id, CAST(k.sentiment AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM hits h WHERE h.box_id = b.box_id AND h.sentiment = k.sentiment) AS BIGINT) AS n
FROM boxes b, range(5) k(sentiment)"""


def _profile_sql(name: str, items: str, field: str) -> str:
    return f"""
WITH {SCORED},
tags AS (
  SELECT sentiment, unnest(list_distinct(list_filter(
           list_transform(coalesce({items}, []), lambda e: lower(e.{field})),
           lambda x: x IS NOT NULL AND x <> ''))) AS {name}
  FROM cls
)
SELECT {name}, CAST(count(*) AS BIGINT) AS n, avg(sentiment) AS mean_sentiment,
       CAST(count(*) FILTER (WHERE sentiment IN (0, 1)) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment IN (3, 4)) AS BIGINT) AS positive
FROM tags GROUP BY {name}"""


HASHTAG_SENTIMENT_SQL = _profile_sql("hashtag", "entities.hashtags", "text")

MENTION_SENTIMENT_SQL = _profile_sql("screen_name", "entities.user_mentions", "screen_name")

SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH {SCORED}
SELECT l.lang, CAST(k.sentiment AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM cls c WHERE c.lang = l.lang AND c.sentiment = k.sentiment) AS BIGINT) AS n
FROM (SELECT DISTINCT lang FROM cls) l, range(5) k(sentiment)"""

GEO_CELL_SENTIMENT_SQL = f"""
WITH {SCORED},
pts AS (SELECT sentiment, {POINT} FROM cls)
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat,
       CAST(count(*) AS BIGINT) AS n, avg(sentiment) AS mean_sentiment,
       CAST(count(*) FILTER (WHERE sentiment <= 1) AS BIGINT) AS negative
FROM pts WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2"""

REPLY_SENTIMENT_PAIRS_SQL = f"""
WITH {SCORED},
pairs AS (
  SELECT p.sentiment AS ps, r.sentiment AS rs FROM cls r JOIN cls p ON r.in_reply_to_status_id = p.status_id
)
SELECT CAST(a.x AS INTEGER) AS parent_sentiment, CAST(b.x AS INTEGER) AS reply_sentiment,
       CAST((SELECT count(*) FROM pairs WHERE ps = a.x AND rs = b.x) AS BIGINT) AS n
FROM range(5) a(x), range(5) b(x)"""

SCORED_STATUS_TABLE_SQL = f"""
WITH {SCORED}
SELECT status_id, "user".id AS user_id, created_at, lang, sentiment, status FROM cls"""
