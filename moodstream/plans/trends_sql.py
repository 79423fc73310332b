"""Reference SQL (DuckDB dialect) for sessions, alerts, rising hashtags and reply threads.

Sessions come from one window over all of an account's messages, and threads
from a recursive walk down from their roots, so neither shares its method
with the Spark job.
"""

from moodstream.plans.archive_sql import CURRENT, SCORED, STATUS_CLASS
from moodstream.plans.chat_sql import ALL_CTES, TOKEN_RE, decoded

_CHAT = "('chat.public', 'chat.public.eu', 'chat.support')"

CHAT_SESSIONS_SQL = f"""
WITH {ALL_CTES},
events AS (
  SELECT c.topic, {decoded('p.key')} AS account, p.ts, c."partition" AS part, c."offset" AS off, c.sentiment
  FROM msg_class c
  JOIN (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" AS ts, timestampType FROM topic_records) p
    USING (topic, "partition", "offset")
  WHERE c.topic IN {_CHAT} AND p.timestampType <> -1 AND p.key IS NOT NULL
),
marked AS (
  SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY topic, account ORDER BY ts, part, off) > 1800000000 AS opens
  FROM events
),
numbered AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY topic, account ORDER BY ts, part, off) AS session
  FROM marked
)
SELECT topic, account, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS messages,
       arg_min(sentiment, (ts, part, off)) AS first_sentiment, arg_max(sentiment, (ts, part, off)) AS last_sentiment,
       avg(sentiment) AS mean_sentiment
FROM numbered GROUP BY topic, account, session"""

SENTIMENT_ALERTS_SQL = f"""
WITH {ALL_CTES},
hourly AS (
  SELECT c.topic, date_trunc('hour', p.ts) AS hour, count(*) AS messages, count(*) FILTER (WHERE c.sentiment <= 1) AS negative
  FROM msg_class c
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, timestampType FROM topic_records) p
    USING (topic, "partition", "offset")
  WHERE c.topic IN {_CHAT} AND p.timestampType <> -1
  GROUP BY 1, 2
),
based AS (
  SELECT h.topic, h.hour, h.messages, h.negative,
         CAST(coalesce(sum(b.messages), 0) AS HUGEINT) AS bm, CAST(coalesce(sum(b.negative), 0) AS HUGEINT) AS bn
  FROM hourly h LEFT JOIN hourly b ON b.topic = h.topic AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY h.topic, h.hour, h.messages, h.negative
)
SELECT topic, hour, CAST(messages AS BIGINT), CAST(negative AS BIGINT), CAST(bm AS BIGINT) AS base_messages, CAST(bn AS BIGINT) AS base_negative,
       bm > 0 AND negative * bm > messages * bn
       AND (negative * bm - messages * bn) * (negative * bm - messages * bn) > 9 * messages * bn * (bm - bn) AS alert
FROM based"""

TRENDING_HASHTAGS_SQL = f"""
WITH {CURRENT},
tags AS (
  SELECT date_trunc('hour', created_at) AS hour, unnest(list_distinct(list_filter(
           list_transform(coalesce(entities.hashtags, []), lambda e: lower(e.text)), lambda x: x IS NOT NULL AND x <> ''))) AS hashtag
  FROM cur
),
hourly AS (SELECT hashtag, hour, count(*) AS n FROM tags GROUP BY 1, 2),
based AS (
  SELECT h.hour, h.hashtag, h.n, coalesce(sum(b.n), 0) AS day_before
  FROM hourly h LEFT JOIN hourly b ON b.hashtag = h.hashtag AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY h.hour, h.hashtag, h.n
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY 24 * n - day_before DESC, n DESC, encode(hashtag)) AS rank
  FROM based WHERE 24 * n > day_before
)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, CAST(n AS BIGINT) AS n, CAST(day_before AS BIGINT) AS day_before,
       n - day_before / 24.0 AS rise
FROM ranked WHERE rank <= 10"""

REPLY_THREADS_SQL = f"""
WITH RECURSIVE {SCORED},
walk AS (
  SELECT c.status_id AS root_id, c.status_id, 0 AS depth FROM cls c
  WHERE c.in_reply_to_status_id IS NULL OR c.in_reply_to_status_id NOT IN (SELECT status_id FROM cls)
  UNION ALL
  SELECT w.root_id, c.status_id, w.depth + 1 FROM walk w JOIN cls c ON c.in_reply_to_status_id = w.status_id
)
SELECT w.root_id, CAST(count(*) AS BIGINT) AS statuses, CAST(max(w.depth) AS INTEGER) AS depth,
       CAST(count(DISTINCT c."user".id) AS BIGINT) AS accounts,
       max(c.sentiment) FILTER (WHERE w.depth = 0) AS root_sentiment,
       avg(c.sentiment) FILTER (WHERE w.depth > 0) AS reply_sentiment
FROM walk w JOIN cls c ON c.status_id = w.status_id
GROUP BY w.root_id HAVING count(*) > 1"""

MOOD_DRIVERS_SQL = f"""
WITH {ALL_CTES},
said AS (
  SELECT l.topic, CAST(p.ts AS DATE) AS day, l.sentence
  FROM longest l
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, timestampType FROM topic_records) p
    USING (topic, "partition", "offset")
  WHERE l.topic IN {_CHAT} AND p.timestampType <> -1
),
days AS (SELECT topic, day, count(*) AS n FROM said GROUP BY 1, 2),
used AS (
  SELECT topic, day, token, count(*) AS n
  FROM (SELECT topic, day, unnest(regexp_extract_all(lower(sentence), '{TOKEN_RE}')) AS token FROM said) GROUP BY 1, 2, 3
),
pairs AS (SELECT a.topic, a.day, a.n, b.n AS n_before FROM days a JOIN days b ON b.topic = a.topic AND b.day + 1 = a.day)
SELECT p.topic, p.day, w.token, CAST(w.weight AS INTEGER) AS weight,
       CAST(coalesce(u.n, 0) AS BIGINT) AS uses, CAST(coalesce(b.n, 0) AS BIGINT) AS uses_before,
       w.weight * (coalesce(u.n, 0) / p.n - coalesce(b.n, 0) / p.n_before) AS contribution
FROM pairs p CROSS JOIN weights w
LEFT JOIN used u ON u.topic = p.topic AND u.day = p.day AND u.token = w.token
LEFT JOIN used b ON b.topic = p.topic AND b.day + 1 = p.day AND b.token = w.token
WHERE w.weight <> 0 AND (u.n IS NOT NULL OR b.n IS NOT NULL)"""

PUBLIC_ESCALATIONS_SQL = f"""
WITH {ALL_CTES}, {CURRENT}, {STATUS_CLASS},
support AS (
  SELECT {decoded('p.key')} AS account, p.ts, c."partition" AS part, c."offset" AS off, c.sentiment
  FROM msg_class c
  JOIN (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" AS ts, timestampType FROM topic_records) p
    USING (topic, "partition", "offset")
  WHERE c.topic = 'chat.support' AND p.timestampType <> -1 AND p.key IS NOT NULL
)
SELECT s.status_id, m.account, s.created_at, s.sentiment, CAST(count(*) AS BIGINT) AS messages,
       max(m.ts) AS support_at, arg_max(m.sentiment, (m.ts, m.part, m.off)) AS support_sentiment
FROM cls s JOIN support m
  ON m.account = CAST(s."user".id AS VARCHAR) AND m.ts <= s.created_at AND m.ts >= s.created_at - INTERVAL 24 HOUR
WHERE s.sentiment <= 1 AND s.status = 'ok'
GROUP BY s.status_id, m.account, s.created_at, s.sentiment"""
