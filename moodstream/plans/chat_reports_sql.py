"""Reference SQL (DuckDB dialect) for the chat-log reports.

Built on the message CTEs of ``chat_sql`` (one row per log position with its
class); the running maximum of late records is a plain window over each whole
partition here, where the Spark job cuts partitions into chunks.
"""

from moodstream.plans.chat_sql import ALL_CTES, MESSAGES, TOKEN_RE, WEIGHTS, decoded

_CHAT = "('chat.public', 'chat.public.eu', 'chat.support')"

_PROFILE = """CAST(count(*) AS BIGINT) AS messages, avg(sentiment) AS mean_sentiment,
       CAST(count(*) FILTER (WHERE sentiment IN (0, 1)) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment IN (3, 4)) AS BIGINT) AS positive"""

SENTIMENT_BY_TOPIC_SQL = f"""
WITH {ALL_CTES}
SELECT t.topic, CAST(k.x AS INTEGER) AS sentiment,
       CAST((SELECT count(*) FROM msg_class c WHERE c.topic = t.topic AND c.sentiment = k.x) AS BIGINT) AS n
FROM (SELECT DISTINCT topic FROM msg_class) t, range(5) k(x)"""

SENTIMENT_BY_ACCOUNT_SQL = f"""
WITH {ALL_CTES}
SELECT {decoded('key')} AS account, {_PROFILE}
FROM msg_class GROUP BY 1"""

_CHAT_TOKENS = f"""
{MESSAGES},
toks AS (
  SELECT topic, "partition", "offset", unnest(regexp_extract_all(lower(text), '{TOKEN_RE}')) AS token
  FROM msgs WHERE topic IN {_CHAT}
)"""

WORD_COUNT_SQL = f"""
WITH {_CHAT_TOKENS}
SELECT token, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT (topic, "partition", "offset")) AS BIGINT) AS messages
FROM toks GROUP BY token"""

TOP_TOKENS_PER_CLASS_SQL = f"""
WITH {ALL_CTES},
ctoks AS (
  SELECT sentiment, unnest(regexp_extract_all(lower(text), '{TOKEN_RE}')) AS token
  FROM msg_class WHERE topic IN {_CHAT}
),
counts AS (SELECT sentiment, token, count(*) AS n FROM ctoks GROUP BY 1, 2),
token_ranks AS (
  SELECT sentiment, token, n, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, token) AS rank
  FROM counts
)
SELECT sentiment, CAST(rank AS INTEGER) AS rank, token, CAST(n AS BIGINT) AS n FROM token_ranks WHERE rank <= 20"""

LEXICON_COVERAGE_SQL = f"""
WITH {MESSAGES}, {WEIGHTS},
per AS (
  SELECT m.topic, m."partition", m."offset",
         len(coalesce(regexp_extract_all(lower(m.text), '{TOKEN_RE}'), [])) AS tokens,
         (SELECT count(*) FROM (SELECT unnest(regexp_extract_all(lower(m.text), '{TOKEN_RE}')) AS token) t
          WHERE t.token IN (SELECT token FROM weights)) AS matched
  FROM msgs m
)
SELECT topic, CAST(count(*) AS BIGINT) AS messages, CAST(sum(tokens) AS BIGINT) AS tokens,
       CAST(sum(matched) AS BIGINT) AS matched,
       CASE WHEN sum(tokens) > 0 THEN sum(matched) / sum(tokens) END AS coverage,
       CAST(count(*) FILTER (WHERE tokens > 0 AND matched = 0) AS BIGINT) AS unscored
FROM per GROUP BY topic"""

OFFSET_COVERAGE_AUDIT_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT "offset") AS BIGINT) AS positions,
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS gaps,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS repeats
FROM topic_records GROUP BY topic, "partition\""""

LATE_RECORD_REPORT_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records WHERE timestampType <> -1
),
ahead AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM pos
)
SELECT topic, "partition", "offset", "timestamp", ahead - epoch_us("timestamp") AS lateness_us
FROM ahead WHERE ahead - epoch_us("timestamp") > 300000000"""

HOURLY_SENTIMENT_TREND_SQL = f"""
WITH {ALL_CTES},
timed AS (
  SELECT c.topic, date_trunc('hour', p.ts) AS hour, c.sentiment
  FROM msg_class c
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, timestampType FROM topic_records) p
    USING (topic, "partition", "offset")
  WHERE c.topic IN {_CHAT} AND p.timestampType <> -1
)
SELECT topic, hour, {_PROFILE} FROM timed GROUP BY topic, hour"""
