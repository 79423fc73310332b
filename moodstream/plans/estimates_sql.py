"""Reference SQL (DuckDB dialect) for the exact parts of the estimate jobs."""

from moodstream.plans.archive_sql import CURRENT, STATUS_CLASS
from moodstream.plans.chat_sql import WEIGHTS

# Tags with at least 0.75% of all (status, tag) pairs, with exact counts.
APPROX_TOP_HASHTAGS_SQL = f"""
WITH {CURRENT},
tags AS (
  SELECT unnest(list_distinct(list_filter(
           list_transform(coalesce(entities.hashtags, []), lambda e: lower(e.text)),
           lambda x: x IS NOT NULL AND x <> ''))) AS hashtag
  FROM cur
),
counts AS (SELECT hashtag, count(*) AS n FROM tags GROUP BY hashtag)
SELECT hashtag, CAST(n AS DOUBLE) AS est_count FROM counts
WHERE n >= (SELECT sum(n) FROM counts) * 0.0075"""

LEXICON_ACCURACY_REPORT_SQL = f"""
WITH cur AS (
  SELECT sentence_id AS status_id, any_value(text) AS text, any_value(label) AS label
  FROM labelled_sentences GROUP BY sentence_id
  HAVING any_value(text) IS NOT NULL AND any_value(label) BETWEEN 0 AND 4
), {WEIGHTS}, {STATUS_CLASS}
SELECT CAST(a.x AS INTEGER) AS label, CAST(b.x AS INTEGER) AS predicted,
       CAST((SELECT count(*) FROM cls WHERE cls.label = a.x AND cls.sentiment = b.x) AS BIGINT) AS n
FROM range(5) a(x), range(5) b(x)"""
