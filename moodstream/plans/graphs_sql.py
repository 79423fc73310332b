"""Reference SQL (DuckDB dialect) for the hashtag components: reachability by
a recursive query over every pair of tags sharing a status."""

from moodstream.plans.archive_sql import CURRENT

_TAGS = f"""
{CURRENT},
st AS (
  SELECT status_id, unnest(list_distinct(list_filter(
           list_transform(coalesce(entities.hashtags, []), lambda e: lower(e.text)),
           lambda x: x IS NOT NULL AND x <> ''))) AS tag
  FROM cur
)"""

HASHTAG_COOCCURRENCE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TAGS},
link AS (SELECT DISTINCT x.tag AS a, y.tag AS b FROM st x JOIN st y USING (status_id)),
reach(tag, other) AS (
  SELECT a, b FROM link
  UNION
  SELECT r.tag, l.b FROM reach r JOIN link l ON r.other = l.a
),
comp AS (SELECT tag, min(other) AS component FROM reach GROUP BY tag)
SELECT tag AS hashtag, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp"""

# Distinct author -> mentioned-name edges and all nodes, for checking PageRank.
MENTION_EDGES_SQL = f"""
WITH {CURRENT},
live AS (SELECT * FROM cur WHERE "user" IS NOT NULL),
pairs AS (
  SELECT lower("user".screen_name) AS src, unnest(list_distinct(list_filter(
           list_transform(coalesce(entities.user_mentions, []), lambda e: lower(e.screen_name)),
           lambda x: x IS NOT NULL AND x <> ''))) AS dst
  FROM live
)
SELECT DISTINCT src, dst FROM pairs WHERE src IS NOT NULL AND src <> dst"""

MENTION_NODES_SQL = f"""
WITH {CURRENT},
live AS (SELECT * FROM cur WHERE "user" IS NOT NULL)
SELECT lower("user".screen_name) AS name FROM live WHERE "user".screen_name IS NOT NULL
UNION
SELECT unnest(list_filter(list_transform(coalesce(entities.user_mentions, []), lambda e: lower(e.screen_name)),
                          lambda x: x IS NOT NULL AND x <> '')) FROM live"""
