"""Reference SQL (DuckDB dialect) for the archive maintenance jobs."""

from moodstream.plans.archive_sql import CURRENT, POINT
from moodstream.plans.feed_sql import ROUTED, STATUSES

STATUS_ARCHIVE_UPSERT_SQL = f"""
WITH {ROUTED}, {STATUSES},
versions AS (
  SELECT status_id, 'archive' AS source, ingested_at AS version_at, 0 AS src, -1 AS line_id,
         "user".id AS user_id, text
  FROM status_archive
  UNION ALL
  SELECT status_id, 'feed', received_at, 1, line_id, user_id, text FROM statuses WHERE status_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY version_at DESC, src DESC, line_id DESC) AS rn
  FROM versions
)
SELECT status_id, source, version_at, user_id, text FROM ranked WHERE rn = 1"""

APPLY_DELETE_NOTICES_SQL = f"""
WITH {ROUTED}, {CURRENT},
deleted AS (SELECT CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS status_id FROM routed WHERE kind = 'delete')
SELECT status_id, ingested_at FROM cur
WHERE status_id NOT IN (SELECT status_id FROM deleted WHERE status_id IS NOT NULL)"""

APPLY_GEO_SCRUBS_SQL = f"""
WITH {ROUTED}, {CURRENT},
notices AS (
  SELECT CAST(json_extract(j, '$.scrub_geo.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(j, '$.scrub_geo.up_to_status_id') AS BIGINT) AS up_to
  FROM routed WHERE kind = 'scrub_geo'
),
pts AS (
  SELECT status_id, "user".id AS user_id, {POINT},
         EXISTS (SELECT 1 FROM notices n WHERE n.user_id = cur."user".id AND n.up_to >= cur.status_id) AS scrubbed
  FROM cur
)
SELECT status_id, user_id, CASE WHEN scrubbed THEN NULL ELSE lon END AS lon,
       CASE WHEN scrubbed THEN NULL ELSE lat END AS lat, scrubbed
FROM pts"""

ARCHIVE_SYNC_SQL = f"""
WITH {ROUTED}, {STATUSES},
versions AS (
  SELECT status_id, ingested_at AS version_at, -1 AS line_id, created_at, "user".id AS user_id, "user".screen_name AS screen_name,
         text, lang, in_reply_to_status_id AS reply_to, {POINT}
  FROM status_archive
  UNION ALL
  SELECT status_id, received_at, line_id, created_at, user_id, screen_name, text, lang, reply_to, lon, lat
  FROM statuses WHERE status_id IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY version_at DESC, line_id DESC) AS rn FROM versions),
deleted AS (SELECT CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS id FROM routed WHERE kind = 'delete'),
notices AS (
  SELECT CAST(json_extract(j, '$.scrub_geo.user_id') AS BIGINT) AS id,
         CAST(json_extract(j, '$.scrub_geo.up_to_status_id') AS BIGINT) AS up_to
  FROM routed WHERE kind = 'scrub_geo'
),
kept AS (
  SELECT *, EXISTS (SELECT 1 FROM notices n WHERE n.id = r.user_id AND n.up_to >= r.status_id) AS scrubbed
  FROM ranked r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM deleted d WHERE d.id = r.status_id)
)
SELECT status_id, version_at, created_at, user_id, screen_name, text, lang, reply_to,
       CASE WHEN NOT scrubbed THEN lon END AS lon, CASE WHEN NOT scrubbed THEN lat END AS lat
FROM kept"""
