"""Reference SQL (DuckDB dialect) stating what the feed jobs return.

The Spark jobs parse each line once against a typed layout; this SQL instead
asks DuckDB's JSON functions about the type of each layout path, so the two
share no parsing code.
"""

# Layout paths that must hold an integer (or null) for a line to parse.
_INT_PATHS = [
    "$.id", "$.user.id", "$.delete.status.id", "$.delete.status.user_id",
    "$.scrub_geo.user_id", "$.scrub_geo.up_to_status_id", "$.limit.track", "$.disconnect.code",
]
# Layout paths that must hold an object (or null).
_OBJECT_PATHS = [
    "$.user", "$.coordinates", "$.entities", "$.delete", "$.delete.status", "$.scrub_geo",
    "$.limit", "$.warning", "$.disconnect",
]
# Layout paths that must hold an array (or null).
_ARRAY_PATHS = [
    "$.coordinates.coordinates", "$.entities.urls", "$.entities.media",
    "$.entities.hashtags", "$.entities.user_mentions",
]

# Layout paths that must hold text (or null), and text fields of list items.
_TEXT_PATHS = ["$.text", "$.user.location", "$.warning.code", "$.warning.message", "$.disconnect.reason"]
_ITEM_TEXTS = {
    "urls": ["expanded_url", "display_url"], "media": ["expanded_url", "display_url"],
    "hashtags": ["text"], "user_mentions": ["screen_name"],
}


def _bad_field() -> str:
    checks = [f"coalesce(json_type(j, '{p}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)" for p in _INT_PATHS]
    checks += [f"coalesce(json_type(j, '{p}') NOT IN ('VARCHAR', 'NULL'), false)" for p in _TEXT_PATHS]
    checks += [
        f"coalesce(list_bool_or(list_transform(json_extract(j, '$.entities.{items}[*]'), "
        f"lambda e: coalesce(json_type(e, '$.{field}') NOT IN ('VARCHAR', 'NULL'), false))), false)"
        for items, fields in _ITEM_TEXTS.items()
        for field in fields
    ]
    checks += [f"coalesce(json_type(j, '{p}') NOT IN ('OBJECT', 'NULL'), false)" for p in _OBJECT_PATHS]
    checks += [f"coalesce(json_type(j, '{p}') NOT IN ('ARRAY', 'NULL'), false)" for p in _ARRAY_PATHS]
    checks += [
        "coalesce(list_bool_or(list_transform(json_extract(j, '$.coordinates.coordinates[*]'), "
        "lambda e: json_type(e) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), false)"
    ]
    for arr in ["urls", "media", "hashtags", "user_mentions"]:
        checks.append(
            f"coalesce(list_bool_or(list_transform(json_extract(j, '$.entities.{arr}[*]'), "
            "lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), false)"
        )
    return "(" + " OR ".join(checks) + ")"


def _present(path: str) -> str:
    return f"coalesce(json_type(j, '{path}') <> 'NULL', false)"


_IS_OBJECT = "(j IS NOT NULL)"

ROUTED = f"""
routed AS (
  SELECT line_id, received_at, value, j,
    CASE WHEN NOT {_IS_OBJECT} THEN 'error'
         WHEN {_bad_field()} THEN 'error'
         WHEN {_present('$.delete')} THEN 'delete'
         WHEN {_present('$.scrub_geo')} THEN 'scrub_geo'
         WHEN {_present('$.limit')} THEN 'limit'
         WHEN {_present('$.warning')} THEN 'warning'
         WHEN {_present('$.disconnect')} THEN 'disconnect'
         WHEN {_present('$.text')} THEN 'status'
         ELSE 'unknown' END AS kind,
    CASE WHEN {_IS_OBJECT} THEN 'bad_field' ELSE 'not_json' END AS reason
  FROM (
    SELECT line_id, received_at, value, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT line_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS v
          FROM feed_lines WHERE value <> 'NO-TWEET')
  )
)"""

FEED_SOURCE_SQL = "SELECT line_id, received_at, value FROM feed_lines"

DROP_IDLE_MARKERS_SQL = "SELECT line_id, received_at, value FROM feed_lines WHERE value IS DISTINCT FROM 'NO-TWEET'"

ROUTE_MESSAGES_SQL = f"WITH {ROUTED} SELECT line_id, kind FROM routed"

FEED_QUARANTINE_SQL = f"WITH {ROUTED} SELECT line_id, received_at, value, reason FROM routed WHERE kind = 'error'"

FEED_HEALTH_REPORT_SQL = f"""
WITH {ROUTED},
all_kinds AS (
  SELECT received_at, kind FROM routed
  UNION ALL SELECT received_at, 'idle' FROM feed_lines WHERE value = 'NO-TWEET'
)
SELECT date_trunc('hour', received_at) AS hour, kind, CAST(count(*) AS BIGINT) AS n
FROM all_kinds GROUP BY 1, 2"""


def _text(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


def _list_of(path: str, field: str) -> str:
    return (
        f"coalesce(list_transform(json_extract(j, '{path}[*]'), "
        f"lambda e: json_extract_string(e, '$.{field}')), [])"
    )


# created_at like 'Mon Mar 02 10:15:03 +0000 2026', as UTC.
_CREATED = (
    "CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), "
    "'(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
    "THEN CAST(try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') "
    "AT TIME ZONE 'UTC' AS TIMESTAMP) END"
)

POINT_OK = (
    "(json_array_length(j, '$.coordinates.coordinates') = 2 "
    "AND json_type(j, '$.coordinates.coordinates[0]') <> 'NULL' "
    "AND json_type(j, '$.coordinates.coordinates[1]') <> 'NULL')"
)

STATUSES = f"""
statuses AS (
  SELECT line_id, received_at,
    CAST(json_extract(j, '$.id') AS BIGINT) AS status_id,
    {_CREATED} AS created_at,
    CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
    {_text('$.user.screen_name')} AS screen_name,
    {_text('$.user.location')} AS location,
    {_text('$.text')} AS text,
    {_text('$.lang')} AS lang,
    TRY_CAST({_text('$.in_reply_to_status_id')} AS BIGINT) AS reply_to,
    CASE WHEN {POINT_OK} THEN CAST(json_extract(j, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN {POINT_OK} THEN CAST(json_extract(j, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
    {_list_of('$.entities.hashtags', 'text')} AS hashtags,
    {_list_of('$.entities.user_mentions', 'screen_name')} AS mentions,
    list_concat({_list_of('$.entities.urls', 'expanded_url')},
                {_list_of('$.entities.media', 'expanded_url')}) AS urls
  FROM routed WHERE kind = 'status'
)"""

PARSE_STATUSES_SQL = f"""
WITH {ROUTED}, {STATUSES}
SELECT line_id, status_id, created_at, user_id, screen_name, location, text, lang, reply_to,
       lon, lat, hashtags, mentions, urls
FROM statuses"""

ARRIVAL_LAG_REPORT_SQL = f"""
WITH {ROUTED}, {STATUSES},
lags AS (
  SELECT date_trunc('hour', received_at) AS hour,
         CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT)
           - CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS lag
  FROM statuses WHERE created_at IS NOT NULL
)
SELECT hour, CAST(count(*) AS BIGINT) AS statuses,
       CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early,
       max(lag) AS max_lag
FROM lags GROUP BY hour"""

FEED_STATUS_DEDUPE_SQL = f"""
WITH {ROUTED}, {STATUSES},
ranked AS (
  SELECT status_id, line_id, received_at,
         count(*) OVER (PARTITION BY status_id) AS deliveries,
         row_number() OVER (PARTITION BY status_id ORDER BY line_id) AS rn
  FROM statuses
)
SELECT status_id, line_id, received_at, CAST(deliveries AS BIGINT) AS deliveries FROM ranked WHERE rn = 1"""

FEED_STATUS_INGEST_SQL = f"""
WITH {ROUTED}
SELECT line_id, kind,
       CAST(CASE kind WHEN 'status' THEN j->>'$.id' WHEN 'delete' THEN j->>'$.delete.status.id'
                      WHEN 'scrub_geo' THEN j->>'$.scrub_geo.up_to_status_id' END AS BIGINT) AS status_id,
       CAST(CASE kind WHEN 'status' THEN j->>'$.user.id' WHEN 'delete' THEN j->>'$.delete.status.user_id'
                      WHEN 'scrub_geo' THEN j->>'$.scrub_geo.user_id' END AS BIGINT) AS user_id
FROM routed"""

FEED_NOTICES_SQL = f"""
WITH {ROUTED}
SELECT line_id, received_at, kind,
       CAST(CASE kind WHEN 'delete' THEN j->>'$.delete.status.id' WHEN 'scrub_geo' THEN j->>'$.scrub_geo.up_to_status_id' END AS BIGINT) AS status_id,
       CAST(CASE kind WHEN 'delete' THEN j->>'$.delete.status.user_id' WHEN 'scrub_geo' THEN j->>'$.scrub_geo.user_id' END AS BIGINT) AS user_id,
       CAST(CASE kind WHEN 'limit' THEN j->>'$.limit.track' END AS BIGINT) AS missed,
       CASE kind WHEN 'warning' THEN j->>'$.warning.code' WHEN 'disconnect' THEN j->>'$.disconnect.code' END AS code,
       CASE kind WHEN 'warning' THEN j->>'$.warning.message' WHEN 'disconnect' THEN j->>'$.disconnect.reason' END AS message
FROM routed WHERE kind IN ('delete', 'scrub_geo', 'limit', 'warning', 'disconnect')"""
