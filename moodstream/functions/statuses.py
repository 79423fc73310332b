"""Status feed lines: the JSON layout, message kinds and status fields.

A feed line is read once with ``from_json`` against the status layout.  The
layout names every field a job uses; a field of the wrong type (a string id,
a struct given as text) marks the whole line as corrupt, as does text that is
not one JSON object.  Everything here maps Columns to Columns, so the same
expressions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodstream.functions import text as T

IDLE_MARKER = "NO-TWEET"

CORRUPT = "_corrupt"

_URL = "STRUCT<expanded_url: STRING, display_url: STRING>"

# Fields whose type decides whether a line parses: ids, user_id,
# up_to_status_id, track and disconnect.code are integers.  created_at, lang,
# screen_name and in_reply_to_status_id are read as text so that they never
# make a line corrupt; the reply id is cast afterwards.
STATUS_LAYOUT = (
    "id BIGINT, text STRING, created_at STRING, lang STRING, in_reply_to_status_id STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING, location: STRING>, "
    "coordinates STRUCT<coordinates: ARRAY<DOUBLE>>, "
    f"entities STRUCT<urls: ARRAY<{_URL}>, media: ARRAY<{_URL}>, "
    "hashtags: ARRAY<STRUCT<text: STRING>>, user_mentions: ARRAY<STRUCT<screen_name: STRING>>>, "
    "delete STRUCT<status: STRUCT<id: BIGINT, user_id: BIGINT>>, "
    "scrub_geo STRUCT<user_id: BIGINT, up_to_status_id: BIGINT>, "
    "limit STRUCT<track: BIGINT>, "
    "warning STRUCT<code: STRING, message: STRING>, "
    "disconnect STRUCT<code: BIGINT, reason: STRING>, "
    f"{CORRUPT} STRING"
)

# Text fields of the layout, by path, and those of list items.
TEXT_FIELDS = ["text", "user.location", "warning.code", "warning.message", "disconnect.reason"]
ITEM_TEXTS = {
    "urls": ["expanded_url", "display_url"],
    "media": ["expanded_url", "display_url"],
    "hashtags": ["text"],
    "user_mentions": ["screen_name"],
}
TEXT_NAMES = "|".join(sorted({p.split(".")[-1] for p in TEXT_FIELDS} | {n for names in ITEM_TEXTS.values() for n in names}))
_ITEMS = ", ".join(f"{items}: ARRAY<STRUCT<{', '.join(f'{n}: VARIANT' for n in names)}>>" for items, names in ITEM_TEXTS.items())
# The same fields with whatever they hold.
TEXT_LAYOUT = (
    "text VARIANT, user STRUCT<location: VARIANT>, warning STRUCT<code: VARIANT, message: VARIANT>, "
    f"disconnect STRUCT<reason: VARIANT>, entities STRUCT<{_ITEMS}>"
)

# Strict JSON: no single quotes, no NaN/Infinity, no unquoted names.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

# Message kinds, in the order they are tested.
NOTICE_KINDS = ["delete", "scrub_geo", "limit", "warning", "disconnect"]
KINDS = ["error", *NOTICE_KINDS, "status", "unknown"]

_JSON_WS = " \t\r\n"

WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"


def is_idle(value: Column) -> Column:
    """True for the idle marker: exactly ``NO-TWEET``, case and spaces kept."""
    return value == F.lit(IDLE_MARKER)


def parse_line(value: Column) -> Column:
    """The line as a STRUCT of the status layout (null for blank input)."""
    return F.from_json(value, STATUS_LAYOUT, JSON_OPTIONS)


def _braced(value: Column) -> Column:
    trimmed = F.btrim(value, F.lit(_JSON_WS))
    return trimmed.startswith("{") & trimmed.endswith("}")


def _one_value(value: Column) -> Column:
    """False when anything follows the first JSON value of the line."""
    return F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1


def _no_string(value: Column) -> Column:
    """True for a variant that is a number, truth value, list or object."""
    return ~F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")


def _text_is_no_string(value: Column) -> Column:
    """True when a text field of the layout is a number, truth value, list or object.

    Such values read as text would pass for strings.  Only lines where one of
    the names is followed by something else than a quote or null are parsed
    for the types behind them.
    """
    typed = F.from_json(value, TEXT_LAYOUT, JSON_OPTIONS)
    wrong = F.lit(False)
    for path in TEXT_FIELDS:
        field = typed
        for name in path.split("."):
            field = field.getField(name)
        wrong = wrong | _no_string(field)
    for items, names in ITEM_TEXTS.items():
        found = typed.getField("entities").getField(items)
        for name in names:
            texts = F.transform(found, lambda e: e.getField(name))
            wrong = wrong | F.coalesce(F.exists(texts, _no_string), F.lit(False))
    return F.when(F.regexp_like(value, F.lit(rf'"({TEXT_NAMES})"\s*:\s*[^"n\s]')), wrong).otherwise(F.lit(False))


def is_error(value: Column, parsed: Column) -> Column:
    """Not one JSON object, or a layout field of the wrong type."""
    return (
        parsed.isNull()
        | parsed.getField(CORRUPT).isNotNull()
        | ~_braced(value)
        | ~F.coalesce(_one_value(value), F.lit(False))
        | _text_is_no_string(value)
    )


def subject(kind_: Column, parsed: Column) -> list[Column]:
    """Ids of the status and the user that a line is about, by its kind."""
    deleted, scrubbed = parsed.getField("delete").getField("status"), parsed.getField("scrub_geo")
    status_id = (
        F.when(kind_ == "status", parsed.getField("id"))
        .when(kind_ == "delete", deleted.getField("id"))
        .when(kind_ == "scrub_geo", scrubbed.getField("up_to_status_id"))
    )
    user_id = (
        F.when(kind_ == "status", parsed.getField("user").getField("id"))
        .when(kind_ == "delete", deleted.getField("user_id"))
        .when(kind_ == "scrub_geo", scrubbed.getField("user_id"))
    )
    return [status_id.alias("subject_id"), user_id.alias("subject_user_id")]


def kind(value: Column, parsed: Column) -> Column:
    """Message kind of a non-idle line; exactly one per line."""
    expr = F.when(is_error(value, parsed), F.lit("error"))
    for k in NOTICE_KINDS:
        expr = expr.when(parsed.getField(k).isNotNull(), F.lit(k))
    return expr.when(parsed.getField("text").isNotNull(), F.lit("status")).otherwise(
        F.lit("unknown")
    )


def error_reason(value: Column) -> Column:
    """``bad_field`` when the error line is one JSON object, else ``not_json``."""
    return F.when(
        _braced(value) & _one_value(value) & F.json_object_keys(value).isNotNull(), F.lit("bad_field")
    ).otherwise(F.lit("not_json"))


def feed_time(created_at: Column) -> Column:
    """Parse ``Mon Mar 02 10:15:03 +0000 2026`` to a timestamp; null if malformed."""
    well_formed = F.regexp_like(
        created_at, F.lit(rf"^({WEEKDAYS}) [A-Z][a-z]{{2}} \d{{2}} \d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}} \d{{4}}$")
    )
    return F.when(
        well_formed,
        F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def point_lon(coords: Column) -> Column:
    """First element of ``[lon, lat]`` when the array is exactly two non-null numbers."""
    return F.when(_two_numbers(coords), coords.getItem(0))


def point_lat(coords: Column) -> Column:
    return F.when(_two_numbers(coords), coords.getItem(1))


def _two_numbers(coords: Column) -> Column:
    return (
        (F.size(coords) == 2)
        & coords.getItem(0).isNotNull()
        & coords.getItem(1).isNotNull()
    )


def urls(entities: Column) -> Column:
    """expanded_url of every urls item, then of every media item; [] if absent."""
    def exp(items: Column) -> Column:
        return F.coalesce(
            F.transform(items, lambda u: u.getField("expanded_url")),
            F.array().cast("array<string>"),
        )

    return F.concat(exp(entities.getField("urls")), exp(entities.getField("media")))


def hashtag_texts(entities: Column) -> Column:
    """Hashtag texts in input order, case kept; [] if absent."""
    return F.coalesce(
        F.transform(entities.getField("hashtags"), lambda h: h.getField("text")),
        F.array().cast("array<string>"),
    )


def mention_names(entities: Column) -> Column:
    """Mentioned screen names in input order, case kept; [] if absent."""
    return F.coalesce(
        F.transform(entities.getField("user_mentions"), lambda m: m.getField("screen_name")),
        F.array().cast("array<string>"),
    )


def lower_distinct(values: Column) -> Column:
    """Distinct lower-cased non-empty values of an array (null array -> [])."""
    lowered = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.lower(v))
    return F.array_distinct(F.filter(lowered, lambda v: v.isNotNull() & (v != "")))


def match_words(text: Column, entities: Column) -> Column:
    """Distinct lower-cased words of a status: its text, the expanded and
    display URL of every link and media item, hashtags and mentioned names."""
    def item_words(items: Column, fields: list[str]) -> Column:
        parts = F.transform(
            F.coalesce(items, F.array()),
            lambda it: F.concat_ws(" ", *[it.getField(f) for f in fields]),
        )
        return T.words(F.array_join(parts, " "))

    all_words = F.concat(
        F.coalesce(T.words(text), F.array().cast("array<string>")),
        item_words(entities.getField("urls"), ["expanded_url", "display_url"]),
        item_words(entities.getField("media"), ["expanded_url", "display_url"]),
        item_words(entities.getField("hashtags"), ["text"]),
        item_words(entities.getField("user_mentions"), ["screen_name"]),
    )
    return F.array_distinct(all_words)


def valid_box(west: Column, south: Column, east: Column, north: Column) -> Column:
    return (west <= east) & (south <= north)


def inside(lon: Column, lat: Column, west: Column, south: Column, east: Column, north: Column) -> Column:
    """Edges included; no wrap-around (a region across 180 is two boxes)."""
    return lon.between(west, east) & lat.between(south, north)
