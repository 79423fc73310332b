"""Keyword tracking and bounding-box filters as joins.

Both filters are equi-joins against a small rule side, so that they scale in
the number of statuses and in the number of rules:

* A status's distinct words join on the longest word of each term; the term
  matches when the status holds its other words, too.
* Boxes are exploded to the one-degree cells they touch; a point joins on its
  cell and is then checked exactly against the box edges.

The rule side is broadcast only after its rows and bytes have been measured;
beyond the bounds the join shuffles on the word or cell and adaptive execution
splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions import text as T

# Largest rule table that is broadcast to every task: rows, and bytes as JSON.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64_000_000

# Most versions, terms and boxes together that are matched inside the row.
INLINE_RULES = 1_000
INLINE_LAYOUT = (
    "ARRAY<STRUCT<since: BIGINT, version_id: BIGINT, terms: ARRAY<ARRAY<STRING>>, "
    "boxes: ARRAY<STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>>>>"
)


def maybe_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most so many rows and bytes, else ``df``.

    No more than ``rows + 1`` rows are measured.
    """
    measured = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size")).limit(rows + 1)
    n, found = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    return F.broadcast(df) if n <= rows and found <= size else df


# -- terms ----------------------------------------------------------------------

def term_words(terms: DataFrame, term: str = "term") -> Column:
    """Distinct lower-cased words of a term (empty for blank or punctuation)."""
    return F.array_distinct(T.words(F.col(term)))


def term_lookups(terms: DataFrame, keys: list[str], term: str = "term") -> DataFrame:
    """(keys.., word, others): each term's longest word, and its other words.

    Long words are rare, so few items hold one without matching its term.
    Terms without a word never match and are left out.
    """
    found = terms.select(*keys, term_words(terms, term).alias("_w")).where(F.size("_w") > 0)
    longest = F.array_max(F.transform("_w", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    picked = found.withColumn("word", longest.getField("word"))
    return picked.select(*keys, "word", F.array_except("_w", F.array("word")).alias("others"))


def match_terms(
    items: DataFrame,
    item_keys: list[str],
    words: str,
    lookups: DataFrame,
    term_keys: list[str],
    join_keys: list[str] | None = None,
) -> DataFrame:
    """Pairs (item_keys.., term_keys..) where every word of the term is a word
    of the item.

    ``items`` has distinct ``words`` per row; ``lookups`` comes from
    ``term_lookups``.  ``join_keys`` are extra equality keys present on both
    sides (a rule version, say).  Items meet a term by its longest word only,
    so a common word of a long term causes no joined rows; the other words are
    then looked for in the item itself.
    """
    join_keys = join_keys or []
    exploded = items.select(*item_keys, *join_keys, F.col(words).alias("_all"), F.explode(words).alias("word"))
    met = exploded.join(maybe_broadcast(lookups), [*join_keys, "word"])
    return met.where(F.forall("others", lambda w: F.array_contains("_all", w))).select(*item_keys, *term_keys)


# -- boxes ----------------------------------------------------------------------

# Cell widths in degrees.  A box is cut into cells of the first width that
# leaves at most CELLS_ACROSS of them on each side; wider boxes are one cell.
CELL_WIDTHS = [1, 32]
CELLS_ACROSS = 32


def _cell(degrees: Column, width: int | None) -> Column:
    return F.floor(degrees / width) if width else F.lit(0).cast("bigint")


def box_cells(boxes: DataFrame, keys: list[str]) -> DataFrame:
    """Valid boxes, one row per grid cell they touch (edges included)."""
    valid = boxes.where(S.valid_box(F.col("west"), F.col("south"), F.col("east"), F.col("north")))
    span = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))

    def cells(width: int | None) -> Column:
        lon, lat = (F.sequence(_cell(F.col(a), width), _cell(F.col(b), width)) for a, b in (("west", "east"), ("south", "north")))
        return F.flatten(
            F.transform(lon, lambda x: F.transform(lat, lambda y: F.struct(F.lit(width or 0).alias("w"), x.alias("x"), y.alias("y"))))
        )

    chosen = F.when(span < CELL_WIDTHS[0] * CELLS_ACROSS, cells(CELL_WIDTHS[0]))
    for width in CELL_WIDTHS[1:]:
        chosen = chosen.when(span < width * CELLS_ACROSS, cells(width))
    return valid.select(*keys, "west", "south", "east", "north", F.explode(chosen.otherwise(cells(None))).alias("cell"))


def match_boxes(
    points: DataFrame,
    item_keys: list[str],
    cells: DataFrame,
    box_keys: list[str],
    join_keys: list[str] | None = None,
) -> DataFrame:
    """Pairs (item_keys.., box_keys..) with the point (lon, lat) inside the box.

    Points with a null coordinate never match.
    """
    join_keys = join_keys or []
    located = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        *item_keys, *join_keys, "lon", "lat",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(w or 0).alias("w"), _cell(F.col("lon"), w).alias("x"), _cell(F.col("lat"), w).alias("y"))
                    for w in [*CELL_WIDTHS, None]
                )
            )
        ).alias("cell"),
    )
    joined = located.join(maybe_broadcast(cells), [*join_keys, "cell"])
    return joined.where(
        S.inside(F.col("lon"), F.col("lat"), F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    ).select(*item_keys, *box_keys)


# -- versioned rules ------------------------------------------------------------

def version_terms(versions: DataFrame) -> DataFrame:
    """Lookup words of every term of every rule version, by version_id and term_pos."""
    rows = versions.select(
        "version_id",
        F.posexplode(F.coalesce(F.col("terms"), F.array().cast("array<string>"))).alias("term_pos", "term"),
    )
    return term_lookups(rows, ["version_id", "term_pos"])


def version_cells(versions: DataFrame) -> DataFrame:
    """Grid cells of every valid box of every rule version (null lists are empty)."""
    rows = versions.select("version_id", F.posexplode(F.col("boxes")).alias("box_pos", "b")).select(
        "version_id", "box_pos", "b.west", "b.south", "b.east", "b.north"
    )
    return box_cells(rows, ["version_id", "box_pos"])


def match_rule_versions(items: DataFrame, item_keys: list[str], versions: DataFrame) -> DataFrame:
    """(item_keys.., version_id, by_term, by_box) for items kept by their version.

    ``items`` carries ``version_id`` (the version in force for the item),
    distinct ``words`` and a point ``lon``/``lat``.  An item is kept when a
    term of its version matches or its point lies in a valid box of it.
    """
    keyed = items.select(*item_keys, "version_id")
    by_term = (
        match_terms(items, item_keys, "words", version_terms(versions), ["term_pos"], join_keys=["version_id"])
        .select(*item_keys).distinct().withColumn("by_term", F.lit(True))
    )
    by_box = (
        match_boxes(items, item_keys, version_cells(versions), ["box_pos"], join_keys=["version_id"])
        .select(*item_keys).distinct().withColumn("by_box", F.lit(True))
    )
    return (
        keyed.join(by_term, item_keys, "left")
        .join(by_box, item_keys, "left")
        .select(
            *item_keys, "version_id",
            F.coalesce(F.col("by_term"), F.lit(False)).alias("by_term"),
            F.coalesce(F.col("by_box"), F.lit(False)).alias("by_box"),
        )
        .where(F.col("by_term") | F.col("by_box"))
    )


def inline_rules(versions: DataFrame, second: Column, bound: int = INLINE_RULES) -> Column | None:
    """The rule version in force at ``second`` if one of its rules keeps the item, as a list of one or none.

    All rules become one literal, so items meet them without a join.  Returns
    None when there are more than ``bound`` versions, terms and boxes
    together, or when a version has several rows; use ``match_rule_versions``
    then.  Items have distinct ``words`` and a point ``lon``/``lat``;
    ``second`` is in whole seconds since 1970.
    """
    terms = F.transform(F.coalesce("terms", F.array().cast("array<string>")), lambda t: F.array_distinct(T.words(t)))
    boxes = F.filter("boxes", lambda b: S.valid_box(b.west, b.south, b.east, b.north))
    since = F.unix_micros("effective_from").alias("since")
    rule = F.struct(since, "version_id", F.filter(terms, lambda words: F.size(words) > 0).alias("terms"), boxes.alias("boxes"))
    size = F.lit(1) + F.coalesce(F.array_size("terms"), F.lit(0)) + F.coalesce(F.array_size("boxes"), F.lit(0))
    # One bounded fetch: a version that is too large by itself comes without its rules.
    found = versions.select(since, "version_id", size.alias("size"), F.when(size <= bound, F.to_json(rule)).alias("rule"))
    rows = found.limit(bound + 1).collect()
    if sum(r["size"] for r in rows) > bound or len({r["version_id"] for r in rows}) < len(rows):
        return None
    dated = (r for r in rows if r["since"] is not None)
    rows = sorted(dated, key=lambda r: (r["since"], r["version_id"] is not None, r["version_id"]), reverse=True)
    latest_first = F.from_json(F.lit(f"[{','.join(r['rule'] for r in rows)}]"), INLINE_LAYOUT)
    in_force = F.slice(F.filter(latest_first, lambda r: r.since <= second * 1_000_000), 1, 1)

    def keeps(rule: Column) -> Column:
        by_term = F.exists(rule.terms, lambda words: F.forall(words, lambda w: F.array_contains("words", w)))
        by_box = F.exists(rule.boxes, lambda b: S.inside(F.col("lon"), F.col("lat"), b.west, b.south, b.east, b.north))
        return rule.version_id.isNotNull() & (F.coalesce(by_term, F.lit(False)) | F.coalesce(by_box, F.lit(False)))

    return F.transform(F.filter(in_force, keeps), lambda r: r.version_id)
