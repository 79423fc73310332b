"""Jobs over the status archive (``status_archive``) and the rule tables.

Most jobs start from the *current* statuses: one row per ``status_id``, the
version with the latest ``ingested_at``.  That reduction is the one shuffle
of a job; it is keyed by ``status_id``, so later steps keyed by the status
(term and box matching, per-status aggregation) reuse its partitioning.
Only the columns a job needs are carried through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions.sentiment import Lexicon
from moodstream.operators import filters as FL
from moodstream.operators.cover import greedy_cover
from moodstream.operators.counts import N_CLASSES
from moodstream.operators.scoring import score_messages
from moodstream.session import fresh_dir
from moodstream.sources.tables import table


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "status_archive")


def lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    return Lexicon.from_table(table(spark, base_dir, "lexicon"))


def current(statuses: DataFrame, columns: list[str]) -> DataFrame:
    """One row per status_id: ``columns`` of the latest-ingested version.

    Versions of one status with the same ``ingested_at`` are copies, so
    ``max_by`` is deterministic.
    """
    payload = [c for c in columns if c != "status_id"]
    if not payload:
        return statuses.select("status_id").distinct()
    return (
        statuses.groupBy("status_id")
        .agg(F.max_by(F.struct(*payload), F.col("ingested_at")).alias("_v"))
        .select("status_id", *[F.col(f"_v.{c}").alias(c) for c in payload])
    )


def current_statuses(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return current(archive(spark, base_dir), columns)


def with_point(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from ``coordinates`` (null unless exactly two numbers)."""
    coords = F.col("coordinates").getField("coordinates")
    return df.withColumn("lon", S.point_lon(coords)).withColumn("lat", S.point_lat(coords))


def with_words(df: DataFrame) -> DataFrame:
    """Add ``words``: distinct lower-cased words of text and entity fields."""
    return df.withColumn("words", S.match_words(F.col("text"), F.col("entities")))


def scored_current(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Current statuses with ``sentiment`` (0 for null or blank text) and ``status``."""
    cols = list(dict.fromkeys(["text", *columns]))
    cur = current_statuses(spark, base_dir, cols)
    return score_messages(cur, lexicon(spark, base_dir))


def scored_located(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statuses that have a point, with ``lon``, ``lat`` and ``sentiment``."""
    cur = with_point(current_statuses(spark, base_dir, ["text", "coordinates"])).where("lon IS NOT NULL")
    return score_messages(cur, lexicon(spark, base_dir))


def _terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.term_lookups(table(spark, base_dir, "watch_terms"), ["term_id"])


def _box_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.box_cells(table(spark, base_dir, "geo_boxes"), ["box_id"])


def dense_classes(sparse: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Five rows per group of ``groups`` (key, sentiment, n) with 0 for absent classes."""
    grid = groups.select(key, F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1))).alias("sentiment"))
    return grid.join(sparse, [key, "sentiment"], "left").select(
        key, "sentiment", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _profile() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.count(F.when(F.col("sentiment") <= 1, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") >= 3, 1)).alias("positive"),
    ]


# -- filters ------------------------------------------------------------------

def track_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statuses matched by a watch term, with the matching term ids."""
    cur = with_words(current_statuses(spark, base_dir, ["text", "entities"]))
    pairs = FL.match_terms(cur, ["status_id"], "words", _terms(spark, base_dir), ["term_id"])
    return pairs.groupBy("status_id").agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))


def tracking_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch terms in the order in which each adds the most statuses that no earlier one matches."""
    cur = with_words(current_statuses(spark, base_dir, ["text", "entities"]))
    pairs = FL.match_terms(cur, ["status_id"], "words", _terms(spark, base_dir), ["term_id"])
    folder = f"{fresh_dir(spark, 'tracking_plan')}/pairs"
    pairs.write.parquet(folder)
    pairs, rows, covered = spark.read.parquet(folder), [], 0
    for rank, (term_id, added) in enumerate(greedy_cover(spark, pairs), 1):
        covered += added
        rows.append((rank, term_id, added, covered))
    picks = spark.createDataFrame(rows, "rank INT, term_id BIGINT, added BIGINT, covered BIGINT")
    matches = pairs.groupBy("term_id").agg(F.count(F.lit(1)).alias("matches"))
    terms = table(spark, base_dir, "watch_terms").select("term_id", "term")
    return picks.join(matches, "term_id").join(terms, "term_id").select("rank", "term_id", "term", "matches", "added", "covered")


def within_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statuses whose point lies in a valid box, with the box ids."""
    cur = with_point(current_statuses(spark, base_dir, ["coordinates"]))
    pairs = FL.match_boxes(cur, ["status_id", "lon", "lat"], _box_cells(spark, base_dir), ["box_id"])
    return pairs.groupBy("status_id", "lon", "lat").agg(
        F.array_sort(F.collect_set("box_id")).alias("box_ids")
    )


INLINE_VERSIONS = 1_000


def rule_version_at(versions: DataFrame, created_at: Column, bound: int = INLINE_VERSIONS) -> Column | None:
    """version_id in force at ``created_at``: greatest effective_from not after
    it, then greatest version_id, as a CASE chain over the inlined history.

    Returns None when the history has more than ``bound`` versions (it is
    fetched with a bounded limit); use ``with_rule_version`` then.
    """
    rows = (
        versions.select("effective_from", "version_id")
        .orderBy("effective_from", "version_id")
        .limit(bound + 1)
        .collect()
    )
    if len(rows) > bound:
        return None
    if not rows:
        return F.lit(None).cast("bigint")
    expr = F.when(F.lit(False), F.lit(None).cast("bigint"))
    for r in reversed(rows):
        expr = expr.when(created_at >= F.lit(r["effective_from"]), F.lit(r["version_id"]))
    return expr


def with_rule_version(
    items: DataFrame, ts: Column, versions: DataFrame, inline_bound: int = INLINE_VERSIONS
) -> DataFrame:
    """Items with ``version_id``, the rule version in force at ``ts``; items
    before the first version are dropped.

    A short history is inlined (``rule_version_at``).  A long one is joined:
    each version's interval [effective_from, next effective_from) is cut into
    the days it covers within the items' time range, items join on their day,
    and the exact interval test picks the one version.  Versions sharing an
    effective_from get empty intervals except the greatest version_id.
    """
    inline = rule_version_at(versions, ts, inline_bound)
    if inline is not None:
        return items.withColumn("version_id", inline).where(F.col("version_id").isNotNull())
    staged = items.withColumn("_ts", ts)
    # Days are taken in the session's time zone, which can differ from the driver's.
    lo, hi = staged.agg(F.min(F.to_date("_ts")), F.max(F.to_date("_ts"))).first()
    if lo is None:
        return staged.drop("_ts").withColumn("version_id", F.lit(None).cast("bigint")).limit(0)
    order = Window.orderBy("effective_from", "version_id")
    intervals = versions.select(
        "version_id", "effective_from", F.lead("effective_from").over(order).alias("next_from")
    ).where(F.col("next_from").isNull() | (F.col("next_from") > F.col("effective_from")))
    first_day = F.greatest(F.to_date("effective_from"), F.lit(lo))
    last_day = F.least(F.coalesce(F.to_date("next_from"), F.lit(hi)), F.lit(hi))
    days = intervals.where(first_day <= last_day).select(
        "version_id", "effective_from", "next_from", F.explode(F.sequence(first_day, last_day)).alias("_day")
    )
    joined = staged.withColumn("_day", F.to_date("_ts")).join(days, "_day")
    return joined.where(
        (F.col("_ts") >= F.col("effective_from")) & (F.col("next_from").isNull() | (F.col("_ts") < F.col("next_from")))
    ).drop("_ts", "_day", "effective_from", "next_from")


def track_or_locate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses kept by the terms or boxes of the rule version in force at their creation."""
    versions = table(spark, base_dir, "rule_versions")
    cur = current_statuses(spark, base_dir, ["created_at", "text", "entities", "coordinates"])
    cur = with_rule_version(with_point(with_words(cur)), F.col("created_at"), versions)

    return FL.match_rule_versions(cur, ["status_id"], versions)


# -- sentiment reports --------------------------------------------------------

def term_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-class histogram of the current statuses each watch term matches."""
    cur = with_words(scored_current(spark, base_dir, ["entities"]))
    terms = _terms(spark, base_dir)
    pairs = FL.match_terms(cur, ["status_id", "sentiment"], "words", terms, ["term_id"])
    sparse = pairs.groupBy("term_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return dense_classes(sparse, terms.select("term_id").distinct(), "term_id")


def box_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-class histogram of the current statuses inside each valid box."""
    cur = scored_located(spark, base_dir)
    cells = _box_cells(spark, base_dir)
    pairs = FL.match_boxes(cur, ["status_id", "sentiment"], cells, ["box_id"])
    sparse = pairs.groupBy("box_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return dense_classes(sparse, cells.select("box_id").distinct(), "box_id")


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lower-cased entity hashtag: statuses carrying it and their sentiment."""
    cur = scored_current(spark, base_dir, ["entities"])
    tags = cur.select("sentiment", F.explode(S.lower_distinct(S.hashtag_texts(F.col("entities")))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(*_profile())


def mention_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lower-cased mentioned name: statuses mentioning it and their sentiment."""
    cur = scored_current(spark, base_dir, ["entities"])
    names = cur.select("sentiment", F.explode(S.lower_distinct(S.mention_names(F.col("entities")))).alias("screen_name"))
    return names.groupBy("screen_name").agg(*_profile())


def sentiment_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-class histogram per declared language."""
    cur = scored_current(spark, base_dir, ["lang"])
    sparse = cur.groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return dense_classes(sparse, sparse.select("lang").distinct(), "lang")


def geo_cell_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses and sentiment per one-degree cell of valid points."""
    cur = scored_located(spark, base_dir)
    located = cur.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)).select(
        F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat"), "sentiment")
    return located.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.count(F.when(F.col("sentiment") <= 1, 1)).alias("negative"),
    )


def reply_sentiment_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """25 rows: parent class x reply class, counting replies to current statuses.

    Replies are counted by parent and class before the join, so a status with
    very many replies takes five rows to its task and not one for each.
    """
    cur = scored_current(spark, base_dir, ["in_reply_to_status_id"])
    parents = cur.select(F.col("status_id").alias("parent_id"), F.col("sentiment").alias("parent_sentiment"))
    replies = cur.where(F.col("in_reply_to_status_id").isNotNull()).select(
        F.col("in_reply_to_status_id").alias("parent_id"), F.col("sentiment").alias("reply_sentiment"))
    counted = replies.groupBy("parent_id", "reply_sentiment").agg(F.count(F.lit(1)).alias("n"))
    sparse = counted.join(parents, "parent_id").groupBy("parent_sentiment", "reply_sentiment").agg(F.sum("n").alias("n"))
    grid = spark.range(N_CLASSES * N_CLASSES).select(
        (F.col("id") / N_CLASSES).cast("int").alias("parent_sentiment"),
        (F.col("id") % N_CLASSES).cast("int").alias("reply_sentiment"),
    )
    return grid.join(sparse, ["parent_sentiment", "reply_sentiment"], "left").select(
        "parent_sentiment", "reply_sentiment", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def scored_status_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every current status once and (over)write the table of results."""
    out_dir = out_dir or fresh_dir(spark, "scored_status_table")
    cur = scored_current(spark, base_dir, ["user", "created_at", "lang"])
    cur.select(
        "status_id", F.col("user").getField("id").alias("user_id"), "created_at", "lang", "sentiment", "status"
    ).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
