"""Jobs over the raw status feed (``feed_lines``).

Every non-idle line is parsed once with ``from_json`` against the status
layout and routed to exactly one kind.  All per-line steps are projections,
so the same code runs on the landed table and on a feed stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.session import fresh_dir
from moodstream.sources.tables import table

LINE = ["line_id", "received_at", "value"]
LINE_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, value STRING"

# Columns of a flattened status, in table order.
STATUS_COLUMNS = [
    "status_id", "created_at", "user_id", "screen_name", "location", "text", "lang",
    "reply_to", "lon", "lat", "hashtags", "mentions", "urls",
]


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "feed_lines")


def without_idle(lines: DataFrame) -> DataFrame:
    """Every line except the exact idle marker (no trimming, case kept)."""
    return lines.where(~S.is_idle(F.col("value")))


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` (the status layout) and ``kind`` to non-idle lines."""
    p = lines.withColumn("parsed", S.parse_line(F.col("value")))
    return p.withColumn("kind", S.kind(F.col("value"), F.col("parsed")))


def flatten_status(parsed: Column) -> list[Column]:
    """Typed status fields of a parsed status line, in table order."""
    user = parsed.getField("user")
    ents = parsed.getField("entities")
    coords = parsed.getField("coordinates").getField("coordinates")
    return [
        parsed.getField("id").alias("status_id"),
        S.feed_time(parsed.getField("created_at")).alias("created_at"),
        user.getField("id").alias("user_id"),
        user.getField("screen_name").alias("screen_name"),
        user.getField("location").alias("location"),
        parsed.getField("text").alias("text"),
        parsed.getField("lang").alias("lang"),
        parsed.getField("in_reply_to_status_id").try_cast("bigint").alias("reply_to"),
        S.point_lon(coords).alias("lon"),
        S.point_lat(coords).alias("lat"),
        S.hashtag_texts(ents).alias("hashtags"),
        S.mention_names(ents).alias("mentions"),
        S.urls(ents).alias("urls"),
    ]


def statuses_of(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Status lines flattened to typed columns, repeats kept."""
    keep = keep or ["line_id"]
    routed = with_parsed(without_idle(lines))
    return routed.where(F.col("kind") == "status").select(*keep, *flatten_status(F.col("parsed")))


# The status and the user that a status or notice is about.
SUBJECT = ["subject_id", "subject_user_id"]


# -- registered jobs ----------------------------------------------------------

def feed_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed lines as they are: no parsing, repeats and blanks kept."""
    return feed_lines(spark, base_dir).select(*LINE)


def drop_idle_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    return without_idle(feed_lines(spark, base_dir)).select(*LINE)


def route_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_parsed(without_idle(feed_lines(spark, base_dir))).select("line_id", "kind")


def parse_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return statuses_of(feed_lines(spark, base_dir))


def feed_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletions, scrubs, limits, warnings and disconnects as typed rows, repeats kept.

    Only the object that gives a line its kind is read.
    """
    routed = with_parsed(without_idle(feed_lines(spark, base_dir))).where(F.col("kind").isin(S.NOTICE_KINDS))
    kind, parsed = F.col("kind"), F.col("parsed")
    status_id, user_id = S.subject(kind, parsed)
    warning, disconnect = parsed.getField("warning"), parsed.getField("disconnect")
    return routed.select(
        "line_id", "received_at", "kind", status_id.alias("status_id"), user_id.alias("user_id"),
        F.when(kind == "limit", parsed.getField("limit").getField("track")).alias("missed"),
        F.when(kind == "warning", warning.getField("code"))
        .when(kind == "disconnect", disconnect.getField("code").cast("string")).alias("code"),
        F.when(kind == "warning", warning.getField("message")).when(kind == "disconnect", disconnect.getField("reason")).alias("message"),
    )


def quarantined(routed: DataFrame) -> DataFrame:
    """Error lines of a routed feed with the reason they failed."""
    return routed.where(F.col("kind") == "error").select(
        *LINE, S.error_reason(F.col("value")).alias("reason")
    )


def feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unparseable lines to their own table and read it back."""
    out_dir = out_dir or fresh_dir(spark, "feed_quarantine")
    routed = with_parsed(without_idle(feed_lines(spark, base_dir)))
    quarantined(routed).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def feed_status_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every non-idle line and write each kind to its own output.

    ``statuses`` holds flattened statuses, ``notices`` every notice and
    unknown message (partitioned by kind, raw value kept), ``failures`` the
    unparseable lines.  The routed lines are written once, partitioned by
    kind, so each line is parsed once; the three outputs are projections of
    that table.  Returns every line written with its kind and the ids it names.
    """
    out_dir = out_dir or fresh_dir(spark, "feed_status_ingest")
    routed = with_parsed(without_idle(feed_lines(spark, base_dir)))
    staged = routed.select(*LINE, "kind", *S.subject(F.col("kind"), F.col("parsed")), *flatten_status(F.col("parsed")),
                           S.error_reason(F.col("value")).alias("reason"))
    staged.write.partitionBy("kind").parquet(f"{out_dir}/_routed")
    r = spark.read.parquet(f"{out_dir}/_routed")
    r.where(F.col("kind") == "status").select("line_id", "received_at", *STATUS_COLUMNS) \
        .write.parquet(f"{out_dir}/statuses")
    r.where(~F.col("kind").isin("status", "error")).select(*LINE, "kind", *SUBJECT) \
        .write.partitionBy("kind").parquet(f"{out_dir}/notices")
    r.where(F.col("kind") == "error").select(*LINE, "reason") \
        .write.parquet(f"{out_dir}/failures")
    written = [
        spark.read.parquet(f"{out_dir}/statuses").select("line_id", F.lit("status").alias("kind"), "status_id", "user_id"),
        spark.read.parquet(f"{out_dir}/notices").select("line_id", "kind", *SUBJECT),
        spark.read.parquet(f"{out_dir}/failures").select("line_id", F.lit("error"), *[F.lit(None).cast("bigint")] * 2),
    ]
    return written[0].union(written[1]).union(written[2])


def feed_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly line counts per kind, idle markers counted as ``idle``."""
    lines = feed_lines(spark, base_dir)
    parsed = S.parse_line(F.col("value"))
    kind = F.when(S.is_idle(F.col("value")), F.lit("idle")).otherwise(S.kind(F.col("value"), parsed))
    return lines.groupBy(
        F.date_trunc("hour", F.col("received_at")).alias("hour"), kind.alias("kind")
    ).agg(F.count(F.lit(1)).alias("n"))


def _seconds(ts: str) -> Column:
    """Whole seconds since 1970 UTC, rounded down."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000)).cast("bigint")


def arrival_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receive hour: statuses, late (> 60 s), early (< 0 s) and max lag."""
    st = statuses_of(feed_lines(spark, base_dir), keep=["line_id", "received_at"])
    lagged = st.where(F.col("created_at").isNotNull()).select(
        F.date_trunc("hour", F.col("received_at")).alias("hour"),
        (_seconds("received_at") - _seconds("created_at")).alias("lag"),
    )
    return lagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("lag") > 60, 1)).alias("late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.max("lag").alias("max_lag"),
    )


def feed_status_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered status id: its first delivery and how many there were.

    Only fixed-width aggregates (min, min_by, count), so the aggregation is
    hash-based with a map-side partial step.
    """
    st = statuses_of(feed_lines(spark, base_dir), keep=["line_id", "received_at"])
    return st.groupBy("status_id").agg(
        F.min("line_id").alias("line_id"),
        F.min_by("received_at", "line_id").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
