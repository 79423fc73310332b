"""Keeping the status archive in step with the feed: upserts, deletions, scrubs.

Each job writes a new version of the archive table into a new folder of its
own (nothing earlier is deleted) and returns it read back.  All three are
idempotent: applying the same feed lines again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.functions import statuses as S
from moodstream.plans import feed
from moodstream.plans.archive import archive, current, with_point
from moodstream.session import fresh_dir


def _notices(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    routed = feed.with_parsed(feed.without_idle(feed.feed_lines(spark, base_dir)))
    return routed.where(F.col("kind") == kind).select("line_id", "parsed")


def merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Newest version per status_id of two version tables.

    Both have ``status_id, source, version_at, line_id, user_id, text``.
    Versions are ordered by (version_at, feed before archive, line_id); the
    greatest wins.  Merging the same incoming rows again changes nothing.
    """
    both = stored.unionByName(incoming)
    order = F.struct(
        F.col("version_at"),
        (F.col("source") == "feed").cast("int"),
        F.coalesce(F.col("line_id"), F.lit(-1)),
    )
    return (
        both.groupBy("status_id")
        .agg(F.max_by(F.struct("source", "version_at", "line_id", "user_id", "text"), order).alias("_v"))
        .select("status_id", "_v.*")
    )


def archive_versions(statuses: DataFrame) -> DataFrame:
    return statuses.select(
        "status_id", F.lit("archive").alias("source"), F.col("ingested_at").alias("version_at"),
        F.lit(None).cast("bigint").alias("line_id"), F.col("user").getField("id").alias("user_id"), "text",
    )


def feed_versions(lines: DataFrame) -> DataFrame:
    st = feed.statuses_of(lines, keep=["line_id", "received_at"]).where(F.col("status_id").isNotNull())
    return st.select(
        "status_id", F.lit("feed").alias("source"), F.col("received_at").alias("version_at"),
        "line_id", "user_id", "text",
    )


def status_archive_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's statuses into the archive by status_id, newest version winning."""
    out_dir = out_dir or fresh_dir(spark, "status_archive_upsert")
    merged = merge_versions(archive_versions(archive(spark, base_dir)), feed_versions(feed.feed_lines(spark, base_dir)))
    merged.write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("status_id", "source", "version_at", "user_id", "text")


def apply_delete_notices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current archive without every status a deletion notice names."""
    out_dir = out_dir or fresh_dir(spark, "apply_delete_notices")
    deleted = (
        _notices(spark, base_dir, "delete")
        .select(F.col("parsed").getField("delete").getField("status").getField("id").alias("status_id"))
        .where(F.col("status_id").isNotNull())
        .distinct()
    )
    stored = archive(spark, base_dir)
    current(stored, stored.columns).join(deleted, "status_id", "left_anti").write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("status_id", "ingested_at")


def apply_geo_scrubs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current archive with the points of scrubbed statuses removed.

    Notices are reduced to the greatest ``up_to_status_id`` per user first,
    so the join side has one row per user whatever the number of notices.
    """
    out_dir = out_dir or fresh_dir(spark, "apply_geo_scrubs")
    scrub = F.col("parsed").getField("scrub_geo")
    limits = (
        _notices(spark, base_dir, "scrub_geo")
        .select(scrub.getField("user_id").alias("user_id"), scrub.getField("up_to_status_id").alias("up_to"))
        .where(F.col("user_id").isNotNull() & F.col("up_to").isNotNull())
        .groupBy("user_id")
        .agg(F.max("up_to").alias("up_to"))
    )
    stored = archive(spark, base_dir)
    user_id = F.col("user").getField("id")
    joined = current(stored, stored.columns).withColumn("user_id", user_id).join(limits, "user_id", "left")
    scrubbed = joined.withColumn("scrubbed", F.coalesce(F.col("status_id") <= F.col("up_to"), F.lit(False)))
    scrubbed = scrubbed.withColumn("coordinates", F.when(~F.col("scrubbed"), F.col("coordinates")))
    scrubbed.drop("user_id", "up_to").write.parquet(out_dir)
    return with_point(spark.read.parquet(out_dir)).select("status_id", user_id.alias("user_id"), "lon", "lat", "scrubbed")


def archived_status(parsed: Column) -> Column:
    """A parsed feed status in the archive's layout, all fields kept."""
    user, entities = parsed.getField("user"), parsed.getField("entities")
    return F.struct(
        S.feed_time(parsed.getField("created_at")).alias("created_at"),
        user.alias("user"),
        parsed.getField("text").alias("text"),
        parsed.getField("lang").alias("lang"),
        parsed.getField("coordinates").alias("coordinates"),
        entities.alias("entities"),
        parsed.getField("in_reply_to_status_id").try_cast("bigint").alias("in_reply_to_status_id"),
    )


def sync_archive(spark: SparkSession, stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The archive after a feed: newest versions merged in, deleted statuses gone, scrubbed points blank.

    Rows have the layout of ``stored``; columns that only the archive has are
    null in statuses from the feed.  Applied to its own result and the same
    lines it changes nothing.

    Every line is parsed once: the ones that matter are written to the shared
    folder first, without those that say nothing about the archive.
    """
    folder = f"{fresh_dir(spark, 'sync_archive')}/changes"
    kind, parsed = F.col("kind"), F.col("parsed")
    scrub = parsed.getField("scrub_geo")
    feed.with_parsed(feed.without_idle(lines)).where(kind.isin("status", "delete", "scrub_geo")).select(
        "kind",
        "line_id",
        "received_at",
        F.when(kind == "status", parsed.getField("id"))
        .when(kind == "delete", parsed.getField("delete").getField("status").getField("id"))
        .otherwise(scrub.getField("up_to_status_id"))
        .alias("status_id"),
        scrub.getField("user_id").alias("user_id"),
        F.when(kind == "status", archived_status(parsed)).alias("status"),
    ).where("status_id IS NOT NULL").write.partitionBy("kind").parquet(folder)
    changes = spark.read.schema(CHANGES.format(status=_status_type(stored))).parquet(folder)

    rest = [c for c in stored.columns if c not in ("status_id", "ingested_at")]
    old = stored.select("status_id", F.col("ingested_at").alias("at"), F.lit(-1).cast("bigint").alias("line_id"), F.struct(*rest).alias("status"))
    new = changes.where("kind = 'status'").select("status_id", F.col("received_at").alias("at"), "line_id", "status")
    # At equal times any feed version, whose line_id is not negative, beats the archive's.
    newest = (
        old.unionByName(new)
        .groupBy("status_id")
        .agg(F.max_by(F.struct("at", "status"), F.struct("at", "line_id")).alias("v"))
        .select("status_id", F.col("v.at").alias("ingested_at"), "v.status.*")
    )
    deleted = changes.where("kind = 'delete'").select("status_id").distinct()
    limits = changes.where("kind = 'scrub_geo' AND user_id IS NOT NULL").groupBy("user_id").agg(F.max("status_id").alias("up_to"))
    joined = newest.join(deleted, "status_id", "left_anti").join(limits, F.col("user.id") == F.col("user_id"), "left")
    scrubbed = F.coalesce(F.col("status_id") <= F.col("up_to"), F.lit(False))
    return joined.withColumn("coordinates", F.when(~scrubbed, F.col("coordinates"))).select(*stored.columns)


CHANGES = "kind string, line_id bigint, received_at timestamp, status_id bigint, user_id bigint, status {status}"


def _status_type(stored: DataFrame) -> str:
    fields = [f for f in stored.schema.fields if f.name not in ("status_id", "ingested_at")]
    return T.StructType(fields).simpleString()


def archive_sync(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the archive as it is after the whole feed, in its full layout, and return its main fields."""
    out_dir = out_dir or fresh_dir(spark, "archive_sync")
    sync_archive(spark, archive(spark, base_dir), feed.feed_lines(spark, base_dir)).write.parquet(out_dir)
    return with_point(spark.read.parquet(out_dir)).select(
        "status_id", F.col("ingested_at").alias("version_at"), "created_at", F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"), "text", "lang", F.col("in_reply_to_status_id").alias("reply_to"), "lon", "lat",
    )
