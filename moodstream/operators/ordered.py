"""Numbering and as-of lookups along an order, without putting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.session import fresh_dir


def number_in_order(spark: SparkSession, rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each key from 0, without gaps, in ascending ``order``.

    Rows are sorted over all tasks and written to the shared folder with their
    place there.  Only one number per key and task is needed to know how many
    rows of a key stand in earlier tasks.
    """
    keys, folder = list(keys), f"{fresh_dir(spark, 'number_in_order')}/rows"
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_task", F.shiftright("_place", 33))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = (
        placed.groupBy(*keys, "_task")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
        .select(*keys, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return placed.join(per_task, [*keys, "_task"]).withColumn(name, F.col("_place") + F.col("_shift")).drop("_place", "_task", "_shift")


def as_of(probes: DataFrame, events: DataFrame, key: str, at: str, chunk: int) -> DataFrame:
    """Add to each probe what its key had seen by then: ``seen`` (number of events) and ``latest``.

    Both sides have ``key`` and ``at``, a whole number; events at the same time
    as a probe count as seen.  ``latest`` is the greatest ``event`` (a struct
    that starts with the time) seen so far, null if there is none.

    Time is cut into chunks, and only a summary passes from each to the next,
    so a busy key spreads over many tasks.  Running sums keep the work in
    proportion to the rows, however many events a probe has seen.
    """
    def cut(rows: DataFrame) -> Column:
        return F.floor(rows[at] / chunk)

    happened = events.select(key, at, "event").withColumn("_chunk", cut(events))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Chunks with probes only need a summary, too.
    asked = probes.select(key, cut(probes).alias("_chunk")).distinct()
    summaries = happened.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.max("event").alias("_last"))
    summaries = summaries.unionByName(asked, allowMissingColumns=True).groupBy(key, "_chunk").agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"))
    carried = summaries.select(
        key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"), F.max("_last").over(before).alias("_last_before")
    )
    others = [c for c in probes.columns if c not in (key, at)]
    both = happened.unionByName(
        probes.select(key, at, F.struct(*others).alias("_probe")).withColumn("_chunk", cut(probes)), allowMissingColumns=True
    )
    # Events come before probes of the same time.
    so_far = Window.partitionBy(key, "_chunk").orderBy(F.col(at), F.col("_probe").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    ran = both.select("*", F.count("event").over(so_far).alias("_n"), F.max("event").over(so_far).alias("_last")).where("_probe IS NOT NULL")
    return ran.join(carried, [key, "_chunk"]).select(
        key, at, "_probe.*", (F.col("_n") + F.col("_n_before")).alias("seen"), F.coalesce("_last", "_last_before").alias("latest")
    )
