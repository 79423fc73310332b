"""Counts per class: sparse per-batch counts, dense histograms, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.sentiment import classes

N_CLASSES = 5


def batch_id_of(ts_col: str = "timestamp"):
    """Whole seconds since the epoch, rounded down (records before 1970 < 0)."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000)).cast("bigint")


def sparse_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """Count per ``by`` + sentiment; classes that do not occur have no row.

    Partial counts are taken map-side, so one exchange carries at most one row
    per group and task.
    """
    return scored.groupBy(*by, "sentiment").agg(F.count(F.lit(1)).alias("n"))


def dense_histogram(counts: DataFrame) -> DataFrame:
    """Five rows (sentiment, name, n) from sparse (sentiment, n) counts.

    Keys outside 0-4 are dropped; missing classes get n = 0.  The counts side
    has at most one row per class, so the join is tiny.
    """
    spark = counts.sparkSession
    return (
        classes(spark)
        .join(counts.where(F.col("sentiment").between(0, N_CLASSES - 1)), "sentiment", "left")
        .select("sentiment", "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def dense_batches(sparse: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Expand sparse (group.., batch_id, sentiment, n) to five rows per batch.

    Each batch row is expanded in place with a literal array of the five
    classes, so no join is needed: the grid size is five times the number of
    non-empty batches.
    """
    group = group or []
    per_batch = sparse.groupBy(*group, "batch_id").agg(
        F.map_from_entries(F.collect_list(F.struct("sentiment", "n"))).alias("_m")
    )
    return per_batch.select(
        *group,
        "batch_id",
        F.explode(F.array(*[F.lit(i) for i in range(N_CLASSES)])).alias("sentiment"),
        "_m",
    ).select(
        *group,
        "batch_id",
        "sentiment",
        F.coalesce(F.try_element_at(F.col("_m"), F.col("sentiment")), F.lit(0))
        .cast("bigint")
        .alias("n"),
    )


# Batches per chunk of the running-total window (one day of one-second batches).
TOTALS_CHUNK = 86_400


def running_totals(dense: DataFrame, group: list[str] | None = None, chunk: int = TOTALS_CHUNK) -> DataFrame:
    """Add ``total``: the class's count over this and every earlier batch.

    A window over all batches of a class would put the class's whole history
    in one task.  Instead batches are cut into chunks of ``chunk`` batch ids:
    the sum of every earlier chunk comes from a small per-chunk table (a
    running window over chunks), and only the running sum inside a chunk
    needs an ordered window.  The dense grid has one row per batch and class.
    """
    keys = [*(group or []), "sentiment"]
    d = dense.withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(chunk)))
    per_chunk = d.groupBy(*keys, "_chunk").agg(F.sum("n").alias("_chunk_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select(
        *keys, "_chunk", F.coalesce(F.sum("_chunk_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(*keys, "_chunk").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = d.withColumn("_run", F.sum("n").over(inside))
    # A null-safe join puts no extra filter on one side, so both sides share one computation.
    before = before.select(*(F.col(k).alias(f"_of_{k}") for k in [*keys, "_chunk"]), "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_chunk"]]
    return (
        within.join(before, same)
        .drop(*(f"_of_{k}" for k in [*keys, "_chunk"]))
        .withColumn("total", (F.col("_before") + F.col("_run")).cast("bigint"))
        .drop("_chunk", "_before", "_run")
    )
