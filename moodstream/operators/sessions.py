"""Sessions of events that follow each other without a long gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hours of events that are ordered in one piece.
CHUNK_MICROS = 3_600_000_000


def gap_sessions(
    events: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str], gap_micros: int, value: str
) -> DataFrame:
    """One row per session of each key: keys, started_at, ended_at, events, first, last and mean of ``value``.

    An event later than ``gap_micros`` after the one before it opens a new
    session.  Events of equal time are ordered by the columns ``tie``.

    Sessions are first cut at every full hour, so the events of one busy key
    spread over many tasks.  The pieces, at most a few per hour, are then put
    together where no long gap lies between them.
    """
    keys, micros = list(keys), F.unix_micros(F.col(ts))
    chunk = F.floor(micros / CHUNK_MICROS).alias("_chunk")
    rows = events.select(*keys, micros.alias("_at"), F.struct(ts, *tie).alias("_order"), F.col(value).alias("_value"), chunk)

    def session(at: Column, end_before: Column, window) -> Column:
        return F.sum((at - end_before > gap_micros).cast("int")).over(window)

    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_order")
    rows = rows.withColumn("_before", F.lag("_at").over(in_chunk)).withColumn("_piece", F.coalesce(session(F.col("_at"), F.col("_before"), in_chunk), F.lit(0)))
    pieces = rows.groupBy(*keys, "_chunk", "_piece").agg(
        F.min("_at").alias("_start"),
        F.max("_at").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("_value").alias("_sum"),
        F.min_by("_value", "_order").alias("_first"),
        F.max_by("_value", "_order").alias("_last"),
    )
    in_key = Window.partitionBy(*keys).orderBy("_chunk", "_piece")
    pieces = pieces.withColumn("_before", F.lag("_end").over(in_key)).withColumn("_session", F.coalesce(session(F.col("_start"), F.col("_before"), in_key), F.lit(0)))
    place = F.struct("_chunk", "_piece")
    return (
        pieces.groupBy(*keys, "_session")
        .agg(
            F.timestamp_micros(F.min("_start")).alias("started_at"),
            F.timestamp_micros(F.max("_end")).alias("ended_at"),
            F.sum("_n").alias("events"),
            F.min_by("_first", place).alias("first"),
            F.max_by("_last", place).alias("last"),
            (F.sum("_sum") / F.sum("_n")).alias("mean"),
        )
        .drop("_session")
    )
