"""Joins and numbering that stay even when one key holds a large share of the rows.

Both functions cut every key into hash bins over other columns.  A key then
has at most ``2 ** BIN_BITS`` summary rows, whatever its size, and its rows
are dealt over as many tasks.  Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 10


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS).cast("int")


def spread_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per key) on ``keys``.

    The rows of a key meet their group in many tasks, one per bin of the
    ``spread`` columns, instead of in a single one.
    """
    keys = list(keys)
    binned = rows.withColumn("_bin", _bin(F.xxhash64(*spread)))
    per_bin = binned.select(*keys, "_bin").distinct().join(groups, keys)
    return binned.join(per_bin, [*keys, "_bin"]).drop("_bin")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    seed: int = 0,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in a seeded random order.

    The order follows a hash of the ``order`` columns, so it is the same in
    every run.  ``groups`` (one row per key) adds its columns to each row.
    """
    keys = list(keys)
    binned = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *order)).withColumn("_bin", _bin(F.col("_hash")))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = (
        binned.groupBy(*keys, "_bin")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    if groups is not None:
        per_bin = per_bin.join(groups, keys)
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_hash", *order)
    return (
        binned.withColumn("_rank", F.row_number().over(in_bin))
        .join(per_bin, [*keys, "_bin"])
        .withColumn(name, F.col("_before") + F.col("_rank") - 1)
        .drop("_hash", "_bin", "_rank", "_before")
    )
