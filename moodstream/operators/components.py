"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.skew import spread_join
from moodstream.session import fresh_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Add to each pair (u, v) the smallest of u and all its partners, as m."""
    smallest = pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return spread_join(pairs, smallest, ["u"], ["v"])


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), the smallest node it reaches.

    ``edges`` has two columns of one orderable type, in any direction; null
    ends and loops are left out.  Each round links the larger neighbours of
    every node to its smallest one, then the smaller neighbours, so the number
    of rounds grows with the logarithm of the longest path.  Rounds are written
    to the shared folder, which keeps the lineage short.
    """
    folder = fresh_dir(spark, "components")
    a, b = (F.col(c) for c in edges.columns)
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter((a != b) & a.isNotNull() & b.isNotNull())
    seen, turn = None, 0
    while True:
        pairs.distinct().write.parquet(f"{folder}/{turn}")
        pairs = spark.read.parquet(f"{folder}/{turn}")
        # The order-free checksum of the edges settles once all are stars.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, turn = now, turn + 1
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _to_smallest(large.distinct())
        pairs = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        pairs = pairs.select("e.u", "e.v").filter("u > v")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
