"""Shards of nearly equal bytes by k-d tree partitioning.

Each document is a point in a space of metadata (id, size, language, source).
The tree starts with all documents and splits each node at a weighted median
along its widest dimension, until every leaf holds one shard's share of the
bytes.  Medians are found by histograms over all rows, refined until the cut
is exact enough; the driver only sees one row per node.

Null metadata counts as the lowest value, null text as empty.  Documents with
equal metadata are told apart by a hash, so no value is too common to split.
Where whole rows repeat, their places in the input tell them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.operators.skew import number_rows
from moodstream.session import fresh_dir

OVERHEAD_BYTES = 16
DIMENSIONS = 4
VALUE_BITS = 20
TIE_BITS = 32
BINS = 1 << 12
#: A cut is good enough when the bin it falls into holds this share of a shard.
TOLERANCE = 0.001


def _points(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Narrow table of one point per document, written once so that text is read once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    meta = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *(F.coalesce(F.crc32(F.col(c)), F.lit(0)).alias(f"_{c}") for c in ("lang", "source")),
        F.monotonically_increasing_id().alias("_place"),
    )
    meta.write.parquet(f"{folder}/meta")
    meta, same = spark.read.parquet(f"{folder}/meta"), ["doc_id", "text_crc32", "size"]
    if not meta.groupBy(*same).count().filter("count > 1").isEmpty():
        same.append("_place")
    low, high, largest = meta.agg(F.min("doc_id"), F.max("doc_id"), F.max("size")).first()

    def coordinate(value: Column) -> Column:
        """A value in [0, 1] as the leading bits, a hash of the row as the rest."""
        lead = F.floor(F.coalesce(value, F.lit(0.0)) * ((1 << VALUE_BITS) - 1)).cast("long")
        tie = F.shiftrightunsigned(F.xxhash64(*same), 64 - TIE_BITS)
        return F.shiftleft(lead, TIE_BITS) + tie

    span = max(1, (high or 0) - (low or 0))
    at = F.array(
        coordinate((F.col("doc_id") - (low or 0)).cast("double") / span),
        coordinate(F.log2("size") / F.log2(F.lit(float(largest or 2)))),
        coordinate(F.col("_lang") / float(1 << 32)),
        coordinate(F.col("_source") / float(1 << 32)),
    )
    meta.select("doc_id", "size", "text_crc32", at.alias("at"), F.lit(0).alias("node")).write.parquet(f"{folder}/points")
    return spark.read.parquet(f"{folder}/points")


@dataclass
class _Node:
    """A node of the tree, named by the first of its shards, and its cut while that is being found."""

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    width: int = 1
    want: float = 0.0
    share: float = 0.0
    searching: bool = False


def _per_node(nodes: list[_Node], field: str, count: int) -> Column:
    """A field of the node that a row lies in."""
    values = {n.first: getattr(n, field) for n in nodes}
    kind = type(next(iter(values.values())))
    return F.lit([values.get(i, kind(0)) for i in range(count)])[F.col("node")]


def _find_cuts(points: DataFrame, nodes: list[_Node], count: int) -> None:
    """Give each node its widest dimension and the cut that leaves the left child its share of bytes."""
    by_node = {n.first: n for n in nodes}
    ends = [f(F.col("at")[d]).alias(f"{k}{d}") for d in range(DIMENSIONS) for k, f in (("low", F.min), ("high", F.max))]
    for r in points.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect():
        if n := by_node.get(r["node"]):
            spread = [r[f"high{d}"] - r[f"low{d}"] for d in range(DIMENSIONS)]
            n.dimension = spread.index(max(spread))
            n.low, n.width = r[f"low{n.dimension}"], -(-(max(spread) + 1) // BINS)
            n.share = r["bytes"] / n.shards
            n.want, n.searching = n.share * (n.shards // 2), n.shards > 1
    while any(n.searching for n in nodes):
        along = F.col("at")[_per_node(nodes, "dimension", count)] - _per_node(nodes, "low", count)
        # Bin -1 holds all that lies below the searched range.
        bin_ = F.greatest(F.least(F.floor(along / _per_node(nodes, "width", count)), F.lit(BINS)), F.lit(-1))
        sums = (
            points.groupBy("node", bin_.alias("bin"))
            .agg(F.sum("size").alias("bytes"))
            .withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")))
        )
        # The first bin that reaches the wanted bytes holds the cut.
        reached = sums.filter(F.col("upto") >= _per_node(nodes, "want", count)).groupBy("node")
        for r in reached.agg(F.min(F.struct("bin", "upto", "bytes")).alias("hit")).collect():
            n, hit = by_node.get(r["node"]), r["hit"]
            if n is None or not n.searching:
                continue
            n.low += hit["bin"] * n.width
            if n.width > 1 and hit["bytes"] > TOLERANCE * n.share:
                n.width = -(-n.width // BINS)
            else:
                n.searching = False
                if hit["upto"] - n.want < n.want - (hit["upto"] - hit["bytes"]):
                    n.low += n.width


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to shards - 1) and slot (gapless in the shard)."""
    folder = fresh_dir(spark, "kd_shards")
    points = _points(spark, docs, folder)
    nodes, level = [_Node(0, shards)], 0
    while any(n.shards > 1 for n in nodes):
        _find_cuts(points, nodes, shards)
        right = (F.col("at")[_per_node(nodes, "dimension", shards)] >= _per_node(nodes, "low", shards)).cast("int")
        step = F.lit([next((n.shards // 2 for n in nodes if n.first == i), 0) for i in range(shards)])[F.col("node")]
        # A written table for each level keeps the expression for a row's node short.
        level += 1
        points.withColumn("node", F.col("node") + right * step).write.parquet(f"{folder}/level{level}")
        points = spark.read.parquet(f"{folder}/level{level}")
        halves = [(n.first, n.shards // 2) for n in nodes] + [(n.first + n.shards // 2, n.shards - n.shards // 2) for n in nodes]
        nodes = [_Node(*h) for h in halves if h[1]]
    placed = points.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
