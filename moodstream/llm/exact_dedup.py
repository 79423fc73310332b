"""Exact de-duplication with an extendible-hash index on shared files.

Texts are hashed to 64 bits.  The leading bits of the hash name a bucket: the
directory starts with one bucket and doubles where a bucket holds more than
``BUCKET_SIZE`` hashes, so each bucket is one range of hashes.  The directory is
built from the hashes alone.  It then sends every text to its bucket, where
texts are compared as whole strings and those that differ in spite of equal
hashes are chained.  Copies are merged in the task that reads them before they
travel, so a text with very many copies fills no bucket.

Null texts count as empty.  Null ids lose against any other id; a group with
null ids only keeps a null id.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.columns import unused
from moodstream.operators.skew import spread_join
from moodstream.session import fresh_dir

BUCKET_SIZE = 4096
SPARE_BITS = 3


def _fingerprints(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))


def directory(entries: DataFrame, bits: int, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Directory slots and their buckets: (slot, depth, bucket).

    ``slot`` is the leading ``bits`` bits of a hash.  A bucket of ``depth`` d
    owns all hashes that share its d leading bits.
    """
    slots = entries.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    at_depth = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    )
    overfull = at_depth.groupBy("depth", "bucket").agg(F.sum("n").alias("n")).filter(F.col("n") > bucket_size)
    # A slot's bucket lies one level below its deepest overfull ancestor.
    splits = (
        at_depth.join(overfull.select("depth", "bucket"), ["depth", "bucket"], "left_semi")
        .groupBy("slot")
        .agg((F.max("depth") + 1).alias("split"))
    )
    return (
        slots.join(splits, "slot", "left")
        .select("slot", F.least(F.coalesce("split", F.lit(0)), F.lit(bits)).alias("depth"))
        .withColumn("bucket", F.expr(f"shiftrightunsigned(slot, {bits} - depth)"))
    )


def build_index(spark: SparkSession, docs: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Write the index of all distinct texts and return it as read back.

    Columns: depth, bucket, hash, chain (place among texts with the same
    hash), text_sha256, n_bytes, keep_id (largest doc_id), group_size.
    """
    folder, texts = fresh_dir(spark, "exact_dedup"), _fingerprints(docs)
    texts.select("hash").distinct().write.parquet(f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    # There are at most 2 ** (SPARE_BITS + 1) slots for each full bucket, so every task can hold the directory.
    bits = max(1, (hashes.count() // bucket_size).bit_length() + SPARE_BITS)
    (
        texts.withColumn("slot", F.shiftrightunsigned("hash", 64 - bits))
        .join(F.broadcast(directory(hashes, bits, bucket_size)), "slot")
        .groupBy("depth", "bucket", "hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .withColumns({"text_sha256": F.sha2("text", 256), "n_bytes": F.octet_length("text")})
        .drop("text")
        .withColumn("chain", F.expr("row_number() OVER (PARTITION BY depth, bucket, hash ORDER BY text_sha256)"))
        .select("depth", "bucket", "hash", "chain", "text_sha256", "n_bytes", "keep_id", "group_size")
        .write.parquet(f"{folder}/index")
    )
    return spark.read.parquet(f"{folder}/index")


def mark_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with its group: doc_id, keep_id, group_size, kept, text_sha256."""
    index = build_index(spark, docs).select("hash", "text_sha256", "keep_id", "group_size")
    rows = _fingerprints(docs).select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return spread_join(rows, index, ["hash", "text_sha256"], ["doc_id"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns.

    Rows that repeat both text and doc_id are reduced to one of them.
    """
    text, key = F.coalesce(F.col("text"), F.lit("")), [unused(docs, c) for c in ("hash", "sha", "id")]
    # An array equals another that holds a null as well, so rows without an id meet, too.
    index = build_index(spark, docs).select("hash", "text_sha256", F.array("keep_id")).toDF(*key)
    keyed = docs.withColumns(dict(zip(key, (F.xxhash64(text), F.sha2(text, 256), F.array("doc_id")), strict=True)))
    # One key for both steps, so that texts travel once.
    return keyed.join(index, key, "left_semi").dropDuplicates(key).select(*docs.columns)
