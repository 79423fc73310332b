"""The registered jobs over the tables of a folder: one row per document, vector or call.

Each function reads its table whole, runs one operator on it and keeps the
columns that consumers compare or join on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import bitplanes, exact_dedup, importance, kd_shards, mixing, packing, parity_join, pieces, polytope, repeats, toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which of them stays."""
    return exact_dedup.mark_copies(spark, _table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with each document's place in its shard."""
    placed = kd_shards.assign_shards(spark, _table(spark, base_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document enter a mix with fixed source weights."""
    return mixing.mix(spark, _table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def plane_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids in the plane files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = bitplanes.write_ids(spark, _table(spark, base_dir, "documents"), path, end_id=2)
    return bitplanes.read_documents(spark, folder).drop("ids")


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.95."""
    return polytope.near_duplicates(spark, _table(spark, base_dir, "embeddings"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of the documents that are not held out."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.fit(docs, labels.filter(~held_out()))
    scored = toxicity.add_scores(spark, docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_table(spark, base_dir, "documents").select("doc_id", "text"), path).select("doc_id", "pieces.*")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to 90 %."""
    return parity_join.link_documents(spark, _table(spark, base_dir, "documents"), width=3, percent=90)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document holds."""
    return repeats.remove_repeats(spark, _table(spark, base_dir, "documents")).drop("kept_text")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.write_pieces(spark, _table(spark, base_dir, "documents"), path, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and which twentieth of them is drawn."""
    return importance.resample(spark, _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
