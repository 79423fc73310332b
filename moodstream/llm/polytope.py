"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its bucket is
the axis it then lies closest to.  Two rotations name a bucket of one table,
and several tables are used.  Each vector also enters the buckets of its next
closest axes (multiprobe), which finds pairs on either side of a border.

Vectors that share a bucket are compared there by half of their rotated
coordinates in one byte each.  These never lie further apart than the vectors
do, so no pair is lost, and hardly any other remains.  Whatever they connect is
one candidate group.  Each group then meets once with its whole vectors, in
blocks of bounded size, and all its pairs are verified by their cosine in
double precision.  Links are counted where they are found, not listed, as
their number grows with the square of a group.

Vectors that are null, empty or zero, or that hold null or non-finite numbers,
link with nothing.  Vectors of different length never link.  Equal vectors are
compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.grouped import per_two_blocks
from moodstream.operators.components import connected_components
from moodstream.operators.skew import spread_join
from moodstream.session import fresh_dir

TABLES = 8
PROBES = 3
SEED = 7
#: Large buckets and groups are compared in blocks of so many vectors.
BLOCK = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width, step = *x.shape, 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(n, width)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """Bucket numbers of each row, shape (rows, tables * probes)."""
    n, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    random, padded, out = np.random.default_rng([seed, dims]), np.zeros((n, width)), []
    padded[:, :dims] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for table in range(tables):
        nearest = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], width))
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            size = np.take_along_axis(turned, axes, 1)
            nearest.append((2 * axes + (size < 0), np.abs(size[:, 1] / size[:, 0])))
        (one, gap_one), (two, gap_two) = nearest
        # Closest axes first; then the alternative that was nearer to being chosen.
        near_one = gap_one >= gap_two
        choices = [
            (one[:, 0], two[:, 0]),
            (np.where(near_one, one[:, 1], one[:, 0]), np.where(near_one, two[:, 0], two[:, 1])),
            (np.where(near_one, one[:, 0], one[:, 1]), np.where(near_one, two[:, 1], two[:, 0])),
        ][:probes]
        out += [((dims * tables + table) * 2 * width + a) * 2 * width + b for a, b in choices]
    return np.stack(out, 1)


def _by_width(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.map(len).to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.stack(vectors.iloc[at].to_numpy()).astype(np.float64)


def shorten(vectors: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Half of each unit vector's coordinates after a rotation, in steps of 1/127."""
    n, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    turned, random = np.zeros((n, width)), np.random.default_rng([seed, dims, 1])
    turned[:, :dims] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(2):
        turned = _hadamard(turned * random.choice([-1.0, 1.0], width)) / np.sqrt(width)
    return np.rint(turned[:, : width // 2] * 127).astype(np.int8)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at, vectors in _by_width(batch["vector"]):
            found, short = buckets(vectors), [s.tobytes() for s in shorten(vectors)]
            reps = np.repeat(batch["rep"].to_numpy()[at], found.shape[1])
            yield pd.DataFrame({"rep": reps, "bucket": found.reshape(-1), "short": np.repeat(np.array(short, object), found.shape[1])})


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches over them."""
    first, before = np.arange(len(near)), None
    while before is None or (first != before).any():
        before = first
        # The diagonal is set, so argmax finds the first link of each row in this order.
        order = np.argsort(first, kind="stable")
        first = first[order[near[:, order].argmax(1)]]
        first = first[first]
    return first


def _candidates(threshold: float):
    def connect(rows: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(rows["rep"])
        rep = rows["rep"][order]
        short = np.frombuffer(b"".join(rows["short"][order]), np.int8).reshape(len(rep), -1).astype(np.float32)
        # Rounding moves two vectors by at most one step in each coordinate.
        most = (np.sqrt(max(2 - 2 * threshold, 0)) * 127 + np.sqrt(short.shape[1])) ** 2 + 1
        size = (short * short).sum(1)
        near = size[:, None] + size - 2 * (short @ short.T) <= most
        first = _first_reached(near)
        other = np.flatnonzero(first != np.arange(len(rep)))
        return [rep[other], rep[first[other]]]

    return connect


def _verified(threshold: float):
    def count(rows: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(rows["rep"])
        rep, own, copies = (rows[c][order] for c in ("rep", "own", "copies"))
        vectors = np.stack(rows["vector"][order]).astype(np.float64)
        size = (vectors * vectors).sum(1)
        cosine = vectors @ vectors.T / np.sqrt(size[:, None] * size)
        near = cosine >= threshold
        # At the threshold the order of summation decides, so it is the same for all pairs.
        for i, j in np.argwhere(np.abs(cosine - threshold) < 1e-12):
            near[i, j] = (vectors[i] * vectors[j]).sum() / np.sqrt(size[i] * size[j]) >= threshold
        np.fill_diagonal(near, True)
        first = _first_reached(near)
        np.fill_diagonal(near, False)
        if rows["low"][0] != rows["high"][0]:
            near &= own[:, None] != own
        return [rep, near @ copies.astype(np.float64), rep[first]]

    return count


def link(spark: SparkSession, rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Classes of equal vectors with their links: vector, rep, copies, others, component.

    ``rows`` has the columns vec_id and vector (array of floats or doubles), all usable.
    ``rep`` is the smallest vec_id of a class, ``others`` the number of vectors of
    other classes that it links with, and ``component`` the smallest vec_id it reaches.
    """
    folder = fresh_dir(spark, "polytope")
    rows.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    classes.select("rep", "vector").mapInPandas(_hashed, "rep bigint, bucket bigint, short binary").write.parquet(f"{folder}/buckets")
    hashed = spark.read.parquet(f"{folder}/buckets")
    # Few buckets can hold more than a block, so every task can know them.
    large = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK)
    sized = hashed.join(F.broadcast(large), "bucket", "left").fillna(1, ["n"])
    met = per_two_blocks(sized, "bucket", "rep", BLOCK, "a bigint, b bigint", _candidates(threshold))
    groups = connected_components(spark, met).toDF("rep", "part")
    groups = spread_join(groups, groups.groupBy("part").agg(F.count(F.lit(1)).alias("n")), ["part"], ["rep"])
    per_two_blocks(
        classes.join(groups, "rep"), "part", "rep", BLOCK, "rep bigint, others double, first bigint", _verified(threshold)
    ).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    others = found.groupBy("rep").agg(F.sum("others").cast("bigint").alias("others"))
    parts = connected_components(spark, found.select("rep", "first")).toDF("rep", "component")
    return (
        classes.join(others, "rep", "left")
        .join(parts, "rep", "left")
        .select("vector", "rep", "copies", F.coalesce("others", F.lit(0)).alias("others"), F.coalesce("component", "rep").alias("component"))
    )


def near_duplicates(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(F.coalesce(fine, F.lit(False)), F.col("embedding")).alias("vector"))
    usable = rows.filter("vector IS NOT NULL AND vec_id IS NOT NULL")
    facts = link(spark, usable, threshold).select("vector", (F.col("copies") - 1 + F.col("others")).alias("n_links"), F.col("component").alias("component_id"))
    linked = spread_join(usable, facts, ["vector"], ["vec_id"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("vector IS NULL OR vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
