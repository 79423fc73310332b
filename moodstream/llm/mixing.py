"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a budget of words.  Budgets above twice the source's size
are cut there, and the excess goes to the other sources by weight.  A source
is taken whole as often as the budget allows.  For what remains, documents
are counted by exact length; a proportional share of each length is taken,
and a bounded-knapsack dynamic program picks the last lengths so that they add
up to the budget.  Which documents of a length are taken follows a seeded
hash, so reruns agree.

Null and empty texts have no words and are never taken.  A null source is a
source of its own, after all others.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.columns import unused
from moodstream.operators.skew import number_rows
from moodstream.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
#: Budgets up to this many words are fitted by the dynamic program.
FITTED_WORDS = 1 << 15


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float = MOST_REPEATS) -> list[float]:
    """Budget per source by weight, none above ``most`` times its size."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = (budget - out[~free].sum()) * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = most * sizes[over]
        free &= ~over
    return out.tolist()


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``, or just below."""
    words = int((lengths * counts).sum())
    if budget >= words:
        return counts.copy()
    # Half of a small budget, and FITTED_WORDS of a large one, are left to the exact fit.
    take = np.floor(counts * ((budget - min(FITTED_WORDS, budget // 2)) / words)).astype(np.int64)
    left = int(budget - (lengths * take).sum())
    order = np.random.default_rng(seed).permutation(len(lengths))
    for i in order:
        if left <= FITTED_WORDS:
            break
        if lengths[i]:
            more = min(int(counts[i] - take[i]), (left - FITTED_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    # by[s] is the piece that first reached the sum s: so many documents of one length.
    by = np.full(left + 1, -1, np.int64)
    by[0] = 0
    pieces = [(0, 0)]
    for i in order:
        spare, size = int(min(counts[i] - take[i], left // max(int(lengths[i]), 1))), 1
        while lengths[i] and spare > 0 and by[left] < 0:
            size = min(size, spare)
            step = size * int(lengths[i])
            if step <= left:
                reached = np.flatnonzero((by[step:] < 0) & (by[: left + 1 - step] >= 0)) + step
                by[reached] = len(pieces)
                pieces.append((i, size))
            spare, size = spare - size, size * 2
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, size = pieces[by[at]]
        take[i] += size
        at -= size * int(lengths[i])
    return take


def mix(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, text_hash, size, source_size, target, copies and taken (copies x size)."""
    folder = fresh_dir(spark, "mixing")
    docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("from"),
    ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")

    by_length = rows.groupBy("from", "size").agg(F.count(F.lit(1)).alias("n"))
    # One row per source, not per document.
    sources = sorted(by_length.groupBy("from").agg(F.sum(F.col("size") * F.col("n"))).collect(), key=lambda r: (not r[0], r[0]))
    sizes = [r[1] for r in sources]
    goals = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], SHARE * sum(sizes))
    source_table = spark.createDataFrame(
        [(r[0], int(s), float(g)) for r, s, g in zip(sources, sizes, goals, strict=True)], "`from` string, source_size long, target double"
    )

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        lengths = lengths.sort_values("size")
        whole = int(target // size) if size else 0
        extra = fit_lengths(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(round(target - whole * size)), seed)
        return lengths.assign(whole=whole, extra=extra)[["from", "size", "source_size", "target", "whole", "extra"]]

    # Groups hold one row per distinct length of a source.
    plans = (
        by_length.join(source_table, "from")
        .groupBy("from")
        .applyInPandas(plan, "`from` string, size long, source_size long, target double, whole long, extra long")
    )
    ranked = number_rows(rows, ["from", "size"], ["doc_id", "text_hash"], "place", seed, plans)
    copies = F.col("whole") + (F.col("place") < F.col("extra")).cast("long")
    return ranked.select(
        "doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def apply_mix(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents with all their columns, each as many times as the mix takes it.

    Rows that agree in doc_id and text share their places in the mix: each
    appears as often as the luckiest of them.
    """
    copies = mix(spark, docs, seed).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies")).filter("copies > 0")
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    times = F.explode(F.sequence(F.lit(1), copies["copies"])).alias(unused(docs, "copy"))
    return docs.join(copies, same).select(*(docs[c] for c in docs.columns), times).select(*docs.columns)
