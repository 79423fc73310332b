"""Resampling documents towards a target distribution by hashed n-gram features.

A document's features are its runs of one to three consecutive words.  The
features of all documents and of all target texts are counted in hash buckets.
A bucket's gain says how much more often the target uses it; a document's
weight is the sum of the gains of its features.  Adding seeded Gumbel noise to
the weights and keeping the highest scores draws documents without
replacement, in proportion to their importance.

Words come from a regular-expression split of the tokenizers library, with
their offsets.  A run is the window between the offset where its first word
starts and the one where its last word ends.  Its CRC is put together from the
CRCs of its words, so no run is ever built as a string.

Null and empty texts have no features, weight 0, and are never drawn.  Rows
that repeat a doc_id are documents of their own.  Columns other than the id
and the text are not read.  Without documents the result is empty; without
target texts every bucket counts as unseen there.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.session import fresh_dir

#: Letters, digits and everything beyond ASCII, in text whose A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
LONGEST_RUN = 3
BUCKETS = 10_000
#: Longer texts are split in parts of about so many characters, cut between words.
PART_CHARS = 1 << 20
CRC_POLYNOMIAL = 0xEDB88320


def _zero_byte_tables(longest: int) -> np.ndarray:
    """[n, k, b]: what byte ``k`` of a CRC, if it is ``b``, turns into after ``n`` zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(CRC_POLYNOMIAL), step >> 1)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(longest):
        tables.append((tables[-1] >> 8) ^ step[tables[-1] & 255])
    return np.stack(tables)


_ZERO_BYTES = _zero_byte_tables(255)


def append_crc(first: np.ndarray, second: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRCs of joined strings, from those of both parts and the byte lengths of the second ones."""
    tables, left, most = _ZERO_BYTES.reshape(-1), n_bytes.astype(np.int64), len(_ZERO_BYTES) - 1
    while left.size and left.max() > 0:
        now = np.minimum(left, most)
        at = now * 1024
        first = (
            tables[at + (first & 255)]
            ^ tables[at + 256 + ((first >> 8) & 255)]
            ^ tables[at + 512 + ((first >> 16) & 255)]
            ^ tables[at + 768 + (first >> 24)]
        )
        left = left - now
    return first ^ second


class Features:
    """Words of whole texts, and the hash buckets of their runs."""

    def __init__(self, buckets: int = BUCKETS):
        from tokenizers import Regex, pre_tokenizers

        self._split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        self._buckets = buckets

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """CRC and byte length of each word."""
        from tokenizers import PreTokenizedString

        crcs, lengths, at = [], [], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + PART_CHARS)
            part = PreTokenizedString(text[at : cut.start() if cut else len(text)])
            self._split.pre_tokenize(part)
            found = part.get_splits("original", "byte")
            crcs.append(np.fromiter((zlib.crc32(word.encode()) for word, _, _ in found), np.uint32, len(found)))
            lengths.append(np.fromiter((end - start for _, (start, end), _ in found), np.int64, len(found)))
            at = cut.start() if cut else len(text)
        return np.concatenate([np.zeros(0, np.uint32), *crcs]), np.concatenate([np.zeros(0, np.int64), *lengths])

    def __call__(self, texts: list[str | None]) -> tuple[list[int], list[np.ndarray]]:
        """Per text: its number of words, and the bucket of each of its runs."""
        # Only A-Z change: other bytes of UTF-8 are no ASCII letters.
        words = [self._words((t or "").encode().lower().decode()) for t in texts]
        n_words = [len(crcs) for crcs, _ in words]
        if not words:
            return [], []
        crcs, lengths = (np.concatenate(x) for x in zip(*words, strict=True))
        place = np.concatenate([np.arange(n) for n in n_words])
        owner = np.repeat(np.arange(len(texts)), n_words)
        spaced = append_crc(np.full(len(crcs), zlib.crc32(b" "), np.uint32), crcs, lengths)
        runs, owners, run = [crcs % self._buckets], [owner], crcs
        for longer in range(1, LONGEST_RUN):
            # A run ending at each word: the one ending at the word before, a space and the word.
            run = append_crc(np.concatenate([run[:1], run[:-1]]), spaced, lengths + 1)
            whole = place >= longer
            runs.append(run[whole] % self._buckets)
            owners.append(owner[whole])
        order = np.argsort(np.concatenate(owners), kind="stable")
        ends = np.cumsum([sum(max(n - k, 0) for k in range(LONGEST_RUN)) for n in n_words])
        return n_words, np.split(np.concatenate(runs)[order].astype("<u2"), ends[:-1])


def write_features(spark: SparkSession, docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """A table with doc_id, n_words, n_features and the buckets (little-endian unsigned 16-bit) of every document."""
    if buckets > 1 << 16:
        raise ValueError("at most 65536 buckets")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(buckets)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                n_words, found = features(part.column("text").to_pylist())
                columns = [
                    part.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(map(len, found), pa.int64()),
                    pa.array([x.tobytes() for x in found], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets"])

    folder = f"{fresh_dir(spark, 'importance')}/features"
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, n_features bigint, buckets binary"
    docs.select("doc_id", "text").mapInArrow(read, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def count_buckets(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column("buckets"):
                total += np.bincount(np.frombuffer(found.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # At most one row per bucket reaches the driver.
    for bucket, n in features.select("buckets").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down, per bucket."""
    n, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    ratios = ((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n)) for s, t in pairs)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Score all documents against the texts of ``target`` and draw ``percent`` of those with enough words.

    One row per document: doc_id, n_features, weight, score, and rank: 1, 2, 3 ...
    by falling score, equal scores by doc_id; null if the document is not drawn.
    """
    features = write_features(spark, docs, buckets)
    target_rows = target.select(F.lit(0).alias("doc_id"), "text")
    gain = gains(count_buckets(features, buckets), count_buckets(write_features(spark, target_rows, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gain[np.frombuffer(x.as_py(), "<u2")].sum()) for x in batch.column("buckets")]
            columns = [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumn(
        "short", F.col("n_words") < least_words
    )
    # Sorted across all tasks; the row's id holds its task and its place there.
    folder = fresh_dir(spark, "importance")
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id")]
    scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/sorted"
    )
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("task", F.shiftright("place", 33))
    # One row per task.
    per_task = placed.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = placed.filter("NOT short").count() * percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(per_task.select("task", before.alias("before"))), "task").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
