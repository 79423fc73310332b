"""Packing documents into training sequences of a fixed length.

Documents are tokenised and end with an end id.  Only those longer than a
sequence are cut.  The pieces are dealt evenly over shards, and each shard
packs its own, longest first, by the sum-of-squares rule: a piece goes where
the squared counts of open sequences per number of free places add up to the
least, which keeps many different gaps open for later pieces.  A new sequence
starts only when no open one has room.

Null and empty texts have only the end id.  Rows that repeat a doc_id are
packed like any others.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodstream.llm.bitplanes import word_tokenizer
from moodstream.session import fresh_dir

CAPACITY = 2048
#: Pieces that one task packs.  About one sequence per shard stays partly empty.
SHARD_PIECES = 10_000


class OpenSequences:
    """Sequences with free places, filled one piece at a time."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity, self.started = capacity, 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._by_gap: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset there."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens doesn't fit into {self.capacity}")
        gaps = np.flatnonzero(self._counts[length:]) + length
        if len(gaps):
            # (n - 1)^2 - n^2 for the gap that goes, (m + 1)^2 - m^2 for the one that comes; full sequences don't count.
            change = 1 - 2 * self._counts[gaps] + np.where(gaps > length, 1 + 2 * self._counts[gaps - length], 0)
            gap = int(gaps[change.argmin()])
            number = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, number = self.capacity, self.started
            self.started += 1
        if gap > length:
            self._by_gap.setdefault(gap - length, []).append(number)
            self._counts[gap - length] += 1
        return number, self.capacity - gap


def write_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """A table of tokenised pieces: doc_id, piece, start, length and ids (little-endian unsigned 32-bit integers).

    ``tokenizer_path`` names a tokenizer that ``word_tokenizer`` can cut into words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, end = word_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces, ids = [], [], []
                for row, found in enumerate(tokenize(text or "" for text in part.column("text").to_pylist())):
                    found += end
                    own = [found[i : i + 4 * capacity] for i in range(0, len(found), 4 * capacity)]
                    rows += [row] * len(own)
                    pieces += range(len(own))
                    ids += own
                columns = [
                    part.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array([capacity * p for p in pieces], pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    folder = f"{fresh_dir(spark, 'packing')}/pieces"
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    docs.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``; columns of these names are replaced.

    ``pieces`` is read twice, so it should be a written table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, shard = OpenSequences(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [sequences.place(length) for length in batch.column("length").to_pylist()]
            added = [pa.array([shard + number for number, _ in places], pa.int64()), pa.array([at for _, at in places], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    shards = -(-pieces.count() // SHARD_PIECES)
    return pieces.repartition(max(1, shards)).sortWithinPartitions("length", ascending=False).mapInArrow(place, schema)
