"""Reading the rows of one key after another: as a stream, or in blocks that are compared with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def per_key(rows: DataFrame, schema: str, read: Callable[[Any, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Rows that ``read`` makes of each key's rows, which it gets as a stream, in their order.

    The first column is the key, and stands before the columns of ``schema`` in
    the result.  ``rows`` are sorted within partitions, a key's rows in one of
    them.
    """
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(schema).fields])
    kind = to_arrow_schema(schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((key, *row) for key, own in groupby(_stream(source), itemgetter(0)) for row in read(key, own))
        while part := list(islice(made, 1000)):
            columns = [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), kind, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, kind.names)

    return rows.mapInArrow(batches, schema)


def per_two_blocks(
    rows: DataFrame, key: str, member: str, size: int, schema: str, read: Callable[[dict[str, np.ndarray]], list[np.ndarray]]
) -> DataFrame:
    """Columns that ``read`` makes of every two blocks of each key, and of each block by itself.

    ``rows`` has the number of its key's rows as ``n``.  They are dealt by
    ``member`` into blocks of about ``size``, so no task holds more than two
    blocks at once.  ``read`` gets the columns of both as arrays; ``own`` is a
    row's block, and ``low`` and ``high`` are the two that meet.
    """
    blocks, group = F.ceil(F.col("n") / size), [key, "low", "high"]
    dealt = rows.select("*", F.pmod(F.xxhash64(member), blocks).alias("own"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    dealt = dealt.select(*(c for c in rows.columns if c != "n"), "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    kind = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        for batch in chain(batches, [None]):
            if batch is not None:
                now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
                held = now if held is None else {c: np.concatenate([held[c], now[c]]) for c in now}
            if held is None:
                return
            starts = np.flatnonzero(np.any([np.diff(held[c]) != 0 for c in group], 0)) + 1
            ends = np.append(starts, len(held[key])) if batch is None else starts
            found = [read({c: v[a:b] for c, v in held.items()}) for a, b in zip(np.append(0, starts), ends, strict=False) if b - a > 1]
            if found:
                columns = [pa.array(np.concatenate(x), f.type) for x, f in zip(zip(*found, strict=True), kind, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, kind.names)
            held = {c: v[ends[-1] if len(ends) else 0 :] for c, v in held.items()}

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)
