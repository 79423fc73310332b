"""Counting each log position once, with a state that grows with gaps and not with records.

Offsets rise within a log partition, so the positions seen there are nearly
always one unbroken range.  The state holds these ranges, one list for each
stretch of ``CHUNK`` offsets.  A backlog spreads over many stretches, and so
over many tasks, even if it comes from one busy partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CHUNK = 1 << 16
RANGES = "starts array<bigint>, ends array<bigint>"


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the distinct ``offsets`` lie outside all ranges, and the ranges with them.

    Ranges are sorted, include their start and exclude their end; those that
    touch become one.
    """
    before = np.searchsorted(starts, offsets, "right") - 1
    new = (before < 0) | (offsets >= np.concatenate([ends, [0]])[before])
    all_starts, all_ends = np.concatenate([starts, offsets[new]]), np.concatenate([ends, offsets[new] + 1])
    order = np.argsort(all_starts)
    all_starts, all_ends = all_starts[order], all_ends[order]
    apart = all_starts[1:] != all_ends[:-1]
    return new, all_starts[np.concatenate([[True], apart])], all_ends[np.concatenate([apart, [True]])]


def _count_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
    totals = np.zeros(0, np.int64)
    for batch in batches:
        batch = batch.drop_duplicates("offset")
        new, starts, ends = add_offsets(starts, ends, batch["offset"].to_numpy())
        counts = np.bincount(batch["sentiment"].to_numpy()[new])
        totals = np.pad(totals, (0, max(0, len(counts) - len(totals))))
        totals[: len(counts)] += counts
    state.update((starts.tolist(), ends.tolist()))
    found = np.flatnonzero(totals)
    yield pd.DataFrame({"sentiment": found.astype("int32"), "total": totals[found]})


def count_new_positions(scored: DataFrame) -> DataFrame:
    """Counts (sentiment, total) of the positions of a stream that were never seen before.

    ``scored`` is a stream with topic, partition, offset and sentiment, a whole
    number from 0 on.  Rows of one position are copies.  A batch gives one row
    per stretch of offsets and class.
    """
    keyed = scored.select("topic", "partition", F.floor(F.col("offset") / CHUNK).alias("chunk"), "offset", "sentiment")
    return keyed.groupBy("topic", "partition", "chunk").applyInPandasWithState(
        _count_new, "sentiment int, total bigint", RANGES, "append", GroupStateTimeout.NoTimeout
    )
