"""Repairing the structure of chat transcripts at the least cost.

A sound transcript has an optional system turn, then user and assistant turns
in pairs, or no turns at all.  Every row is kept, given another role or
deleted, and empty turns may be inserted.  Each edit has a price; blank and
repeated rows must go, and a row that breaks off mid-sentence costs extra if
it stays.  The cheapest repair is found by iterative-deepening A*.  Edits are
tried in the order of their letters, so the first repair found at the lowest
bound is also the first one in ASCII order.

Rows are ordered by turn (null first), equal turns by role and text.  Nulls in
role and text read as one space.  Columns other than ``conv_id``, ``turn``,
``role`` and ``text`` are not read.  An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.grouped import per_key
from moodstream.session import fresh_dir

VISIBLE = r"[^\x20\x09-\x0D]"
BREAKS_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
#: Prices of edits, and of a row that breaks off and isn't deleted.
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
#: Rows that one search covers.
WINDOW_ROWS = 32
#: What stands so far: nothing, a system turn, an open user turn, or whole pairs.
START, SYSTEM, OPEN, PAIRED = range(4)
#: Price of ending a transcript in each state: missing turns are inserted.
ENDS = [0, 2 * INSERT, INSERT, 0]
#: How a row is marked that is blank, repeats an earlier one, breaks off, or is sound.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}


def next_turn(state: int) -> tuple[str, int]:
    """First letter of the role that speaks after ``state``, and the state it leads to."""
    return ("a", PAIRED) if state == OPEN else ("u", OPEN)


def edits(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a row in ASCII order: letter, price, state it leads to, rows it uses up."""
    due, after = next_turn(state)
    yield "D", DELETE, state, 1
    yield "I", INSERT, after, 0
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED if fault == TRUNCATED else 0
        if role == due:
            yield "K", extra, after, 1
        elif role == "s" and state == START:
            yield "K", extra, SYSTEM, 1
        if role != due:
            yield "R", extra + REROLE, after, 1


def search(roles: str, faults: str, state: int, ends: list[int]) -> tuple[int, str]:
    """Price and letters of the cheapest repair from ``state`` on, the first in ASCII order among equals.

    ``ends`` is the price of all that follows the last row, by the state there.
    """
    n = len(roles)
    # No row can cost less than this, wherever it stands.
    least = [min(ends)]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        least.append(least[-1] + (DELETE if fault != SOUND else 0 if role in "sua" else REROLE))
    # What going on from a row and a state costs at least; grows whenever a budget fails there.
    failed = {(n, s): price for s, price in enumerate(ends)}

    def price_from(at: int, state: int) -> int:
        return failed.get((at, state), least[n - at])

    def descend(at: int, state: int, budget: int) -> str | None:
        if at == n:
            return ""
        lowest = NEVER
        for letter, price, after, used in edits(roles[at], faults[at], state):
            if price + price_from(at + used, after) <= budget:
                rest = descend(at + used, after, budget - price)
                if rest is not None:
                    return letter + rest
            lowest = min(lowest, price + price_from(at + used, after))
        failed[at, state] = lowest
        return None

    while True:
        bound = price_from(0, state)
        found = descend(0, state, bound)
        if found is not None:
            return bound, found


def follow(letter: str, role: str, state: int) -> int:
    """The state after an edit at a row whose role starts with ``role``."""
    if letter == "D":
        return state
    return SYSTEM if letter == "K" and role == "s" else next_turn(state)[1]


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Price and edit letters for a whole transcript, from the first letters of its roles and its rows' faults.

    Long transcripts are searched in windows, the last one first: its prices
    are what the window before it has to pay at its end.
    """
    if not roles:
        return 0, ""
    ends, found = ENDS, []
    for start in reversed(range(0, len(roles), WINDOW_ROWS)):
        own = slice(start, start + WINDOW_ROWS)
        states = range(4) if start else [START]
        found.append([search(roles[own], faults[own], s, ends) for s in states])
        ends = [price for price, _ in found[-1]]
    state, letters = START, []
    rows = iter(roles)
    for window in reversed(found):
        letters.append(window[state][1])
        for letter in letters[-1]:
            state = follow(letter, "" if letter == "I" else next(rows), state)
    return ends[0], "".join(letters) + "I" * (ENDS[state] // INSERT)


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def _plan(conv_id: Any, rows: Iterator[tuple]) -> Iterator[tuple]:
    # One letter of each kind per row is all that is held of a transcript.
    roles, faults, first, last, distinct = [], [], None, None, 0
    for _, turn, role, fault in rows:
        roles.append(role)
        faults.append(fault)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = 0 if first is None else last - first + 1 - distinct
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    yield gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_repair("".join(roles), "".join(faults))


def plan_repairs(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One row per transcript: its faults, and the cheapest edits that make it sound.

    conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated rows, each row by its first fault; illegal
    (neighbouring rows whose roles may not follow each other); cost; audit
    (edit letters: D delete, I insert, K keep, R another role).
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(F.col("text").rlike(BREAKS_OFF), TRUNCATED)
        .otherwise(SOUND)
    )
    marked = (
        _texts(rows)
        .repartition("conv_id")
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1)), "fault")
    )
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    folder = f"{fresh_dir(spark, 'repair')}/plans"
    per_key(marked, counts, _plan).write.parquet(folder)
    return spark.read.parquet(folder)


def _repaired(conv_id: Any, rows: Iterator[tuple]) -> Iterator[tuple]:
    state, place, (*_, audit) = START, 0, next(rows)
    for letter in audit:
        *_, role, text = ("", "") if letter == "I" else next(rows)
        due, _ = next_turn(state)
        state = follow(letter, role[:1], state)
        if letter != "D":
            yield place, role if letter == "K" else ROLES[due], text
            place += 1


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The transcripts after their repairs: conv_id, place (from 0), role, text.

    ``plans`` is what ``plan_repairs`` found for the same rows.  A transcript's
    turns lie together and in order.
    """
    audits = plans.select("conv_id", F.lit(None).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    # Each transcript's audit comes first, then its rows; no transcript is held in memory.
    both = audits.withColumn("kind", F.lit(0)).unionByName(_texts(rows).withColumn("kind", F.lit(1)))
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return per_key(in_order.select("conv_id", "role", "text"), "place bigint, role string, text string", _repaired)


def _digest(conv_id: Any, turns: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for _, place, role, text in turns:
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired transcript as lines ``role:text``: conv_id, repaired_sha256.

    ``turns`` come from ``repaired_turns``.  Transcripts without turns have no row.
    """
    return per_key(turns, "repaired_sha256 string", _digest)
