"""Sessions, threads, alerts, day-before sums and position ranges on small made-up rows."""

import datetime
import random
from decimal import Decimal

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.operators import cover
from moodstream.operators.sessions import gap_sessions
from moodstream.operators.threads import find_roots
from moodstream.plans import archive, trends
from moodstream.streaming.positions import add_offsets

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def test_sessions_match_a_plain_loop(spark):
    r, rows = random.Random(3), []
    for key in "ab":
        at = 0
        for place in range(400):
            # Gaps below, at and above the limit of 30 minutes, and equal times.
            at += r.choice([0, 1, 600, 1799, 1800, 1801, 5000]) * 1_000_000 + r.choice([0, 0, 1])
            rows.append((key, START + datetime.timedelta(microseconds=at), place, place % 5))
    expected = []
    for key, at, _, value in rows:
        if not expected or expected[-1][0] != key or at - expected[-1][2] > datetime.timedelta(minutes=30):
            expected.append([key, at, at, []])
        expected[-1][2] = at
        expected[-1][3].append(value)
    r.shuffle(rows)
    events = spark.createDataFrame(rows, "key STRING, at TIMESTAMP, place INT, value INT")
    got = gap_sessions(events, ["key"], "at", ["place"], 30 * 60 * 1_000_000, "value")
    micros = got.select("key", F.unix_micros("started_at"), F.unix_micros("ended_at"), "events", "first", "last", "mean")

    def us(t):
        return round((t - START) / datetime.timedelta(microseconds=1)) + int(START.timestamp()) * 1_000_000

    want = {(k, us(a), us(b), len(v), v[0], v[-1], sum(v) / len(v)) for k, a, b, v in expected}
    assert {tuple(x) for x in micros.collect()} == want
    assert len(want) > 50


def test_long_chain_and_circles(spark):
    n = 3000
    chain = [(i, i + 1 if i < n else None) for i in range(n + 1)]
    circles = [(-1, -1), (-2, -3), (-3, -2), (-4, -3), (-5, -4)]
    star = [(10_000 + i, n) for i in range(500)]
    links = spark.createDataFrame(chain + circles + star + [(99_999, None)], "id BIGINT, parent BIGINT")
    got = {r["id"]: (r["root"], r["depth"]) for r in find_roots(spark, links).collect()}
    want = {i: (n, n - i) for i in range(n + 1)} | {10_000 + i: (n, 1) for i in range(500)} | {99_999: (99_999, 0)}
    assert got == want


def test_alert_at_exact_equality(spark):
    # 64 messages with p = 1/2: expected 32, three deviations are 12.
    cases = [(64, 44, 100, 50, False), (64, 45, 100, 50, True), (64, 44, 2 * 10**9, 10**9, False), (5, 5, 0, 0, False), (1, 1, 10, 0, True), (9, 0, 9, 9, False)]
    rows = spark.createDataFrame(cases, "m BIGINT, n BIGINT, b BIGINT, bn BIGINT, want BOOLEAN")
    assert rows.where(trends.is_alert(*(F.col(c) for c in ("m", "n", "b", "bn"))) != F.col("want")).count() == 0
    assert Decimal(44 * 100 - 64 * 50) ** 2 == 9 * 64 * 50 * 50


def test_missing_hours_count_as_nothing(spark):
    hours = {0: 5, 1: 7, 24: 1, 25: 2, 50: 3}
    rows = [("x", START + datetime.timedelta(hours=h), n) for h, n in hours.items()]
    got = trends.with_day_before(spark.createDataFrame(rows, "tag STRING, hour TIMESTAMP, n BIGINT"), ["tag"], {"n": "before"})
    want = {n: sum(m for g, m in hours.items() if h - 24 <= g < h) for h, n in hours.items()}
    assert {r["n"]: r["before"] for r in got.collect()} == want


@given(st.lists(st.lists(st.integers(0, 60), min_size=1), min_size=1, max_size=6))
def test_ranges_hold_what_was_seen(batches):
    starts, ends, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for batch in batches:
        offsets = np.array(list(dict.fromkeys(batch)), np.int64)
        new, starts, ends = add_offsets(starts, ends, offsets)
        assert set(offsets[new].tolist()) == set(batch) - seen
        seen |= set(batch)
        assert [x for a, b in zip(starts, ends, strict=True) for x in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_cover_is_greedy(spark, monkeypatch):
    monkeypatch.setattr(cover, "ROUND_SETS", 3)
    r = random.Random(8)
    sets = {i: {r.randrange(60) for _ in range(r.choice([2, 5, 5, 12, 30]))} for i in range(20)} | {90: {100}, 91: {100}}
    pairs = spark.createDataFrame([(item, i) for i, items in sets.items() for item in items], "item INT, id BIGINT")
    want, seen = [], set()
    while best := max(((len(items - seen), -i) for i, items in sets.items() if items - seen), default=None):
        want.append((-best[1], best[0]))
        seen |= sets[-best[1]]
    assert cover.greedy_cover(spark, pairs) == want
    assert cover.greedy_cover(spark, pairs.limit(0)) == []


def test_tracking_plan_covers_all_tracked_statuses(spark, sf_dir):
    plan = archive.tracking_plan(spark, sf_dir).orderBy("rank").collect()
    assert [p["rank"] for p in plan] == list(range(1, len(plan) + 1))
    assert plan[-1]["covered"] == archive.track_terms(spark, sf_dir).count()
    assert all(a["added"] >= b["added"] > 0 for a, b in zip(plan, plan[1:], strict=False))
