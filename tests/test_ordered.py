"""Numbering and as-of lookups against plain loops, and the log of published statuses, on made-up rows."""

import json
import random
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from moodstream.functions.sentiment import Lexicon
from moodstream.operators.ordered import as_of, number_in_order
from moodstream.operators.scoring import score_messages
from moodstream.plans import feed, publish, streams

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_numbers_have_no_gaps(spark):
    r = random.Random(1)
    rows = [(r.choice("aaaab"), place) for place in r.sample(range(10_000), 3000)]
    got = number_in_order(spark, spark.createDataFrame(rows, "key STRING, place INT"), ["key"], ["place"], "n")
    want = {(k, p, n) for key in "ab" for n, (k, p) in enumerate(sorted(x for x in rows if x[0] == key))}
    assert {tuple(x) for x in got.select("key", "place", "n").collect()} == want


def test_as_of_matches_a_plain_loop(spark):
    r = random.Random(2)
    events = [(r.choice("aab"), r.randrange(300), i) for i in range(400)]
    probes = [(r.choice("aabc"), r.randrange(-20, 340), i) for i in range(200)]
    table = spark.createDataFrame(events, "key STRING, at BIGINT, i INT").select("key", "at", F.struct("at", "i").alias("event"))
    got = as_of(spark.createDataFrame(probes, "key STRING, at BIGINT, id INT"), table, "key", "at", 25)
    found = {x["id"]: (x["seen"], x["latest"] and tuple(x["latest"])) for x in got.collect()}
    for key, at, i in probes:
        seen = [(t, e) for k, t, e in events if k == key and t <= at]
        assert found[i] == (len(seen), max(seen, default=None))


def feed_rows(numbers):
    texts = ["so good.", "bad day", "ünïcode 😀", ""]
    rows = [(i, START, json.dumps({"text": texts[i % 4], "user": {"id": i % 7} if i % 5 else None})) for i in numbers]
    return rows + [rows[0], (10_000, START, "NO-TWEET"), (10_001, START, "{")]


def test_published_log_goes_on_and_feeds_the_chat_jobs(spark):
    log_dir = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/log"
    first = spark.createDataFrame(feed_rows(range(0, 600, 2)), feed.LINE_SCHEMA)
    both = first.unionByName(spark.createDataFrame(feed_rows(range(600)), feed.LINE_SCHEMA))
    publish.publish_statuses(spark, first, log_dir)
    before = {tuple(r) for r in spark.read.parquet(log_dir).collect()}
    for _ in range(2):
        publish.publish_statuses(spark, both, log_dir)
    log = spark.read.parquet(log_dir).collect()
    assert before < {tuple(r) for r in log}
    assert sorted(r["line_id"] for r in log) == list(range(600))
    for partition in range(publish.PARTITIONS):
        assert sorted(r["offset"] for r in log if r["partition"] == partition) == list(range(sum(r["partition"] == partition for r in log)))
    for key in {r["key"] for r in log} - {None}:
        own = sorted((r["offset"], r["line_id"]) for r in log if r["key"] == key)
        assert len({r["partition"] for r in log if r["key"] == key}) == 1
        # Each run keeps the order of its lines.
        assert all(a[1] < b[1] for a, b in zip(own, own[1:], strict=False) if a[1] % 2 == b[1] % 2)
    lexicon = Lexicon.from_table(spark.createDataFrame([("good", 1), ("bad", -1)], "token STRING, weight INT"))
    scored = score_messages(streams.chat_texts(spark.read.parquet(log_dir), publish.TOPIC), lexicon)
    assert {r["sentiment"]: r["count"] for r in scored.groupBy("sentiment").count().collect()} == {3: 150, 1: 150, 2: 150, 0: 150}
