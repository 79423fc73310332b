"""The rule version in force: inlined history and joined history agree."""

import datetime as dt
import time

from pyspark.sql import functions as F

from moodstream.plans import archive


def _versions(spark):
    t = dt.datetime
    rows = [
        (1, t(2026, 2, 1)), (2, t(2026, 3, 2, 12)), (3, t(2026, 3, 2, 12)),  # 2 and 3 share a start; 3 wins
        (4, t(2026, 3, 5)), (5, t(2026, 3, 5, 0, 0, 1)),
    ]
    return spark.createDataFrame(rows, "version_id BIGINT, effective_from TIMESTAMP")


def _items(spark):
    t = dt.datetime
    times = [t(2026, 1, 1), t(2026, 2, 1), t(2026, 3, 2, 11, 59), t(2026, 3, 2, 12), t(2026, 3, 4, 23),
             t(2026, 3, 5), t(2026, 3, 5, 0, 0, 1), t(2026, 3, 8)]
    return spark.createDataFrame(list(enumerate(times)), "id INT, ts TIMESTAMP")


def test_inline_and_joined_histories_agree(spark):
    want = {1: 1, 2: 1, 3: 3, 4: 3, 5: 4, 6: 5, 7: 5}
    for bound in (archive.INLINE_VERSIONS, 0):  # 0 forces the joined path
        got = dict(archive.with_rule_version(_items(spark), F.col("ts"), _versions(spark), bound)
                   .select("id", "version_id").collect())
        assert got == want, bound


def test_joined_history_ignores_the_local_clock(spark, monkeypatch):
    items = spark.sql("SELECT 1 AS id, TIMESTAMP '2026-03-02 20:00:00' AS ts UNION ALL SELECT 2, TIMESTAMP '2026-03-04 01:00:00'")
    versions = spark.sql("SELECT 7L AS version_id, TIMESTAMP '2026-03-01 00:00:00' AS effective_from")
    try:
        for zone in ("Asia/Tokyo", "America/Los_Angeles"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            got = archive.with_rule_version(items, F.col("ts"), versions, 0).select("id", "version_id").collect()
            assert sorted(map(tuple, got)) == [(1, 7), (2, 7)], zone
    finally:
        monkeypatch.undo()
        time.tzset()
