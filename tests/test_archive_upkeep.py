"""Written archives keep every field, and a lexicon of any size gives the same coverage."""

import tempfile

from moodstream.functions.sentiment import Lexicon
from moodstream.plans import archive, chat_reports, feed, maintenance
from moodstream.session import fresh_dir
from moodstream.sources.tables import table


def test_deletions_and_scrubs_keep_all_fields(spark, sf_dir):
    stored = table(spark, sf_dir, "status_archive")
    for job in (maintenance.apply_delete_notices, maintenance.apply_geo_scrubs):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
        n = job(spark, sf_dir, out).count()
        written = spark.read.parquet(out)
        assert set(stored.columns) <= set(written.columns)
        assert written.count() == n > 0
        assert written.filter("text IS NOT NULL AND entities IS NOT NULL").count() > n / 2


def test_coverage_does_not_depend_on_the_lexicon_bound(spark, sf_dir, monkeypatch):
    small = chat_reports.lexicon_coverage(spark, sf_dir).collect()
    monkeypatch.setattr(chat_reports, "lexicon", lambda s, d: Lexicon.from_table(table(s, d, "lexicon"), inline_limit=0))
    assert sorted(chat_reports.lexicon_coverage(spark, sf_dir).collect()) == sorted(small)


def test_sync_keeps_all_fields_and_settles(spark, sf_dir):
    stored, lines = archive.archive(spark, sf_dir), feed.feed_lines(spark, sf_dir)
    once = maintenance.sync_archive(spark, stored, lines)
    assert once.schema.simpleString() == stored.schema.simpleString()
    assert once.groupBy("status_id").count().where("count > 1").count() == 0
    # Entities and profile location survive, from the archive and from the feed.
    untouched = once.join(feed.statuses_of(lines).select("status_id"), "status_id", "left_anti")
    before = archive.current(stored, ["user", "entities", "text"]).join(untouched.select("status_id"), "status_id")
    assert before.exceptAll(untouched.select(before.columns)).count() == 0
    new = once.join(stored.select("status_id"), "status_id", "left_anti")
    assert new.where("size(entities.hashtags) > 0 AND user.location IS NOT NULL").count() > 0
    folder = f"{fresh_dir(spark, 'test_sync')}/archive"
    once.write.parquet(folder)
    once = spark.read.parquet(folder)
    twice = maintenance.sync_archive(spark, once, lines)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
