"""Changing the lexicon of scored messages, on made-up lexicons and the sample chat log."""

from moodstream.plans import rollout
from moodstream.plans.chat import chat_messages
from moodstream.session import fresh_dir
from moodstream.sources.tables import table


def test_updates_settle_and_can_be_taken_back(spark, sf_dir):
    messages, new = chat_messages(spark, sf_dir), table(spark, sf_dir, "lexicon")
    old = new.where("weight % 2 = 0")
    folder = fresh_dir(spark, "test")
    moved = {tuple(r) for r in rollout.roll_out(spark, messages, old, new, folder).collect()}
    back = {tuple(r) for r in rollout.roll_out(spark, messages, new, old, fresh_dir(spark, "test")).collect()}
    assert moved and back == {(*position, after, before) for *position, before, after in moved}
    after = spark.read.parquet(f"{folder}/after")
    again = rollout.update_scores(after, messages, old, new)
    assert again.exceptAll(after).count() == after.exceptAll(again).count() == 0


def test_case_alone_changes_nothing(spark):
    old = spark.createDataFrame([("Good", 1), ("good", 2), ("bad", -1)], "token STRING, weight INT")
    new = spark.createDataFrame([("GOOD", 3), ("Bad", -1), ("Bad", 0)], "token STRING, weight INT")
    assert rollout.changed_tokens(old, new).count() == 0
