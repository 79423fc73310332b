"""Approximate jobs stay within their stated error of the exact answers."""

import pytest

from moodstream.plans import chat_sql, estimates
from tests.sqlcheck import duck

_CHAT = "('chat.public', 'chat.public.eu', 'chat.support')"


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_distinct_accounts_within_five_percent(spark, sf_dir, con):
    exact = dict(con.execute(f"""
        WITH {chat_sql.ALL_CTES}
        SELECT sentiment, count(DISTINCT key) FROM msg_class WHERE topic IN {_CHAT} GROUP BY 1""").fetchall())
    got = {r["sentiment"]: r["accounts"] for r in estimates.approx_distinct_accounts(spark, sf_dir).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for k, v in got.items():
        want = exact.get(k, 0)
        assert abs(v - want) <= 0.05 * want, (k, v, want)


def test_sampled_shares_sum_to_one_and_are_close(spark, sf_dir, con):
    exact = dict(con.execute(f"""
        WITH {chat_sql.ALL_CTES}
        SELECT sentiment, count(*) / sum(count(*)) OVER () FROM msg_class WHERE topic IN {_CHAT} GROUP BY 1""").fetchall())
    rows = estimates.sampled_sentiment_share(spark, sf_dir).collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    for r in rows:
        want = exact.get(r["sentiment"], 0.0)
        assert abs(r["share"] - want) <= max(0.02, 0.1 * want), (r, want)


def test_score_quantiles_have_their_rank(spark, sf_dir, con):
    scores = con.execute(f"""
        WITH {chat_sql.ALL_CTES.split(',' + chat_sql.MESSAGE_CLASS)[0]}
        SELECT l.topic, s.score FROM longest l JOIN sent_scores s USING (topic, "partition", "offset", pos)""").fetchall()
    by_topic: dict[str, list[int]] = {}
    for t, s in scores:
        by_topic.setdefault(t, []).append(s)
    rows = estimates.approx_score_quantiles(spark, sf_dir).collect()
    assert len(rows) == 3 * len(by_topic)
    for r in rows:
        vals = by_topic[r["topic"]]
        n = len(vals)
        assert r["score"] in vals
        assert sum(v <= r["score"] for v in vals) >= (r["q"] - 0.01) * n
        assert sum(v < r["score"] for v in vals) <= (r["q"] + 0.01) * n
