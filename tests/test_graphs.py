"""Graph jobs against brute force on the same graph."""

import numpy as np
import pytest

from moodstream.plans import graphs, graphs_sql
from tests.sqlcheck import differences, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_components_match_reachability(spark, sf_dir, con):
    only_job, only_sql, n = differences(
        graphs.hashtag_cooccurrence_components(spark, sf_dir), con, graphs_sql.HASHTAG_COOCCURRENCE_COMPONENTS_SQL
    )
    assert not only_job and not only_sql
    assert n > 0


def _power_iteration(names, edges, d=0.85, tol=1e-12):
    idx = {v: i for i, v in enumerate(sorted(names))}
    n = len(idx)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in idx if v not in out)
        new += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += d * r[idx[s]] / len(ts)
        if np.abs(new - r).sum() < tol:
            return {v: new[i] for v, i in idx.items()}
        r = new


def test_pagerank_matches_power_iteration(spark, sf_dir, con):
    names = [r[0] for r in con.execute(graphs_sql.MENTION_NODES_SQL).fetchall()]
    edges = con.execute(graphs_sql.MENTION_EDGES_SQL).fetchall()
    want = _power_iteration(names, edges)
    got = {r["screen_name"]: r["rank"] for r in graphs.mention_graph_rank(spark, sf_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert sum(abs(got[k] - want[k]) for k in want) < 1e-5


def test_pagerank_of_a_made_up_graph(spark):
    # a -> b, b -> c, c -> a, d dangling and mentioned by nobody
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "name STRING")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src STRING, dst STRING")
    got = {r["screen_name"]: r["rank"] for r in graphs.pagerank(nodes, edges).collect()}
    want = _power_iteration(["a", "b", "c", "d"], [("a", "b"), ("b", "c"), ("c", "a")])
    assert max(abs(got[k] - want[k]) for k in want) < 1e-6
