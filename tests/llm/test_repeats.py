import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from moodstream.llm import repeats
from moodstream.llm.repeats import LENGTH, remove_repeats
from moodstream.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("symbols", [1, 2, 4, 200])
def test_suffix_array_matches_sorting(symbols):
    r = random.Random(symbols)
    for n in (1, 2, 3, 10, 57, 400):
        text = [r.randrange(1, symbols + 1) for _ in range(n)] + [0]
        order = suffix_array(np.array(text))
        assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:])
        shared = common_prefixes(np.array(text), order, 5)
        for a, b in zip(order, order[1:]):
            want = next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), 5)
            assert shared[b] == min(want, 5)


def brute(rows):
    seen, out = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            seen[data[k : k + LENGTH]] = min(seen.get(data[k : k + LENGTH], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - LENGTH + 1):
            if seen[data[k : k + LENGTH]] < i:
                gone[k : k + LENGTH] = True
        left = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    return out


def test_removal_matches_brute_force(spark):
    """Invented texts that share passages of many lengths, some at their edges."""
    r = random.Random(3)
    passages = ["".join(r.choice("abcdé ") for _ in range(n)) for n in (45, 49, 50, 51, 70, 200)] + ["-" * 120]
    rows = []
    for i in range(80):
        parts = [r.choice(passages) if r.random() < 0.5 else "".join(r.choice("efgh ü") for _ in range(r.randrange(90))) for _ in range(6)]
        rows.append((i, "".join(parts)))
    rows += [(80, None), (81, ""), (82, rows[5][1]), (83, "a" * 49)]
    got = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).drop("kept_text").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute(rows)


def test_common_phrase_fills_no_shard(spark, monkeypatch):
    """Invented texts: one phrase between different neighbours in every document, and a long line of dashes in some."""
    r = random.Random(4)
    noise = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    rows = [(i, noise(60) + "this phrase stands in all of the documents, " * (1 + i % 2) + noise(60) + "-" * (i % 7 * 500)) for i in range(400)]
    limit, own = 1 << 11, repeats._own

    def bounded(shard):
        assert shard["piece"].str.len().sum() < 4 * limit
        return own(shard)

    monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeats, "_own", bounded)
    got = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).drop("kept_text").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute(rows)


def test_texts_move_once(spark):
    """All steps read the texts where the first exchange has put them."""
    rows = spark.range(200).selectExpr("id AS doc_id", "repeat(concat('made up text ', id % 50, ' '), 9) AS text")
    left = remove_repeats(spark, rows)
    assert sum(r["n_removed"] > 0 for r in left.collect()) == 150
    plan = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 2


def test_copies_make_no_route_large():
    """Made-up texts: 200 copies count as one piece per route, a phrase between different neighbours as many."""
    r = random.Random(5)
    noise = lambda n: bytes(r.choice(b"abcdefgh ") for _ in range(n))
    phrase, copy = b"this phrase stands in all of the documents, ", noise(300)
    for texts, low, high in ([copy] * 200, 0, 0), ([noise(60) + phrase + noise(60) for _ in range(200)], 100, 199):
        docs = pd.DataFrame({"bucket": 0, "id": range(200), "named": True, "text_hash": 0, "text": texts})
        assert low <= max(np.concatenate(list(repeats._list_routes(docs, 1)["more"]))) <= high


def test_rows_without_id_and_repeated_ids(spark):
    """Made-up rows: those without doc_id, and those of one doc_id, take nothing from each other."""
    text, large = "a made-up line that is a good deal longer than fifty bytes, ", 2**60 + 1
    rows = [(None, text), (None, text), (large, text), (large, text + "x"), (large + 1, "y" + text)]
    got = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got)
    assert found == [(0, 60, 0, 0), (0, 60, 0, 0), (large, 60, 0, 0), (large, 61, 0, 0), (large + 1, 61, 60, 1)]


def test_empty_table(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string, route int")).count() == 0
