import random

import numpy as np

from moodstream.llm import parity_join
from moodstream.llm.parity_join import drop_near_copies, fold, link_documents, shingles, sketch


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}
    found = {i: i for i in sets}

    def root(i):
        return i if found[i] == i else root(found[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                found[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_rows(seed=1):
    """Invented word lists: originals of many lengths with copies that differ in a few words."""
    r, rows = random.Random(seed), []
    for _ in range(60):
        words = [f"w{r.randrange(400)}" for _ in range(r.choice([1, 2, 3, 6, 12, 40, 90, 300]))]
        for _ in range(r.randrange(1, 6)):
            copy = [w if r.random() > 0.02 else f"x{r.randrange(99)}" for w in words]
            rows.append((len(rows), " ".join(copy)))
    return rows + [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \t")]


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(spark, docs, width, percent).collect()}
        assert got == brute(rows, width, percent)


def test_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "BLOCK_SETS", 3)
    rows = made_up_rows(2)
    # A passage that many otherwise different texts share.
    rows += [(1000 + i, " ".join(f"p{j}" for j in range(60)) + f" x{i // 2} y{i // 2} z{i % 2}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(spark, docs, 3, 95).collect()}
    assert got == brute(rows, 3, 95)


def test_empty_table_null_ids_and_other_columns(spark):
    schema = "doc_id long, text string, key string, rep int"
    assert link_documents(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "k", 1), (2, "A b c d e f", "k", 2), (None, "a b c d e f", None, None), (3, None, "k", 3)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "key", "rep"]
    assert {r["doc_id"] for r in kept.collect()} == {1, None, 3}


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    """Invented texts; in each pair of near copies one has the id of a text that stands alone."""
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, words("a")), (5, words("a") + " end"), (5, words("b")), (7, words("c")), (7, words("d")), (9, words("d") + " end"), (None, words("a"))]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[i] for i in (0, 2, 3, 4, 6)} and kept.count() == 5


def test_sketches_tell_large_sets_apart():
    """Invented words: two unrelated long texts, and one with a few words more."""
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c = (shingles(t, 5) for t in (text("a", 4000), text("b", 4400), text("a", 4100)))
    for x, y, alike in ((a, b, False), (a, c, True)):
        first, second = fold([sketch(x), sketch(y)])
        apart, differ = int(np.bitwise_count(first ^ second).sum()), len(np.setxor1d(x, y))
        assert apart <= differ
        assert (apart * 180 <= (len(x) + len(y)) * 20) == alike


def test_long_texts_of_several_sketch_lengths(spark, monkeypatch):
    """Invented texts around the sizes where sketches double, each with copies that lack words at the end."""
    monkeypatch.setattr(parity_join, "BLOCK_SETS", 3)
    rows = []
    for size in (515, 600, 1030, 1100):
        words = [f"p{j}" for j in range(200)] + [f"s{size}w{j}" for j in range(size - 200)]
        rows += [(len(rows) + i, " ".join(words[: size - 12 * i])) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(spark, docs, 5, 98).collect()}
    assert got == brute(rows, 5, 98)
