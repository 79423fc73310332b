"""Small invented tables with odd rows, checked against plain Python."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from moodstream.llm import bitplanes, exact_dedup, kd_shards, mixing, parity_join, pieces, polytope, tool_links, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string"


def made_up_docs():
    r, rows = random.Random(5), []
    for i in range(300):
        text = r.choice([None, "", "same text", " ".join(r.choice(["ab", "Cde.", "fé,", "▁x", "日本"]) for _ in range(r.randrange(1, 60)))])
        rows.append((i, text, r.choice(["en", None]), r.choice(["a", "a", "a", "b", None]), 1, "h"))
    return rows + [rows[7], rows[7], (None, "same text", None, None, None, None), (900, "word " * 30_000, "en", "b", 1, "h")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies(spark, docs, empty):
    groups = {}
    for i, text, *_ in made_up_docs():
        groups.setdefault(text or "", []).append(i)
    got = exact_dedup.mark_copies(spark, docs).collect()
    assert len(got) == docs.count()
    keep = {hashlib.sha256(t.encode()).hexdigest(): (max(x for x in ids if x is not None), len(ids)) for t, ids in groups.items()}
    assert all((r["keep_id"], r["group_size"]) == keep[r["text_sha256"]] and r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    stay = exact_dedup.drop_copies(spark, docs)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(k for k, _ in keep.values())
    assert exact_dedup.mark_copies(spark, empty).count() == 0


def test_kept_documents_travel_once(spark):
    """Invented texts; one exchange for the documents, one for the index they meet, and none to drop repeated rows."""
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "a"), (3, None), (4, "")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stay = exact_dedup.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
        assert stay._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted(map(tuple, stay.collect()), key=str) == [(2, "a"), (4, ""), (None, "b")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_texts_lie_in_the_buckets_of_the_directory(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id DIV 2) AS text")
    index = exact_dedup.build_index(spark, docs, bucket_size=100).collect()
    assert len(index) == 1500 and {r["group_size"] for r in index} == {2}
    per_bucket = Counter((r["depth"], r["bucket"]) for r in index)
    assert len(per_bucket) > 10 and max(per_bucket.values()) <= 100
    assert all(r["hash"] % (1 << 64) >> (64 - r["depth"]) == r["bucket"] for r in index)


def test_full_buckets_split(spark):
    entries = spark.range(2000).selectExpr("xxhash64(id) AS hash")
    rows = exact_dedup.directory(entries, 10, 100).collect()
    sizes = Counter()
    for h in (r["hash"] % (1 << 64) for r in entries.collect()):
        sizes[next((r["depth"], r["bucket"]) for r in rows if r["slot"] == h >> 54)] += 1
    assert max(sizes.values()) <= 100 and sum(sizes.values()) == 2000


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = kd_shards.assign_shards(spark, docs.filter("doc_id != 900"), 5).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(size) == [0, 1, 2, 3, 4]
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.assign_shards(spark, empty, 5).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rows = mixing.mix(spark, docs).collect()
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(spark, docs).collect()), key=str)
    taken, goal = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        goal[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - goal[s]) <= 60 or s > 30_000 for s in goal)
    assert mixing.mix(spark, empty).count() == 0


def test_budget_is_fitted_exactly_where_possible():
    lengths, counts = np.array([0, 3, 7, 11]), np.array([5, 10, 10, 10])
    for budget in range(12, 190):
        take = mixing.fit_lengths(lengths, counts, budget)
        assert (take <= counts).all() and (lengths * take).sum() == budget


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for bits in (1, 8):
        data = bitplanes.pack(ids, bits, 64)
        assert (bitplanes.unpack(data) == ids).all() and (bitplanes.unpack(data, 100, 333) == ids[100:333]).all()
        assert len(bitplanes.unpack(bitplanes.pack(ids[:0], bits))) == 0


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = bitplanes.read_documents(spark, bitplanes.write_ids(spark, docs, path, 2)).collect()
    plain = Tokenizer.from_file(path)
    want = Counter()
    for i, text, *_ in made_up_docs():
        want[i, zlib.crc32(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == want
    at = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]


def test_pieces_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.encode_documents(docs, path)
    assert {r["exact"] for r in coded.select("pieces.exact").collect()} == {True, None}
    back = pieces.decode_documents(coded.select("text", "pieces.ids"), path).collect()
    assert all(r["decoded"] == r["text"] for r in back)


def test_best_pieces_match_trying_all_splits():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.codec(path)
    scores = pieces.log_probabilities(model)
    score = {model.id_to_piece(i): scores[i] for i in range(259, model.vocab_size())}

    def best(word):
        return max((score[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in score), default=0.0) if word else 0.0

    for word in ("hello", " the", " tokens", "anation"):
        assert sum(scores[i] for i in coder.encode(word)) == pytest.approx(best(word.replace(" ", "▁")))


def test_embedding_links(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(300, 48))
    # Copies at a cosine close to the threshold.
    vectors = [*base, *(base[:100] + random.normal(size=(100, 48)) * 0.29), base[0], base[0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 48), (502, [float("nan")] * 48), (503, [1.0, None])]
    got = {r["vec_id"]: r for r in polytope.near_duplicates(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    v = np.stack(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = (v @ v.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(v))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (500, 501, 502, 503))


def test_gradients_match_differences():
    random = np.random.default_rng(2)
    w = {k: v.astype(np.float64) + 0.1 for k, v in toxicity.start_weights(3, 4).items()}
    words, slope = random.normal(size=(6, 5, 3)), random.normal(size=5)
    g = toxicity.gradients(w, toxicity.forward(w, words)[1], slope)
    for k, v in w.items():
        at = tuple(random.integers(0, n) for n in v.shape)
        v[at] += 1e-4
        high = toxicity.forward(w, words)[0] @ slope
        v[at] -= 2e-4
        low = toxicity.forward(w, words)[0] @ slope
        v[at] += 1e-4
        assert g[k][at] == pytest.approx((high - low) / 2e-4, rel=0.05, abs=1e-3)


def test_held_out_toxicity(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.filter("doc_id % 4 != 0"))
    rows = toxicity.add_scores(spark, docs, model).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.8
    assert toxicity.train([], np.zeros(0)).score([None, "a"]).tolist() == [0, 0]


def test_tool_calls(spark):
    """Invented calls: b uses a's result, c and d wait for each other, e has a wrong argument."""
    wait = '{"q": {"$result": "%s"}}'
    calls = [(1, 5, "b", "t", wait % "a"), (1, 7, "a", "t", '{"q": "é"}'), (1, 8, "c", "t", wait % "d"), (1, 9, "d", "t", wait % "c"), (1, 10, "e", "t", '{"q": 5}'), (1, 11, "f", "t", "{")]
    got = tool_links.link_calls(
        spark,
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame([(1, 8, "a", "r"), (1, 9, "z", "lost")], "conv_id long, turn long, call_id string, content string"),
        {"t": {"properties": {"q": {"type": "string"}}, "required": ["q"]}},
    )
    rows = {r["call_id"]: r for r in got.collect()}
    assert {k: (r["level"], r["valid"]) for k, r in rows.items()} == {
        "a": (0, True), "b": (1, True), "c": (None, False), "d": (None, False), "e": (0, False), "f": (0, False), "z": (None, False)
    }
    assert rows["a"]["json"] == '{"arguments":{"q":"é"},"id":"a","result":"r","tool":"t"}' and json.loads(rows["b"]["json"])["result"] is None


def test_schemas_of_all_kinds():
    """Schemas and arguments are made up."""
    inner = {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"], "additionalProperties": False}
    schema = {"properties": {"any": {}, "maybe": {"type": ["string", "null"]}, "no": {"type": "null"}, "pick": {"enum": ["a", 1]}, "in": inner, "list": {"type": "array", "items": inner}}}
    cases = {
        '{"any":[1,{"x":null}],"maybe":null,"no":null,"pick":1,"in":{"n":5},"list":[{"n":1}]}': None,
        '{"maybe":5}': "not string or null: maybe",
        '{"no":0}': "not null: no",
        '{"pick":true}': "no choice: pick",
        '{"in":{}}': "missing: in.n",
        '{"in":{"n":true}}': "not integer: in.n",
        '{"in":{"n":1,"m":2}}': "unexpected: in.m",
        '{"list":[{"n":1},{"n":"x"}]}': "not integer: list[1].n",
        '{"list":[{"n":{"$result":"a"}}]}': None,
        '{"other":1}': "unexpected: other",
    }
    assert {text: tool_links.problem(schema, json.loads(text)) for text in cases} == cases
    assert tool_links.problem({"type": "object", "additionalProperties": {"type": "odd"}}, {"x": 1}) is None


def test_a_long_chain_of_calls(spark):
    """Made-up calls, each using the result of the one before."""
    chain = [(1, i, f"c{i}", "t", json.dumps({"q": {"$result": f"c{i - 1}"}} if i else {})) for i in range(3000)]
    calls = spark.createDataFrame(chain, "conv_id long, turn long, call_id string, tool string, arguments string")
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    got = tool_links.link_calls(spark, calls, none, {"t": {"additionalProperties": True}})
    assert got.filter("level = turn AND valid").count() == 3000


def test_every_turn_of_a_transcript_is_written(spark):
    """Invented turns: a is called three times and answered twice, z was never called, and one call has no identifier."""
    calls = [(1, 2, "a", "t", "{}"), (1, 4, "a", "t", "{}"), (1, 4, "a", "t", "{}"), (1, 6, None, "t", "{}")]
    results = [(1, 3, "a", "r"), (1, 5, "a", "again"), (1, 7, "z", "lost"), (1, 8, None, "nameless")]
    messages = [(1, 0, "system", "é"), (1, 1, "user", None), (None, None, None, "stray")]
    got = tool_links.link_calls(
        spark,
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"t": {}},
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"),
    )
    call = '{"arguments":{},"id":%s,"result":%s,"tool":"t"}'
    assert Counter((r["turn"], r["problem"], r["json"]) for r in got.collect()) == Counter(
        [
            (0, None, '{"role":"system","text":"é"}'),
            (1, None, '{"role":"user","text":null}'),
            (None, None, '{"role":null,"text":"stray"}'),
            (2, None, call % ('"a"', '"r"')),
            (4, "repeated call", call % ('"a"', "null")),
            (4, "repeated call", call % ('"a"', "null")),
            (5, "repeated result", '{"id":"a","result":"again"}'),
            (6, "call without an identifier", call % ("null", "null")),
            (7, "result without a call", '{"id":"z","result":"lost"}'),
            (8, "result without a call", '{"id":null,"result":"nameless"}'),
        ]
    )


def test_common_words_are_single_pieces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, text = sentencepiece.SentencePieceProcessor(model_file=path), " the information about international development"
    assert [model.id_to_piece(int(i)) for i in pieces.codec(path).encode(text)] == [f"▁{word}" for word in text.split()]


def test_shards_are_even_when_rows_repeat(spark):
    rows = [(7, "the same row again", "en", "a")] * 1500 + [(i, f"text {i:04}, as long", "en", "a") for i in range(500)]
    placed = kd_shards.assign_shards(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8)
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_columns_named_like_those_of_the_operators_survive(spark):
    names = ["hash", "_hash", "sha", "_sha", "copy", "_copy", "copies", "_copies", "row", "_row", "score", "keep_id", "text_hash", "size", "target", "part"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, f"some words of text {i % 5}", "s", *(f"{n}{i}" for n in names)) for i in range(20)] + [(3, "another text", "s", *names)]
    table = spark.createDataFrame(rows, schema)
    for result in (exact_dedup.drop_copies(spark, table), mixing.apply_mix(spark, table), parity_join.drop_near_copies(spark, table)):
        assert result.columns == table.columns
        got = result.collect()
        assert got and set(map(tuple, got)) <= set(rows)
