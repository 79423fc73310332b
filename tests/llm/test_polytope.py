import numpy as np

from moodstream.llm import polytope


def test_large_groups_are_counted_in_blocks(spark, monkeypatch, tmp_path):
    """Random vectors: a group of near copies over several blocks, a chain of links, and vectors that stand alone."""
    random = np.random.default_rng(1)
    group = random.normal(size=64) + random.normal(size=(120, 64)) * 0.05
    chain = np.zeros((40, 64))
    for i in range(40):
        chain[i, 0], chain[i, 1] = np.cos(i * 0.15), np.sin(i * 0.15)
    v = np.concatenate([group, chain, random.normal(size=(100, 64))])[random.permutation(260)]
    monkeypatch.setattr(polytope, "BLOCK", 16)
    monkeypatch.setattr(polytope, "fresh_dir", lambda *_: str(tmp_path / "run"))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in polytope.near_duplicates(spark, rows).collect()}

    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    first = np.arange(260)
    for _ in range(260):
        first = np.where(near, first, 260).min(1)
    assert [got[i]["n_links"] for i in range(260)] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(260)] == first.tolist()
    # No list of all pairs is written, only a row for each vector and pair of blocks.
    assert spark.read.parquet(str(tmp_path / "run" / "links")).count() < near.sum() / 4


def test_short_vectors_lie_no_further_apart():
    random = np.random.default_rng(2)
    for dims in (3, 48, 64):
        a = random.normal(size=(200, dims))
        b = a + random.normal(size=(200, dims)) * 0.2
        x, y = (polytope.shorten(v).astype(float) / 127 for v in (a, b))
        a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
        assert (np.linalg.norm(x - y, axis=1) <= np.linalg.norm(a - b, axis=1) + np.sqrt(x.shape[1]) / 127).all()
