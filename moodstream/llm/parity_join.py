"""Similarity join of word-shingle sets by parity sketches.

A text's set of shingles is dealt into parts by hash, and each part keeps the
parity of its shingles: the exclusive or of their codes, which stands for a
sketch with one bit per code.  A shingle that only one of two sets holds
changes one part, so the number of parts that differ is a lower bound of the
symmetric difference.  Sets are compared in bands of similar size.  A band has
more parts than two similar sets of its size can differ in, so such sets
agree in at least one part (pigeonhole) and meet there.

Each set also has a sketch, the parity of the shingles dealt to each bit.  Two
sketches differ in at most as many bits as their sets differ in shingles, so a
pair whose sketches differ too much cannot link.  Larger sets have longer
sketches, as a short one would be full and tell nothing; the longer of two is
folded to the length of the other.  Only the pairs that remain are compared by
their texts.

Texts that meet are first compared with the smallest id of their part only.
Whatever then lies in one component needs no further comparison.  Where a part
still joins several components, the sketches of its members are compared in
blocks of bounded size.  First only so many pairs are taken from each block as
would connect its components if all were links; then all pairs that may link
and still lie apart.  Texts with equal sets are one class and are compared once.

Null and empty texts have no shingles and link with nothing.  Rows without an
id link with nothing.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.grouped import per_two_blocks
from moodstream.operators.columns import unused
from moodstream.operators.components import connected_components
from moodstream.operators.skew import spread_join
from moodstream.session import fresh_dir

#: A band reaches over so many steps of the size ratio that similar sets can have.
BAND_STEPS = 3
#: Parts for each that two similar sets can differ in, so that enough are not empty.
SPARE_PARTS = 1.2
#: Bits of the shortest and the longest sketch, powers of two; between them a sketch has at least two bits a shingle.
SKETCH_BITS = 1 << 10, 1 << 16
#: Members of a part that are compared with each other in one go.
BLOCK_SETS = 4096
#: Words end at white space: tab, line breaks, form feed and blank.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_byte_codes = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    """64-bit code of each word, with A-Z as lower case: a polynomial over its bytes."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    letters = np.flatnonzero(~SPACES[data])
    if not len(letters):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.append(True, np.diff(letters) > 1))
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _ODD))
    return _mix(np.add.reduceat(_byte_codes[data[letters]] * powers[place], starts))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit codes of the distinct shingles; a text of fewer words is one shingle."""
    codes = word_codes(text or "")
    if not len(codes):
        return codes
    width = min(width, len(codes))
    out = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _ODD + codes[i : len(codes) - width + 1 + i]
    out = np.sort(_mix(out))
    return out[np.append(True, out[1:] != out[:-1])]


@lru_cache(256)
def _band(band: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Size of the largest set of a band, the first hash of each of its parts, and a code for each part."""
    most = int(np.exp((band + 1) * np.log(100 / percent) * BAND_STEPS) + 1)
    count = int(SPARE_PARTS * 2 * most * (100 - percent) / (100 + percent)) + 2
    places = np.arange(count, dtype=np.uint64)
    return most, (places << np.uint64(32)) // np.uint64(count) << np.uint64(32), _mix(places + np.uint64(band << 32))


def parts(codes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of a set in every band where it can meet a similar one."""
    n, step = len(codes), math.log(100 / percent) * BAND_STEPS
    sums = np.zeros(n + 1, np.uint64)
    np.bitwise_xor.accumulate(_mix(codes), out=sums[1:])
    keys = []
    # A larger partner may lie in the next band.
    for band in {int(math.log(n) / step + 1e-9), int(math.log(n * 100 / percent) / step + 1e-9)}:
        most, firsts, names = _band(band, percent)
        differ = (n + min(most, n * 100 // percent)) * (100 - percent) // (100 + percent)
        edges = np.append(codes.searchsorted(firsts), n)
        before = sums[edges]
        own = _mix((before[1:] ^ before[:-1]) + names)
        # Empty parts agree with too many sets; they only count where the others can all differ.
        filled = edges[1:] > edges[:-1]
        keys.append(own[filled] if np.count_nonzero(filled) > differ else own)
    return np.concatenate(keys).view(np.int64)


def sketch(codes: np.ndarray) -> np.ndarray:
    """Parity of the shingles dealt to each bit, in 64-bit words."""
    least, most = SKETCH_BITS
    size = min(max(least, 1 << (2 * len(codes) - 1).bit_length()), most) if len(codes) else least
    bits = np.bincount((codes % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def fold(sketches: np.ndarray) -> np.ndarray:
    """Sketches of several lengths as rows of the shortest length: the parity of the bits that fall together."""
    sizes = np.array([len(s) for s in sketches])
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    least, flat = sizes.min(), np.concatenate(sketches).view(np.uint64)
    return np.bitwise_xor.reduceat(flat.reshape(-1, least), (np.cumsum(sizes) - sizes) // least)


def _describe(width: int, percent: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                sets = [shingles(t, width) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].astype("Int64"),
                        "n_shingles": [len(s) for s in sets],
                        "first": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "second": [int(np.bitwise_xor.reduce(_mix(s)).view(np.int64)) for s in sets],
                        "sketch": [sketch(s) for s in sets],
                        "keys": [parts(s, percent) if len(s) else [] for s in sets],
                    }
                )

    return describe


def _pairs_in_blocks(met: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (key, a, b) of sets that share a key, lie in different components and whose sketches differ little enough.

    ``met`` has key, n (members of the key), rep, part, n_shingles and sketch.
    Members are dealt into blocks.  Every two blocks of a key are compared in a
    group of their own, so no task holds more than two blocks at once.  Unless
    ``every`` pair is asked for, a group gives just enough pairs to connect all
    components that any of its pairs would.
    """

    def near(rows: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(rows["rep"])
        rep, part, n, own, sketch = (rows[c][order] for c in ("rep", "part", "n_shingles", "own", "sketch"))
        sketch = fold(sketch)
        lefts, rights, within = [], [], rows["low"][0] == rows["high"][0]
        for i in range(len(rep) - 1):
            # Within one block all pairs count, else only those between the two.
            other = np.flatnonzero((part[i + 1 :] != part[i]) & ((own[i + 1 :] != own[i]) | within)) + i + 1
            apart = np.bitwise_count(sketch[other] ^ sketch[i]).sum(1, dtype=np.int64)
            both = n[other] + n[i]
            close = other[np.maximum(apart, np.abs(n[other] - n[i])) * (100 + percent) <= both * (100 - percent)]
            if len(close) and not every:
                joined, first = np.unique(part[close], return_index=True)
                close = close[first]
                part[np.isin(part, joined)] = part[i]
            lefts.append(np.full(len(close), rep[i]))
            rights.append(rep[close])
        left = np.concatenate(lefts)
        return [np.full(len(left), rows["key"][0]), left, np.concatenate(rights)]

    met = met.select("key", "n", "rep", "part", "n_shingles", "sketch")
    return per_two_blocks(met, "key", "rep", BLOCK_SETS, "key bigint, a bigint, b bigint", near)


def link_documents(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id it reaches over links).

    Two documents link when their sets share at least ``percent`` % of their union.
    """
    folder = fresh_dir(spark, "parity_join")
    same_set = ["n_shingles", "first", "second"]
    schema = "doc_id bigint, n_shingles bigint, first bigint, second bigint, sketch array<bigint>, keys array<bigint>"
    docs.select("doc_id", "text").mapInPandas(_describe(width, percent), schema).write.parquet(f"{folder}/described")
    rows = spark.read.parquet(f"{folder}/described")
    # Equal sets have equal keys, so those of any member stand for the class.
    by_set = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
    by_set.agg(F.min("doc_id").alias("rep"), F.any_value("sketch").alias("sketch")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    keys = by_set.agg(F.min("doc_id").alias("rep"), F.any_value("keys").alias("keys")).select(F.explode("keys").alias("key"), "rep")
    # A text has many parts, so even one that all texts share is a small part of the rows.
    same_part = Window.partitionBy("key")
    met = keys.withColumn("leader", F.min("rep").over(same_part)).withColumn("last", F.max("rep").over(same_part))
    met.filter("leader < last").drop("last").write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        # A text often stands in many pairs of a batch.
        known, out = lru_cache(4096)(shingles), []
        for a, b in zip(x, y, strict=True):
            a, b = known(a, width), known(b, width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    sketches = classes.select("rep", "n_shingles", "sketch")

    def as_short(x: Column, y: Column) -> Column:
        """Sketch ``x``, folded in halves while it is longer than ``y``; sets that can link need no more steps."""
        for _ in range(math.ceil(math.log2(100 / percent))):
            half = (F.size(x) / 2).cast("int")
            x = F.when(F.size(x) > F.size(y), F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(x)
        return x

    def within(differ: Column) -> Column:
        return differ * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)

    x, y = F.col("x"), F.col("y")
    bits = F.zip_with(as_short(x, y), as_short(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    may_link = F.when(within(F.abs(F.col("n") - F.col("m"))), within(F.aggregate(bits, F.lit(0), lambda total, n: total + n)))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        near = pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b").filter(may_link)
        near.select("a", "b").write.parquet(f"{folder}/{name}_near")
        near = spark.read.parquet(f"{folder}/{name}_near")
        ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        texts.write.parquet(f"{folder}/{name}_texts")
        texts = spark.read.parquet(f"{folder}/{name}_texts")
        (
            near.join(texts.toDF("a", "x"), "a")
            .join(texts.toDF("b", "y"), "b")
            .select("a", "b", similar("x", "y").alias("linked"))
            .write.parquet(f"{folder}/{name}")
        )
        return spark.read.parquet(f"{folder}/{name}")

    pairs = meetings.filter("rep > leader").select(F.col("leader").alias("a"), F.col("rep").alias("b")).distinct()
    first = verified(pairs, "first")
    links = first.filter("linked").select("a", "b")
    found = connected_components(spark, links).toDF("rep", "part")

    def mixed(rows: DataFrame, found: DataFrame) -> DataFrame:
        """Groups of sets that meet in a part and lie in several components: key, n (members), rep, part.

        Texts that share a passage meet in many parts.  A group is named by its
        members, so it counts once however often they meet.
        """
        placed = rows.join(found, "rep", "left").select("key", "rep", F.coalesce("part", "rep").alias("part"))
        about = {"least": F.min("part"), "most": F.max("part"), "n": F.count(F.lit(1)), "members": F.bit_xor(F.xxhash64("rep"))}
        placed = placed.select("*", *(f.over(Window.partitionBy("key")).alias(c) for c, f in about.items()))
        return placed.filter("least < most").select(F.col("members").alias("key"), "n", "rep", "part").distinct()

    mixed(meetings.select("key", "rep"), found).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    _pairs_in_blocks(groups.join(sketches, "rep"), percent, False).write.parquet(f"{folder}/joining")
    joining = spark.read.parquet(f"{folder}/joining")
    second = verified(joining.select("a", "b").distinct().join(first.select("a", "b"), ["a", "b"], "left_anti"), "second")
    links = links.unionByName(second.filter("linked").select("a", "b"))
    found = connected_components(spark, links).toDF("rep", "part")
    # Where such a pair was no link after all, another one of its part may be.
    rest = groups.select("key", "rep").join(joining.select("key").distinct(), "key", "left_semi")
    pairs = _pairs_in_blocks(mixed(rest, found).join(sketches, "rep"), percent, True).select("a", "b").distinct()
    compared = first.unionByName(second).select("a", "b")
    third = verified(pairs.join(compared, ["a", "b"], "left_anti"), "third").filter("linked").select("a", "b")
    if not third.isEmpty():
        found = connected_components(spark, links.unionByName(third)).toDF("rep", "part")
    parts_of = classes.drop("sketch").join(found, "rep", "left").select(*same_set, F.coalesce("part", "rep").alias("component_id"))
    usable = "n_shingles > 0 AND doc_id IS NOT NULL"
    linked = spread_join(rows.filter(usable), parts_of, same_set, ["doc_id"]).select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(rows.filter(f"NOT ({usable})").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of their component, and all that link with nothing.

    Different texts that share a doc_id are documents of their own.
    """
    text_hash = F.xxhash64("text")
    named = docs.filter("doc_id IS NOT NULL")
    if named.groupBy("doc_id").agg(F.min(text_hash).alias("low"), F.max(text_hash).alias("high")).filter("low < high").isEmpty():
        dropped = link_documents(spark, docs, width, percent).filter("doc_id != component_id").select("doc_id").distinct()
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    name = unused(docs, "row")
    ids = named.select(row.alias("_row"), "doc_id").distinct()
    linked = link_documents(spark, docs.select(row.alias("doc_id"), "text"), width, percent).withColumnRenamed("doc_id", "_row").distinct()
    linked = linked.join(ids, "_row")
    first = linked.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    dropped = spread_join(linked, first, ["component_id"], ["_row"]).filter("_row != first._row").select("_row")
    return docs.withColumn(name, row).join(dropped.toDF(name), name, "left_anti").select(*docs.columns)
