"""Removal of long repeated strings across documents with suffix arrays.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller doc_id.  Equal strings must meet in one task, so every
string is routed by its minimiser, the smallest hash among its short grams.
Neighbouring strings mostly share it and travel as one piece.

The documents are dealt into buckets and stay there; only short lists move
between them.  First each bucket lists its routes, and learns which of them
other documents have as well.  Only the pieces on these are cut out and sent to
shards.  Equal pieces are told at once; where the pieces of a route differ, the
shard's suffix array brings their equal strings together.  A phrase that many
documents hold between different neighbours makes a route too large for that;
its strings are sent one by one, which spreads them over all shards.

Texts are compared as UTF-8, null as empty.  Rows with equal doc_id do not
remove from each other, and rows without doc_id neither remove nor lose bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 50
GRAM = 20
#: Bytes of text for each shard of pieces.
SHARD_BYTES = 1 << 22
#: Routes with more than this part of a shard are sent string by string, so that no shard grows far beyond the average.
ROUTE_PART = 8
#: Bytes of text in a bucket of documents.
BUCKET_BYTES = 1 << 23
#: Strings in one piece at most; repetitive text can keep one minimiser for as long as it goes on.
PIECE_STRINGS = 1024
BASE = 0x9E3779B97F4A7C15

ROUTES = "shard int, bucket int, routes array<int>, more array<int>, several array<boolean>"
SHARED = "bucket int, shard int, routes array<int>, large array<boolean>"
PIECES = "shard int, bucket int, routes array<int>, ids array<bigint>, places array<int>, starts array<int>, lengths array<int>, text binary"
SPANS = "bucket int, places array<int>, starts array<int>, ends array<int>"
LEFT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"


def routes(data: bytes) -> np.ndarray:
    """Minimiser of each string of ``LENGTH`` bytes in the data."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    # Hashes of 1, 2, 4 ... bytes join to those of the gram.
    part, width, value, have = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1, None, 0
    while width <= GRAM:
        if GRAM & width:
            if value is None:
                value = part
            else:
                ahead = part[have:]
                value = value[: len(ahead)] * np.uint64(pow(BASE, width, 1 << 64)) + ahead
            have += width
        part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
        width *= 2
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    width, have = LENGTH - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        value, have = np.minimum(value[:-step], value[step:]), have + step
    return value


def _cut(docs: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Pieces of a bucket's documents: shard and route, place of the document, first string and the one after the last.

    ``around`` tells pieces of a route apart by the routes next to them, which copies share.
    """
    parts = []
    for place in np.flatnonzero(docs["named"].to_numpy()):
        found = routes(docs["text"].iat[place])
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(found))[: len(starts)]
        if len(starts) and (ends - starts).max() > PIECE_STRINGS:
            within = np.arange(len(found)) - np.repeat(starts, ends - starts)
            starts = np.flatnonzero(within % PIECE_STRINGS == 0)
            ends = np.append(starts[1:], len(found))
        value = np.zeros(len(starts) + 2, np.uint64)
        value[1:-1] = found[starts]
        around = value[:-2] * np.uint64(BASE) + value[2:] + (ends - starts).astype(np.uint64)
        parts.append((value[1:-1], around, np.full(len(starts), place), starts, ends))
    value, around, place, start, end = (np.concatenate(p) for p in zip(*parts)) if parts else np.zeros((5, 0), np.uint64)
    # The smallest of many hashes has few high bits left, so they are mixed anew.
    value = value * np.uint64(BASE)
    shard = ((value >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
    return pd.DataFrame({"shard": shard, "route": value.astype(np.uint32).view(np.int32), "around": around, "place": place.astype(np.int64), "start": start.astype(np.int64), "end": end.astype(np.int64)})


def _in_order(docs: pd.DataFrame) -> pd.DataFrame:
    """A bucket's documents in the same order each time, so that a place in it names one."""
    return docs.sort_values(["named", "id", "text_hash"], ignore_index=True)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _lists(frame: pd.DataFrame, keys: list[str], names: dict[str, str]) -> Iterator[dict]:
    """For each combination of keys in a sorted frame, its columns as arrays under new names."""
    columns = {c: frame[c].to_numpy() for c in [*keys, *names]}
    starts = _runs(*(columns[k] for k in keys))
    for s, e in zip(starts, np.append(starts[1:], len(frame))):
        yield {k: columns[k][s] for k in keys} | {new: columns[c][s:e] for c, new in names.items()}


def _joined(rows: pd.DataFrame, column: str, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *rows[column]]).astype(dtype)


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _list_routes(docs: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Routes of a bucket, how many more different pieces each has than one, and whether several documents have it."""
    docs = _in_order(docs)
    pieces = _cut(docs, shards)
    pieces["id"] = docs["id"].to_numpy()[pieces["place"]]
    pieces = pieces.iloc[np.lexsort((pieces["around"], pieces["route"], pieces["shard"]))]
    keys = [pieces[c].to_numpy() for c in ("shard", "route", "around")]
    starts = _runs(*keys[:2])
    if not len(pieces):
        return _frame([], ROUTES)
    ids = pieces["id"].to_numpy()
    found = pieces.iloc[starts][["shard", "route"]].assign(
        more=np.diff(np.searchsorted(_runs(*keys), np.append(starts, len(pieces)))) - 1, several=np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
    )
    lists = _lists(found, ["shard"], {"route": "routes", "more": "more", "several": "several"})
    return _frame([{"bucket": docs["bucket"].iat[0], **row} for row in lists], ROUTES)


def _share_routes(lists: pd.DataFrame, most: int) -> pd.DataFrame:
    """The routes of each bucket that several documents have, and whether their different pieces hold more than ``most`` bytes."""
    every = pd.DataFrame({
        "bucket": np.repeat(lists["bucket"].to_numpy(), lists["routes"].str.len()),
        "route": _joined(lists, "routes", np.int32),
        "more": _joined(lists, "more", np.int64),
        "several": _joined(lists, "several", bool),
    }).sort_values("route", ignore_index=True)
    starts = _runs(every["route"].to_numpy())
    sizes = np.diff(np.append(starts, len(every)))
    shared = (sizes > 1) | np.logical_or.reduceat(every["several"].to_numpy(), starts)
    every["large"] = np.repeat(np.add.reduceat(every["more"].to_numpy(), starts) * (LENGTH + GRAM) > most, sizes)
    every = every[np.repeat(shared, sizes)].sort_values("bucket", kind="stable")
    shard = lists["shard"].iat[0]
    return _frame([{"shard": shard, **row} for row in _lists(every, ["bucket"], {"route": "routes", "large": "large"})], SHARED)


def _send_pieces(docs: pd.DataFrame, shared: pd.DataFrame, shards: int) -> pd.DataFrame:
    if not len(docs) or not len(shared):
        return _frame([], PIECES)
    docs = _in_order(docs)
    wanted = pd.DataFrame({
        "shard": np.repeat(shared["shard"].to_numpy(), shared["routes"].str.len()).astype(np.int64),
        "route": _joined(shared, "routes", np.int32),
        "large": _joined(shared, "large", bool),
    })
    pieces = _cut(docs, shards).merge(wanted, on=["shard", "route"])
    texts, ids = docs["text"].tolist(), docs["id"].to_numpy()
    large = pieces[pieces["large"]]
    if len(large):
        n = (large["end"] - large["start"]).to_numpy()
        strings = large.loc[large.index.repeat(n)]
        strings["start"] += np.arange(len(strings)) - np.repeat(np.cumsum(n) - n, n)
        strings["end"] = strings["start"] + 1
        hashed = np.array([zlib.crc32(texts[p][s : s + LENGTH]) for p, s in zip(strings["place"], strings["start"])], np.uint32)
        strings["shard"], strings["route"] = hashed.astype(np.int64) * 0x9E3779B1 % (1 << 32) % shards, hashed.view(np.int32)
        pieces = pd.concat([pieces[~pieces["large"]], strings])
    # Equal pieces stand side by side, so they take little room.
    pieces = pieces.iloc[np.lexsort((pieces["route"], pieces["shard"]))]
    pieces["id"] = ids[pieces["place"]]
    pieces["length"] = pieces["end"] - pieces["start"] + LENGTH - 1
    rows = []
    for row in _lists(pieces, ["shard"], {"route": "routes", "id": "ids", "place": "places", "start": "starts", "length": "lengths"}):
        text = b"".join([texts[p][s : s + n] for p, s, n in zip(row["places"].tolist(), row["starts"].tolist(), row["lengths"].tolist())])
        rows.append({"bucket": docs["bucket"].iat[0], "text": zlib.compress(text, 1), **row})
    return _frame(rows, PIECES)


def owners(pieces: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each string of ``LENGTH`` bytes in each piece, the smallest id of a piece that holds it."""
    lengths = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int64) + 2
    starts = np.cumsum(lengths) - lengths
    text[np.append(starts + lengths - 1, len(text) - 1)] = 1
    text[-1] = 0
    order = suffix_array(text)
    at = np.arange(len(text) - 1)
    piece = np.repeat(np.arange(len(pieces)), lengths)
    whole = np.append(at + LENGTH <= (starts + lengths - 1)[piece], False)
    group = np.cumsum(common_prefixes(text, order, LENGTH)[order] < LENGTH) - 1
    group, order = group[whole[order]], order[whole[order]]
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids[piece[order]])
    out = np.zeros(len(text), np.int64)
    out[order] = least[group]
    return [out[s : s + n - LENGTH] for s, n in zip(starts, lengths, strict=True)]


def _own(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings with the same owner in each piece: piece, from, to, owner."""
    found = owners(shard["piece"].tolist(), shard["owner"].to_numpy())
    code = np.repeat(shard.index.to_numpy(), [len(own) for own in found])
    at, own = np.concatenate([np.arange(len(own)) for own in found]), np.concatenate(found)
    starts = _runs(code, own)
    ends = np.append(starts[1:], len(own)) - 1
    return pd.DataFrame({"code": code[starts], "from": at[starts], "to": at[ends] + 1, "owner": own[starts]})


def _find_spans(sent: pd.DataFrame, own: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """Parts of each bucket's documents that a document with a smaller id holds."""
    pieces = []
    for text, lengths in zip(sent["text"], sent["lengths"]):
        text, ends = zlib.decompress(text), np.cumsum(lengths, dtype=np.int64)
        pieces += [text[s:e] for s, e in zip((ends - lengths).tolist(), ends.tolist())]
    code, distinct = pd.factorize(np.array(pieces, object))
    every = pd.DataFrame({
        "code": code,
        "bucket": np.repeat(sent["bucket"].to_numpy(), sent["lengths"].str.len()),
        "route": _joined(sent, "routes", np.int32),
        "id": _joined(sent, "ids", np.int64),
        "place": _joined(sent, "places", np.int64),
        "start": _joined(sent, "starts", np.int64),
    })
    known = every.groupby("code").agg(route=("route", "first"), owner=("id", "min"))
    known["piece"] = distinct
    differ = known["route"].duplicated(keep=False)
    same = known[~differ]
    spans = pd.DataFrame({"code": same.index, "from": 0, "to": same["piece"].str.len().to_numpy(np.int64) - LENGTH + 1, "owner": same["owner"].to_numpy()})
    if differ.any():
        spans = pd.concat([spans, own(known[differ])])
    # A piece's own smallest id loses only what other pieces hold.
    spans = every.merge(spans, on="code")
    spans = spans[spans["owner"] < spans["id"]].sort_values("bucket", kind="stable")
    spans["end"] = spans["start"] + spans["to"] + LENGTH - 1
    spans["start"] += spans["from"]
    return _frame(list(_lists(spans, ["bucket"], {"place": "places", "start": "starts", "end": "ends"})), SPANS)


def _remove(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    docs = _in_order(docs)
    texts = docs["text"].tolist()
    # The texts are laid end to end with a gap, so that spans of different ones never touch.
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    place = _joined(found, "places", np.int64)
    start, end = offsets[place] + _joined(found, "starts", np.int64), offsets[place] + _joined(found, "ends", np.int64)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else np.zeros(0, np.int64)
    start, end = start[first], end[np.append(first[1:], len(end))[: len(first)] - 1]
    bounds = np.searchsorted(start, offsets)
    rows = []
    for i, data in enumerate(texts):
        spans = slice(bounds[i], bounds[i + 1])
        starts, ends = (start[spans] - offsets[i]).tolist(), (end[spans] - offsets[i]).tolist()
        left = b"".join([data[s:e] for s, e in zip([0, *ends], [*starts, len(data)])])
        rows.append((len(data), len(data) - len(left), len(starts), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
    frame = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    frame.insert(0, "doc_id", docs["id"].astype("Int64").where(docs["named"]))
    return frame


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes), kept_text.

    ``kept_text`` leaves out characters that a removal has cut apart.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets, most, own = size // SHARD_BYTES + 1, size // BUCKET_BYTES + 1, SHARD_BYTES // ROUTE_PART, _own
    text = F.coalesce("text", F.lit(""))
    # Rows with equal doc_id share a bucket.
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text))), F.lit(buckets)).cast("int")
    placed = docs.select(
        bucket.alias("bucket"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.col("doc_id").isNotNull().alias("named"),
        F.xxhash64(text).alias("text_hash"),
        text.cast("binary").alias("text"),
    )
    # All steps stay in one query, so that Spark moves the texts into their buckets only once.
    in_bucket = placed.groupBy("bucket")
    listed = in_bucket.applyInPandas(lambda d: _list_routes(d, shards), ROUTES)
    shared = listed.groupBy("shard").applyInPandas(lambda r: _share_routes(r, most), SHARED)
    sent = in_bucket.cogroup(shared.groupBy("bucket")).applyInPandas(lambda d, r: _send_pieces(d, r, shards), PIECES)
    spans = sent.groupBy("shard").applyInPandas(lambda p: _find_spans(p, own), SPANS)
    return in_bucket.cogroup(spans.groupBy("bucket")).applyInPandas(_remove, LEFT)
