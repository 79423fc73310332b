"""Token ids as compressed byte or bit planes.

A plane file holds the ids of consecutive documents.  Ids are cut into blocks
of a fixed size; each block is transposed into planes (all lowest bytes, then
all second bytes, ... or the same by bits) and each plane is compressed with
zstandard on its own.  A chunk index at the end gives the position of every
plane, so a reader opens only the blocks it needs.

    magic "IDPL", version u8, bits per plane u8, block size u32, ids u64
    planes, one after the other
    index: end position of each plane, u64 each
    planes per block u32, position of the index u64

Documents are written in ascending order of doc_id (null first), equal ids by
text.  Null and empty texts have only the end id.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.session import fresh_dir

HEAD = struct.Struct("<4sBBIQ")
FOOT = struct.Struct("<IQ")
MAGIC = b"IDPL"
BLOCK_IDS = 1 << 16
#: A file is closed at the first document that brings it to so many ids.
FILE_IDS = 1 << 20
#: Words whose ids a worker remembers; the memory starts anew when full.
REMEMBERED_WORDS = 1_000_000
FILES = "shard int, file int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, planes binary"


def pack(ids: np.ndarray, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> bytes:
    """A plane file of unsigned 32-bit ids; ``plane_bits`` is 8 (bytes) or 1 (bits)."""
    squeeze, out, ends = zstandard.ZstdCompressor(level=1).compress, [], []
    at = HEAD.size
    for start in range(0, len(ids), block_ids):
        table = np.ascontiguousarray(ids[start : start + block_ids], "<u4").view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            planes = np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)
        else:
            planes = np.ascontiguousarray(table.T)
        for plane in planes:
            out.append(squeeze(plane.tobytes()))
            at += len(out[-1])
            ends.append(at)
    head = HEAD.pack(MAGIC, 1, plane_bits, block_ids, len(ids))
    return b"".join([head, *out, np.array(ends, "<u8").tobytes(), FOOT.pack(32 // plane_bits, at)])


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids at positions ``first`` to ``last`` (exclusive) of a plane file."""
    magic, version, plane_bits, block_ids, n_ids = HEAD.unpack_from(data)
    if (magic, version) != (MAGIC, 1):
        raise ValueError("not a plane file")
    n_planes, at = FOOT.unpack_from(data, len(data) - FOOT.size)
    ends = np.frombuffer(data, "<u8", (len(data) - FOOT.size - at) // 8, at)
    starts = np.concatenate([[HEAD.size], ends[:-1]]).astype(np.int64)
    last, expand, blocks = n_ids if last is None else min(last, n_ids), zstandard.ZstdDecompressor().decompress, []
    first_block = first // block_ids
    for block in range(first_block, -(-last // block_ids)):
        n = min(block_ids, n_ids - block * block_ids)
        own = range(block * n_planes, (block + 1) * n_planes)
        planes = np.stack([np.frombuffer(expand(data[starts[i] : int(ends[i])]), np.uint8) for i in own])
        if plane_bits == 1:
            planes = np.packbits(np.unpackbits(planes, axis=1, count=n).T, axis=1, bitorder="little")
        else:
            planes = np.ascontiguousarray(planes.T)
        blocks.append(planes.reshape(-1).view("<u4"))
    return np.concatenate([np.zeros(0, "<u4"), *blocks])[first - first_block * block_ids : last - first_block * block_ids]


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins text across white space.

    Words are looked up in a memory first, so each is tokenised once.
    """

    _stop = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|$)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer, self._known = Tokenizer.from_file(path), {}

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # A stop between a letter and white space is a token of its own, so it is cut off first.
        words = [self._stop.sub(r" \1", t).replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*words).difference(self._known))
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known, new = {}, list(set().union(*words))
        for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, w)) for w in words]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, kept from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _writer(path: str, end_id: int, plane_bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenize, end = word_tokenizer(path), np.array([end_id], "<u4").tobytes()
        shard, file = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def closed() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in ids]
            planes = pack(np.frombuffer(b"".join(ids), "<u4"), plane_bits)
            row = {"shard": shard, "file": file, "doc_ids": doc_ids, "lengths": lengths, "n_ids": sum(lengths), "planes": planes}
            return pd.DataFrame([row])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                for doc_id, found in zip(part["doc_id"].astype("Int64"), tokenize(part["text"]), strict=True):
                    doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                    ids.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= FILE_IDS:
                        yield closed()
                        file, doc_ids, ids, held = file + 1, [], [], 0
        if doc_ids:
            yield closed()

    return write


def write_ids(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, plane_bits: int = 8) -> str:
    """Tokenise all documents into plane files and return the folder that holds them.

    The folder is a Parquet table with a row per file, so files are committed
    with their task and read back through any store that Spark reads.
    """
    folder = f"{fresh_dir(spark, 'bitplanes')}/ids"
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = (
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_hash"))
        .repartitionByRange("doc_id", "_hash")
        .sortWithinPartitions("doc_id", "_hash")
        .select("doc_id", "text")
    )
    ordered.mapInPandas(_writer(tokenizer_path, end_id, plane_bits), FILES).write.parquet(folder)
    return folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the plane files: doc_id, start, n_tokens, ids_crc32, ids (little-endian binary)."""
    files = spark.read.parquet(folder)
    # One row per written task, then per file of a task: never all files in one window.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_shard = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.select("shard", "file", "n_ids")
        .withColumn("earlier", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)))
        .join(shards.select("shard", before.alias("before")), "shard")
        .select("shard", "file", (F.col("before") + F.col("earlier")).alias("first"))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data, ends = unpack(row.planes).tobytes(), np.cumsum(row.lengths)
                parts = [data[4 * (e - n) : 4 * e] for n, e in zip(row.lengths, ends, strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                        "start": row.first + ends - row.lengths,
                        "n_tokens": row.lengths,
                        "ids_crc32": [zlib.crc32(x) for x in parts],
                        "ids": parts,
                    }
                )

    return files.join(starts, ["shard", "file"]).mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    )
