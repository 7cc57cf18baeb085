"""Compressed files of token ids: blocks shuffled into planes, with a chunk index.

A token store is a Parquet folder with one row per block of up to ``BLOCK_IDS`` ids.
A block's ids are transposed into planes: all lowest bytes, then all second bytes and
so on (or all lowest bits, ...), which puts the nearly constant high planes together.
Each plane is compressed with Zstandard; ``plane_sizes`` indexes them inside ``data``.
``shard`` and ``block`` order the blocks, ``doc_ids`` and ``doc_sizes`` name the
documents that start in a block and how many ids each has in total.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, text_slices
from vaultweave.llm.token_ids import document_encoder, tokenizer_definition
from vaultweave.sources.workspace import work_location

BLOCK_IDS = 1 << 16
_STORE_SCHEMA = ("shard long, block long, n_ids long, planes string, plane_sizes array<int>, "
                 "data binary, doc_ids array<long>, doc_sizes array<long>")


def to_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """Transpose unsigned 32-bit ids into 4 byte planes or 32 bit planes, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if planes == "byte":
        return [octets[:, k].tobytes() for k in range(4)]
    if planes == "bit":
        bits = np.unpackbits(octets, axis=1, bitorder="little")
        return [np.packbits(bits[:, k], bitorder="little").tobytes() for k in range(32)]
    raise ValueError(f"planes must be 'byte' or 'bit', not {planes!r}")


def from_planes(parts: list[bytes], n_ids: int, planes: str = "byte") -> np.ndarray:
    """The ids that :func:`to_planes` transposed."""
    rows = [np.frombuffer(part, np.uint8) for part in parts]
    if planes == "bit":
        bits = np.stack([np.unpackbits(row, count=n_ids, bitorder="little") for row in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1)
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").reshape(-1)


def write_token_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      planes: str = "byte") -> None:
    """Write every document's ids, each ended by ``end_id``, in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``.  A null or empty text has only the end
    id.  Null ids come first; rows with equal ids are separate documents, ordered by text.
    Shards are ranges of ``doc_id``, so their order is the order of documents; equal ids
    may be split between shards.  An empty table gives an empty store.
    """
    definition = tokenizer_definition(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(definition, end_id)
        compressor = zstandard.ZstdCompressor(level=3)
        shard, block = TaskContext.get().partitionId(), 0
        rest, doc_ids, doc_sizes = np.zeros(0, np.uint32), [], []

        def row(ids: np.ndarray) -> pa.RecordBatch:
            parts = [compressor.compress(part) for part in to_planes(ids, planes)]
            values = [shard, block, len(ids), planes, [len(p) for p in parts], b"".join(parts),
                      list(doc_ids), list(doc_sizes)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()),
                     pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["shard", "block", "n_ids", "planes", "plane_sizes", "data", "doc_ids", "doc_sizes"]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, at = encoder.encode(part.column("text").to_pylist())
                starts = at[:-1] + len(rest)
                names, sizes = part.column("doc_id").to_pylist(), np.diff(at).tolist()
                ids = np.concatenate((rest, ids))
                cut, seen = 0, 0
                while len(ids) - cut >= BLOCK_IDS:
                    upto = int(np.searchsorted(starts, cut + BLOCK_IDS))
                    doc_ids += names[seen:upto]
                    doc_sizes += sizes[seen:upto]
                    yield row(ids[cut:cut + BLOCK_IDS])
                    block, doc_ids, doc_sizes, seen, cut = block + 1, [], [], upto, cut + BLOCK_IDS
                doc_ids += names[seen:]
                doc_sizes += sizes[seen:]
                rest = ids[cut:]
        if len(rest):
            yield row(rest)

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    # The planes are compressed already.
    ordered.mapInArrow(encode, _STORE_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store, read back from its blocks.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the
    checksum ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(_STORE_SCHEMA).parquet(path)
    before, starts = 0, {}
    # One number per shard.
    for shard, n_ids in store.groupBy("shard").agg(F.sum("n_ids")).orderBy("shard").collect():
        starts[shard] = before
        before += n_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        shard, start = None, 0
        open_docs: list[tuple[int | None, int]] = []  # started and not yet ended
        left, checksum = 0, 0
        for batch in batches:
            rows: list[tuple] = []
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                if block["shard"] != shard:
                    shard, start = block["shard"], starts[block["shard"]]
                parts, offset = [], 0
                for size in block["plane_sizes"]:
                    parts.append(decompressor.decompress(block["data"][offset:offset + size]))
                    offset += size
                ids = memoryview(from_planes(parts, block["n_ids"], block["planes"])).cast("B")
                open_docs = open_docs + list(zip(block["doc_ids"], block["doc_sizes"], strict=True))
                position, done = 0, 0
                for doc_id, size in open_docs:
                    left = left or size
                    take = min(left, block["n_ids"] - position)
                    checksum = zlib.crc32(ids[4 * position:4 * (position + take)], checksum)
                    position, left = position + take, left - take
                    if left:
                        break
                    rows.append((doc_id, start, size, checksum))
                    start, checksum, done = start + size, 0, done + 1
                open_docs = open_docs[done:]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (store.repartition("shard").sortWithinPartitions("shard", "block")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and describe each as read back from its files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_location(spark, "token_store")
    write_token_store(read_table(spark, source_dir, "documents"), path, f"{folder}/word_bpe_49k.json")
    return read_token_store(spark, path)
