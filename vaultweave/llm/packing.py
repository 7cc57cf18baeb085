"""Packing of tokenized documents into training sequences of a fixed capacity.

Whole sequences are cut off long documents first.  What remains of each document is
collected into groups of a few dozen sequences' worth of tokens, and each group is
dealt into windows by the largest differencing method of Karmarkar and Karp for many
parts: the two partial partitions with the largest imbalance are merged with opposing
order, fullest window to emptiest, until one partition is left.  The windows come out
nearly equal; if one exceeds the capacity, the group is dealt again into one more.

Each task packs the documents it reads, so there is no shuffle, and a lost task gives
the same pieces when it runs again.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, text_slices
from vaultweave.llm.token_ids import document_encoder, tokenizer_definition

_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")
# Windows dealt together, the largest piece dealt, and the tokens per window kept free
# so that nearly equal windows fit.
GROUP_WINDOWS = 64
PIECE_TOKENS = 512
SLACK_TOKENS = 6


def difference(sizes: list[int], parts: int) -> np.ndarray:
    """Deal ``sizes`` into ``parts`` nearly equal parts; the part number of each size.

    Ties are broken by position, so equal input gives equal output.
    """
    if not sizes:
        return np.zeros(0, np.int64)
    owner = list(range(len(sizes)))  # items that share a part point to a common item
    heap = []
    for item, size in enumerate(sizes):
        sums, heads = np.zeros(parts, np.int64), np.full(parts, -1, np.int64)
        sums[0], heads[0] = size, item
        heap.append((-size if parts > 1 else 0, item, sums, heads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, heads = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        other, others = other[::-1], others[::-1]
        for at in np.flatnonzero((heads >= 0) & (others >= 0)):
            owner[others[at]] = heads[at]
        heads = np.where(heads >= 0, heads, others)
        sums = sums + other
        down = np.argsort(-sums, kind="stable")
        sums, heads = sums[down], heads[down]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, heads))
    part = {int(head): at for at, head in enumerate(heap[0][3]) if head >= 0}
    dealt = np.zeros(len(sizes), np.int64)
    for item in range(len(sizes)):
        root = item
        while owner[root] != root:
            root = owner[root]
        owner[item] = root
        dealt[item] = part[int(root)]
    return dealt


def deal(sizes: list[int], capacity: int) -> np.ndarray:
    """Part numbers with no part over ``capacity``, in as few parts as differencing finds."""
    parts = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, parts)
        if not sizes or np.bincount(dealt, sizes).max() <= capacity:
            return dealt
        parts += 1


class _Packer:
    """Collects pieces of documents and gives them sequence numbers, group by group."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity = capacity
        self.sequence = first_sequence
        self.room = GROUP_WINDOWS * max(1, capacity - SLACK_TOKENS)
        self.piece = max(1, min(PIECE_TOKENS, capacity))
        self.left = self.room
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            self._put((doc_id, start, self.capacity, total, ids), self.sequence, 0)
            self.sequence += 1
            start += self.capacity
        while start < total:
            length = min(self.piece, total - start, self.left)
            self.waiting.append((doc_id, start, length, total, ids))
            start += length
            self.left -= length
            if not self.left:
                self.close_group()

    def close_group(self) -> None:
        dealt = deal([piece[2] for piece in self.waiting], self.capacity)
        filled: dict[int, int] = {}
        for piece, window in zip(self.waiting, dealt.tolist(), strict=True):
            offset = filled.get(window, 0)
            self._put(piece, self.sequence + window, offset)
            filled[window] = offset + piece[2]
        self.sequence += len(filled)
        self.waiting, self.left = [], self.room

    def _put(self, piece: tuple, sequence: int, offset: int) -> None:
        doc_id, start, length, total, ids = piece
        self.rows.append((doc_id, start, length, total, sequence, offset,
                          ids[start:start + length].astype("<u4").tobytes()))

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is one piece that holds only the end id.  Rows with the same or a null
    ``doc_id`` are separate documents.  An empty table gives no pieces.

    Returns one row per piece: ``start`` counts the document's ids before it, ``ids``
    holds its ids as little-endian unsigned 32-bit integers, ``sequence_id`` names the
    sequence and ``offset`` its place there.  Pieces fill a sequence without gaps from 0.
    Sequence ids are unique but not consecutive across tasks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = tokenizer_definition(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(definition, end_id)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, at = encoder.encode(part.column("text").to_pylist())
                for row, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, ids[at[row]:at[row + 1]])
                yield packer.take()
        packer.close_group()
        yield packer.take()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)


def packed_corpus(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 ids, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, source_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
