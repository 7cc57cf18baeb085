"""Benchmark passages inside documents, found by SimHash windows of about an item's size.

Every run of words in a document gets a 64-bit SimHash, for a few window widths that
follow the sizes of the benchmark's items.  Fingerprints are cut into four blocks of 16
bits.  Two fingerprints that differ in at most seven bits agree in one block up to one
bit, so looking up each block with its one-bit neighbours finds all of them.  Each find is
then verified on the exact words: shingles weighted by how often they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, text_slices
from vaultweave.llm.word_arrays import Texts, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 7
# Items sent to the tasks at a time; a larger benchmark takes more passes.
ITEMS_PER_PASS = 50_000
_BLOCKS = 4
# Window widths; byte-sized counters hold at most 255 words.
_WIDTHS = sorted({int(1.25 ** k) for k in range(25)})
_STEP = 1 << 15

# Spreads the 8 bits of a byte over the 8 bytes of a word.
_SPREAD = np.array([sum((value >> bit & 1) << 8 * bit for bit in range(8)) for value in range(256)], np.uint64)
_TOPS = np.uint64(0x8080808080808080)
_ONES = 0x0101010101010101


def _running_votes(hashes: np.ndarray) -> list[np.ndarray]:
    """Running sums of the bits of word hashes, eight byte-sized counters to a number."""
    octets = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    return [np.concatenate((np.zeros(1, np.uint64), np.cumsum(_SPREAD[octets[:, k]], dtype=np.uint64)))
            for k in range(8)]


def _fingerprints(votes: list[np.ndarray], width: int, first: int, last: int) -> np.ndarray:
    """SimHash of the windows that start at words ``first`` to ``last - 1``: the majority of each bit."""
    result = np.zeros(last - first, np.uint64)
    half = np.uint64((127 - width // 2) * _ONES)
    for k, vote in enumerate(votes):
        # Counters of one window never overflow, so the difference of sums is exact.
        count = vote[first + width:last + width] - vote[first:last]
        count += half
        count &= _TOPS
        count >>= np.uint64(k)
        result |= count
    return result


def simhash(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every run of ``width`` words, at most 255."""
    count = max(0, len(hashes) - width + 1)
    return _fingerprints(_running_votes(hashes), width, 0, count) if count else np.zeros(0, np.uint64)


class HammingIndex:
    """Finds all stored fingerprints within ``RADIUS`` bits of given ones."""

    def __init__(self, stored: np.ndarray) -> None:
        self.stored = stored
        flips = np.array([0, *[1 << bit for bit in range(16)]], np.uint16)
        self.order, self.starts = [], []
        for block in np.ascontiguousarray(stored).view(np.uint16).reshape(-1, _BLOCKS).T:
            near = (block[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            self.order.append(order // len(flips))
            self.starts.append(np.searchsorted(near[order], np.arange(65537)))
        self.known = [np.diff(starts) > 0 for starts in self.starts]

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``wanted`` and in the stored fingerprints of all close pairs."""
        places, entries = [], []
        for k, block in enumerate(np.ascontiguousarray(wanted).view(np.uint16).reshape(-1, _BLOCKS).T):
            place = np.flatnonzero(self.known[k][block])
            starts = self.starts[k][block[place]]
            counts = self.starts[k][block[place].astype(np.int64) + 1] - starts
            ends = np.cumsum(counts)
            place = np.repeat(place, counts)
            entry = self.order[k][np.repeat(starts - (ends - counts), counts) + np.arange(len(place))]
            close = np.bitwise_count(wanted[place] ^ self.stored[entry]) <= RADIUS
            places.append(place[close])
            entries.append(entry[close])
        pairs = np.unique(np.concatenate(places) * len(self.stored) + np.concatenate(entries))
        return pairs // max(1, len(self.stored)), pairs % max(1, len(self.stored))


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two word sequences' shingles; weights are their counts."""
    width = min(SHINGLE_WORDS, len(left), len(right))
    if not width:
        return 0.0
    a, b = Counter(windows(left, width).tolist()), Counter(windows(right, width).tolist())
    return (a & b).total() / (a | b).total()


class _Items:
    """The words of benchmark items and the fingerprints of their first and last windows."""

    def __init__(self, items: list[tuple[int | None, str | None]]) -> None:
        texts = Texts.of(pa.array([text for _, text in items], pa.large_string()), lower=True)
        hashes = texts.hashes()
        self.words = [hashes[a:b] for a, b in zip(texts.word_at[:-1], texts.word_at[1:], strict=True)]
        self.names = [name for name, _ in items]
        found: dict[int, list[tuple[int, int, int]]] = {}
        for item, words in enumerate(self.words):
            if len(words):
                width = max(w for w in _WIDTHS if w <= len(words))
                marks = simhash(words, width).tolist()
                found.setdefault(width, []).extend(
                    (marks[at], item, at) for at in sorted({0, len(words) - width}))
        self.by_width = {
            width: (HammingIndex(np.array([e[0] for e in entries], np.uint64)),
                    np.array([e[1] for e in entries]), np.array([e[2] for e in entries]))
            for width, entries in found.items()}

    def leaks(self, column: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and item that leaked into it: the best similarity and its first word."""
        texts = Texts.of(column, lower=True)
        words, ends = texts.hashes(), texts.word_at[1:]
        votes = _running_votes(words)
        tried: set[tuple[int, int]] = set()
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for width, (index, items, offsets) in self.by_width.items():
            for first in range(0, len(words) - width + 1, _STEP):
                last = min(first + _STEP, len(words) - width + 1)
                places, entries = index.search(_fingerprints(votes, width, first, last))
                places += first
                rows = np.searchsorted(ends, places, "right")
                inside = places + width <= ends[rows]
                for place, entry, row in zip(places[inside].tolist(), entries[inside].tolist(),
                                             rows[inside].tolist(), strict=True):
                    item, begin = int(items[entry]), place - int(offsets[entry])
                    begin = max(begin, int(texts.word_at[row]))
                    if (begin, item) in tried:
                        continue
                    tried.add((begin, item))
                    own = self.words[item]
                    score = similarity(words[begin:min(begin + len(own), int(ends[row]))], own)
                    if score >= SIMILARITY and score > best.get((row, item), (0.0, 0))[0]:
                        best[row, item] = (score, begin - int(texts.word_at[row]))
        return best


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    rows = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    pairs = ((row[0], row[1]) for row in rows)
    while chunk := list(islice(pairs, ITEMS_PER_PASS)):
        yield chunk


_LEAKS = "doc_id long, item_id long, similarity double, first_word long"


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that occurs in a document, whole or nearly so.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns one row per document and item: the best ``similarity`` of a passage
    of the item's size and the number of words before it.  Items shorter than a shingle
    are compared whole.  Null and empty texts and items match nothing; an empty benchmark
    gives no rows.  Repeated documents and items are each reported.
    """
    def search(items: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Items(items)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    doc_ids = part.column("doc_id").to_pylist()
                    rows = [(doc_ids[row], known.names[item], score, first) for (row, item), (score, first)
                            in sorted(known.leaks(part.column("text")).items())]
                    columns = list(zip(*rows, strict=True)) or [()] * 4
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["doc_id", "item_id", "similarity", "first_word"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _LEAKS)

    found = [search(items) for items in _passes(benchmark)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], _LEAKS)


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for items in _passes(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            known = _Items(items)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, _ in known.leaks(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
