"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few text statistics.  Quantile sketches of their rates are kept
per language and source and merged upwards.  A group's quartiles are blended with those of its
language, and these with the whole corpus', the more so the smaller the group.  A document is rejected where a rate lies
far beyond the upper quartile of its group, measured in interquartile ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored, text_slices
from vaultweave.llm.word_arrays import Texts, mix, span_hashes, sums, windows

# Rates and the narrowest interquartile range assumed for each: a group whose documents
# are all alike would otherwise reject any small difference.
RATES = {"symbol_rate": 0.01, "dup_line_rate": 0.15, "repeat_rate": 0.075,
         "capital_rate": 0.04, "mark_rate": 0.02, "word_length": 1.0}
# Interquartile ranges above the upper quartile at which a document is rejected.
FENCE = 4.0
# The next larger group counts like this many documents of the group itself.
BORROWED = 25

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CHARACTERS = np.ones(256, bool)  # all but blanks and the later bytes of a character
_CHARACTERS[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!?;:=+_~^@\\/{}[]")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
           "n_capitals", "n_marks"]


def _repeated(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice for the same owner."""
    own = mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own


def _later_copies(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier key of the same owner."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later = np.zeros(len(keys), bool)
    later[order] = same
    return later


def text_statistics(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Counts for each text of a column; see :func:`measure`."""
    texts = Texts.of(column)
    n_words = np.diff(texts.word_at)
    owner = np.repeat(np.arange(len(n_words)), n_words)

    keys = windows(texts.hashes(), window)
    inside = owner[:len(keys)] == owner[window - 1:] if len(keys) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    at = at[_repeated(keys[at], owner[at])]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)

    feeds = np.flatnonzero(texts.octets[:texts.at[-1]] == 10)
    line_starts = np.union1d(texts.at[:-1], feeds + 1)
    line_starts = line_starts[line_starts < texts.at[-1]]
    line_ends = np.minimum(np.append(line_starts[1:], texts.at[-1]), texts.at[-1])
    full = np.searchsorted(texts.starts, line_ends) > np.searchsorted(texts.starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    if len(line_ends):
        line_ends = line_ends - (texts.octets[line_ends - 1] == 10)
    lines = span_hashes(texts.octets, line_starts, line_ends - line_starts)
    line_at = np.searchsorted(line_starts, texts.at)
    line_owner = np.repeat(np.arange(len(n_words)), np.diff(line_at))
    return {
        "n_words": n_words,
        "word_chars": texts.count_bytes(_CHARACTERS),
        "n_symbols": texts.count_bytes(_SYMBOLS),
        "n_lines": np.diff(line_at),
        "n_dup_lines": sums(_later_copies(lines, line_owner), line_at),
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, texts.word_at),
        "n_capitals": texts.count_bytes(_CAPITALS),
        "n_marks": texts.count_bytes(_MARKS),
    }


def measure(documents: DataFrame, keep_row: bool = False) -> DataFrame:
    """Text statistics of every document, with its ``doc_id``, ``lang`` and ``source``.

    ``n_words`` words, ``word_chars`` characters in them, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_lines`` lines that have a word, ``n_dup_lines`` of these that equal
    an earlier one, ``n_repeat_words`` words in runs of eight words that occur at least
    twice in the text, ``n_capitals`` letters A-Z and ``n_marks`` rarer marks.  All are 0
    for null and empty texts.  ``keep_row`` adds the whole ``row`` as a struct.
    """
    carried = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                               F.col("source").cast("string"), F.struct("*").alias("row") if keep_row else "text")
    schema = carried.drop("text").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    names = schema.names

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if keep_row:  # the row has the text already, so it is sent once
                batch = batch.append_column("text", batch.column("row").field("text"))
            for part in text_slices(batch, "text"):
                counts = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts[c].astype(np.int64)) if c in counts else part.column(c) for c in names],
                    names=names)

    return carried.mapInArrow(count, schema)


def _rates(measured: DataFrame) -> DataFrame:
    def share(part: str, whole: str):
        return F.coalesce(F.col(part) / F.nullif(F.col(whole).cast("double"), F.lit(0.0)), F.lit(0.0))

    return (measured.withColumn("symbol_rate", share("n_symbols", "word_chars"))
            .withColumn("dup_line_rate", share("n_dup_lines", "n_lines"))
            .withColumn("repeat_rate", share("n_repeat_words", "n_words"))
            .withColumn("capital_rate", share("n_capitals", "word_chars"))
            .withColumn("mark_rate", share("n_marks", "word_chars"))
            .withColumn("word_length", share("word_chars", "n_words")))


def learn_cutoffs(rated: DataFrame, borrowed: int = BORROWED, fence: float = FENCE) -> DataFrame:
    """Cutoffs of every rate for each language and source, from merged quantile sketches.

    Null languages and sources form groups of their own.  The quartiles of the next larger group
    weigh as much as ``borrowed`` documents, so one document more never makes a cutoff jump.  Returns ``lang_key``,
    ``source_key`` and one ``max_<rate>`` per rate.
    """
    by_source = stored(
        rated.groupBy(F.coalesce("lang", F.lit("")).alias("lang_key"),
                      F.coalesce("source", F.lit("")).alias("source_key"))
        .agg(F.count(F.lit(1)).alias("n"),
             *[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES]), "quality_sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(rate).alias(rate) for rate in RATES]]
    by_lang = by_source.groupBy("lang_key").agg(*merged)
    overall = by_source.agg(*merged)

    def quartiles(sketches: DataFrame, prefix: str) -> DataFrame:
        return sketches.select(
            *[c for c in ("lang_key", "source_key") if c in sketches.columns], F.col("n").alias(f"{prefix}_n"),
            *[F.kll_sketch_get_quantile_double(rate, F.lit(rank)).alias(f"{prefix}_{rate}_{rank}")
              for rate in RATES for rank in (0.25, 0.75)])

    # One row, or none without documents; as literals it needs no join.
    whole = quartiles(overall.where("n > 0"), "all").first()

    def blended(rate: str, rank: float) -> Column:
        value = F.lit(whole[f"all_{rate}_{rank}"] if whole else None).cast("double")
        for prefix in ("lang", "own"):
            n = F.col(f"{prefix}_n")
            value = (n * F.col(f"`{prefix}_{rate}_{rank}`") + borrowed * value) / (n + borrowed)
        return value

    joined = quartiles(by_source, "own").join(quartiles(by_lang, "lang"), "lang_key")
    return joined.select("lang_key", "source_key", *[
        (blended(rate, 0.75) + fence * F.greatest(blended(rate, 0.75) - blended(rate, 0.25), F.lit(least)))
        .alias(f"max_{rate}") for rate, least in RATES.items()])


def _base_failed(min_words: int, max_repeat_percent: int) -> Column:
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def _verdict(rated: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``rated`` with ``reasons`` and ``kept``."""
    keyed = (rated.withColumn("lang_key", F.coalesce("lang", F.lit("")))
             .withColumn("source_key", F.coalesce("source", F.lit(""))))
    beyond = [F.when(F.col(rate) > F.col(f"max_{rate}"), F.lit(rate)) for rate in RATES]
    return (keyed.join(cutoffs, ["lang_key", "source_key"], "left")
            .withColumn("reasons", F.array_compact(F.array(*beyond)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0)))


def judge(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
          borrowed: int = BORROWED, fence: float = FENCE) -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed`` marks documents with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words; null and empty texts are among them.
    ``kept`` is false for these and for documents beyond a cutoff of their language and
    source; ``reasons`` lists the rates at fault.  Cutoffs are learned from the documents
    that pass the first test.  Rows are judged one by one, so repeated rows and ids stay.
    """
    measured = stored(measure(documents), "quality_statistics")
    rated = _rates(measured).withColumn("base_failed", _base_failed(min_words, max_repeat_percent))
    cutoffs = stored(learn_cutoffs(rated.where(~F.col("base_failed")), borrowed, fence), "quality_cutoffs")
    return _verdict(rated, cutoffs).select("doc_id", *_COUNTS, *RATES, "base_failed", "reasons", "kept")


def keep_good(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
              borrowed: int = BORROWED, fence: float = FENCE) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns.

    Texts are measured again rather than joined, so they are never shuffled.
    """
    failed = _base_failed(min_words, max_repeat_percent)
    sample = _rates(measure(documents)).where(~failed)
    cutoffs = stored(learn_cutoffs(sample, borrowed, fence), "quality_cutoffs")
    rows = measure(documents, keep_row=True)
    return _verdict(_rates(rows).withColumn("base_failed", failed), cutoffs).where("kept").select("row.*")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "reasons")
