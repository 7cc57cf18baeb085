"""Toxic documents, found by a linear classifier over character sequences.

A text is described by its distinct sequences of four characters.  Each is scaled by how much
more often toxic texts have it than clean ones (the log-ratio of a naive Bayes model), and a
support vector machine learns weights on top.  Counts cover all labelled texts; the machine is
fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored, text_slices
from vaultweave.llm.word_arrays import mix

GRAM = 4
# Sequences are hashed to this many slots, which bounds the model.
SLOTS = 1 << 20
# Most distinct texts that the weights are fitted on.
TRAINING_TEXTS = 8_000
# How closely the weights follow single training texts.
COST = 0.3
# Passes over the training texts, and the change of a weight below which they end early.
PASSES = 15
SETTLED = 0.003
_PIECE = 1 << 18


class TextSlots:
    """Finds the distinct slots of a text; reuses one array to tell repeats."""

    def __init__(self) -> None:
        self._last = np.zeros(SLOTS, np.int32)

    def _distinct(self, slots: np.ndarray) -> np.ndarray:
        place = np.arange(len(slots), dtype=np.int32)
        self._last[slots] = place
        return slots[self._last[slots] == place]

    def of(self, text: str | None) -> np.ndarray:
        """The slots of a text in lower case; all ASCII blanks and control characters are alike."""
        if not text or text.isspace():
            return np.zeros(0, np.int32)
        text, found = f" {text.lower()} ", []
        # Long texts go through in pieces that overlap by a sequence.
        for at in range(0, len(text) - GRAM + 1, _PIECE):
            codes = np.frombuffer(text[at:at + _PIECE + GRAM - 1].encode("utf-32-le", "replace"), np.uint32)
            codes = np.maximum(codes, 32).astype(np.uint64)
            hashes = codes[:len(codes) - GRAM + 1].copy()
            for k in range(1, GRAM):
                hashes = (hashes << np.uint64(16)) ^ (hashes >> np.uint64(48)) ^ codes[k:len(codes) - GRAM + 1 + k]
            found.append(self._distinct((mix(hashes) % np.uint64(SLOTS)).astype(np.int32)))
        if not found:
            return np.zeros(0, np.int32)
        return found[0] if len(found) == 1 else self._distinct(np.concatenate(found))


def slot_counts(labelled: DataFrame) -> DataFrame:
    """``toxic`` and ``clean`` texts that have each ``slot``; slot -1 counts all texts.

    ``labelled`` needs ``text`` and the label ``toxic``, 0 or 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, counts = TextSlots(), np.zeros((2, SLOTS + 1), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    counts[toxic][finder.of(text)] += 1
                    counts[toxic][SLOTS] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.where(seen == SLOTS, -1, seen)), pa.array(counts[1][seen]),
                                          pa.array(counts[0][seen])], names=["slot", "toxic", "clean"])

    return (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "slot long, toxic long, clean long")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


@dataclass
class ToxicityModel:
    """``ratios`` scale the slots, ``weights`` hold learned weights times ratios."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: list[str | None], finder: TextSlots) -> np.ndarray:
        """How far each text lies on the toxic side."""
        found = np.full(len(texts), self.bias)
        for row, text in enumerate(texts):
            slots = finder.of(text)
            length = np.square(self.ratios[slots], dtype=np.float64).sum() ** 0.5
            if length:
                found[row] += self.weights[slots].sum(dtype=np.float64) / length
        return found


def log_ratios(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Logarithm of how many times likelier a toxic text has each slot, from smoothed counts."""
    return np.log((toxic + 1) / (all_toxic + 2)) - np.log((clean + 1) / (all_clean + 2))


def fit(texts: list[str | None], toxic: list[int], ratios: np.ndarray) -> ToxicityModel:
    """Weights of a support vector machine with squared loss, by dual coordinate descent."""
    finder, sign = TextSlots(), np.where(np.array(toxic) == 1, 1.0, -1.0)
    slots = [finder.of(text) for text in texts]
    weights, bias, share = np.zeros(SLOTS), 0.0, np.zeros(len(texts))
    lengths = [max(np.square(ratios[own]).sum() ** 0.5, 1e-9) for own in slots]
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        largest = 0.0
        for k in order.permutation(len(texts)):
            scaled = ratios[slots[k]] / lengths[k]
            slack = sign[k] * (weights[slots[k]] @ scaled + bias) - 1 + share[k] / (2 * COST)
            new = max(share[k] - slack / (scaled @ scaled + 1 + 1 / (2 * COST)), 0.0)
            step, share[k] = (new - share[k]) * sign[k], new
            if step:
                weights[slots[k]] += step * scaled
                bias += step
            largest = max(largest, abs(step))
        if largest < SETTLED:
            break
    return ToxicityModel(ratios.astype(np.float32), (weights * ratios).astype(np.float32), bias)


def training_sample(labelled: DataFrame, size: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``size`` distinct texts, drawn by their fingerprints; copies count as one text.

    Copies with different labels are toxic.
    """
    keyed = labelled.withColumn("draw", F.xxhash64("text"))
    # One number: the largest fingerprint of the sample.
    last = keyed.select("draw").distinct().orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return (keyed.where(F.col("draw") <= F.lit(last)).groupBy("draw")
            .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("draw").select("text", "toxic"))


def learn(labelled: DataFrame, sample_size: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """A model of ``text`` and ``toxic``; None unless there are both toxic and clean texts.

    Rows with another or no label are ignored; a null text counts as one without content.
    """
    labelled = stored(labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int")), "labelled_texts")
    # Bounded by the number of slots.
    counts = slot_counts(labelled).toArrow()
    slot, toxic, clean = (counts.column(c).to_numpy() for c in ("slot", "toxic", "clean"))
    totals = slot == -1
    all_toxic, all_clean = int(toxic[totals].sum()), int(clean[totals].sum())
    if not all_toxic or not all_clean:
        return None
    seen = np.zeros((2, SLOTS))
    seen[:, slot[~totals]] = toxic[~totals], clean[~totals]
    sample = training_sample(labelled, sample_size).toArrow()
    return fit(sample.column("text").to_pylist(), sample.column("toxic").to_pylist(),
               log_ratios(*seen, all_toxic, all_clean))


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1 behind its other columns, from ``text`` alone.

    Texts on the toxic side of the model have 0.5 or more.  Empty and null texts are scored
    like any other; without a model every score is 0.  ``text`` itself goes.
    """
    schema = documents.drop("text", "toxicity").schema
    kept = list(schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TextSlots()
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = np.zeros(part.num_rows)
                if model:
                    scores = 1 / (1 + np.exp(-2 * model.margins(part.column("text").to_pylist(), finder)))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(scores)],
                                                 names=[*kept, "toxicity"])

    return documents.select(*kept, "text").mapInArrow(run, schema.add("toxicity", "double"))


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labelled documents that aren't ``held_out`` and score all of them.

    ``labels`` has ``doc_id`` and ``toxic``; an id labelled more than once is toxic if any of
    its labels says so.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, one row
    per document, repeated rows and null ids included.  Where ``held_out`` is null the
    document is neither held out nor learned from.
    """
    marked = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    # Labels grow with the documents, so they are never broadcast.
    known = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
             .hint("merge"))
    model = learn(marked.where("not held_out").join(known, "doc_id").select("text", "toxic"))
    return score(marked, model).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"),
                           held_out)
