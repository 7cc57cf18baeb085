import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vaultweave.llm import toxicity


def corpus(spark, size: int = 600):
    """Made-up documents; a third holds an invented insult and is labelled toxic."""
    rng, rows = random.Random(1), []
    for k in range(size):
        words = prose(k, 60).split()
        if k % 3 == 0:
            words[rng.randrange(60)] = rng.choice(("grobulent", "snivelwort"))
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    documents = spark.createDataFrame([(k, text, "x") for k, text, _ in rows], "doc_id long, text string, score string")
    return documents, spark.createDataFrame([(k, toxic) for k, _, toxic in rows], "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(spark):
    documents, labels = corpus(spark)
    scored = toxicity.score_documents(documents, labels, F.col("doc_id") % 5 == 0).join(labels, "doc_id").collect()
    held_out = [row for row in scored if row.held_out]
    assert len(scored) == 600 and len(held_out) == 120
    assert sum(row.predicted == row.toxic for row in held_out) >= 118
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored)


def test_slots_and_counts_equal_a_plain_version(spark):
    finder = toxicity.TextSlots()
    # Every distinct sequence of four gets one slot, whether or not the text is cut into pieces.
    text = prose(3, 2_000)
    whole, padded = set(finder.of(text)), f" {text} "
    piece, toxicity._PIECE = toxicity._PIECE, 100
    try:
        cut = finder.of(text)
    finally:
        toxicity._PIECE = piece
    assert len(cut) == len(set(cut)) and set(cut) == whole
    assert len(whole) >= 0.99 * len({padded[k:k + 4] for k in range(len(padded) - 3)})
    rows = [("one two", 1), ("one two", 0), ("two", 0), (None, 1)]
    counts = {r.slot: (r.toxic, r.clean) for r in toxicity.slot_counts(
        spark.createDataFrame(rows, "text string, toxic int")).collect()}
    want = {-1: (2, 2)}
    for text, toxic in rows:
        for slot in finder.of(text).tolist():
            old = want.get(slot, (0, 0))
            want[slot] = (old[0] + toxic, old[1] + 1 - toxic)
    assert counts == want


def test_odd_documents_and_labels(spark, odd_documents, no_documents):
    held_out = F.col("doc_id") % 5 == 0
    # Repeated and null labels; both kinds occur.
    labels = spark.createDataFrame([(4, 0), (4, 1), (7, 0), (8, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(odd_documents, labels, held_out).collect()
    assert len(scored) == odd_documents.count()
    assert all(np.isfinite(row.score) and row.held_out is not None for row in scored)
    assert toxicity.score_documents(no_documents, labels, held_out).count() == 0
    unlearned = toxicity.score_documents(odd_documents, labels.limit(0), held_out).collect()
    assert {(row.score, row.predicted) for row in unlearned} == {(0.0, 0)}


def test_the_sample_counts_copies_once_and_keeps_to_its_size(spark):
    rows = [("copy", 0)] * 500 + [("copy", 1)] + [(f"text {k}", 0) for k in range(100)]
    sample = toxicity.training_sample(spark.createDataFrame(rows, "text string, toxic int"), 50).collect()
    assert len(sample) == 50 and len({row.text for row in sample}) == 50
    assert all(row.toxic == (row.text == "copy") for row in sample)
