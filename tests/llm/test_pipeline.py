"""The corpus pipeline stage by stage on odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose
from vaultweave.llm.tables import read_table, stored


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_stages_take_odd_and_no_documents(spark, data_dir, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stored(stage(spark, docs, f"{data_dir}/sf0.001"), "stage")


def test_near_copies_from_80_percent_upwards_go(spark, data_dir):
    words = prose(1, 104).split()  # 100 runs of five words; two changes leave 90 of 110 in common
    changed = [*words[:30], "new", *words[31:70], "newer", *words[71:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, data_dir).collect()] == [1]
