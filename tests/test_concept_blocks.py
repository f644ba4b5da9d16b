"""The best concepts of texts, found block against block."""

from __future__ import annotations

from pyspark.sql import functions as F

from scigraph.operators import text
from scigraph.plans import snapshot_jobs


def test_best_concepts_are_the_same_in_blocks_of_any_size(spark):
    docs = spark.createDataFrame([(1, "graph of cells"), (2, "graph graph"), (3, "none here"), (4, "")], "paper_id long, abstract string")
    fields = spark.createDataFrame([(9, "graph"), (8, "Graph"), (7, "cells"), (6, "cells of graph"), (5, "other")],
                                   "field_of_study_id long, display_name string")
    model = text.TfIdfModel(docs)
    whole, split = ([tuple(r) for r in text.label_concepts(model, fields, k=2, **blocks).orderBy("paper_id", "rank").collect()]
                    for blocks in ({}, {"block_docs": 1, "block_concepts": 2}))
    model.release()
    assert whole == split
    assert [(p, f, r) for p, f, _, r in whole] == [(1, 6, 1), (1, 7, 2), (2, 8, 1), (2, 9, 2)]
    assert whole[0][2] == 1.0


def test_documents_are_rebuilt_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def rebuilt(value):
        calls.add(1)
        return value != ""

    docs = (spark.createDataFrame([(1, "graph"), (2, "cells"), (3, "")], "paper_id long, abstract string")
            .where(F.udf(rebuilt, "boolean")("abstract")))
    model = text.TfIdfModel(docs)
    assert model.n_docs == 2 and model.df.count() == 2
    model.release()
    assert calls.value == 3


def test_text_similarity_reads_abstracts_from_its_model(spark, tmp_path):
    abstracts = [(i, '{"IndexLength": 1, "InvertedIndex": {"graph": [0]}}') for i in (1, 2)]
    spark.createDataFrame(abstracts, "paper_id long, indexed_abstract string").write.parquet(f"{tmp_path}/paper_abstracts.parquet")
    spark.createDataFrame([(1, 2), (2, 3)], "paper_id long, paper_reference_id long").write.parquet(f"{tmp_path}/paper_references.parquet")
    scores = snapshot_jobs.text_similarity(spark, str(tmp_path))
    assert [tuple(r) for r in scores.collect()] == [(1, 2, 1.0)]
    assert not [f for f in scores.inputFiles() if "paper_abstracts" in f]
