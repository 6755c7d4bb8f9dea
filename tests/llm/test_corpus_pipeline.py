"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, small_dir):
    root = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))
    spark.sparkContext.environment["PYTHONPATH"] = root
    docs = corpus_pipeline.jobs.table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, small_dir), name)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count() and kept.subtract(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
