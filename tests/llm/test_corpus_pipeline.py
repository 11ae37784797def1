"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd_documents, no_documents):
    for start in (odd_documents, no_documents):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, ""))
            assert docs.columns == start.columns
        assert "ids" in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns


def test_run(spark, data_dir):
    tokens = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert tokens.count() > 0 and tokens.where("n_tokens = 0").count() == 0
