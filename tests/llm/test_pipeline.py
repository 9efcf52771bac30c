"""All stages one after another on stored documents."""

from __future__ import annotations

import corpus_pipeline
from txnrisk.llm.common import documents, staged


def test_stages_keep_the_columns_until_sequences_are_packed(spark, small_dir):
    docs = documents(spark, small_dir)
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, small_dir), "test-stage")
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        ids = left
    packed = {r.doc_id for r in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()}
    assert packed == ids
