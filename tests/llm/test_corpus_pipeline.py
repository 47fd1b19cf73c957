"""The corpus pipeline on the smallest table set."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) <= set(result.columns) and "shard" in result.columns
    assert 0 < result.count() <= docs.count()
    assert result.select("doc_id").distinct().count() == result.count()
