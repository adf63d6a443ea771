"""The corpus pipeline over whole small tables, with null and repeated rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_documents(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    given = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == corpus_pipeline.COLUMNS
        count = kept.count()
        assert 0.7 * docs.count() < count <= docs.count(), name
        docs = kept
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.count() > given / 2 and "token_ids" in tokens.columns
