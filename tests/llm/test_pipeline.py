import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns, name
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after < before and len(after) > 0.7 * len(before), (name, len(before), len(after))
        docs, before = spark.createDataFrame(kept.toPandas(), docs.schema), after
    stored = corpus_pipeline.store_tokens(spark, docs, data).collect()
    assert {r.doc_id for r in stored} == before


def test_runs_on_odd_tables(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
