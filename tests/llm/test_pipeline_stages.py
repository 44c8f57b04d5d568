"""The whole pipeline on the smallest tables, and its stages on odd rows."""

import os

import corpus_pipeline


def test_pipeline_runs_and_filters(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001).collect()
    assert out and all(r.n_tokens > 0 for r in out)


def test_stages_accept_odd_and_empty_documents(spark, odd, sf0001):
    folder = odd if os.path.isdir(odd) else sf0001
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(150)
    rows = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, None, None, None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        for given in (rows, rows.limit(0)):
            got = stage(spark, given, folder)
            assert name == "write tokens" or got.columns == docs.columns
            assert got.count() <= 3 * rows.count()
