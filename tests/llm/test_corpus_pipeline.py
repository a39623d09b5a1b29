"""All stages over a small corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_stages_pass_on_documents(spark, sample, small_dir):
    docs = sample
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == sample.columns and kept.dtypes == sample.dtypes, name
        docs = kept
    assert not docs.isEmpty()


def test_near_copies_leave_one(spark, sample, small_dir):
    copies = sample.unionByName(sample.withColumn("doc_id", F.col("doc_id") + 10_000_000))
    stage = dict(corpus_pipeline.STAGES)["near-duplicate removal"]
    kept = stage(spark, copies, small_dir)
    assert kept.where("doc_id >= 10000000").count() == 0
    assert kept.count() == stage(spark, sample, small_dir).count()


def test_run_decodes_every_document(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.count() > 0 and tokens.where("not decodes").count() == 0


def test_odd_and_empty_documents(spark, odd_documents, empty_documents, small_dir):
    columns = empty_documents.columns
    for docs in (odd_documents.select(*columns), empty_documents):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir)
        assert docs.where("not decodes").count() == 0
