"""Totals after deltas equal totals counted from scratch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermill.llm import token_totals


@pytest.fixture(scope="module")
def vocabulary(vocabulary_dir):
    return os.path.join(vocabulary_dir, "byte_bpe_50k.json")


def totals_of(counted):
    summed = counted.groupBy(*token_totals.GROUP).agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    return rows(summed)


def rows(df):
    return sorted((tuple(r) for r in df.select(*token_totals.GROUP, "documents", "tokens").collect()), key=str)


def corpus(spark, texts):
    data = [(i, text, "web" if i % 2 else None, "en") for i, text in texts.items()]
    return spark.createDataFrame(data, "doc_id long, text string, source string, lang string")


def test_inserts_revisions_and_deletes(spark, scratch_dir, vocabulary):
    def count(texts):
        return token_totals.count_documents(corpus(spark, texts), vocabulary, "v1")

    before = {i: "some words " * i for i in range(10)} | {10: None}
    after = {i: t for i, t in before.items() if i != 3} | {4: "revised", 11: "new one"}
    totals = token_totals.TokenTotals(spark, f"{scratch_dir}/totals")
    assert totals.totals().count() == 0
    assert totals.commit("monday", token_totals.signed_changes(added=count(before)))
    assert rows(totals.totals()) == totals_of(count(before))
    change = token_totals.signed_changes(
        added=count({i: after[i] for i in (4, 11)}), removed=count({i: before[i] for i in (3, 4)})
    )
    assert totals.commit("tuesday", change)
    assert not totals.commit("tuesday", change)  # a rerun changes nothing
    assert rows(totals.totals()) == totals_of(count(after))
    assert totals.commit("clear", token_totals.signed_changes(removed=count(after)))
    assert totals.totals().count() == 0


def test_an_interrupted_commit_does_not_count(spark, scratch_dir, vocabulary):
    totals = token_totals.TokenTotals(spark, f"{scratch_dir}/totals")
    counted = token_totals.count_documents(corpus(spark, {1: "a b", 2: "c"}), vocabulary, "v1")
    change = token_totals.signed_changes(added=counted)
    # What a run leaves that stops before it names its changes.
    change.withColumn("attempt", F.lit("stopped")).write.parquet(f"{totals.path}/deltas")
    assert totals.totals().count() == 0
    assert totals.commit("monday", change)
    assert rows(totals.totals()) == totals_of(counted)


def test_odd_and_empty_tables(spark, odd_documents, empty_documents, scratch_dir, vocabulary):
    counted = token_totals.count_documents(odd_documents, vocabulary, "v1")
    totals = token_totals.TokenTotals(spark, f"{scratch_dir}/totals")
    assert totals.commit("odd", token_totals.signed_changes(added=counted))
    assert totals.commit("none", token_totals.signed_changes(added=token_totals.count_documents(empty_documents, vocabulary, "v1")))
    assert rows(totals.totals()) == totals_of(counted)
