"""The classifier on documents that it has not seen."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import toxicity
from ordermill.llm.staging import held_out


def made_up(spark, rng, n):
    """Neutral prose; in a third of the texts, words made up to stand for insults."""
    words = [f"word{i}" for i in range(800)]
    insults = ["grumblefink", "snarlbat", "mudwit"]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 90))
        if i % 3 == 0:
            text[5:5] = rng.sample(insults, k=2)
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark, rng):
    df = made_up(spark, rng, 1500)
    model = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))))
    unseen = toxicity.score(df.where(held_out(F.col("doc_id"))), model).collect()
    right = sum((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in unseen)
    assert len(unseen) > 300 and right / len(unseen) > 0.97
    assert len(model.buckets) < 5000  # most of the seen buckets have no weight
    empty = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string")
    scores = {r["toxicity"] for r in toxicity.score(empty, model).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() < 0.5


def test_same_model_whatever_the_partitions(spark, rng):
    df = made_up(spark, rng, 300)
    a = toxicity.train(df, df.select("doc_id", "toxic"), sample=200)
    b = toxicity.train(df.repartition(5), df.select("doc_id", "toxic").repartition(3), sample=200)
    assert np.array_equal(a.buckets, b.buckets) and np.array_equal(a.weights, b.weights) and a.bias == b.bias


def test_features_of_a_short_text():
    pairs = [len(found) for found in toxicity.hashed_features("One two three")]
    assert pairs == [3, 2, 1]
    same = [np.array_equal(a, b) for a, b in zip(toxicity.hashed_features("a b"), toxicity.hashed_features("A, b!"))]
    assert all(same)


def test_odd_and_empty_tables(spark, odd_documents, empty_documents):
    labels = spark.createDataFrame([(7, 1), (8, 0), (8, 0), (9, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    model = toxicity.train(odd_documents, labels)
    scored = toxicity.score(odd_documents, model)
    assert scored.count() == odd_documents.count()
    assert all(0 <= r["toxicity"] <= 1 for r in scored.select("toxicity").collect())
    untrained = toxicity.train(empty_documents, labels)
    assert {r["toxicity"] for r in toxicity.score(odd_documents, untrained).select("toxicity").collect()} == {0.5}
    assert math.isclose(untrained.bias, 0.0) and toxicity.score(empty_documents, model).count() == 0


def test_repeated_rows_count_once(spark):
    # Made-up texts; one document and its label were loaded a thousand times.
    rows = [(i, "you vile fool" if i % 3 == 0 else f"a calm note {i}", int(i % 3 == 0)) for i in range(60)]
    models = []
    for more in ([], rows[:1] * 1000):
        table = spark.createDataFrame(rows + more, "doc_id long, text string, toxic int")
        models.append(toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    assert len(models[0].buckets) and (models[0].buckets == models[1].buckets).all()
    assert (models[0].weights == models[1].weights).all() and models[0].bias == models[1].bias
