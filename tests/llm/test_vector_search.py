"""Best matches against the scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import vector_search


def direct(rows, queries, k):
    out = []
    for query_id, query in queries:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id)
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def found(spark, rows, queries, k):
    schema = "vec_id long, vector array<long>"
    got = vector_search.top_k(spark.createDataFrame(queries, schema), spark.createDataFrame(rows, schema), k)
    return sorted(tuple(r) for r in got.collect())


def test_matches_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 150)
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(900, 24))).astype(int)
    vectors[100:160] = vectors[100]  # copies tie
    vectors[200:230] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = rows[::30]
    assert found(spark, rows, queries, 5) == direct(rows, queries, 5)


def test_fewer_rows_than_asked_for(spark):
    rows = [(1, [1, 2]), (2, [3]), (3, [])]
    assert found(spark, rows, rows, 5) == direct(rows, rows, 5)
    assert found(spark, [], rows, 5) == []
    assert found(spark, rows, [], 5) == []
    assert found(spark, rows[:1], rows[:1], 5) == []


def test_rows_without_id_and_repeated_queries(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (None, [9, 9])]
    assert found(spark, rows, [rows[0], rows[0], rows[3]], 5) == [(1, 1, 2, 11), (1, 2, 2, 11)]


def test_unusable_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [math.nan]), (5, [math.inf]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(vector_search.is_usable("embedding"))
    got = {r[0]: r[1] for r in df.select("vec_id", vector_search.scaled(F.col("embedding"))).collect()}
    assert got == {1: [128, -1], 6: []}
