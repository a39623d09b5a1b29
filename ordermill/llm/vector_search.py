"""Exact search for the vectors with the largest inner product.

Rows are dealt into blocks, and every block of queries meets every block of
candidates.  Within a block each dimension is a list sorted by value.  All
lists are read from their best end, a stretch at a time, and no row is ever
looked up out of turn: what has been read of a row, plus the worst and the best
that the unread rest can hold, bounds the row's score from below and above.
Reading stops once few rows can still reach the k best; those are settled
exactly.  The queries of a block read the lists together, so their bounds are
products of matrices.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
ROW_BLOCK = 8192
# Queries that read the lists together.
TOGETHER = 256


def scaled(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of every component, as bigint."""
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")))


def is_usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


class SortedLists:
    """The rows of a block as sorted lists.  Every dimension has two lists, of
    its values and of their negatives, so that any query is a sum over lists
    with weights that are not negative, and large values always come first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        both = np.concatenate([rows, -rows], axis=1).T
        self.order = np.argsort(-both, axis=1, kind="stable")
        self.values = np.take_along_axis(both, self.order, axis=1)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the k best rows other than its
        own; rows of equal score are ordered by id."""
        weights = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], axis=1)
        n = len(self.ids)
        seen, unread = np.zeros_like(self.values), np.ones_like(self.values)
        others = query_ids[:, None] != self.ids
        read = 0
        while True:  # each stretch is half of what is left
            part = slice(read, read + (n - read + 1) // 2)
            np.put_along_axis(seen, self.order[:, part], self.values[:, part], axis=1)
            np.put_along_axis(unread, self.order[:, part], 0, axis=1)
            read = part.stop
            known = weights @ seen
            lower = np.where(others, known + weights * self.values[:, -1] @ unread, -np.inf)
            upper = known + weights * self.values[:, read - 1] @ unread
            limit = np.partition(lower, -k, axis=1)[:, -k, None] if n > k else -np.inf
            open_rows = others & (upper >= limit)
            if read == n or 16 * np.count_nonzero(open_rows) <= open_rows.size:
                break
        for query, at in zip(queries, map(np.flatnonzero, open_rows)):
            scores = self.rows[at] @ query
            first = np.lexsort((self.ids[at], -scores))[:k]
            yield self.ids[at[first]], scores[first]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return rows


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``.  Returns query_id,
    rank (from 1), vec_id and score.  A query's own id is no result for it;
    ties go to the smaller vec_id; shorter vectors count as ending in zeros.
    Scores are exact as long as they stay below 2**53.

    Rows without vec_id or vector take no part.  A repeated row can be found
    as often as it occurs; queries that share a vec_id are answered once, for
    the greatest of their vectors.
    """
    rows = rows.where("vec_id is not null and vector is not null")
    queries = queries.where("vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    queries = queries.where("vec_id is not null")
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    row_blocks = -(-rows.count() // ROW_BLOCK) or 1
    at = F.xxhash64("vec_id")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    asked = queries.select("vec_id", "vector", F.pmod(at, F.lit(query_blocks)).alias("query_block"))
    asked = asked.withColumn("row_block", every(row_blocks))
    given = rows.select("vec_id", "vector", F.pmod(at, F.lit(row_blocks)).alias("row_block"))
    given = given.withColumn("query_block", every(query_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.array([], dtype=np.int64),) * 3]
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
            asked, given = _matrix(left["vector"], width), _matrix(right["vector"], width)
            if width * np.abs(asked).max(initial=0) * np.abs(given).max(initial=0) < 1 << 24:
                asked, given = asked.astype(np.float32), given.astype(np.float32)  # still exact
            ids, lists = left["vec_id"].to_numpy(), SortedLists(right["vec_id"].to_numpy(), given)
            for at in range(0, len(ids), TOGETHER):
                own = ids[at : at + TOGETHER]
                for query_id, (rows, scores) in zip(own, lists.best(own, asked[at : at + TOGETHER], k)):
                    found.append((np.full(len(rows), query_id), rows, scores.astype(np.int64)))
        names = ("query_id", "vec_id", "score")
        return pa.table({name: np.concatenate(values) for name, values in zip(names, zip(*found))})

    blocks = ["query_block", "row_block"]
    found = (
        asked.groupBy(*blocks)
        .cogroup(given.groupBy(*blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
