"""Runs against trying every period at every place."""

from __future__ import annotations

import numpy as np
import pytest

from ordermill.llm import periodic_runs


def direct_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(shortest, 2 * period) and end > at:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(rng):
    """Made-up word numbers with stretches that repeat, nested and overlapping."""
    words, kinds = [], rng.choice([1, 2, 3, 5, 40])
    while len(words) < rng.choice([5, 30, 150]):
        unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, 25))]
        words += (unit * 6)[: rng.randrange(1, len(unit) * 5 + 1)]
    return words


@pytest.mark.parametrize("longest_transform", [1 << 23, 64])
def test_runs_equal_trying_every_period(rng, monkeypatch, longest_transform):
    monkeypatch.setattr(periodic_runs, "_LONGEST_TRANSFORM", longest_transform)
    for _ in range(400):
        words, shortest = looping_words(rng), rng.choice([12, 4, 7, 20])
        assert periodic_runs.find_runs(np.array(words), shortest) == direct_runs(words, shortest)


def test_squared_differences_are_exact(rng):
    blocks = np.array([[rng.randrange(9000) for _ in range(8)] for _ in range(5)], dtype=np.uint64)
    windows = np.array([[rng.randrange(9000) for _ in range(21)] for _ in range(5)], dtype=np.uint64)
    got = periodic_runs.squared_differences(blocks, windows)
    for block, window, own in zip(blocks.astype(int), windows.astype(int), got.astype(int)):
        assert own.tolist() == [int(((window[i : i + 8] - block) ** 2).sum()) for i in range(14)]


def test_columns_of_odd_documents(odd_documents):
    rows = periodic_runs.find_periodic_runs(odd_documents.withColumnRenamed("fp", "runs")).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        words = (row["text"] or "").encode().split()
        want = direct_runs(words, 12) if len(words) < 1000 else periodic_runs.find_runs(np.array([int(w) for w in words]))
        assert [tuple(r) for r in row["runs"]] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_a_text_that_is_one_word(spark):
    row = periodic_runs.find_periodic_runs(spark.createDataFrame([("no " * 50_000,)], "text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 50_000, 1)] and row["collapsed"] == "no"


def test_empty_table(empty_documents):
    assert periodic_runs.find_periodic_runs(empty_documents).count() == 0
