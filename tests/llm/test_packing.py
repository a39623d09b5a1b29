"""Packed sequences against what any packing must satisfy, and fills against
trying all sets."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import packing
from texts import ODD_TEXTS


def test_best_fill_equals_trying_all_sets(rng):
    for _ in range(200):
        available = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(rng.randrange(5))}
        room = rng.randrange(60)
        chosen = packing.best_fill(available, room)
        assert all(0 < n <= available[length] for length, n in chosen.items())
        sums = (sum(n * k for n, k in zip(available, ks)) for ks in product(*(range(c + 1) for c in available.values())))
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("lengths", [range(1, 65), range(40, 60), [64], [33], [3, 64, 17]])
def test_every_piece_gets_a_place_of_its_own(rng, lengths):
    numbers = {n: rng.randrange(1, 30) for n in lengths}
    filling = packing.fill_sequences(numbers, 64)
    taken = np.zeros(filling.total, dtype=int)
    for length, number in numbers.items():
        for begin in filling.places(np.full(number, length), np.arange(number)):
            taken[begin : begin + length] += 1
    assert (taken == 1).all()


def test_few_pieces_are_cut_when_there_are_many_lengths(rng):
    numbers = {n: 50 for n in range(1, 65)}
    filling = packing.fill_sequences(numbers, 64)
    cut = sum(
        int(begin // 64 != (begin + length - 1) // 64)
        for length, number in numbers.items()
        for begin in filling.places(np.full(number, length), np.arange(number))
    )
    assert cut <= 2


def test_bounds_of_the_last_sequences():
    assert packing.sequence_bounds(64 * 3 + 37, 64) == [192, 224, 228, 229]
    assert packing.sequence_bounds(128, 64) == [128]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_pieces_make_up_the_documents_and_the_sequences(odd_documents, vocabulary_dir, capacity):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    packed = packing.pack_documents(odd_documents, path, capacity)
    pieces = packed.collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True

    sequences = defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], bytes(p["ids"])))
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        at = 0
        for offset, ids in sorted(own):
            assert offset == at
            at += len(ids) // 4
        assert at == capacity or at & (at - 1) == 0

    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.packed_sequences(packed).collect()}
    assert joined == {i: b"".join(ids for _, ids in sorted(own)) for i, own in sequences.items()}

    # Document 7 occurs twice in the table.
    documents = defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
    for number, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        copies = 2 if number == 7 else 1
        assert sum(len(part) for _, part, _ in documents[number]) == copies * len(ids)
        for start, part, total in documents[number]:
            assert ids[4 * start :].startswith(part) and 4 * total == len(ids)


def test_ids_are_not_shuffled(spark, odd_documents, vocabulary_dir):
    # As for a table too large to be sent to every task.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        packed = packing.pack_documents(odd_documents.repartition(5), os.path.join(vocabulary_dir, "byte_bpe_50k.json"), 16)
        plan = packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "Scan parquet" in plan and "Exchange" not in plan


def test_empty_table(empty_documents, vocabulary_dir):
    packed = packing.pack_documents(empty_documents, os.path.join(vocabulary_dir, "byte_bpe_50k.json"))
    assert packed.count() == 0
