"""Packed ids: exact round trips, damaged blocks and positions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import range_coder, token_files


def sequences():
    rng = np.random.default_rng(3)
    block = range_coder.BLOCK
    yield np.array([], dtype=np.uint32)
    yield np.array([range_coder.MOST], dtype=np.uint32)
    for n in (1, block - 1, block, block + 1, 3 * block + 17):
        yield rng.integers(0, range_coder.MOST + 1, n).astype(np.uint32)
        yield (rng.zipf(1.3, n) % 50257).astype(np.uint32)
        yield np.zeros(n, dtype=np.uint32)
        yield np.tile(np.arange(50, dtype=np.uint32), n // 50 + 1)[:n]


def packed_alone(ids):
    known = range_coder.Frequencies.of([ids])
    return range_coder.pack([ids], known)[0], known


def test_round_trip_and_size():
    given = list(sequences())
    known = range_coder.Frequencies.of(given)
    packed = range_coder.pack(given, known)
    for want, got in zip(given, range_coder.unpack(packed, known), strict=True):
        assert np.array_equal(want, got)
    # What repeats is guessed and costs little; random ids cost their width.
    assert len(packed[-1]) < 0.1 * 4 * len(given[-1])
    assert len(packed[-4]) < 0.75 * 4 * len(given[-4])


def test_passages_that_repeat_far_apart_are_guessed():
    ids = np.tile(np.arange(1000, 1300, dtype=np.uint32), 14)[:4096]
    assert 8 * len(packed_alone(ids)[0]) < 3 * len(ids)


def test_blocks_stand_alone():
    ids = np.arange(3 * range_coder.BLOCK, dtype=np.uint32) % 1000
    packed, known = packed_alone(ids)
    words = np.frombuffer(packed, dtype="<u4", count=2)[1]
    rest = packed[12 + 2 * int(words) :]
    assert np.array_equal(range_coder.unpack([rest], known)[0], ids[range_coder.BLOCK :])


def test_damage_is_found():
    ids = (np.arange(5000, dtype=np.uint32) * 7919) % 50000
    packed, known = packed_alone(ids)
    packed = bytearray(packed)
    packed[200] ^= 1
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.unpack([bytes(packed)], known)


def test_ids_too_large_are_refused():
    with pytest.raises(ValueError):
        range_coder.Frequencies.of([np.array([range_coder.MOST + 1], dtype=np.uint32)])
    for unknown in (4, 9):
        with pytest.raises(ValueError):
            range_coder.pack([np.array([unknown], dtype=np.uint32)], range_coder.Frequencies(np.array([3, 5]), np.array([1, 1])))


def test_independent_ids_cost_little_more_than_their_entropy():
    ids = (np.random.default_rng(5).zipf(1.3, 200_000) % 50257).astype(np.uint32)
    packed, known = packed_alone(ids)
    chances = known.counts / known.counts.sum()
    assert 8 * len(packed) < -1.1 * len(ids) * (chances * np.log2(chances)).sum()


def check_files(spark, documents, folder, vocabulary):
    token_files.write_token_files(documents, folder, vocabulary)
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0]))
    start, want = 0, []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = [(r["doc_id"], r["start"], len(r["ids"]) // 4, zlib.crc32(r["ids"])) for r in token_files.read_token_files(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == want


def test_files_of_odd_texts(spark, odd_documents, scratch_dir, vocabulary_dir):
    check_files(spark, odd_documents, f"{scratch_dir}/odd", os.path.join(vocabulary_dir, "byte_bpe_50k.json"))


def test_files_of_many_segments(spark, scratch_dir, vocabulary_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 300)
    monkeypatch.setattr(token_files, "TOGETHER", 900)
    rng = random.Random(8)
    rows = [(i * 3, " ".join(rng.choices(["alpha", "beta", "gamma", "42"], k=rng.randrange(120)))) for i in range(800)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    check_files(spark, documents, f"{scratch_dir}/many", os.path.join(vocabulary_dir, "byte_bpe_50k.json"))


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (65_535, 2), (65_536, 4)])
def test_ids_are_moved_in_the_bytes_that_they_need(spark, vocabulary_dir, scratch_dir, end_id, width):
    vocabulary = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    documents = spark.createDataFrame([(1, "alpha beta"), (2, None)], "doc_id long, text string")
    moved = token_files._encoded(documents, vocabulary, end_id).collect()
    assert [r["width"] for r in moved] == [width, width] and len(moved[1]["ids"]) == width
    token_files.write_token_files(documents, f"{scratch_dir}/end-{end_id}", vocabulary, end_id)
    for r in token_files.read_token_files(spark, f"{scratch_dir}/end-{end_id}").collect():
        assert np.frombuffer(r["ids"], dtype="<u4")[-1] == end_id


def test_empty_table(spark, empty_documents, scratch_dir, vocabulary_dir):
    folder = f"{scratch_dir}/none"
    token_files.write_token_files(empty_documents, folder, os.path.join(vocabulary_dir, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0
