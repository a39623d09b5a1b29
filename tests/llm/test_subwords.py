"""Encoding against the libraries' own encoding of whole texts."""

from __future__ import annotations

import base64
import os
import sys

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordermill.llm import subwords
from texts import random_texts


@pytest.fixture(scope="module")
def ranks_path(vocabulary_dir):
    return os.path.join(vocabulary_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def json_path(vocabulary_dir):
    return os.path.join(vocabulary_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def peer(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("peer", pat_str=subwords.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_rank_file_gives_the_ids_of_tiktoken(rng, ranks_path, peer):
    texts = random_texts(rng)
    for text, ids in zip(texts, subwords.opened(ranks_path).encode_all(texts)):
        assert ids.tolist() == peer.encode_ordinary(text), text


def test_json_file_gives_the_ids_of_the_library(rng, json_path):
    library = Tokenizer.from_file(json_path)
    library.encode_special_tokens = True
    texts = random_texts(rng)
    for text, ids in zip(texts, subwords.opened(json_path).encode_all(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_round_trip_of_odd_texts(odd_documents, ranks_path, json_path, peer):
    for path in (ranks_path, json_path):
        encoded = subwords.encode_documents(odd_documents, path)
        rows = encoded.select("text", "token_ids", "token_starts", subwords.decoded_bytes("token_ids", path).alias("back")).collect()
        assert len(rows) == odd_documents.count()
        for r in rows:
            text = r["text"] or ""
            assert bytes(r["back"]) == text.encode()
            assert len(r["token_starts"]) == len(r["token_ids"])
            assert all(a <= b < len(text) for a, b in zip(r["token_starts"], r["token_starts"][1:]))


def test_offsets(peer, ranks_path):
    text = "naïve café 漢字 🙂 done"
    ids = subwords.opened(ranks_path).encode(text)
    _, want = peer.decode_with_offsets(ids.tolist())
    assert subwords.opened(ranks_path).starts(text, ids).tolist() == want


def test_stream_joins_split_characters(ranks_path):
    text = "漢字かな 🙂 é end"
    ids = subwords.opened(ranks_path).encode(text).tolist()
    assert "".join(subwords.decode_stream([[i] for i in ids], ranks_path)) == text


def test_texts_without_blanks_take_bounded_memory(rng, ranks_path, peer):
    # Made-up texts in scripts that write no blanks.
    characters = [*map(chr, range(0x4E00, 0x4F00)), *map(chr, range(0x0E01, 0x0E3A)), *"。、「」's9"]
    texts = ["".join(rng.choices(characters, k=2100)) for _ in range(600)] + ["\u6f22" * 50_000, "漢字。" * 20_000]
    encoder = subwords.Subwords(ranks_path)
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert ids.tolist() == peer.encode_ordinary(text)
    assert max(map(len, encoder.known)) <= subwords.LONGEST_REMEMBERED
    assert sum(sys.getsizeof(s) + sys.getsizeof(ids) for s, ids in encoder.known.items()) < 600 * len(encoder.known)


def test_portions_are_bounded_and_whole(monkeypatch):
    monkeypatch.setattr(subwords, "TOGETHER", 10)
    texts = pa.array(["", "abc", None, "defghij", "k", "x" * 25, "é" * 4, "", None])
    for rows in (texts, pa.array([None if t is None else list(t.encode()) for t in texts.to_pylist()], pa.list_(pa.int32()))):
        parts = list(subwords.portions(rows))
        assert [len(p) for p in parts] == [4, 1, 1, 3]
        assert pa.concat_arrays(parts).equals(rows)
        rest = rows.slice(3)
        assert pa.concat_arrays(list(subwords.portions(rest))).equals(rest)
    assert list(subwords.portions(texts.slice(0, 0))) == []


def test_columns_need_not_fit_one_portion(spark, ranks_path, peer):
    # More characters than are looked up together, in one batch.
    texts = [f"line {i} " * 40_000 for i in range(12)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = rows.withColumn("ids", subwords.token_ids("text", ranks_path))
    back = encoded.select("doc_id", "ids", subwords.decoded_bytes("ids", ranks_path).alias("back")).collect()
    assert {r["doc_id"]: bytes(r["back"]).decode() for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["ids"] == peer.encode_ordinary(texts[r["doc_id"]] or "") for r in back)


def test_empty_table(empty_documents, ranks_path):
    assert subwords.encode_documents(empty_documents, ranks_path).count() == 0
