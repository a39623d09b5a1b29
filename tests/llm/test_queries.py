"""Each corpus query over whole tables with odd rows, against a plain computation
of what it returns: columns, types and values."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordermill.llm import language, queries, subwords, toxicity
from test_near_duplicates import direct_fingerprint, direct_groups
from test_personal_data import searched


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def library_ids(documents, vocabulary_dir):
    library = Tokenizer.from_file(os.path.join(vocabulary_dir, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return {i: library.encode(r["text"] or "", add_special_tokens=False).ids for i, r in documents.items()}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def collected(df, types):
    assert " ".join(f"{name}:{kind}" for name, kind in df.dtypes) == types
    return df.collect()


def test_token_totals(spark, odd_dir, documents, library_ids):
    rows = queries.token_totals_by_group(spark, odd_dir).collect()
    want = defaultdict(Counter)
    for i, r in documents.items():
        want[r["source"], r["lang"]].update(documents=1, tokens=len(library_ids[i]))
    assert {(r["source"], r["lang"]): {"documents": r["documents"], "tokens": r["tokens"]} for r in rows} == want


def test_toxicity(spark, odd_dir, documents):
    rows = collected(queries.toxicity_scores(spark, odd_dir), "doc_id:bigint held_out:boolean score:double predicted:int")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    learned = sorted((i for i in documents if labels.get(i) is not None and not held_out(i)), key=lambda i: zlib.crc32(str(i).encode()))
    buckets = {i: np.unique(np.concatenate([[], *toxicity.hashed_features(r["text"])])).astype(int) for i, r in documents.items()}
    settings, weights, z, n = toxicity.FtrlSettings(), {}, Counter(), Counter()
    for _ in range(settings.passes):
        for i in learned:
            own = [*buckets[i].tolist(), "bias"]
            for b in own:
                penalty = 0 if b == "bias" else settings.l1
                rate = (settings.beta + n[b] ** 0.5) / settings.alpha + settings.l2
                weights[b] = 0.0 if abs(z[b]) <= penalty else -(z[b] - np.sign(z[b]) * penalty) / rate
            gradient = 1 / (1 + np.exp(-sum(weights[b] for b in own))) - (labels[i] > 0)
            for b in own:
                z[b] += gradient - ((n[b] + gradient**2) ** 0.5 - n[b] ** 0.5) / settings.alpha * weights[b]
                n[b] += gradient**2
    final = {}
    for b in z:
        penalty = 0 if b == "bias" else settings.l1
        rate = (settings.beta + n[b] ** 0.5) / settings.alpha + settings.l2
        final[b] = 0.0 if abs(z[b]) <= penalty else -(z[b] - np.sign(z[b]) * penalty) / rate
    assert len(rows) == len(documents)
    for r in rows:
        total = final["bias"] + sum(final.get(b, 0.0) for b in buckets[r["doc_id"]].tolist())
        assert r["score"] == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-4)
        assert r["held_out"] == held_out(r["doc_id"]) and r["predicted"] == (r["score"] >= 0.3)


def test_personal_data(spark, odd_dir, documents):
    counts = " ".join(f"n_{k}:bigint" for k in ("email", "ip", "card", "phone"))
    rows = collected(queries.personal_data_spans(spark, odd_dir), f"doc_id:bigint {counts} base_sha256:string spans:string")
    assert len(rows) == len(documents)
    for r in rows:
        spans = searched(documents[r["doc_id"]]["text"] or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
        assert all(r[f"n_{k}"] == sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone"))


def test_near_duplicates(spark, odd_dir, documents):
    rows = collected(queries.near_duplicate_groups(spark, odd_dir), "doc_id:bigint fingerprint:string component_id:bigint")
    prints = {i: direct_fingerprint(r["text"]) for i, r in documents.items()}
    groups = direct_groups(prints, 4)
    assert {tuple(r) for r in rows} == {(i, f"{prints[i]:016x}", groups[i]) for i in documents} and len(rows) == len(documents)


def test_quality(spark, odd_dir, documents):
    counts = " ".join(f"{c}:bigint" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    rows = collected(queries.quality_verdicts(spark, odd_dir), f"doc_id:bigint {counts} base_failed:boolean kept:boolean")
    assert len(rows) == len(documents)
    for r in rows:
        text = documents[r["doc_id"]]["text"] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r["kept"])


def test_token_files(spark, odd_dir, library_ids):
    rows = collected(queries.packed_token_files(spark, odd_dir), "doc_id:bigint start:bigint n_tokens:bigint ids_crc32:bigint")
    want, start = set(), 0
    for i in sorted(library_ids):
        ids = [*library_ids[i], 0]
        want.add((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_mixed_corpus(spark, odd_dir, documents):
    rows = queries.mixed_corpus(spark, odd_dir).collect()
    copies = Counter(r["doc_id"] for r in rows)
    assert all(tuple(r)[:5] == tuple(documents[r["doc_id"]]) for r in rows)
    sizes = Counter(r["source"] for r in documents.values())
    mass = sum(n**0.5 for n in sizes.values())
    for source, n in sizes.items():
        mean = len(documents) * n**0.5 / mass
        assert abs(sum(copies[i] for i, r in documents.items() if r["source"] == source) - mean) < 6 * mean**0.5 + 1


def test_encoding(spark, odd_dir, documents, vocabulary_dir):
    rows = collected(queries.encoded_documents(spark, odd_dir), "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string")
    with open(os.path.join(vocabulary_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    peer = tiktoken.Encoding("peer", pat_str=subwords.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(documents)
    for r in rows:
        text = documents[r["doc_id"]]["text"] or ""
        ids = peer.encode_ordinary(text)
        digests = (hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), text.encode()))
        assert tuple(r)[1:] == (len(ids), *digests)


def test_languages(spark, odd_dir, documents):
    rows = collected(queries.document_languages(spark, odd_dir), "doc_id:bigint held_out:boolean lang_pred:string score:double")
    counts, known = defaultdict(Counter), Counter()
    grams = {i: Counter(b for part in language.ngram_buckets(r["text"] or "") for b in part.tolist()) for i, r in documents.items()}
    for i, r in documents.items():
        if r["text"] is not None and r["lang"] is not None and not held_out(i):
            counts[r["lang"]] += grams[i]
            known[r["lang"]] += 1
    total = {lang: own.total() + 0.3 * 65536 for lang, own in counts.items()}
    assert len(rows) == len(documents)
    for r in rows:
        text = documents[r["doc_id"]]["text"]
        assert r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1
        if text is None or not any(c.isalpha() for c in text):
            assert r["lang_pred"] == "und"
            continue
        score = {
            lang: np.log(known[lang] / known.total()) + sum(n * np.log((own[b] + 0.3) / total[lang]) for b, n in grams[r["doc_id"]].items())
            for lang, own in counts.items()
        }
        assert score[r["lang_pred"]] == pytest.approx(max(score.values()), rel=1e-5, abs=1e-3)


def test_nearest_vectors(spark, odd_dir):
    rows = collected(queries.nearest_vectors(spark, odd_dir), "query_id:bigint rank:int vec_id:bigint score:bigint")
    vectors = {
        r["vec_id"]: np.floor(256 * np.array(r["embedding"], dtype=float)).astype(int)
        for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
        if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])
    }
    want = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_packing(spark, odd_dir, library_ids):
    types = "doc_id:bigint start:bigint length:bigint ids_crc32:bigint doc_tokens:bigint sequence_id:bigint offset:bigint"
    rows, sequences = collected(queries.packed_documents(spark, odd_dir), types), defaultdict(list)
    for r in rows:
        ids = [*library_ids[r["doc_id"]], 1]
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(ids) + 1 for ids in library_ids.values())
    for own in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and (ends[-1] == 2048 or ends[-1].bit_count() == 1)
