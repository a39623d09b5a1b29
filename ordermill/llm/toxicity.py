"""Toxicity scores from a sparse logistic regression over hashed words.

A document is the set of its hashed words, word pairs and pairs with one word
skipped.  FTRL-proximal gives every weight its own learning rate and keeps
weights at exactly zero until enough evidence has gathered, so the model that
goes to the workers is a short list.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import hashed_sample

_BITS = 20
_WORD = re.compile(rb"[a-z0-9'\x80-\xff]+")
# Long texts are hashed in windows of this many words.
_WINDOW = 1 << 19


def hashed_features(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the words, pairs and skip-pairs of a text, with repeats."""
    words = _WORD.findall((text or "").lower().encode("utf-8", "replace"))
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
    shift = np.uint32(32 - _BITS)
    for at in range(0, len(hashes), _WINDOW):
        part = hashes[at : at + _WINDOW + 2]
        first = part * np.uint32(0x9E3779B1)
        yield first[:_WINDOW] >> shift
        yield (first[:-1] ^ part[1:] * np.uint32(0x85EBCA77))[:_WINDOW] * np.uint32(0xC2B2AE3D) >> shift
        yield (first[:-2] ^ part[2:] * np.uint32(0x27D4EB2F))[:_WINDOW] * np.uint32(0x165667B1) >> shift


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate ``alpha``/``beta``, penalties ``l1``/``l2`` and passes."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.5
    passes: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets with a weight, in order, their weights and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << _BITS, dtype=np.float32)
        weights[self.buckets] = self.weights
        return weights


def fit(documents: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> ToxicityModel:
    """FTRL-proximal over ``documents`` (distinct buckets of each) in order."""
    bias_at = 1 << _BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)
    penalty = settings.l1

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        kept = np.where((np.abs(own) > penalty) | (at == bias_at), own - np.sign(own) * penalty * (at != bias_at), 0.0)
        return -kept / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    documents = [np.append(d, bias_at) for d in documents]
    for _ in range(settings.passes):
        for at, label in zip(documents, labels):
            own = weights(at)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(own.sum(), -35, 35))) - label
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / settings.alpha * own
            n[at] += squared
    everywhere = weights(np.arange(bias_at + 1))
    used = np.flatnonzero(everywhere[:-1])
    return ToxicityModel(used.astype(np.int32), everywhere[used].astype(np.float32), float(everywhere[-1]))


def train(
    documents: DataFrame, labels: DataFrame, sample: int = 8_000, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample`` labelled documents are used, chosen by a hash of doc_id;
    their features are made in parallel and the bounded sample is fitted in
    one task.  NULL labels are left out; of rows that share a doc_id one counts,
    with the greatest label and the first text.  Without labels every score is 0.5.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = documents.select("doc_id", "text").join(F.broadcast(hashed_sample(known, "doc_id", sample)), "doc_id")
    texts = found.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    @F.arrow_udf("array<int>")
    def features(column: pa.Array) -> pa.Array:
        found = [np.unique(np.concatenate([[], *hashed_features(t)])).astype(np.int32) for t in column.to_pylist()]
        return pa.array(found, pa.list_(pa.int32()))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(b["doc_id"].to_pylist(), b["toxic"].to_pylist(), b["at"])]
        rows.sort(key=lambda row: zlib.crc32(str(row[0]).encode()))
        buckets = [at.values.to_numpy() for _, _, at in rows]
        model = fit(buckets, np.array([float(label > 0) for _, label, _ in rows]), settings)
        yield pa.record_batch(
            {
                "bucket": pa.array([-1, *model.buckets.tolist()], pa.int32()),  # -1: the bias
                "weight": pa.array([model.bias, *model.weights.tolist()], pa.float64()),
            }
        )

    hashed = texts.select("doc_id", "toxic", features("text").alias("at"))
    found = hashed.repartition(1).mapInArrow(learn, "bucket int, weight double").toPandas()
    found = found.sort_values("bucket")
    bias, rest = found["weight"][found["bucket"] < 0].sum(), found[found["bucket"] >= 0]
    return ToxicityModel(rest["bucket"].to_numpy(), rest["weight"].to_numpy().astype(np.float32), float(bias))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, computed on the whole text; NULL and
    empty texts get the score of a document without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        weights = shared.value.dense()
        totals = []
        for value in column.to_pylist():
            found = [at[weights[at] != 0] for at in hashed_features(value)]
            totals.append(weights[np.unique(np.concatenate(found))].sum() if found else 0.0)
        return pa.array(1.0 / (1.0 + np.exp(-(np.array(totals, dtype=np.float64) + shared.value.bias))), pa.float64())

    return documents.withColumn("toxicity", probability(text))
