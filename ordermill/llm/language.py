"""Language identification by multinomial naive Bayes over character n-grams.

Each text becomes counts of hashed character pairs and triples.  The model is
one log-probability for each (bucket, language), small enough to send to every
worker; a document's score for a language is the sum over its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import hashed_sample

UNDETERMINED = "und"

_BUCKET_BITS = 16
_LETTER = regex.compile(r"\p{L}")
# Long texts are counted in windows of this many characters.
_WINDOW = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the pairs and triples of the lower-cased text, window
    by window; every n-gram occurs in exactly one window."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shift = np.uint32(32 - _BUCKET_BITS)
    for at in range(0, len(points), _WINDOW):
        part = points[at : at + _WINDOW + 2]
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + part[2:] * np.uint32(0x27D4EB2F)
        yield pairs[:_WINDOW] >> shift
        yield triples[:_WINDOW] >> shift


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in alphabetical order; row b of ``log_probabilities``
    holds bucket b's log-probability under each of them."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0
        for a text that is None or has no letter."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        score = self.log_priors.copy()
        for buckets in ngram_buckets(text):
            score += self.log_probabilities.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        best = int(score.argmax())
        return self.languages[best], float(1.0 / np.exp(score - score[best]).sum())


def train(labelled: DataFrame, sample: int = 20_000, smoothing: float = 0.3) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    At most ``sample`` documents are used, chosen by a hash of doc_id; rows
    without text or language are left out.  Of rows that share a doc_id one
    counts, with the first language and text.  With no rows at all the model
    answers ``und`` for every text.
    """
    usable = labelled.where("text is not null and lang is not null")
    languages = usable.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    texts = usable.select("doc_id", "text").join(F.broadcast(hashed_sample(languages, "doc_id", sample)), "doc_id")
    rows = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                own = counts.setdefault(lang, np.zeros(1 << _BUCKET_BITS, dtype=np.int64))
                documents[lang] = documents.get(lang, 0) + 1
                for buckets in ngram_buckets(text):
                    own += np.bincount(buckets, minlength=len(own))
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * (len(used) + 1), pa.string()),
                    "bucket": pa.array([-1, *used.tolist()], pa.int32()),  # -1: documents
                    "n": pa.array([documents[lang], *own[used].tolist()], pa.int64()),
                }
            )

    # At most one row for each language and bucket comes back.
    found = (
        rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((len(languages), 1 + (1 << _BUCKET_BITS)))
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["bucket"]] = found["n"]
    documents, ngrams = counts[:, -1], counts[:, :-1] + smoothing
    return LanguageModel(
        languages,
        np.log(documents / max(documents.sum(), 1)),
        np.ascontiguousarray(np.log(ngrams / ngrams.sum(axis=1, keepdims=True)).T.astype(np.float32)),
    )


def identify(documents: DataFrame, model: LanguageModel, text: str | Column = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``.  Texts that are NULL or have no
    letter get ``und`` and 0.  Columns of these names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        found = [shared.value.classify(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "score"],
        )

    found = documents.withColumn("lang_pred", classify(text))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
