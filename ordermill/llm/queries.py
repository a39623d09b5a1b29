"""Each operator applied to a whole table, with its production settings.

Every function takes the session and the folder that holds the tables as
Parquet, and returns one row per document, query or group.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    subwords,
    token_files,
    token_totals,
    toxicity,
    vector_search,
)
from ordermill.llm.staging import held_out

ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the shared warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def token_totals_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after
    the whole table has been committed as one batch of inserts."""
    documents = _table(spark, sf_dir, "documents")
    counted = token_totals.count_documents(documents, _vocabulary(ENGLISH_VOCABULARY), "byte_bpe_50k")
    totals = token_totals.TokenTotals(spark, _new_folder(spark, "token_totals"))
    totals.commit("documents", token_totals.signed_changes(added=counted))
    return totals.totals()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that
    are not held out: doc_id, held_out, score, predicted."""
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four basic kinds, a digest
    of their spans, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    spans = F.col("personal_spans")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group."""
    groups = near_duplicates.group_near_duplicates(_table(spark, sf_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality.apply_quality_rules(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as files of token ids and read them back: position,
    number and checksum of the ids of every document."""
    folder = _new_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), folder, _vocabulary(ENGLISH_VOCABULARY))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources evened out, as documents in random order."""
    documents = _table(spark, sf_dir, "documents")
    return mixing.replicate(documents, mixing.tempered_rates(documents))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digest of
    the ids and digest of the decoded bytes."""
    path = _vocabulary(MULTILINGUAL_VOCABULARY)
    encoded = _table(spark, sf_dir, "documents").select("doc_id", subwords.token_ids("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(subwords.decoded_bytes("ids", path), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out:
    doc_id, held_out, lang_pred, score."""
    documents = _table(spark, sf_dir, "documents")
    model = language.train(documents.where(~held_out(F.col("doc_id"))))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all vectors for each whose vec_id is
    divisible by 50, by integer inner product."""
    vectors = _table(spark, sf_dir, "embeddings").where(vector_search.is_usable("embedding"))
    rows = vectors.select("vec_id", vector_search.scaled("embedding").alias("vector"))
    return vector_search.top_k(rows.where("vec_id % 50 = 0"), rows, k=5)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, with
    its place in its document and in its sequence and a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), _vocabulary(ENGLISH_VOCABULARY), 2048)
    places = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *places)
