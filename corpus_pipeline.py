"""From raw documents to a tokenized training mix.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before kept and the folder of source tables.  ``run`` writes
every step's result to shared storage before the next one reads it, so a lost
executor never costs more than the current step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import language, mixing, near_duplicates, personal_data, subwords
from ordermill.llm.staging import held_out


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents whose language
    cannot be told, because they have no text or no letters, go."""
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=4, distance=4).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = docs.withColumn("text", personal_data.redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources; documents may occur several times or not at all."""
    return mixing.replicate(docs, mixing.tempered_rates(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.withColumn("token_ids", subwords.token_ids("text", path))
    decoded = subwords.decoded_bytes("token_ids", path)
    intact = decoded == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", "token_ids", intact.alias("decodes"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
