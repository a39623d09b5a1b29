"""Token totals by source, language and tokenizer, kept current by deltas.

Totals are sums, so a change is applied by adding what it brings and taking
away what it replaces; unchanged documents cancel out and are never recounted.
Changes arrive in named batches.  A batch counts once, however often it is
committed, so a job that stopped half-way can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.subwords import token_count

GROUP = ["source", "lang", "tokenizer"]

_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
_COMMITS = "batch string, attempt string"


def count_documents(documents: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """Number of tokens of each whole document (doc_id, source, lang, text);
    NULL texts have none.  ``tokenizer`` names the version that counted."""
    return documents.select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), token_count("text", vocabulary).alias("n_tokens")
    )


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes to the totals from counted documents.  An insert is ``added``, a
    delete ``removed``; a revised document is in both, with its new and its old
    count, and may have moved to another group."""
    signs = [(df, sign) for df, sign in ((added, 1), (removed, -1)) if df is not None]
    if not signs:
        raise ValueError("a change needs added or removed documents")
    signed = [df.select(*GROUP, F.lit(sign).alias("sign"), "n_tokens") for df, sign in signs]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )


class TokenTotals:
    """Totals stored in the folder ``path``.

    The changes of a commit are written first, then one row that names them;
    only named changes count, and only one set for each batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` under the name ``batch``; False if that batch has
        been applied before."""
        if not self._read("commits", _COMMITS).where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        changed = changes.where("documents <> 0 or tokens <> 0").withColumn("attempt", F.lit(attempt))
        changed.write.mode("append").parquet(f"{self.path}/deltas")
        named = self.spark.createDataFrame([(batch, attempt)], _COMMITS)
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of all groups that
        still have documents.  NULL is a group of its own."""
        counted = self._read("commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        summed = (
            self._read("deltas", _DELTAS)
            .join(counted, "attempt", "left_semi")
            .groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        )
        return summed.where("documents <> 0 or tokens <> 0")
