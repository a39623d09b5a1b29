"""Cutting lineage and choosing bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.keys import ensure_checkpoint_dir, staged


def pin(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder,
    so that later stages neither recompute it nor depend on one executor."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like :func:`pin`, but as Parquet in the same shared folder: smaller, and
    later readers need only read the columns that they use."""
    return staged(df)


def hashed_sample(df: DataFrame, key: str, bound: int, seed: int = 17) -> DataFrame:
    """At most ``bound`` rows of ``df``, chosen by a hash of ``key``: the same
    rows on every run, whatever the order or the partitioning of the input."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(bound)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
