"""Row-level cleaning and deduplication of order lines.

These are pure DataFrame-to-DataFrame steps; the silver build composes them.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import replace_prefix
from ordermill.schemas import snake_name


def drop_all_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least one non-NULL value among ``cols`` (default: all).

    The test is one ``greatest`` over the columns' not-NULL flags rather than
    a chain of ORs: the optimizer derives constraints from every OR branch,
    and over many columns that derivation grows without bound.
    """
    cols = list(cols or df.columns)
    if len(cols) == 1:
        return df.filter(F.col(cols[0]).isNotNull())
    return df.filter(F.greatest(*[F.col(c).isNotNull() for c in cols]))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (NULL equal to NULL).  A hash aggregation
    with map-side combine, so a large group of copies collapses before the
    shuffle."""
    return df.distinct()


def extract_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The deduplicated extract: all-NULL rows and exact repeats removed."""
    return distinct_rows(drop_all_null_rows(df, cols))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns as :func:`ordermill.schemas.snake_name` does.  Raises when two
    columns would get the same name."""
    names = [snake_name(c) for c in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"several columns would be called {', '.join(repeated)}")
    return df.toDF(*names)


def fix_order_prefix(df: DataFrame, col: str = "order_id", old: str = "CA", new: str = "US") -> DataFrame:
    """Rewrite a leading country prefix so both spellings of an order merge."""
    return df.withColumn(col, replace_prefix(col, old, new))


def stamp_literal(at: datetime) -> Column:
    """A wall-clock instant as a ``timestamp_ntz`` literal, whole seconds."""
    return F.lit(at.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")


def add_ingestion_timestamp(df: DataFrame, layer: str, at: datetime | None = None) -> DataFrame:
    """Add ``data_ingestion_timestamp_<layer>``: one local time per run."""
    at = at or datetime.now()
    return df.withColumn(f"data_ingestion_timestamp_{layer}", stamp_literal(at))


def ranked_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """The columns of ``df`` but ``keys`` as a struct that compares by ``order_by``, then
    by the remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in [o for o in order_by if isinstance(o, str)]]
    fields = [F.col(c) if isinstance(c, str) else c.alias(f"__o{i}") for i, c in enumerate(order_by)]
    return F.struct(*fields, *rest)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the row greatest in
    ``order_by``, NULL lowest.  The remaining columns break any further tie,
    so the winner is deterministic whatever the input order or partitioning.

    Written as ``max(struct(...))`` per key, a grouped aggregation: its partial
    step keeps one row per key in each map task, so a hot key never ships all
    its rows through the shuffle.
    """
    best = df.groupBy(*keys).agg(F.max(ranked_row(df, keys, order_by)).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])
