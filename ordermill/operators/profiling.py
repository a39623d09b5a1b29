"""Column and row profiles of an extract.

Per-column results come back as one row per column (``column_name`` plus
measures).  Where every column is measured in one pass, each column is one
aggregate of a single ``agg`` and the one-row result is unpivoted; where a
measure needs the distinct values of every column, the rows are unpivoted
first and reduced per (column, value) before any wider grouping, so repeats
are combined map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import double_text
from ordermill.operators.keys import assign_positions


def _one_row_per_column(df: DataFrame, aggs: dict[str, Column], value_name: str) -> DataFrame:
    """Aggregate ``aggs`` (column name -> aggregate) in one pass and return one
    row per column: ``column_name`` and ``value_name``."""
    names = list(aggs)
    wide = df.agg(*[aggs[n].alias(f"__c{i}") for i, n in enumerate(names)])
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(f"__c{i}").alias(value_name)) for i, n in enumerate(names)]
    return wide.select(F.explode(F.array(*pairs)).alias("__p")).select("__p.*")


def all_null_row_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows NULL in every one of ``cols`` (default all); repeats each count."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return df.agg(F.count_if(cond).cast("long").alias("all_null_rows"))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Non-NULL values per column (empty strings and zeros count)."""
    return _one_row_per_column(df, {c: F.count(F.col(c)) for c in df.columns}, "non_null")


def null_counts(df: DataFrame) -> DataFrame:
    """NULL values per column."""
    return _one_row_per_column(df, {c: F.count_if(F.col(c).isNull()).cast("long") for c in df.columns}, "nulls")


def all_null_column_flags(df: DataFrame) -> DataFrame:
    """Per column: true when it holds no value at all (true on empty input)."""
    counts = non_null_counts(df)
    return counts.select("column_name", (F.col("non_null") == 0).alias("all_null"))


def duplicated_row_count(df: DataFrame) -> DataFrame:
    """Total size of all groups of equal rows (NULL equal to NULL) with two or
    more members; a pair counts 2.  0 when there is none."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long").alias("duplicated_rows")
    )


def distinct_count_with_null(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Number of distinct tuples of ``cols``, NULL counting as one value."""
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "long"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "double"
    return "text"


def _stacked_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row and column: column_name and the value in one of
    three typed slots (text, long, double) by the column's type."""
    kinds = {f.name: _kind(f.dataType) for f in df.schema.fields}
    items = []
    for c in cols:
        k = kinds[c]
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).cast("string") if k == "text" else F.lit(None).cast("string")).alias("t"),
                (F.col(c).cast("long") if k == "long" else F.lit(None).cast("long")).alias("l"),
                (F.col(c).cast("double") if k == "double" else F.lit(None).cast("double")).alias("d"),
            )
        )
    return df.select(F.explode(F.array(*items)).alias("__v")).select("__v.*")


def _value_text() -> Column:
    return F.coalesce(F.col("t"), F.col("l").cast("string"), double_text(F.col("d")))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: row_count, nulls, distinct_values (non-NULL, exact text),
    and the smallest and largest non-NULL value as text (numbers compared as
    numbers, text in binary order)."""
    cols = df.columns
    per_value = _stacked_values(df, cols).groupBy("column_name", "t", "l", "d").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("t").isNull() & F.col("l").isNull() & F.col("d").isNull()
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count_if(~is_null).cast("long").alias("distinct_values"),
        F.min("t").alias("t_min"), F.max("t").alias("t_max"),
        F.min("l").alias("l_min"), F.max("l").alias("l_max"),
        F.min("d").alias("d_min"), F.max("d").alias("d_max"),
    )
    out = prof.select(
        "column_name", "row_count", "nulls", "distinct_values",
        F.coalesce(F.col("t_min"), F.col("l_min").cast("string"), double_text("d_min")).alias("min_value"),
        F.coalesce(F.col("t_max"), F.col("l_max").cast("string"), double_text("d_max")).alias("max_value"),
    )
    # Columns with no rows at all still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(out, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            "min_value",
            "max_value",
        )
    )


def distinct_column_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (NULL included once) of each of ``cols`` as text, with
    their 1-based rank within the column: NULL first, text in binary order,
    numbers numerically.

    Ranks come from one distributed numbering over (column, value); each
    column's offset is subtracted through a table with one row per column.
    """
    values = _stacked_values(df, cols).distinct()
    order = [F.col("column_name").asc(), F.col("l").asc_nulls_first(), F.col("d").asc_nulls_first(), F.col("t").asc_nulls_first()]
    numbered = assign_positions(values, order, "__g")
    firsts = numbered.groupBy("column_name").agg(F.min("__g").alias("__first"))
    out = numbered.join(F.broadcast(firsts), "column_name")
    return out.select(
        "column_name",
        _value_text().alias("value"),
        (F.col("__g") - F.col("__first") + 1).cast("long").alias("position"),
    )


def approx_column_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row count and a HyperLogLog++ estimate of distinct
    non-NULL values (relative standard deviation ``rsd``).

    The rows are unpivoted to (column, value) first, so each column keeps one
    sketch in the aggregation buffer and the partial aggregation ships one
    sketch per column per task.
    """
    stacked = _stacked_values(df, df.columns)
    present = ~(F.col("t").isNull() & F.col("l").isNull() & F.col("d").isNull())
    value = F.when(present, F.struct("t", "l", "d"))
    out = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
    )
