"""Surrogate keys: 1-based positions in a total order, assigned in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order and sorted within each
partition; the result is written with each row's partition and position, so neither
can change if a task is re-run; each row's key is then the number of rows in earlier
partitions plus its position in its own partition.  Only one small row per
partition (its row count) is combined centrally.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when
    the cluster names none (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the checkpoint folder, for plans that
    read it several times.  Its rows may come back in another order."""
    spark = df.sparkSession
    shared = ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    path = f"{shared.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sort_columns(cols: Sequence[Column | str], nulls_last: bool = True) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_last() if nulls_last else col.asc_nulls_first())
    return out


def assign_positions(df: DataFrame, order_by: Sequence[Column], name: str, offset: Column | int = 0) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` plus ``offset``.

    ``order_by`` must be a total order over the rows for the numbering to be
    fully determined; rows that tie receive consecutive numbers in an open
    order.  The checkpoint goes to the session's checkpoint folder, or below
    its warehouse folder if it has none.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = staged(ordered.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ))
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    # One row per partition: its size is bounded by the partition count.
    out = numbered.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__before") + F.col("__pos") + F.lit(1) + off)
    )
    return out.drop("__pid", "__pos", "__before")
