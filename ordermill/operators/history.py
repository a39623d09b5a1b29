"""What was true when: versions of products, and silver after each day's load.

Both are computed in one pass over all deliveries.  Rows are first reduced to one
for each key and delivery, so a product in every tenth line brings no more rows
than there are deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import unix_date_utc
from ordermill.operators.dimensional import latest_product_rows
from ordermill.schemas import ORDER_LINE_KEY, PRODUCT_ATTRS


def product_versions(silver: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every version of each product's name and classification.

    A product starts as its latest line in ``silver`` has it.  Each file of
    ``feed_rows`` (source columns, file_name, line_no, landed_at) that carries the
    product then gives it the state on its last such line.  A state that equals the
    one before opens no version; a return to an older one does.  ``valid_from`` is
    when the file landed that opened the version, NULL for one from silver.
    """
    first = latest_product_rows(silver).withColumns({"landed_at": F.lit(None).cast("timestamp"), "file_name": F.lit(None).cast("string")})
    by_file = feed_rows.groupBy("product_id", "landed_at", "file_name").agg(F.max(F.struct("line_no", *PRODUCT_ATTRS)).alias("last"))
    landed = by_file.select("product_id", *[F.col(f"last.{a}").alias(a) for a in PRODUCT_ATTRS], "landed_at", "file_name")
    state = F.struct(*PRODUCT_ATTRS)
    in_order = Window.partitionBy("product_id").orderBy(F.col("landed_at").asc_nulls_first(), "file_name")
    states = first.unionByName(landed).where("product_id is not null").withColumn("before", F.lag(state).over(in_order))
    opened = states.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    following = F.lead("landed_at").over(in_order)
    return opened.select(
        "product_id", F.row_number().over(in_order).alias("version"), *PRODUCT_ATTRS,
        F.col("landed_at").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current"),
    )


def line_lineage(rows: DataFrame) -> DataFrame:
    """Where each silver line comes from, given the cleaned rows of the extract and of all
    files (file_name, line_no and landed_at NULL for the extract).

    One row per order and product: row_id, file_name, line_no and landed_at of the row
    that silver keeps, the number of source rows, and of the files among them.
    """
    source = F.struct("order_date", "landed_at", "row_id", "file_name", "line_no")
    by_file = rows.groupBy(*ORDER_LINE_KEY, "file_name").agg(F.count(F.lit(1)).alias("lines"), F.max(source).alias("kept"))
    lines = by_file.groupBy(*ORDER_LINE_KEY).agg(
        F.max("kept").alias("kept"), F.sum("lines").alias("source_lines"), F.count("file_name").alias("feed_files")
    )
    kept = [f"kept.{c}" for c in ("row_id", "file_name", "line_no", "landed_at")]
    return lines.select(*ORDER_LINE_KEY, *kept, "source_lines", "feed_files")


def daily_load_history(rows: DataFrame, files: DataFrame, loaded: DataFrame) -> DataFrame:
    """What each landing day's load did to silver, one row per (UTC) day.

    ``rows`` are cleaned rows of the extract (``landed_at`` NULL) and of all files,
    ``files`` has the file_name and landed_at of every landed line, ``loaded`` those
    of the loaded rows.  For every order line the best row of each day is found
    first; the best of all days up to one is then what silver holds after it.
    """
    day = unix_date_utc("landed_at")
    rest = [c for c in rows.columns if c not in (*ORDER_LINE_KEY, "order_date", "landed_at", "row_id")]
    daily = rows.groupBy(*ORDER_LINE_KEY, day.alias("day")).agg(F.max(F.struct("order_date", "landed_at", "row_id", *rest)).alias("best"))
    so_far = Window.partitionBy(*ORDER_LINE_KEY).orderBy(F.col("day").asc_nulls_first())
    held = daily.withColumn("line", F.max("best").over(so_far)).withColumn("before", F.lag("line").over(so_far))
    # Amounts are whole cents, which add up exactly.
    def cents(line: str):
        return F.coalesce(F.round(F.col(f"{line}.sales") * 100).cast("decimal(38,0)"), F.lit(0))

    same = F.col("line.sales").eqNullSafe(F.col("before.sales")) & F.col("line.order_date").eqNullSafe(F.col("before.order_date"))
    changes = held.groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new_lines"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("corrected_lines"),
        F.sum(cents("line") - cents("before")).alias("cents"),
    )
    landed = files.groupBy(day.alias("day")).agg(F.countDistinct("file_name").alias("files"))
    counted = loaded.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    start = F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("files")
    days = landed.unionByName(landed.sparkSession.range(1).select(*start)).join(counted, "day", "left")
    by_day = days.join(changes.withColumnRenamed("day", "changed"), F.col("day").eqNullSafe(F.col("changed")), "left")
    # One row for each day, so one task can add them up.
    up_to = Window.orderBy(F.col("day").asc_nulls_first())
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded_rows", "new_lines", "corrected_lines")]
    totals = by_day.select(
        F.col("day").alias("landing_day"), "files", *numbers,
        F.sum(F.coalesce("new_lines", F.lit(0))).over(up_to).cast("long").alias("silver_lines"),
        (F.sum(F.coalesce("cents", F.lit(0))).over(up_to).cast("double") / 100).alias("silver_sales"),
    )
    return totals.where("landing_day is not null")
