"""Bronze to silver: clean, deduplicate and enrich order lines.

Rules, in order:

1. exact repeated rows go (implied by rule 6, see below);
2. a leading ``CA`` in the order ID becomes ``US``, so both spellings of an
   order merge;
3. order and ship dates parse as day/month/year; an unparseable non-NULL date
   fails the job;
4. sales are rounded to cents (half away from zero);
5. test customers (NULL name, or one containing test/sample/demo/example)
   are dropped;
6. one row per (order ID, product ID): the latest order date, then the
   latest landing (when the rows carry ``landed_at``), then the highest row ID;
7. per (category, sub-category) the cheapest sale is the implied unit price;
   each line gets that price, its excess over it and the implied quantity.

Rule 6 is a max-per-key aggregation that keeps one whole row, so repeated
identical rows collapse there; running a separate ``distinct`` first would
only add a shuffle of every column.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import is_day_first_date, is_test_customer, parse_day_first, postal_code_text, round_cents
from ordermill.operators.cleaning import (
    fix_order_prefix,
    keep_latest,
    stamp_literal,
)
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, distinct_at_most, with_group_stats
from ordermill.schemas import BRONZE_STAMP, ORDER_LINE_KEY, PRICE_GROUP, SILVER_COLUMNS
from ordermill.sources.warehouse import Warehouse


def parse_order_dates(df: DataFrame, strict: bool = True) -> DataFrame:
    """Order and ship dates from day/month/year text to dates."""
    return df.withColumn("order_date", parse_day_first("order_date", strict)).withColumn(
        "ship_date", parse_day_first("ship_date", strict)
    )


def latest_order(df: DataFrame) -> list[str]:
    """The columns that tell which of two rows of an order line is the later one."""
    return ["order_date"] + (["landed_at"] if "landed_at" in df.columns else []) + ["row_id"]


def latest_lines(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (order_id, product_id) and ``extra_keys``: latest order date
    (NULL lowest), then latest ``landed_at`` if present, then highest ``row_id``."""
    return keep_latest(df, list(extra_keys) + ORDER_LINE_KEY, latest_order(df))


def cleaned_rows(bronze: DataFrame) -> DataFrame:
    """Silver rules 1 to 5 over bronze-shaped rows: parsed dates and rounded
    sales, without test customers; corrections of a line are still there."""
    df = fix_order_prefix(bronze)
    # The check is part of the filter: a separate step would run after it, and
    # miss bad dates on the rows that go.
    keep = ~is_test_customer("customer_name")
    for c in ("order_date", "ship_date"):
        unreadable = F.col(c).isNotNull() & ~is_day_first_date(c)
        message = F.concat(F.lit("unparseable day/month/year date: "), F.col(c))
        keep = F.when(unreadable, F.raise_error(message).cast("boolean")).otherwise(keep)
    df = df.filter(keep)
    df = parse_order_dates(df, strict=False)
    return df.withColumn("sales", round_cents("sales"))


def cleaned_lines(bronze: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Silver rules 1 to 6 over bronze-shaped rows: deduplicated order lines
    with parsed dates and rounded sales, still carrying ``row_id`` (and
    ``landed_at`` where present).  ``extra_keys`` deduplicates within groups,
    such as one landing day."""
    return latest_lines(cleaned_rows(bronze), extra_keys)


def add_price_measures(lines: DataFrame, broadcast_groups: bool) -> DataFrame:
    """Rule 7: implied unit price, delivery charge and quantity per line.

    The price is the cheapest sale of the line's (category, sub-category),
    rounded to cents; the charge is the unrounded difference; the quantity
    is the ceiling of sales over price, NULL when the price is 0 or NULL.
    """
    df = with_group_stats(lines, PRICE_GROUP, {"__group_min": F.min("sales")}, broadcast_groups)
    return price_measures_from_min(df)


def price_measures_from_min(df: DataFrame) -> DataFrame:
    """The three price measures from each line's ``__group_min``, the
    cheapest sale of its group (dropped from the result)."""
    price = round_cents("__group_min")
    df = df.withColumn("potential_selling_price", price)
    df = df.withColumn("potential_delivery_charges", F.col("sales") - F.col("potential_selling_price"))
    qty = F.when(
        F.col("potential_selling_price") != 0,
        F.ceil(F.col("sales") / F.col("potential_selling_price")).cast("double"),
    )
    return df.withColumn("potential_quantities", qty).drop("__group_min")


def silver_lines(bronze: DataFrame) -> DataFrame:
    """Rules 1 to 6 in silver's shape, without the price measures: one row
    per (order ID, product ID) with the postal code as text and the bronze
    stamp kept."""
    lines = cleaned_lines(bronze).drop("row_id")
    if "landed_at" in lines.columns:
        lines = lines.drop("landed_at")
    lines = lines.withColumn("postal_code", postal_code_text("postal_code"))
    if BRONZE_STAMP not in lines.columns:
        lines = lines.withColumn(BRONZE_STAMP, F.lit(None).cast("timestamp_ntz"))
    return lines


def finish_silver(lines: DataFrame, at: datetime, broadcast_groups: bool) -> DataFrame:
    """Rule 7 and the silver stamp over :func:`silver_lines` output."""
    df = add_price_measures(lines, broadcast_groups)
    df = df.withColumn("data_ingestion_timestamp_silver", stamp_literal(at))
    return df.select(*SILVER_COLUMNS)


def build_silver(
    bronze: DataFrame,
    at: datetime | None = None,
    max_broadcast_groups: int = MOST_BROADCAST_GROUPS,
) -> DataFrame:
    """Silver order lines from bronze rows (lazy; nothing is written).

    ``bronze`` has the 18 source columns and the bronze stamp, and may carry
    ``landed_at`` for rows that arrived in later delta files.  The per-group
    price table is broadcast when the input has at most
    ``max_broadcast_groups`` (category, sub-category) pairs, which is checked
    on the input's two key columns only.

    The price table and the lines it is joined to come from the same shuffle of
    rule 6, which Spark runs once, so no copy of the lines is written in between.
    """
    at = at or datetime.now()
    small = distinct_at_most(bronze, PRICE_GROUP, max_broadcast_groups)
    return finish_silver(silver_lines(bronze), at, small)


def write_silver(
    wh: Warehouse,
    bronze: DataFrame,
    at: datetime | None = None,
    max_broadcast_groups: int = MOST_BROADCAST_GROUPS,
) -> DataFrame:
    """Build silver from bronze and replace the silver table; returns it."""
    return wh.replace(build_silver(bronze, at, max_broadcast_groups), "silver", "order_lines")
