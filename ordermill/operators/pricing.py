"""Price analysis: sale extremes per product and city, and per-line measures
against the cheapest sale of the line's sub-category.

The sub-category extremes are always a grouped aggregation joined back to the
rows (see :mod:`ordermill.operators.joins`); ``broadcast`` tells whether the
per-group table may be broadcast, which callers decide with a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import round_cents
from ordermill.operators.joins import with_group_stats
from ordermill.schemas import PRICE_GROUP

PRODUCT_CITY = ["category", "sub_category", "product_name", "city"]


def group_min_max(df: DataFrame, keys=PRODUCT_CITY, col: str = "sales", max_name: str = "m_sales", min_name: str = "min_sales") -> DataFrame:
    """Largest and smallest non-NULL ``col`` per group (NULL equal to NULL)."""
    return df.groupBy(*keys).agg(F.max(col).alias(max_name), F.min(col).alias(min_name))


def top_groups(df: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` (category, sub-category, product name, city) groups by
    product name, city, category and sub-category (NULL first), with the
    group's highest and lowest sale and a 1-based ``position``."""
    grouped = group_min_max(df, PRODUCT_CITY, "sales", "Max_Sales", "Min_Sales")
    order = [F.col(c).asc_nulls_first() for c in ["product_name", "city", "category", "sub_category"]]
    top = grouped.orderBy(*order).limit(k)
    # At most k rows: numbering them in one partition is bounded.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", *PRODUCT_CITY, "Max_Sales", "Min_Sales")


def delivery_charge_rounded(lines: DataFrame, broadcast: bool) -> DataFrame:
    """Per line: excess of its sale over the sub-category's cheapest sale,
    rounded to cents."""
    df = with_group_stats(lines, PRICE_GROUP, {"__m": F.min("sales")}, broadcast)
    return df.select(
        "order_id", "product_id", *PRODUCT_CITY, "sales",
        round_cents(F.col("sales") - F.col("__m")).alias("potential_delivery_charge"),
    )


def quantity_floor(lines: DataFrame, broadcast: bool) -> DataFrame:
    """Per line: whole units of the sub-category's cheapest sale that fit in its
    sale (floor of the double ratio; NULL when the minimum is 0 or NULL)."""
    df = with_group_stats(lines, PRICE_GROUP, {"__m": F.min("sales")}, broadcast)
    qty = F.when(F.col("__m") != 0, F.floor(F.col("sales") / F.col("__m")).cast("double"))
    return df.select("order_id", "product_id", *PRODUCT_CITY, "sales", qty.alias("potential_quantity"))


def subcategory_sales_spread(rows: DataFrame, broadcast: bool) -> DataFrame:
    """Per row: its sub-category's highest and lowest sale and the row's
    unrounded excess over the lowest (``delievery_charges``, the historical
    column name)."""
    df = with_group_stats(rows, PRICE_GROUP, {"max_sales": F.max("sales"), "min_sales": F.min("sales")}, broadcast)
    return df.select(
        *PRODUCT_CITY, "max_sales", "min_sales",
        (F.col("sales") - F.col("min_sales")).alias("delievery_charges"),
    )


def rows_at_group_min(spread: DataFrame) -> DataFrame:
    """Rows of :func:`subcategory_sales_spread` that are their group's cheapest
    sale, ties and repeats included."""
    return spread.filter(F.col("delievery_charges") == 0)


def quantity_nearest(rows: DataFrame, broadcast: bool) -> DataFrame:
    """Per row: sales over the sub-category's cheapest sale, first written with
    15 significant digits and then rounded half away from zero to a whole
    number, so 2.4999999999999996 becomes 3."""
    df = with_group_stats(rows, PRICE_GROUP, {"max_sales": F.max("sales"), "min_sales": F.min("sales")}, broadcast)
    ratio = F.when(F.col("min_sales") != 0, F.col("sales") / F.col("min_sales"))
    qty = F.format_string("%.14e", ratio).try_cast("decimal(38,0)")
    return df.select(*PRODUCT_CITY, "max_sales", "min_sales", F.when(ratio.isNotNull(), qty).alias("quantity"))


def subcategory_price_summary(silver: DataFrame) -> DataFrame:
    """Per (category, sub-category) of silver: lines, sales total and range,
    the implied unit price and lines without an implied quantity."""
    return silver.groupBy(*PRICE_GROUP).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.max("potential_selling_price").alias("potential_selling_price"),
        F.count_if(F.col("potential_quantities").isNull()).cast("long").alias("lines_without_quantity"),
    )


def approx_sales_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile sale per sub-category.

    ``percentile_approx`` guarantees a rank error of at most 1/accuracy of the
    group size; the default keeps it well inside 1%.
    """
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    out = silver.groupBy(*PRICE_GROUP).agg(F.count("sales").alias("n"), q.alias("__q"))
    return out.select(
        *PRICE_GROUP, "n",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )
