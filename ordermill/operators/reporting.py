"""Business reports over silver and the gold star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def monthly_category_sales(silver: DataFrame) -> DataFrame:
    """Orders, lines and sales per order month, category and sub-category."""
    month = F.trunc("order_date", "month").alias("order_month")
    return silver.groupBy(month, "category", "sub_category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )


def customer_order_summary(silver: DataFrame) -> DataFrame:
    """Per customer: orders, lines, total sales, first and last order dates."""
    return silver.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def ship_delay_by_mode(silver: DataFrame) -> DataFrame:
    """Per ship mode: lines, dated lines, mean and longest delay in days, and
    lines shipped before they were ordered."""
    delay = F.datediff("ship_date", "order_date")
    return silver.withColumn("__d", delay).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("__d").alias("dated_lines"),
        F.avg("__d").alias("avg_delay_days"),
        F.max("__d").cast("int").alias("max_delay_days"),
        F.count_if(F.col("__d") < 0).cast("long").alias("early_lines"),
    )


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct customers per order
    year and region."""
    return silver.groupBy(F.year("order_date").alias("order_year"), "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def star_lines(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with their order year, region, customer segment and ship mode
    looked up in the dimensions (a NULL key gives NULL attributes)."""
    date = dims["date"].select(F.col("dim_date_key").alias("dim_order_date_key"), F.year("dates").alias("order_year"))
    loc = dims["location"].select("dim_location_key", "region")
    cust = dims["customer"].select("dim_customer_key", "customer_segment")
    ship = dims["shipment"].select("dim_shipment_key", "ship_mode")
    df = fact.join(date, "dim_order_date_key", "left")
    df = df.join(loc, "dim_location_key", "left")
    df = df.join(cust, "dim_customer_key", "left")
    return df.join(ship, "dim_shipment_key", "left")


def region_segment_sales(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Star query: lines and sales by order year, region, segment and ship mode."""
    lines = star_lines(fact, dims)
    return lines.groupBy("order_year", "region", "customer_segment", "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("sales"),
    )


def fact_reconciliation(silver: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order year: silver and fact line counts and sales totals, and
    whether they agree (counts equal, sums within 1e-9 relative)."""
    s = silver.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("silver_lines"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("silver_sales")
    )
    dates = dim_date.select(F.col("dim_date_key").alias("dim_order_date_key"), F.year("dates").alias("order_year"))
    f = fact.join(dates, "dim_order_date_key", "left").groupBy("order_year").agg(
        F.count(F.lit(1)).alias("fact_lines"), F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("fact_sales")
    )
    f = f.withColumnRenamed("order_year", "__fy")
    both = s.join(f, s["order_year"].eqNullSafe(f["__fy"]), "full").select(
        F.coalesce("order_year", "__fy").alias("order_year"),
        F.coalesce("silver_lines", F.lit(0)).cast("long").alias("silver_lines"),
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
        F.coalesce("silver_sales", F.lit(0.0)).alias("silver_sales"),
        F.coalesce("fact_sales", F.lit(0.0)).alias("fact_sales"),
    )
    tol = F.lit(1e-9) * F.greatest(F.abs("silver_sales"), F.abs("fact_sales"))
    agrees = (F.col("silver_lines") == F.col("fact_lines")) & (F.abs(F.col("silver_sales") - F.col("fact_sales")) <= tol)
    return both.withColumn("agrees", agrees)
