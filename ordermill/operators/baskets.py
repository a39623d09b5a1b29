"""Products bought together, customers who return, and places that agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.keys import staged

PLACE = ["city", "state", "region"]


def product_pairs(lines: DataFrame, task_products: int = 500) -> DataFrame:
    """Pairs of products that share an order, and how far that exceeds chance:
    product_a, product_b, pair_orders, a_orders, b_orders and lift.

    Lines without an order or product ID are left out.  The products of an order
    are dealt into parts of about ``task_products``, and every two parts meet on
    their own, so a very large order is spread over many tasks.  Pairs are counted
    before they are shuffled, so a product in every tenth order does not pile up.
    """
    bought = staged(lines.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct())
    orders = staged(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    n = bought.select("order_id").distinct().count()
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / task_products).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        bought.join(sizes, "order_id", "left")
        .withColumn("part", F.pmod(F.xxhash64("product_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "product_id")
    )
    meeting = ["order_id", "low", "high"]
    left = dealt.select(*meeting, F.col("product_id").alias("product_a"), F.col("part").alias("part_a"))
    right = dealt.select(*meeting, F.col("product_id").alias("product_b"), F.col("part").alias("part_b"))
    # Products of one part meet where that part meets itself.
    once = (F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b"))
    pairs = left.join(right, meeting).where((F.col("product_a") < F.col("product_b")) & once)
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    for side in ("a", "b"):
        own = orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"{side}_orders"))
        counted = counted.join(own, f"product_{side}")
    lift = F.col("pair_orders").cast("double") * F.lit(float(n)) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return counted.select("product_a", "product_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order again
    in each later month: cohort_month, month_number, cohort_size, active_customers,
    orders, sales and retention.  Lines without a customer or date are left out."""
    dated = lines.where("customer_id is not null and order_date is not null")
    # A customer with very many lines is reduced to months and orders first.
    monthly = staged(
        dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month"), "order_id").agg(F.sum("sales").alias("sales"))
    )
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(
        F.countDistinct("customer_id").alias("active_customers"), F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )
    later = F.months_between("month", "cohort_month").cast("int")
    return active.join(sizes, "cohort_month").select(
        "cohort_month", later.alias("month_number"), "cohort_size", "active_customers", "orders", "sales",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def recovered_postal_codes(silver: DataFrame, missing: str = "N/A") -> DataFrame:
    """``silver`` with ``known_codes`` and ``recovered_code`` for lines without a
    postal code: how many codes other lines of the same city, state and region have,
    and that code if it is the only one.  Both are NULL on all other lines."""
    codes = silver.where(F.col("postal_code") != missing).dropna(subset=PLACE).groupBy(*PLACE).agg(
        F.countDistinct("postal_code").alias("__codes"), F.max("postal_code").alias("__code")
    )
    lacks = F.col("postal_code") == missing
    known = F.coalesce("__codes", F.lit(0))
    return silver.join(codes, PLACE, "left").select(
        *[silver[c] for c in silver.columns],
        F.when(lacks, known).alias("known_codes"),
        F.when(lacks & (known == 1), F.col("__code")).alias("recovered_code"),
    )
