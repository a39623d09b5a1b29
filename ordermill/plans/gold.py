"""Silver to gold: the product view and upsert, the star schema load, the
customer upsert and the day-by-day product replay.

Every gold write is staged first and published only after its checks pass,
so a failed load leaves the published tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import unix_date_utc
from ordermill.operators import dimensional as dim
from ordermill.operators.cleaning import stamp_literal
from ordermill.operators.keys import assign_positions, sort_columns, staged
from ordermill.operators.quality import dimension_violations, product_constraint_violations
from ordermill.plans.silver import cleaned_lines
from ordermill.schemas import BRONZE_STAMP, GOLD_RULES, PRODUCT_ATTRS, PRODUCT_MAX_LENGTHS, SOURCE_COLUMNS
from ordermill.sources.warehouse import Warehouse

# The product view: distinct products of silver, numbered in order of their ID.
# It is evaluated whenever it is read, so it always numbers the current silver.
# Products are numbered within shelves, which share the start of the ID; the
# products on the shelves before are added.
PRODUCT_VIEW_SQL = """
WITH product AS (
    SELECT left(product_id, 10) AS shelf, product_id, product_name, category, sub_category
    FROM {silver}
    GROUP BY ALL
),
shelf_start AS (
    SELECT shelf AS at, sum(count(*)) OVER (ORDER BY shelf NULLS LAST) - count(*) AS products_before
    FROM product
    GROUP BY shelf
)
SELECT product_id, product_name, category, sub_category,
       CAST(products_before + rank() OVER (
           PARTITION BY shelf ORDER BY product_id, product_name, category, sub_category
       ) AS INT) AS dim_product_key
FROM product JOIN shelf_start ON shelf <=> at
"""


class LoadRejected(RuntimeError):
    """A gold load was refused by its checks; nothing was published."""


def publish_product_view(wh: Warehouse) -> DataFrame:
    """Create or replace ``gold.dim_product_view`` over the silver table."""
    return wh.publish_view("gold", "dim_product_view", PRODUCT_VIEW_SQL.format(silver=wh.name("silver", "order_lines")))


def check_products(wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Write the product rule violations of ``candidates`` to
    ``gold.dim_product_violations`` and return them; raise when there are any."""
    violations = wh.replace(product_constraint_violations(candidates), "gold", "dim_product_violations")
    if violations.limit(1).count() > 0:
        raise LoadRejected("product dimension checks failed; see gold.dim_product_violations")
    return violations


def check_members(wh: Warehouse, members: dict[str, DataFrame]) -> DataFrame:
    """Write what ``members`` (dimension table to rows) would break in any
    dimension to ``gold.star_violations`` and return it; raise when there is any."""
    violations = wh.replace(dimension_violations(members), "gold", "star_violations")
    if not violations.isEmpty():
        raise LoadRejected("dimension checks failed; see gold.star_violations")
    return violations


def seed_table(wh: Warehouse, layer: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace a table with given rows (used to start from an existing state)."""
    return wh.replace(rows, layer, table)


def upsert_products(wh: Warehouse, key_mode: str = "stable") -> DataFrame:
    """Merge silver's distinct products into ``gold.dim_product``.

    ``key_mode="stable"`` numbers new products from the current maximum key;
    ``"source"`` gives them their number in the product view, which may repeat
    an existing key.  Matched rows keep their key and take silver's
    attributes.  Nothing is written if a product ID has two tuples or a text
    is too long.
    """
    if key_mode not in ("stable", "source"):
        raise ValueError(f"unknown key_mode {key_mode!r}")
    silver = wh.read("silver", "order_lines")
    publish_product_view(wh)
    candidates = staged(dim.product_candidates(silver))
    check_products(wh, candidates)
    current = wh.read("gold", "dim_product")
    new_keys = dim.view_numbering(candidates) if key_mode == "source" else None
    merged = dim.scd1_upsert(current, candidates, "product_id", PRODUCT_ATTRS, "dim_product_key", "long", new_keys)
    return wh.replace(merged, "gold", "dim_product")


def write_dimension(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Replace one gold dimension, after checking its rows as they were written."""
    def check(written: dict) -> None:
        if table in GOLD_RULES:
            check_members(wh, {table: written["gold", table]})

    return wh.replace_together({("gold", table): rows}, check)["gold", table]


def check_fact(fact: DataFrame, silver: DataFrame) -> None:
    """Raise unless the fact has one row for each row of silver."""
    fact_rows, silver_rows = fact.count(), silver.count()
    if fact_rows != silver_rows:
        raise LoadRejected(f"fact has {fact_rows} rows but silver has {silver_rows}; not published")


def publish_star(wh: Warehouse, silver: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace the six dimensions, given by table name, and the sales fact, all at
    once or not at all; returns the fact and the dimensions.  The fact must have
    one row for each row of ``silver``."""
    def by_name(written: dict) -> dict[str, DataFrame]:
        return {table.removeprefix("dim_"): written["gold", table] for table in dims}

    def check(written: dict) -> None:
        check_fact(written["gold", "fact_sales"], silver)

    tables = {("gold", table): rows for table, rows in dims.items()}
    tables["gold", "fact_sales"] = lambda written: dim.fact_sales(silver, by_name(written))
    written = wh.replace_together(tables, check)
    return written["gold", "fact_sales"], by_name(written)


def load_star(wh: Warehouse) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All six dimensions and the fact from the silver table.  The product
    dimension is brought up to date; the others are numbered anew."""
    silver = wh.read("silver", "order_lines")
    members = {table: staged(rows) for table, rows in dim.star_members(silver).items()}
    products = staged(dim.product_candidates(silver))
    check_members(wh, {t: rows for t, rows in members.items() if t in GOLD_RULES} | {"dim_product": products})
    publish_product_view(wh)
    dims = {table: dim.keyed(rows, *dim.MEMBER_KEYS[table]) for table, rows in members.items() if table != "dim_product"}
    current = wh.read("gold", "dim_product")
    dims["dim_product"] = dim.scd1_upsert(current, products, "product_id", PRODUCT_ATTRS, "dim_product_key", "long")
    return publish_star(wh, silver, dims)


def refresh_star(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Bring the published star up to date with ``silver``; returns the new fact.

    Known members keep their keys, new ones get the next ones, and customers and
    products take the attributes of their latest line.  An attribute too long for
    its column is set aside in ``gold.star_quarantine``: the member keeps the value
    it had.  The seven tables of the star change together; after a failure all are as
    before, and a second run with the same silver changes nothing.
    """
    dims, fitting, set_aside = {}, {}, []
    for table, rows in dim.star_members(silver).items():
        rows = staged(rows)
        natural, surrogate, key_type = dim.MEMBER_KEYS[table]
        most = GOLD_RULES.get(table, (None, {}))[1]
        limits = {a: most[a] for a in rows.columns if a not in natural}
        if most:
            fitting[table] = rows.select(*natural, *[F.left(a, F.lit(n)).alias(a) for a, n in limits.items()])
            set_aside.append(dim.too_long_values(rows, table, natural[0], limits))
        dims[table] = dim.refreshed(wh.read("gold", table), rows, natural, limits, surrogate, key_type)
    check_members(wh, fitting)
    wh.replace(reduce(DataFrame.unionByName, set_aside), "gold", "star_quarantine")
    return publish_star(wh, silver, dims)[0]


def repair_product_keys(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Give every product row a surrogate key of its own and point the fact, which must
    belong to ``silver``, to the new keys.

    Both tables change together or not at all.  Returns one row for each product row:
    product_id, old_product_key, dim_product_key and fact_lines, the fact rows that now
    carry its key.  A second repair changes nothing.
    """
    products = staged(dim.with_own_keys(wh.read("gold", "dim_product"), "product_id", "dim_product_key"))
    others = {t.removeprefix("dim_"): wh.read("gold", t) for t in dim.MEMBER_KEYS if t != "dim_product"}

    def check(written: dict) -> None:
        keys = written["gold", "dim_product"].groupBy("dim_product_key").count()
        if not keys.where("count > 1").isEmpty():
            raise LoadRejected("a product key still occurs twice; not published")
        check_fact(written["gold", "fact_sales"], silver)

    written = wh.replace_together({
        ("gold", "dim_product"): products.drop("old_key"),
        ("gold", "fact_sales"): lambda done: dim.fact_sales(silver, others | {"product": done["gold", "dim_product"]}),
    }, check)
    lines = written["gold", "fact_sales"].groupBy("dim_product_key").agg(F.count(F.lit(1)).alias("fact_lines"))
    return products.join(lines, "dim_product_key", "left").select(
        "product_id", F.col("old_key").cast("long").alias("old_product_key"), F.col("dim_product_key").cast("long"),
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
    )


def upsert_customers(current: DataFrame, merged_silver: DataFrame) -> DataFrame:
    """Type-1 upsert of the latest name and segment of every customer of
    ``merged_silver`` into a customer dimension."""
    source = staged(dim.latest_customer_rows(merged_silver))
    return dim.scd1_upsert(
        current, source, "customer_id", ["customer_name", "customer_segment"], "dim_customer_key", "int"
    )


def replay_product_days(initial: DataFrame, feed_rows: DataFrame, at=None) -> tuple[DataFrame, DataFrame]:
    """The product dimension after one upsert per landing day, in day order.

    Each day's rows go through the silver cleaning rules (1 to 6) on their
    own; a day whose products break the dimension's rules is rejected and
    changes nothing.  The sequence is evaluated in one pass: a product's final
    attributes are those of the last accepted day that carries it, and a new
    product's key is the starting maximum plus its position in (first
    accepted day, product ID) order, which is exactly where the day-by-day
    upserts would have numbered it.

    Returns the final dimension and one row per day with its outcome.
    """
    day = unix_date_utc("landed_at")
    rows = feed_rows.select(*SOURCE_COLUMNS, day.alias("__day"))
    rows = rows.withColumn(BRONZE_STAMP, stamp_literal(at) if at else F.current_timestamp().cast("timestamp_ntz"))
    lines = cleaned_lines(rows, extra_keys=["__day"])
    candidates = staged(lines.select("__day", *dim.PRODUCT_TUPLE).distinct())
    bad = rejected_days(candidates)
    days = rows.select("__day").distinct()
    outcomes = days.join(bad.withColumn("__bad", F.lit(True)), "__day", "left").select(
        F.col("__day").alias("landing_day"),
        F.when(F.col("__bad"), "rejected").otherwise("loaded").alias("outcome"),
    )
    accepted = candidates.join(bad, "__day", "left_anti")
    latest = accepted.groupBy("product_id").agg(
        F.max(F.struct("__day", *PRODUCT_ATTRS)).alias("__l"), F.min("__day").alias("__first")
    ).select("product_id", "__first", *[F.col(f"__l.{a}").alias(a) for a in PRODUCT_ATTRS])
    renamed = latest.select(F.col("product_id").alias("__k"), *[F.col(a).alias(f"__n_{a}") for a in PRODUCT_ATTRS], F.lit(True).alias("__hit"))
    joined = initial.join(renamed, initial["product_id"].eqNullSafe(renamed["__k"]), "left")
    updated = joined.select(
        "product_id",
        *[F.when(F.col("__hit"), F.col(f"__n_{a}")).otherwise(F.col(a)).alias(a) for a in PRODUCT_ATTRS],
        F.col("dim_product_key").cast("long"),
    )
    fresh = latest.join(initial.select(F.col("product_id").alias("__k")).distinct(), latest["product_id"].eqNullSafe(F.col("__k")), "left_anti")
    top = initial.agg(F.max("dim_product_key").alias("m")).first()["m"]
    added = assign_positions(fresh, sort_columns(["__first", "product_id"]), "dim_product_key", int(top or 0))
    added = added.select("product_id", *PRODUCT_ATTRS, F.col("dim_product_key").cast("long"))
    return updated.unionByName(added), outcomes


def rejected_days(candidates: DataFrame) -> DataFrame:
    """Landing days whose candidate products break the dimension's rules."""
    dup_days = (
        candidates.filter(F.col("product_id").isNotNull())
        .groupBy("__day", "product_id").agg(F.count(F.lit(1)).alias("__n"))
        .filter("__n > 1").select("__day")
    )
    too_long = F.lit(False)
    for c, n in PRODUCT_MAX_LENGTHS.items():
        too_long = too_long | (F.length(c) > n)
    long_ = candidates.filter(too_long).select("__day")
    return dup_days.unionByName(long_).distinct()
