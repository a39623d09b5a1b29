"""Gold star schema: dimensions with surrogate keys, the sales fact, and
type-1 (overwrite in place) upserts of an existing dimension.

Natural keys are matched NULL-safely throughout.  New surrogate keys are
positions in natural-key order (binary string order, NULL last) computed by
:func:`ordermill.operators.keys.assign_positions`, never by a single-task
window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import null_safe_join
from ordermill.operators.keys import assign_positions, sort_columns
from ordermill.schemas import GOLD_RULES, PRODUCT_ATTRS

PRODUCT_TUPLE = ["product_id"] + PRODUCT_ATTRS


# -- dimensions built from silver --------------------------------------------

def keyed(df: DataFrame, natural: Sequence[str], key_name: str, key_type: str = "int", offset: int = 0) -> DataFrame:
    """Number the rows of ``df`` by ``natural`` ascending, NULL last, from
    ``offset + 1``; remaining columns break ties."""
    rest = [c for c in df.columns if c not in natural]
    order = sort_columns(list(natural) + rest)
    out = assign_positions(df, order, key_name, offset)
    return out.withColumn(key_name, F.col(key_name).cast(key_type))


def dim_orders(silver: DataFrame) -> DataFrame:
    """One keyed row per distinct order ID."""
    return keyed(silver.select("order_id").distinct(), ["order_id"], "dim_order_key")


def location_rows(silver: DataFrame) -> DataFrame:
    """Silver's place columns with the postal code as an integer ('N/A' is NULL)."""
    return silver.select(
        "country", "region", "state", "city", F.col("postal_code").try_cast("int").alias("postal_code")
    )


LOCATION_KEY = ["country", "region", "state", "city", "postal_code"]


def dim_location(silver: DataFrame) -> DataFrame:
    """One keyed row per distinct (country, region, state, city, postal code)."""
    return keyed(location_rows(silver).distinct(), LOCATION_KEY, "dim_location_key")


def dim_shipment(silver: DataFrame) -> DataFrame:
    """One keyed row per distinct ship mode."""
    return keyed(silver.select("ship_mode").distinct(), ["ship_mode"], "dim_shipment_key")


def latest_customer_rows(silver: DataFrame) -> DataFrame:
    """Per customer ID: name and segment of the latest line (order date NULL
    lowest, then order ID, then product ID)."""
    best = silver.groupBy("customer_id").agg(
        F.max(F.struct("order_date", "order_id", "product_id", "customer_name", "segment")).alias("__b")
    )
    return best.select("customer_id", F.col("__b.customer_name").alias("customer_name"), F.col("__b.segment").alias("customer_segment"))


def dim_customer(silver: DataFrame) -> DataFrame:
    """One keyed row per customer ID with the latest name and segment."""
    return keyed(latest_customer_rows(silver), ["customer_id"], "dim_customer_key")


def date_rows(silver: DataFrame) -> DataFrame:
    """The dates seen as an order or ship date."""
    dates = silver.select(F.explode(F.array("order_date", "ship_date")).alias("dates"))
    return dates.filter(F.col("dates").isNotNull()).distinct()


def dim_date(silver: DataFrame) -> DataFrame:
    """One keyed row per date seen as an order or ship date."""
    return keyed(date_rows(silver), ["dates"], "dim_date_key")


def latest_product_rows(silver: DataFrame) -> DataFrame:
    """Per product ID: name and classification of the latest line, chosen as for
    customers."""
    best = silver.groupBy("product_id").agg(F.max(F.struct("order_date", "order_id", *PRODUCT_ATTRS)).alias("__b"))
    return best.select("product_id", *[F.col(f"__b.{a}").alias(a) for a in PRODUCT_ATTRS])


# Natural key, surrogate key and its type of each dimension.
MEMBER_KEYS = {
    "dim_orders": (["order_id"], "dim_order_key", "int"),
    "dim_location": (LOCATION_KEY, "dim_location_key", "int"),
    "dim_shipment": (["ship_mode"], "dim_shipment_key", "int"),
    "dim_customer": (["customer_id"], "dim_customer_key", "int"),
    "dim_date": (["dates"], "dim_date_key", "int"),
    "dim_product": (["product_id"], "dim_product_key", "long"),
}


def star_members(silver: DataFrame) -> dict[str, DataFrame]:
    """The members, still without keys, that silver brings to each dimension: one
    row for each natural key."""
    return {
        "dim_orders": silver.select("order_id").distinct(),
        "dim_location": location_rows(silver).distinct(),
        "dim_shipment": silver.select("ship_mode").distinct(),
        "dim_customer": latest_customer_rows(silver),
        "dim_date": date_rows(silver),
        "dim_product": latest_product_rows(silver),
    }


def dimension_candidates(silver: DataFrame) -> dict[str, DataFrame]:
    """The rows that the dimensions with declared rules are checked for; products
    with all the names that silver has for them."""
    members = star_members(silver) | {"dim_product": product_candidates(silver)}
    return {table: rows for table, rows in members.items() if table in GOLD_RULES}


def too_long_values(rows: DataFrame, table: str, member: str, limits: dict[str, int]) -> DataFrame:
    """Values of ``rows`` with more characters than their column may have: table_name,
    member (its ID), column_name and value."""
    cells = [F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, n in limits.items()]
    none = F.lit(None).cast("struct<column_name: string, value: string>")
    found = rows.select(F.lit(table).alias("table_name"), F.col(member).alias("member"), F.explode(F.array(none, *cells)).alias("cell"))
    return found.where("cell is not null").select("table_name", "member", "cell.*")


def refreshed(
    current: DataFrame, members: DataFrame, natural: Sequence[str], limits: dict[str, int], surrogate: str, key_type: str
) -> DataFrame:
    """``current`` with new and changed ``members`` (one row per ``natural`` key).

    Every current row stays and keeps its surrogate key.  The columns of ``limits``
    take the members' values, NULL included, unless those are longer than the limit.
    New members are numbered from the greatest key on, in order of their natural key.
    """
    fits = [F.coalesce(F.char_length(a) <= n, F.lit(True)).alias(f"__fits_{a}") for a, n in limits.items()]
    source = members.select(*natural, *[F.col(a).alias(f"__new_{a}") for a in limits], *fits, F.lit(True).alias("__known"))
    joined = null_safe_join(current, source, natural)
    updated = joined.select(
        *natural,
        *[F.when(F.col("__known") & F.col(f"__fits_{a}"), F.col(f"__new_{a}")).otherwise(F.col(a)).alias(a) for a in limits],
        F.col(surrogate).cast(key_type).alias(surrogate),
    )
    fresh = null_safe_join(members, current.select(*natural).distinct(), natural, "left_anti")
    values = [F.when(F.char_length(a) <= n, F.col(a)).alias(a) for a, n in limits.items()]
    top = current.agg(F.max(surrogate)).first()[0]
    return updated.unionByName(keyed(fresh.select(*natural, *values), natural, surrogate, key_type, int(top or 0)))


def fact_sales(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per silver line with seven dimension keys and four measures.

    ``dims`` holds the dimension frames (orders, location, shipment, customer,
    date, product).  Where a dimension has several rows for one natural key,
    such as products without an ID, the smallest surrogate key counts, so a
    line never multiplies.

    The small dimensions come first and the largest, the orders, last: by the time
    lines are shuffled for a join, most of their texts have become keys.
    """
    df = silver.withColumn("__postal", F.col("postal_code").try_cast("int"))

    def look(frame, dim_name, left_keys, right_keys, key_col, alias):
        names = [f"__{alias}{i}" for i in range(len(right_keys))]
        d = dims[dim_name].groupBy(*[F.col(r).alias(n) for r, n in zip(right_keys, names)]).agg(F.min(key_col).alias(alias))
        cond = None
        for lk, n in zip(left_keys, names):
            c = frame[lk].eqNullSafe(d[n])
            cond = c if cond is None else cond & c
        return frame.join(d, cond, "left").drop(*names)

    # A NULL date gives a NULL key: dates are matched with plain equality.
    for src, alias in (("order_date", "dim_order_date_key"), ("ship_date", "dim_shipment_date_key")):
        d = dims["date"].select(F.col("dates").alias(f"__{alias}"), F.col("dim_date_key").alias(alias))
        df = df.join(d, df[src] == d[f"__{alias}"], "left").drop(f"__{alias}")
    df = look(df, "location", ["country", "region", "state", "city", "__postal"], LOCATION_KEY, "dim_location_key", "dim_location_key")
    df = look(df, "shipment", ["ship_mode"], ["ship_mode"], "dim_shipment_key", "dim_shipment_key")
    df = look(df, "customer", ["customer_id"], ["customer_id"], "dim_customer_key", "dim_customer_key")
    df = look(df, "product", ["product_id"], ["product_id"], "dim_product_key", "dim_product_key")
    df = look(df, "orders", ["order_id"], ["order_id"], "dim_order_key", "dim_order_key")
    return df.select(
        F.col("dim_order_key").cast("int"),
        F.col("dim_order_date_key").cast("int"),
        F.col("dim_location_key").cast("int"),
        F.col("dim_shipment_key").cast("int"),
        F.col("dim_shipment_date_key").cast("int"),
        F.col("dim_customer_key").cast("int"),
        F.col("dim_product_key").cast("long"),
        F.col("sales").alias("sales_amount"),
        "potential_delivery_charges",
        "potential_selling_price",
        F.col("potential_quantities").cast("int").alias("potential_quantities"),
    )


# -- upserts ---------------------------------------------------------------

def product_candidates(silver: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category) of silver."""
    return silver.select(*PRODUCT_TUPLE).distinct()


def one_per_key(source: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One source row per key.  Non-NULL keys are unique after validation;
    several NULL-key rows are reduced to the greatest, so a match never
    multiplies the target's rows."""
    best = source.groupBy(key).agg(F.max(F.struct(*attrs)).alias("__s"))
    return best.select(key, *[F.col(f"__s.{a}").alias(a) for a in attrs])


def scd1_upsert(
    current: DataFrame,
    source: DataFrame,
    key: str,
    attrs: Sequence[str],
    surrogate: str,
    key_type: str = "long",
    new_keys: DataFrame | None = None,
) -> DataFrame:
    """Type-1 upsert of ``source`` into ``current``.

    Every current row stays and keeps its surrogate key; a row whose key
    matches a source row (NULL matches NULL) takes the source's ``attrs``,
    NULL included.  Source keys absent from ``current`` become new rows, keyed
    by ``max(current key) + position`` in key order (NULL last), unless
    ``new_keys`` (key, surrogate) supplies their keys, of which the smallest
    counts.
    """
    src = one_per_key(source, key, attrs)
    renamed = src.select(F.col(key).alias("__k"), *[F.col(a).alias(f"__n_{a}") for a in attrs], F.lit(True).alias("__hit"))
    joined = current.join(renamed, current[key].eqNullSafe(renamed["__k"]), "left")
    updated = joined.select(
        key,
        *[F.when(F.col("__hit"), F.col(f"__n_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.col(surrogate).cast(key_type).alias(surrogate),
    )
    fresh = src.join(current.select(F.col(key).alias("__k")).distinct(), src[key].eqNullSafe(F.col("__k")), "left_anti")
    if new_keys is not None:
        one_key = new_keys.groupBy(key).agg(F.min(surrogate).alias(surrogate))
        added = null_safe_join(fresh, one_key, [key], "left")
    else:
        top = current.agg(F.max(surrogate).alias("m")).first()["m"]
        added = keyed(fresh, [key], surrogate, key_type, int(top or 0))
    return updated.unionByName(added.select(key, *attrs, F.col(surrogate).cast(key_type).alias(surrogate)))


def product_changes(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """What an upsert of ``candidates`` would do to each non-NULL product:
    'insert', 'update', 'unchanged' or 'absent'.  If ``current`` has several
    rows for a product, the one with the smallest surrogate key counts, then
    the one with the greatest attributes."""
    best = current.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max(F.struct((-F.col("dim_product_key")).alias("__low"), "dim_product_key", *PRODUCT_ATTRS)).alias("__b")
    )
    old = best.select(
        F.col("product_id").alias("__oid"), F.col("__b.dim_product_key").alias("dim_product_key"),
        *[F.col(f"__b.{a}").alias(f"old_{a}") for a in PRODUCT_ATTRS], F.lit(True).alias("__in_old"),
    )
    new = one_per_key(candidates.filter(F.col("product_id").isNotNull()), "product_id", PRODUCT_ATTRS).select(
        F.col("product_id").alias("__nid"), *[F.col(a).alias(f"new_{a}") for a in PRODUCT_ATTRS], F.lit(True).alias("__in_new"),
    )
    both = old.join(new, old["__oid"] == new["__nid"], "full")
    same = F.lit(True)
    for a in PRODUCT_ATTRS:
        same = same & F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}"))
    change = (
        F.when(F.col("__in_old").isNull(), "insert")
        .when(F.col("__in_new").isNull(), "absent")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return both.select(
        F.coalesce("__oid", "__nid").alias("product_id"),
        change.alias("change_type"),
        F.col("dim_product_key").cast("long"),
        "old_product_name", "new_product_name",
        "old_category", "new_category",
        "old_sub_category", "new_sub_category",
    )


def key_collisions(dim: DataFrame, surrogate: str = "dim_product_key") -> DataFrame:
    """Rows whose surrogate key is carried by two or more rows."""
    counted = dim.withColumn("key_count", F.count(F.lit(1)).over(Window.partitionBy(surrogate)))
    return counted.filter("key_count > 1").select(surrogate, "product_id", "product_name", F.col("key_count").cast("long"))


def with_own_keys(members: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """``members`` with a surrogate key that no other row has, and the one they had as
    ``old_key``.

    Of the rows that share a key, the one with the smallest ``natural`` key (NULL last)
    keeps it.  The others, and rows without a key, get the next ones after the
    greatest, in order of the old key and then ``natural``.
    """
    rest = [c for c in members.columns if c not in (surrogate, natural)]
    placed = assign_positions(members, sort_columns([surrogate, natural, *rest]), "__place")
    firsts = placed.groupBy(F.col(surrogate).alias("old_key")).agg(F.min("__place").alias("__first"))
    judged = placed.withColumnRenamed(surrogate, "old_key").join(firsts, "old_key", "left")
    keeps = F.coalesce(F.col("__place") == F.col("__first"), F.lit(False))
    top = members.agg(F.max(surrogate)).first()[0]
    moved = assign_positions(judged.where(~keeps), [F.col("__place").asc()], surrogate, int(top or 0))
    columns = [*members.columns, "old_key"]
    return judged.where(keeps).withColumn(surrogate, F.col("old_key")).select(*columns).unionByName(moved.select(*columns))


def view_numbering(candidates: DataFrame) -> DataFrame:
    """The product view's numbering as a distributed computation: each
    distinct tuple's 1-based position in product-ID order, NULL last."""
    return keyed(candidates, ["product_id"], "dim_product_key", "long")
