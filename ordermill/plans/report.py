"""The exploratory analysis of an extract as one report.

The extract is read once and reduced to its distinct rows, each with its number
of copies; every figure comes from those, or from the latest row of each order
line.  The report has one row per figure: ``section``, ``check``, ``item`` (the
column or group it is about; NULL for the whole extract) and ``value``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import customer_drop_reason, parse_day_first, round_cents
from ordermill.operators import pricing, profiling, quality
from ordermill.operators.cleaning import drop_all_null_rows, fix_order_prefix, keep_latest
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, distinct_at_most, with_group_stats
from ordermill.operators.keys import staged
from ordermill.schemas import DESCRIPTIVE_COLUMNS, ORDER_LINE_KEY, PRICE_GROUP


def latest_raw_lines(rows: DataFrame) -> DataFrame:
    """One row per (order ID, product ID): latest readable order date (NULL
    lowest), then highest row ID; dates stay text."""
    return keep_latest(rows, ORDER_LINE_KEY, [parse_day_first("order_date", strict=False), F.col("row_id")])


def _figures(rows: DataFrame, item: Column, figures: dict[tuple[str, str], Column]) -> DataFrame:
    """One report row for each of ``figures`` (section, check) and row."""
    cells = [
        F.struct(F.lit(section).alias("section"), F.lit(check).alias("check"), item.cast("string").alias("item"), value.cast("double").alias("value"))
        for (section, check), value in figures.items()
    ]
    return rows.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def _totals(rows: DataFrame, figures: dict[tuple[str, str], Column]) -> DataFrame:
    """``figures`` as aggregates over all of ``rows``, computed in one pass."""
    names = {key: f"f{i}" for i, key in enumerate(figures)}
    wide = rows.agg(*[value.alias(names[key]) for key, value in figures.items()])
    return _figures(wide, F.lit(None), {key: F.coalesce(F.col(name), F.lit(0)) for key, name in names.items()})


def exploratory_report(
    raw: DataFrame, city: str = "Burlington", state: str = "Vermont", region: str = "East", top: int = 15
) -> DataFrame:
    """Profile, ID checks and price analysis of the extract ``raw``.

    ``city``, ``state`` and ``region`` name the place whose rows can supply a
    missing postal code; ``top`` is the number of product-and-city groups, first
    by name, whose highest and lowest sale are listed.
    """
    count, copies = F.count(F.lit(1)), F.col("copies")
    counted = staged(raw.groupBy(*raw.columns).agg(count.alias("copies")))
    rows = drop_all_null_rows(counted.drop("copies"))
    lines = staged(latest_raw_lines(fix_order_prefix(rows)))

    blank = ~F.greatest(*[F.col(c).isNotNull() for c in raw.columns])
    every_row = {
        ("rows", "all_null_rows"): F.sum(F.when(blank, copies)),
        ("rows", "duplicated_rows"): F.sum(F.when(copies > 1, copies)),
        ("rows", "deduplicated_rows"): F.count_if(~blank),
        ("customers", "test_customer_rows"): F.sum(F.when(customer_drop_reason("customer_name").isNotNull(), copies)),
    }
    order, ship = (parse_day_first(c, strict=False) for c in ("order_date", "ship_date"))
    at_place = (F.col("city") == city) & (F.col("state") == state) & (F.col("region") == region)
    repaired = F.when(quality.has_other_initials("customer_id"), quality.repaired_customer_id()).otherwise(F.col("customer_id"))
    distinct_row = {
        ("places", "rows_without_postal_code"): F.count_if(F.col("postal_code").isNull()),
        ("places", "rows_at_lookup_place"): F.count_if(at_place),
        ("dates", "shipped_before_ordered"): F.count_if(ship < order),
        ("ids", "order_ids_to_rewrite"): F.count_if(F.col("order_id").startswith("CA")),
        ("ids", "initials_mismatches"): F.count_if(quality.has_other_initials("customer_id")),
        ("ids", "initials_mismatches_after_repair"): F.count_if(quality.has_other_initials(repaired)),
    }
    columns = profiling.column_profile(rows)
    per_column = {
        ("columns", "nulls"): F.col("nulls"),
        ("columns", "all_null"): F.col("nulls") == F.col("row_count"),
    }
    values = F.col("distinct_values") + (F.col("nulls") > 0).cast("long")
    described = columns.where(F.col("column_name").isin(*DESCRIPTIVE_COLUMNS, "customer_id"))
    prefixes = quality.distinct_prefixes(rows).select(F.coalesce("prefix", F.lit("(none)")).alias("prefix"))

    small = distinct_at_most(lines, PRICE_GROUP, MOST_BROADCAST_GROUPS)
    priced = with_group_stats(lines, PRICE_GROUP, {"cheapest": F.min("sales")}, small)
    units = F.when(F.col("cheapest") != 0, F.floor(F.col("sales") / F.col("cheapest")))
    per_group = priced.groupBy(*PRICE_GROUP).agg(
        F.min("cheapest").alias("cheapest"),
        F.count_if(F.col("sales") == F.col("cheapest")).alias("at_cheapest"),
        F.sum(round_cents(F.col("sales") - F.col("cheapest"))).alias("charges"),
        F.sum(units).alias("units"),
    )
    price_figures = {
        ("prices", "cheapest_sale"): F.col("cheapest"),
        ("prices", "lines_at_cheapest_sale"): F.col("at_cheapest"),
        ("prices", "potential_delivery_charges"): F.col("charges"),
        ("prices", "potential_quantity"): F.col("units"),
    }
    extremes = {("prices", "highest_sale"): F.col("Max_Sales"), ("prices", "lowest_sale"): F.col("Min_Sales")}

    def named(*names: str) -> Column:
        return F.concat_ws(" / ", *[F.coalesce(name, F.lit("(none)")) for name in names])

    parts = [
        _totals(counted, every_row),
        _totals(rows, distinct_row),
        _figures(columns, F.col("column_name"), per_column),
        _figures(described, F.col("column_name"), {("columns", "distinct_values"): values}),
        _figures(prefixes, F.col("prefix"), {("ids", "order_id_prefix"): F.lit(1)}),
        _totals(quality.duplicate_keys(fix_order_prefix(rows)), {("keys", "duplicate_order_product_keys"): count}),
        _totals(lines, {("keys", "latest_lines"): count}),
        _figures(per_group, named(*PRICE_GROUP), price_figures),
        _figures(pricing.top_groups(lines, top), named(*pricing.PRODUCT_CITY), extremes),
    ]
    return reduce(DataFrame.unionByName, parts)
