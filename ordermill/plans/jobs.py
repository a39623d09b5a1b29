"""Runnable jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``order_lines``, ``feed_lines`` and ``product_dim`` as Parquet) and returns
its result as a DataFrame.  Jobs that write tables do so in a new warehouse
under the session's warehouse folder, so a run never sees what other jobs or
earlier runs wrote.

The frames the analysis jobs start from:

* the *extract*: ``order_lines`` as it stands;
* the *deduplicated extract*: all-NULL rows and exact repeats removed;
* the *prefix-fixed extract*: the deduplicated extract with a leading ``CA``
  in the order ID rewritten to ``US``;
* the *latest lines*: the prefix-fixed extract reduced to one row per
  (order ID, product ID), latest order date then highest row ID, with dates
  and sales left as they are;
* *bronze*: the extract stamped with its load time;
* *silver*: bronze cleaned and enriched (:mod:`ordermill.plans.silver`);
* *merged silver*: silver rebuilt over the extract plus every loadable line of
  the landed delta files.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import is_test_customer, unix_date_utc
from ordermill.operators import dimensional as dim
from ordermill.operators import baskets, pricing, profiling, quality, reporting, returning
from ordermill.operators.cleaning import drop_all_null_rows, extract_rows, fix_order_prefix, stamp_literal
from ordermill.operators.history import daily_load_history, line_lineage, product_versions
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, distinct_at_most
from ordermill.operators.keys import staged
from ordermill.plans import gold
from ordermill.plans.bronze import bronze_rows, load_bronze
from ordermill.plans.feedload import ingest_feed, quarantine_table, reload_quarantine
from ordermill.plans.nightly import run_nightly_load
from ordermill.plans.report import exploratory_report, latest_raw_lines
from ordermill.plans.silver import build_silver, cleaned_rows, silver_lines, write_silver
from ordermill.plans.silver_state import SilverMerger
from ordermill.schemas import BRONZE_STAMP, DESCRIPTIVE_COLUMNS, PRICE_GROUP, SOURCE_COLUMNS
from ordermill.sources import feed
from ordermill.sources.export import export_silver
from ordermill.sources.warehouse import Warehouse

# -- inputs ------------------------------------------------------------------

def source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_table(spark, data_dir, "order_lines").select(*SOURCE_COLUMNS)


def deduplicated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_rows(extract(spark, data_dir))


def prefix_fixed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return fix_order_prefix(deduplicated_extract(spark, data_dir))


def latest_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (order ID, product ID) of the prefix-fixed extract: latest
    parsed order date (NULL lowest), then highest row ID.  The repeat removal
    is implied by the per-key reduction, so only all-NULL rows are dropped
    first."""
    return latest_raw_lines(fix_order_prefix(drop_all_null_rows(extract(spark, data_dir))))


def bronze(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    return bronze_rows(extract(spark, data_dir), at)


def silver(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    return build_silver(bronze(spark, data_dir, at), at)


def unpriced_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver without the price measures, for reports that do not need them."""
    return silver_lines(bronze(spark, data_dir))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_table(spark, data_dir, "feed_lines").select("file_name", "landed_at", "line_no", "line")


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.typed_rows(feed.classify_lines(feed_lines(spark, data_dir)))


def feed_bronze(spark: SparkSession, data_dir: str, at: datetime) -> DataFrame:
    """Loadable feed rows in bronze shape with ``landed_at``."""
    return feed_rows(spark, data_dir).select(*SOURCE_COLUMNS, "landed_at").withColumn(BRONZE_STAMP, stamp_literal(at))


def merged_bronze(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """Extract rows (counted as landed earliest) and loadable feed rows, in
    bronze shape with ``landed_at``."""
    at = at or datetime.now()
    base = bronze(spark, data_dir, at).withColumn("landed_at", F.lit(None).cast("timestamp"))
    return base.unionByName(feed_bronze(spark, data_dir, at))


def merged_silver(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    return build_silver(merged_bronze(spark, data_dir, at), at)


def price_groups_small(df: DataFrame) -> bool:
    return distinct_at_most(df, PRICE_GROUP, MOST_BROADCAST_GROUPS)


def job_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A new warehouse for one run of a job, under the session's warehouse
    folder, so that a run never meets what an earlier one left."""
    run = uuid.uuid4().hex[:12]
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ordermill/{job}/{run}"
    return Warehouse(spark, root, prefix=f"om_{job}_{run}_")


# -- extract profiling ---------------------------------------------------------

def all_null_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the extract that are NULL in all 18 columns."""
    return profiling.all_null_row_count(extract(spark, data_dir))


def all_null_column_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the deduplicated extract that hold no value at all."""
    return profiling.all_null_column_flags(deduplicated_extract(spark, data_dir))


def duplicated_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the extract that belong to a group of exact repeats."""
    return profiling.duplicated_row_count(extract(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL values per column of the deduplicated extract."""
    return profiling.non_null_counts(deduplicated_extract(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of the deduplicated extract."""
    return profiling.null_counts(deduplicated_extract(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of every column of the extract."""
    return profiling.column_profile(extract(spark, data_dir))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked distinct values of the ten descriptive columns."""
    return profiling.distinct_column_values(deduplicated_extract(spark, data_dir), DESCRIPTIVE_COLUMNS)


def distinct_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer IDs of the deduplicated extract, NULL as one."""
    return profiling.distinct_count_with_null(deduplicated_extract(spark, data_dir), ["customer_id"], "distinct_customers")


def approx_column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column of the extract."""
    return profiling.approx_column_distinct_counts(extract(spark, data_dir))


# -- extract quality -------------------------------------------------------------

def postal_code_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and place of deduplicated rows without a postal code."""
    return quality.postal_code_null_rows(deduplicated_extract(spark, data_dir))


def location_lookup_rows(
    spark: SparkSession, data_dir: str, city: str = "Burlington", state: str = "Vermont", region: str = "East"
) -> DataFrame:
    """Customer and place of the rows at one city, state and region."""
    return quality.location_lookup_rows(deduplicated_extract(spark, data_dir), city, state, region)


def shipped_before_ordered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows shipped before they were ordered."""
    return quality.shipped_before_ordered_count(deduplicated_extract(spark, data_dir))


def order_id_prefix_rows(spark: SparkSession, data_dir: str, prefix: str = "CA") -> DataFrame:
    """Raw rows whose order ID starts with ``prefix``."""
    return quality.rows_with_prefix(extract(spark, data_dir), "order_id", prefix)


def order_id_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order-ID prefixes of the deduplicated extract."""
    return quality.distinct_prefixes(deduplicated_extract(spark, data_dir))


def customer_initials_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose customer-ID prefix differs from the name's initials."""
    return quality.customer_initials_mismatches(prefix_fixed_extract(spark, data_dir))


def customer_name_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initials of every distinct customer name."""
    return quality.customer_name_initials(extract(spark, data_dir))


def customer_id_prefix_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed customer IDs where the prefix disagrees with the initials."""
    return quality.customer_id_prefix_repair(customer_initials_mismatches(spark, data_dir))


def test_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows dropped as test data, with the reason."""
    return quality.test_customer_rows(extract(spark, data_dir))


def order_prefix_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that occur under both country prefixes."""
    return quality.order_prefix_merges(extract(spark, data_dir))


def duplicate_order_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and product pairs still repeated after repeats and prefixes are fixed."""
    return quality.duplicate_keys(prefix_fixed_extract(spark, data_dir))


# -- price analysis --------------------------------------------------------------

def sales_min_max_by_product_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest sale per category, sub-category, product and city in bronze."""
    return pricing.group_min_max(bronze(spark, data_dir))


def top_product_city_sales(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """First k product-and-city groups by name over the latest lines."""
    return pricing.top_groups(latest_extract_lines(spark, data_dir), k)


def delivery_charge_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest line: rounded excess over the sub-category's cheapest sale."""
    return pricing.delivery_charge_rounded(latest_extract_lines(spark, data_dir), price_groups_small(extract(spark, data_dir)))


def quantity_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest line: whole units of the sub-category's cheapest sale in its sale."""
    return pricing.quantity_floor(latest_extract_lines(spark, data_dir), price_groups_small(extract(spark, data_dir)))


def subcategory_sales_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze row: sub-category extremes and the unrounded excess."""
    b = bronze(spark, data_dir)
    return pricing.subcategory_sales_spread(b, price_groups_small(b))


def rows_at_subcategory_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that are their sub-category's cheapest sale."""
    return pricing.rows_at_group_min(subcategory_sales_spread(spark, data_dir))


def quantity_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze row: sales over the sub-category's cheapest sale, rounded."""
    b = bronze(spark, data_dir)
    return pricing.quantity_nearest(b, price_groups_small(b))


# -- silver reports -------------------------------------------------------------

def subcategory_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-category of silver: lines, sales range and implied price."""
    return pricing.subcategory_price_summary(silver(spark, data_dir))


def approx_sales_quantiles_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sales percentiles per sub-category of silver."""
    return pricing.approx_sales_quantiles(unpriced_silver(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order year and region of silver."""
    return reporting.approx_distinct_customers(unpriced_silver(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and sales per month and sub-category of silver."""
    return reporting.monthly_category_sales(unpriced_silver(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of silver: orders, lines, sales and date range."""
    return reporting.customer_order_summary(unpriced_silver(spark, data_dir))


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship mode of silver: delays and early shipments."""
    return reporting.ship_delay_by_mode(unpriced_silver(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose name or segment differs between silver lines."""
    return quality.customer_attribute_conflicts(unpriced_silver(spark, data_dir))


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's invariants, one row per check; fails when one is broken."""
    checks = staged(quality.silver_quality_checks(staged(silver(spark, data_dir))))
    failed = [r["check"] for r in checks.filter(~F.col("passed")).select("check").collect()]
    if failed:
        raise gold.LoadRejected(f"silver quality checks failed: {failed}")
    return checks


# -- warehouse loads ------------------------------------------------------------

def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the bronze table with the extract, stamped once."""
    wh = job_warehouse(spark, data_dir, "bronze_load")
    wh.create_layers()
    return load_bronze(wh, extract(spark, data_dir))


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n bronze rows with the smallest row IDs (NULL last), ties broken by
    the other columns in header order."""
    b = bronze(spark, data_dir).select(*SOURCE_COLUMNS)
    return b.orderBy(*[F.col(c).asc_nulls_last() for c in SOURCE_COLUMNS]).limit(n)


def build_silver_tables(wh: Warehouse, extract_df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Load bronze from the extract, then build and replace silver from the
    bronze table; returns silver as written."""
    at = at or datetime.now()
    wh.create_layers()
    b = load_bronze(wh, extract_df, at)
    return write_silver(wh, b, at)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then silver, replaced in the warehouse; returns silver."""
    wh = job_warehouse(spark, data_dir, "silver_build")
    return build_silver_tables(wh, extract(spark, data_dir))


def _seeded_product_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A job warehouse with silver built from the extract and the product
    dimension as given."""
    wh = job_warehouse(spark, data_dir, job)
    wh.create_layers()
    write_silver(wh, bronze(spark, data_dir))
    gold.seed_table(wh, "gold", "dim_product", source_table(spark, data_dir, "product_dim"))
    return wh


def product_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver's products into the given product dimension (stable keys)."""
    wh = _seeded_product_warehouse(spark, data_dir, "product_dim_upsert")
    return gold.upsert_products(wh, "stable")


def product_dim_source_mode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert where new products take the product view's numbers."""
    wh = _seeded_product_warehouse(spark, data_dir, "product_dim_source_mode_upsert")
    return gold.upsert_products(wh, "source")


def product_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product view over silver and read it."""
    wh = job_warehouse(spark, data_dir, "product_view_publish")
    build_silver_tables(wh, extract(spark, data_dir))
    return gold.publish_product_view(wh)


def product_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the product upsert would do to each product."""
    return dim.product_changes(source_table(spark, data_dir, "product_dim"), dim.product_candidates(unpriced_silver(spark, data_dir)))


def product_dim_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension rows whose surrogate key is shared."""
    return dim.key_collisions(source_table(spark, data_dir, "product_dim"))


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema setup, bronze, silver and product upsert, in order."""
    wh = job_warehouse(spark, data_dir, "nightly_load")
    return run_nightly_load(wh, extract(spark, data_dir), source_table(spark, data_dir, "product_dim"))


def _star_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    return _seeded_product_warehouse(spark, data_dir, job)


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dimensions and the fact; returns the fact."""
    wh = _star_warehouse(spark, data_dir, "gold_star_load")
    fact, _ = gold.load_star(wh)
    return fact


def _dimension_job(spark: SparkSession, data_dir: str, table: str, build) -> DataFrame:
    wh = job_warehouse(spark, data_dir, table + "_load")
    wh.create_layers()
    s = staged(unpriced_silver(spark, data_dir))
    return gold.write_dimension(wh, table, build(s))


def dim_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order dimension."""
    return _dimension_job(spark, data_dir, "dim_orders", dim.dim_orders)


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension."""
    return _dimension_job(spark, data_dir, "dim_location", dim.dim_location)


def dim_shipment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipment dimension."""
    return _dimension_job(spark, data_dir, "dim_shipment", dim.dim_shipment)


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension."""
    return _dimension_job(spark, data_dir, "dim_customer", dim.dim_customer)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension."""
    return _dimension_job(spark, data_dir, "dim_date", dim.dim_date)


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, loaded with all its dimensions."""
    wh = _star_warehouse(spark, data_dir, "fact_sales_load")
    fact, _ = gold.load_star(wh)
    return fact


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact against silver by order year."""
    wh = _star_warehouse(spark, data_dir, "fact_reconciliation")
    fact, dims = gold.load_star(wh)
    return reporting.fact_reconciliation(wh.read("silver", "order_lines"), fact, dims["date"])


def region_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star query: sales by order year, region, segment and ship mode."""
    wh = _star_warehouse(spark, data_dir, "region_segment_sales")
    fact, dims = gold.load_star(wh)
    return reporting.region_segment_sales(fact, dims)


def exploratory_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, ID checks and price analysis of the extract as one report."""
    return exploratory_report(extract(spark, data_dir))


# -- landed delta files ---------------------------------------------------------------

def csv_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header resolved to the known columns."""
    return feed.header_mapping(feed_lines(spark, data_dir))


def feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable feed lines as typed rows, appended to bronze once per file;
    unloadable lines go to the quarantine table."""
    wh = job_warehouse(spark, data_dir, "feed_file_ingest")
    return ingest_feed(wh, feed_lines(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be loaded, with the first broken rule."""
    wh = job_warehouse(spark, data_dir, "feed_quarantine")
    ingest_feed(wh, feed_lines(spark, data_dir))
    return quarantine_table(wh)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines received, loaded, rejected and skipped."""
    lines = feed_lines(spark, data_dir)
    return feed.file_summary(feed.classify_lines(lines), lines)


def feed_late_rows(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Loaded feed rows ordered long before their file landed."""
    return feed.late_rows(feed_rows(spark, data_dir), max_lag_days)


def feed_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines sent more than once."""
    return feed.resent_lines(feed_lines(spark, data_dir))


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable feed row merged into the silver of the extract; silver is
    replaced in the warehouse."""
    wh = job_warehouse(spark, data_dir, "silver_incremental_merge")
    merger = SilverMerger(wh)
    merger.initialize(bronze(spark, data_dir, merger.at))
    merger.merge(ingest_feed(wh, feed_lines(spark, data_dir), merger.at))
    return wh.replace(merger.silver(), "silver", "order_lines")


def feed_file_withdrawal(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Take a landed file, by default the earliest, back out of bronze and silver; returns
    the order lines that this changes."""
    wh = job_warehouse(spark, data_dir, "feed_file_withdrawal")
    merger, lines = SilverMerger(wh), feed_lines(spark, data_dir)
    merger.initialize(load_bronze(wh, extract(spark, data_dir), merger.at))
    merger.merge(ingest_feed(wh, lines, merger.at))
    earliest = F.min(F.struct("landed_at", "file_name"))["file_name"]
    return merger.withdraw(file_name or lines.agg(earliest).first()[0] or "")


def silver_version_cleanup(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Merge the landed files month by month, then clear all but the newest ``keep``
    versions of silver; returns those that are left."""
    wh = job_warehouse(spark, data_dir, "silver_version_cleanup")
    merger, lines = SilverMerger(wh), feed_lines(spark, data_dir)
    merger.initialize(bronze(spark, data_dir, merger.at))
    month = F.trunc(unix_date_utc("landed_at"), "month")
    months = [r["month"] for r in lines.select(month.alias("month")).distinct().orderBy("month").collect()]
    for landed in months:
        merger.merge(ingest_feed(wh, lines.where(month == F.lit(landed)), merger.at))
    merger.clean_up(keep)
    landed = F.array(*[F.lit(m).cast("date") for m in [*reversed(months), None]])
    return merger.version_totals(keep).select(
        "version_age", F.get(landed, F.col("version_age")).alias("landed_month"), "silver_lines", "silver_sales"
    )


def silver_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source line of every line of merged silver, and how many it superseded."""
    wh = job_warehouse(spark, data_dir, "silver_line_lineage")
    given = extract(spark, data_dir).withColumns({
        "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long"), "landed_at": F.lit(None).cast("timestamp"),
    })
    landed = feed_rows(spark, data_dir).select(*given.columns)
    return wh.replace(line_lineage(cleaned_rows(given.unionByName(landed))), "silver", "order_line_lineage")


def silver_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged silver as CSV files by order month; returns their control totals."""
    wh = job_warehouse(spark, data_dir, "silver_file_export")
    return export_silver(wh, write_silver(wh, merged_bronze(spark, data_dir)))


def feed_correction_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose amount or order date the delta files changed."""
    at = datetime.now()
    given = cleaned_rows(bronze(spark, data_dir, at)).withColumn("landed_at", F.lit(None).cast("timestamp"))
    landed = cleaned_rows(feed_bronze(spark, data_dir, at))
    rows = given.withColumn("landed", F.lit(False)).unionByName(landed.withColumn("landed", F.lit(True)))
    return quality.correction_diffs(rows)


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one name or classification in merged silver."""
    return quality.product_name_conflicts(silver_lines(merged_bronze(spark, data_dir)))


def gold_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows of merged silver that would break the dimension's rules,
    written to the violations table."""
    wh = job_warehouse(spark, data_dir, "gold_constraint_check")
    wh.create_layers()
    candidates = dim.product_candidates(silver_lines(merged_bronze(spark, data_dir)))
    return wh.replace(quality.product_constraint_violations(candidates), "gold", "dim_product_violations")


def star_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of merged silver that would break a rule of any gold dimension,
    written to the violations table; no dimension with any is ever published."""
    wh = job_warehouse(spark, data_dir, "star_constraint_violations")
    candidates = dim.dimension_candidates(staged(silver_lines(merged_bronze(spark, data_dir))))
    return wh.replace(quality.dimension_violations(candidates), "gold", "star_violations")


def customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension brought up to date with merged silver."""
    wh = job_warehouse(spark, data_dir, "customer_dim_upsert")
    current = gold.write_dimension(wh, "dim_customer", dim.dim_customer(unpriced_silver(spark, data_dir)))
    merged = merged_lines(spark, data_dir)
    return gold.write_dimension(wh, "dim_customer", gold.upsert_customers(current, merged))


def refreshed_star(spark: SparkSession, data_dir: str, job: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """A job warehouse whose star was loaded from the extract and then brought up to
    date with merged silver; also merged silver and the fact."""
    wh = job_warehouse(spark, data_dir, job)
    loaded = staged(unpriced_silver(spark, data_dir))
    members = dim.star_members(loaded)
    star = {("gold", t): dim.keyed(rows, *dim.MEMBER_KEYS[t]) for t, rows in members.items()}
    wh.replace_together(star | {("gold", "dim_product"): source_table(spark, data_dir, "product_dim")})
    merged = write_silver(wh, merged_bronze(spark, data_dir))
    return wh, merged, gold.refresh_star(wh, merged)


def gold_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star of the extract brought up to date with merged silver; returns the
    new fact."""
    return refreshed_star(spark, data_dir, "gold_star_refresh")[2]


def product_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each product row of the refreshed star a key of its own, in the dimension
    and in the fact."""
    wh, merged, _ = refreshed_star(spark, data_dir, "product_key_repair")
    return gold.repair_product_keys(wh, merged)


def merged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged silver without the price measures."""
    return silver_lines(merged_bronze(spark, data_dir))


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined lines whose fault has one clear reading and load them
    into bronze; the rest stays in quarantine."""
    wh = job_warehouse(spark, data_dir, "quarantine_reload")
    lines = feed_lines(spark, data_dir)
    ingest_feed(wh, lines)
    return reload_quarantine(wh, lines)


def product_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product's name and classification, written to gold."""
    wh = job_warehouse(spark, data_dir, "product_history_build")
    landed = feed_rows(spark, data_dir).where(~is_test_customer("customer_name"))
    history = product_versions(unpriced_silver(spark, data_dir), landed)
    return wh.replace(history, "gold", "product_history")


def silver_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: what its files added to silver and corrected in it."""
    loaded = feed_rows(spark, data_dir)
    rows = cleaned_rows(merged_bronze(spark, data_dir))
    return daily_load_history(rows, feed_lines(spark, data_dir), loaded)


def postal_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines without a postal code, and the code on which all other lines of
    their place agree; it is written into silver."""
    wh = job_warehouse(spark, data_dir, "postal_code_recovery")
    found = staged(baskets.recovered_postal_codes(write_silver(wh, merged_bronze(spark, data_dir))))
    filled = found.withColumn("postal_code", F.coalesce("recovered_code", "postal_code"))
    wh.replace(filled.drop("known_codes", "recovered_code"), "silver", "order_lines")
    columns = ["order_id", "product_id", *baskets.PLACE, "known_codes", "recovered_code"]
    return found.where("known_codes is not null").select(*columns)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in merged silver."""
    return baskets.product_pairs(merged_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers of merged silver by the month of their first order."""
    return baskets.cohort_retention(merged_lines(spark, data_dir))


def customer_return_prediction(spark: SparkSession, data_dir: str, cutoff: date = date(2018, 7, 1)) -> DataFrame:
    """How likely each customer is to order again within six months of ``cutoff``, and
    whether that happened; the model is kept in gold."""
    wh = job_warehouse(spark, data_dir, "customer_return_prediction")
    lines = staged(unpriced_silver(spark, data_dir).select("customer_id", "order_id", "order_date"))
    model = wh.replace(returning.fit_return_model(lines, cutoff), "gold", "customer_return_model")
    return returning.predict_returns(lines, model, cutoff)


def product_dim_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after one upsert per landing day."""
    wh = job_warehouse(spark, data_dir, "product_dim_daily_replay")
    wh.create_layers()
    start = source_table(spark, data_dir, "product_dim")
    loaded = ingest_feed(wh, feed_lines(spark, data_dir))
    final, outcomes = gold.replay_product_days(start, loaded)
    wh.replace(outcomes, "gold", "dim_product_replay_days")
    return wh.replace(final, "gold", "dim_product")
