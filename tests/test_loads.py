"""Loads that stop, repeat or bring corrections, and what gold refuses."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordermill.operators import dimensional as dim
from ordermill.operators import pricing
from ordermill.operators.quality import dimension_violations
from ordermill.plans import feedload, jobs
from ordermill.plans.silver import cleaned_lines, silver_lines
from ordermill.plans.silver_state import SilverMerger
from ordermill.schemas import BRONZE_STAMP, GOLD_RULES, SOURCE_COLUMNS, SOURCE_HEADERS, SOURCE_SCHEMA
from ordermill.sources import feed
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import jobs as streams

STAMPS = ["data_ingestion_timestamp_bronze", "data_ingestion_timestamp_silver"]
LANDED = datetime.datetime(2019, 2, 4)
PRODUCT = "product_id string, product_name string, category string, sub_category string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def order_line(**values):
    """A made-up order line; ``values`` replace its fields."""
    line = dict(
        row_id=1, order_id="US-2018-1", order_date="31/01/2018", ship_date="2/2/2018", ship_mode="Std", customer_id="AL-1",
        customer_name="Ann Lee", segment="Consumer", country="US", city="Town", state="State", postal_code=2108.0,
        region="East", product_id="P-1", category="Cat", sub_category="Sub", product_name="Desk", sales=10.0,
    )
    return tuple((line | values)[c] for c in SOURCE_COLUMNS)


def extract(spark, *lines):
    return spark.createDataFrame(list(lines), SOURCE_SCHEMA)


def feed_file(spark, name, *lines):
    text = [",".join(SOURCE_HEADERS), *lines]
    return spark.createDataFrame([(name, LANDED, i, line) for i, line in enumerate(text, 1)],
                                 "file_name string, landed_at timestamp, line_no bigint, line string")


def as_text(*lines):
    return [",".join("" if v is None else str(int(v)) if isinstance(v, float) else str(v) for v in line) for line in lines]


@pytest.fixture()
def wh(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, prefix=f"w{abs(hash(scratch_dir))}_")
    warehouse.create_layers()
    return warehouse


@pytest.mark.parametrize("line, fields", [
    (",a,b", ["", "a", "b"]),
    ("", [""]),
    ('"ab"cd,ef', ["abcd", "ef"]),
    ('ab"c,d"e,f', ["abc,de", "f"]),
    ('"a ""b"", c",""', ['a "b", c', ""]),
    ('x,"open, to the end', ["x", "open, to the end"]),
    ("a,,", ["a", "", ""]),
])
def test_fields_of_a_line(spark, line, fields):
    df = spark.createDataFrame([("f", LANDED, 2, line)], "file_name string, landed_at timestamp, line_no bigint, line string")
    assert feed.split_lines(df).first()["fields"] == fields


def test_a_load_that_stops_between_its_writes_is_repeated(spark, wh, monkeypatch):
    lines = feed_file(spark, "a.csv", *as_text(order_line()), "x,y")

    def stop(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(feed, "rejected_lines", stop)
        with pytest.raises(RuntimeError):
            feedload.ingest_feed(wh, lines)
    assert feedload.loaded_rows(wh).count() == 0
    for _ in range(2):
        assert feedload.ingest_feed(wh, lines).count() == 1
        assert [r["reason"] for r in feedload.quarantine_table(wh).collect()] == ["field_count"]


def test_first_load_without_a_valid_line(spark, wh):
    assert feedload.ingest_feed(wh, feed_file(spark, "bad.csv", "x,y")).count() == 0
    assert feedload.quarantine_table(wh).count() == 1
    assert feedload.ingest_feed(wh, feed_file(spark, "good.csv", *as_text(order_line()))).count() == 1


def test_a_correction_that_moves_a_line_to_another_month(spark, wh):
    merger = SilverMerger(wh)
    bronze = extract(spark, order_line()).withColumn(BRONZE_STAMP, F.lit(None).cast("timestamp_ntz"))
    merger.initialize(bronze)
    moved = order_line(row_id=9, order_date="5/3/2018", sales=4.0)
    merger.merge(feedload.ingest_feed(wh, feed_file(spark, "a.csv", *as_text(moved))))
    assert [(r["order_date"].month, r["sales"], r["potential_selling_price"]) for r in merger.silver().collect()] == [(3, 4.0, 4.0)]
    assert rows(merger.daily_sales()) == [(datetime.date(2018, 3, 5), 1, 4.0)]


def test_files_one_by_one_or_all_at_once(spark, small_dir, wh):
    lines = jobs.feed_lines(spark, small_dir)
    merger = SilverMerger(wh)
    merger.initialize(jobs.bronze(spark, small_dir))
    late_first = [r[0] for r in lines.groupBy("file_name").agg(F.max("landed_at").alias("t")).orderBy(F.desc("t")).collect()]
    merger.merge(feedload.ingest_feed(wh, lines.where(F.col("file_name").isin(late_first[:2]))))
    merger.merge(feedload.ingest_feed(wh, lines))
    assert rows(merger.silver().drop(*STAMPS)) == rows(jobs.merged_silver(spark, small_dir).drop(*STAMPS))


def test_streams_equal_batches(spark, small_dir):
    assert rows(streams.feed_stream_ingest(spark, small_dir)) == rows(jobs.feed_file_ingest(spark, small_dir))
    merged = jobs.merged_silver(spark, small_dir)
    assert rows(streams.feed_stream_silver_upsert(spark, small_dir).drop(*STAMPS)) == rows(merged.drop(*STAMPS))


def test_a_bad_date_on_a_test_customer_fails_the_job(spark):
    bad = extract(spark, order_line(), order_line(customer_name="Test Person", order_date="31/2/2018"))
    with pytest.raises(Exception, match="unparseable day/month/year date: 31/2/2018"):
        cleaned_lines(bad).collect()


def test_reports_without_prices_clean_the_extract_once(spark, small_dir):
    plan = jobs.customer_order_summary(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and plan.count("max(struct") == 1


def test_fact_keeps_one_row_for_lines_without_a_product(spark):
    lines = extract(spark, *[order_line(order_id=f"US-{i}", product_id=None) for i in range(5)])
    silver = silver_lines(lines).withColumns({c: F.lit(1.0) for c in (
        "potential_selling_price", "potential_delivery_charges", "potential_quantities")})
    product = spark.createDataFrame([(None, "a", None, None, 7), (None, "b", None, None, 4)], f"{PRODUCT}, dim_product_key long")
    dims = {
        "orders": dim.dim_orders(silver), "location": dim.dim_location(silver), "shipment": dim.dim_shipment(silver),
        "customer": dim.dim_customer(silver), "date": dim.dim_date(silver), "product": product,
    }
    assert [r["dim_product_key"] for r in dim.fact_sales(silver, dims).collect()] == [4] * 5


def test_source_numbers_equal_stable_ones_on_an_empty_dimension(spark):
    candidates = spark.createDataFrame([("b", "x", "", ""), ("a", "y", "", ""), (None, "v", "", ""), (None, "w", "", "")], PRODUCT)
    empty = spark.createDataFrame([], f"{PRODUCT}, dim_product_key long")
    attrs = ["product_name", "category", "sub_category"]
    stable = dim.scd1_upsert(empty, candidates, "product_id", attrs, "dim_product_key")
    numbered = dim.scd1_upsert(empty, candidates, "product_id", attrs, "dim_product_key", new_keys=dim.view_numbering(candidates))
    assert rows(stable) == rows(numbered) and stable.count() == 3


def test_changes_list_each_product_once(spark, odd_dir):
    changes = jobs.product_dim_changes(spark, odd_dir)
    assert changes.count() == changes.select("product_id").distinct().count()


def test_replacing_a_table_with_another_schema(spark, wh):
    wh.replace(spark.range(3), "bronze", "t")
    wh.replace(spark.range(2).withColumn("more", F.lit("x")), "bronze", "t")
    assert rows(wh.read("bronze", "t")) == [(0, "x"), (1, "x")]


def test_product_view_numbers_like_one_sorted_list(spark, medium_dir):
    view = jobs.product_view_publish(spark, medium_dir)
    ordered = sorted(view.collect(), key=lambda r: (r["product_id"] is None, *(v or "" for v in r[:4])))
    assert [r["dim_product_key"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_large_ratios_keep_their_value(spark):
    df = spark.createDataFrame([("c", "s", "p", "t", 0.01), ("c", "s", "p", "t", 2.5e20)],
                               "category string, sub_category string, product_name string, city string, sales double")
    assert {int(r["quantity"]) for r in pricing.quantity_nearest(df, True).collect()} == {1, 25 * 10**21}


@pytest.mark.parametrize("table", GOLD_RULES)
def test_each_dimension_has_its_rules_checked(spark, table):
    unique, most = GOLD_RULES[table]
    column, longest = next(iter(most.items()))
    schema = ", ".join(f"{c} string" for c in most)
    data = [tuple("é" * (n + 1) if c == column else "x" for c, n in most.items()), tuple("y" for _ in most), tuple(None for _ in most)]
    data += [data[1], data[2]]
    found = {(r["column_name"], r["rule"], r["value"], r["candidates"]) for r in dimension_violations({table: spark.createDataFrame(data, schema)}).collect()}
    assert found == {(column, "too_long", "é" * (longest + 1), 1)} | ({(unique, "not_unique", "y", 2)} if unique else set())
