"""Keeping the gold star current: what stays, what is added, and what happens when
a refresh is stopped or refused."""

from __future__ import annotations

import datetime

import pytest

from ordermill.operators import dimensional as dim
from ordermill.plans import gold, jobs
from ordermill.plans.gold import LoadRejected
from ordermill.schemas import GOLD_RULES, GOLD_TABLES, SOURCE_SCHEMA
from ordermill.plans.silver import write_silver
from ordermill.sources.warehouse import Warehouse
from test_loads import order_line, rows

STAR = list(GOLD_TABLES)


@pytest.fixture()
def wh(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, prefix=f"star{abs(hash(scratch_dir))}_")
    warehouse.create_star_tables()
    return warehouse


def silver(wh, *lines):
    return write_silver(wh, wh.spark.createDataFrame([order_line(**line) for line in lines], SOURCE_SCHEMA))


def star(wh):
    return {table: rows(wh.read("gold", table)) for table in STAR}


FIRST = [dict(order_id="US-1", product_id="P-2"), dict(order_id="US-3", product_id="P-4", customer_id=None)]
LATER = [
    dict(order_id="US-1", product_id="P-2", product_name="Renamed", order_date="1/2/2018", customer_name="Ann Long"),
    dict(order_id="US-0", product_id="P-1", customer_id="ZZ-1", postal_code=None),
    dict(order_id=None, product_id="P-9", product_name="x" * 301, customer_id=None),
]


def test_members_keep_their_keys_and_new_ones_follow(wh):
    gold.refresh_star(wh, silver(wh, *FIRST))
    fact = gold.refresh_star(wh, silver(wh, *LATER))
    now = star(wh)
    assert now["dim_orders"] == [("US-0", 3), ("US-1", 1), ("US-3", 2), (None, 4)]
    assert now["dim_product"] == [
        ("P-1", "Desk", "Cat", "Sub", 3), ("P-2", "Renamed", "Cat", "Sub", 1), ("P-4", "Desk", "Cat", "Sub", 2),
        ("P-9", None, "Cat", "Sub", 4),
    ]
    assert ("AL-1", "Ann Long", "Consumer", 1) in now["dim_customer"]
    assert rows(wh.read("gold", "star_quarantine")) == [("dim_product", "P-9", "product_name", "x" * 301)]
    assert fact.count() == 3 and {r["dim_product_key"] for r in fact.collect()} == {1, 3, 4}
    assert fact.columns == GOLD_TABLES["fact_sales"].names

    gold.refresh_star(wh, wh.read("silver", "order_lines"))
    assert star(wh) == now


def test_a_stop_between_two_writes_leaves_the_old_star(wh, monkeypatch):
    gold.refresh_star(wh, silver(wh, *FIRST))
    before, later = star(wh), silver(wh, *LATER)
    stage = Warehouse.stage
    for stopped_at in ("dim_location", "fact_sales"):
        def stop(self, df, layer, table, *args, **kwargs):
            if table == stopped_at:
                raise RuntimeError("stopped")
            return stage(self, df, layer, table, *args, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(Warehouse, "stage", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                gold.refresh_star(wh, later)
        assert star(wh) == before


def test_a_stop_after_the_switch_shows_the_new_star(wh, monkeypatch):
    gold.refresh_star(wh, silver(wh, *FIRST))
    later = silver(wh, *LATER)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_register", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            gold.publish_star(wh, later, {t: dim.keyed(r, *dim.MEMBER_KEYS[t]) for t, r in dim.star_members(later).items()})
    assert all(len(star(wh)[t]) > 1 for t in ("dim_orders", "dim_product", "fact_sales"))
    assert [r[0] for r in star(wh)["dim_orders"]] == ["US-0", "US-1", None]


@pytest.mark.parametrize("table", sorted(GOLD_RULES))
def test_no_dimension_is_published_against_its_rules(wh, table):
    column, longest = next(iter(GOLD_RULES[table][1].items()))
    natural, surrogate, _ = dim.MEMBER_KEYS[table]
    schema = GOLD_TABLES[table]
    good = wh.spark.createDataFrame([tuple(1 if f.name == surrogate else None for f in schema)], schema)
    bad = wh.spark.createDataFrame([tuple(1 if f.name == surrogate else "x" * (longest + 1) if f.name == column else None for f in schema)], schema)
    gold.write_dimension(wh, table, good)
    with pytest.raises(LoadRejected):
        gold.write_dimension(wh, table, bad)
    assert rows(wh.read("gold", table)) == rows(good)
    assert [(r["table_name"], r["rule"]) for r in wh.read("gold", "star_violations").collect()] == [(table, "too_long")]


def test_refresh_of_the_sample(spark, small_dir):
    fact = jobs.gold_star_refresh(spark, small_dir)
    assert fact.dtypes == [(f.name, f.dataType.simpleString()) for f in GOLD_TABLES["fact_sales"]]
    merged = jobs.merged_silver(spark, small_dir)
    assert fact.count() == merged.count()
    assert fact.where("dim_order_key is null or dim_customer_key is null or dim_product_key is null").isEmpty()


def test_product_view_has_the_types_of_its_table(spark, small_dir):
    view = jobs.product_view_publish(spark, small_dir)
    assert dict(view.dtypes)["dim_product_key"] == "int"


def test_lines_are_shuffled_by_order_without_the_texts_of_other_dimensions(spark, wh):
    lines = silver(wh, *FIRST)
    gold.refresh_star(wh, lines)
    names = ("orders", "location", "shipment", "customer", "date", "product")
    dims = {name: wh.read("gold", f"dim_{name}") for name in names}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = dim.fact_sales(lines, dims)
        plan = fact._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(coalesce(order_id" in line]
    assert shuffled and not any(text in below for below in shuffled for text in ("city#", "ship_mode#", "customer_id#"))


def test_customer_upsert_reads_merged_silver_once(spark, wh):
    lines = silver(wh, *FIRST)
    gold.refresh_star(wh, lines)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    seen = lines.mapInArrow(counted, lines.schema)
    customers = gold.upsert_customers(wh.read("gold", "dim_customer"), seen)
    assert customers.count() == 2
    assert read.value == lines.count()
