"""Histories and baskets against plain computations over small tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.functions import unix_date_utc
from ordermill.operators import baskets
from ordermill.operators.history import product_versions
from ordermill.plans import jobs
from ordermill.schemas import SOURCE_COLUMNS, SOURCE_SCHEMA
from ordermill.plans.silver import silver_lines
from test_loads import order_line

AT = [datetime.datetime(2019, 1, day) for day in range(1, 6)]


def test_a_product_that_returns_to_an_old_name(spark):
    silver = silver_lines(spark.createDataFrame([
        order_line(order_id="US-1", order_date="1/1/2018", product_name="Oldest"),
        order_line(order_id="US-2", order_date="2/1/2018", product_name="Desk"),
        order_line(order_id="US-3", product_id=None),
    ], SOURCE_SCHEMA))
    landed = [("P-1", 0, "a", 2, "Desk"), ("P-1", 1, "b", 2, "Other"), ("P-1", 1, "b", 9, "Table"), ("P-1", 2, "c", 2, "Table"),
              ("P-1", 3, "d", 2, "Desk"), ("P-1", 4, "e", 2, None), ("P-2", 1, "b", 3, None), (None, 1, "b", 4, "x")]
    feed = spark.createDataFrame([(p, AT[i], f, n, name, "Cat", "Sub") for p, i, f, n, name in landed],
                                 "product_id string, landed_at timestamp, file_name string, line_no long, product_name string, category string, sub_category string")
    got = sorted((r["product_id"], r["version"], r["product_name"], r["valid_from"], r["valid_to"], r["is_current"]) for r in product_versions(silver, feed).collect())
    assert got == [
        ("P-1", 1, "Desk", None, AT[1], False), ("P-1", 2, "Table", AT[1], AT[3], False),
        ("P-1", 3, "Desk", AT[3], AT[4], False), ("P-1", 4, None, AT[4], None, True), ("P-2", 1, None, AT[1], None, True),
    ]


def test_load_history_equals_rebuilding_silver_day_by_day(spark, small_dir):
    history = {r["landing_day"]: r for r in jobs.silver_load_history(spark, small_dir).collect()}
    extract = jobs.bronze(spark, small_dir).select(*SOURCE_COLUMNS).withColumn("landed_at", F.lit(None).cast("timestamp"))
    loaded = jobs.feed_rows(spark, small_dir).cache()
    files = jobs.feed_lines(spark, small_dir).select("file_name", unix_date_utc("landed_at").alias("day")).distinct().collect()
    assert {d: r["files"] for d, r in history.items()} == Counter(f["day"] for f in files)

    def state(day):
        rows = extract.unionByName(loaded.where(unix_date_utc("landed_at") <= F.lit(day)).select(*SOURCE_COLUMNS, "landed_at"))
        return {(r["order_id"], r["product_id"]): (r["sales"], r["order_date"]) for r in silver_lines(rows).collect()}

    days = sorted(history)
    before = state(days[3] - datetime.timedelta(days=1))
    for day in days[3:6]:
        now, row = state(day), history[day]
        assert row["new_lines"] == len(now.keys() - before.keys())
        assert row["corrected_lines"] == sum(now[k] != before[k] for k in before)
        assert row["silver_lines"] == len(now)
        assert row["silver_sales"] == pytest.approx(sum(s or 0 for s, _ in now.values()))
        before = now


@pytest.mark.parametrize("task_products", [500, 7])
def test_pairs_with_a_very_large_order_and_a_common_product(spark, task_products):
    rng = random.Random(4)
    lines = [("big", f"P{i}") for i in range(60)] + [(None, "P1"), ("o1", None)]
    lines += [(f"o{i}", p) for i in range(80) for p in ("P0", f"P{rng.randrange(60)}", f"P{rng.randrange(60)}")]
    got = baskets.product_pairs(spark.createDataFrame(lines, "order_id string, product_id string"), task_products).collect()
    orders = defaultdict(set)
    for order, product in lines:
        if order and product:
            orders[order].add(product)
    single = Counter(p for own in orders.values() for p in own)
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    assert {(r["product_a"], r["product_b"]): r["pair_orders"] for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        assert (r["a_orders"], r["b_orders"]) == (single[r["product_a"]], single[r["product_b"]])
        assert r["lift"] == pytest.approx(r["pair_orders"] * len(orders) / (r["a_orders"] * r["b_orders"]))


def test_retention_of_two_cohorts(spark):
    day = datetime.date
    lines = [("a", "o1", day(2018, 1, 31), 1.0), ("a", "o2", day(2018, 3, 1), 2.0), ("a", "o2", day(2018, 3, 1), None),
             ("b", "o3", day(2018, 1, 1), None), ("c", None, day(2018, 2, 1), 5.0), (None, "o4", day(2018, 1, 1), 1.0), ("b", "o5", None, 1.0)]
    df = spark.createDataFrame(lines, "customer_id string, order_id string, order_date date, sales double")
    got = sorted(tuple(r) for r in baskets.cohort_retention(df).collect())
    assert got == [(day(2018, 1, 1), 0, 2, 2, 2, 1.0, 1.0), (day(2018, 1, 1), 2, 2, 1, 1, 2.0, 0.5), (day(2018, 2, 1), 0, 1, 1, 0, 5.0, 1.0)]


def test_postal_codes_are_filled_only_where_the_place_agrees(spark):
    places = [("agreed", "1"), ("agreed", "1"), ("agreed", "N/A"), ("split", "1"), ("split", "2"), ("split", "N/A"), ("unknown", "N/A"), (None, "N/A"), (None, "3")]
    df = spark.createDataFrame([(c, "S", "R", p) for c, p in places], "city string, state string, region string, postal_code string")
    got = {r["city"]: (r["known_codes"], r["recovered_code"]) for r in baskets.recovered_postal_codes(df).where("postal_code = 'N/A'").collect()}
    assert got == {"agreed": (1, "1"), "split": (2, None), "unknown": (0, None), None: (0, None)}
