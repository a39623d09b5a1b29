"""Pipelines against slower, literal versions of themselves."""

from __future__ import annotations

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from compare import diff
from ordermill.functions import unix_date_utc
from ordermill.operators import dimensional as dim
from ordermill.operators.cleaning import stamp_literal
from ordermill.operators.quality import product_constraint_violations
from ordermill.plans import gold, jobs
from ordermill.plans.silver import build_silver, cleaned_lines, write_silver
from ordermill.schemas import BRONZE_STAMP, GOLD_TABLES, PRODUCT_ATTRS, SOURCE_COLUMNS
from ordermill.sources.warehouse import Warehouse

AT = datetime.datetime(2024, 1, 2, 3, 4, 5)
STAMPS = ["data_ingestion_timestamp_bronze", "data_ingestion_timestamp_silver"]


def test_product_replay_equals_upserts_day_by_day(spark, medium_dir):
    start = jobs.source_table(spark, medium_dir, "product_dim")
    rows = jobs.feed_rows(spark, medium_dir)
    final, outcomes = gold.replay_product_days(start, rows, AT)

    schema = GOLD_TABLES["dim_product"]
    current = spark.createDataFrame(start.collect(), schema)
    days = sorted(r[0] for r in rows.select(unix_date_utc("landed_at")).distinct().collect())
    rejected = set()
    for day in days:
        day_rows = rows.filter(unix_date_utc("landed_at") == F.lit(day)).select(*SOURCE_COLUMNS)
        day_rows = day_rows.withColumn(BRONZE_STAMP, stamp_literal(AT))
        cands = dim.product_candidates(cleaned_lines(day_rows))
        if product_constraint_violations(cands).count() > 0:
            rejected.add(day)
            continue
        merged = dim.scd1_upsert(current, cands, "product_id", PRODUCT_ATTRS, "dim_product_key", "long")
        current = spark.createDataFrame(merged.collect(), schema)
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)
    assert {r["landing_day"] for r in outcomes.filter("outcome = 'rejected'").collect()} == rejected


def test_silver_rerun_replaces_and_views_follow(spark, small_dir):
    first = jobs.product_view_publish(spark, small_dir).count()
    again = jobs.product_view_publish(spark, small_dir).count()
    assert first == again > 0


def test_merged_silver_prefers_later_landing(spark, medium_dir):
    merged = jobs.merged_silver(spark, medium_dir, AT)
    base = jobs.silver(spark, medium_dir, AT)
    assert merged.count() >= base.count()
    assert merged.groupBy("order_id", "product_id").count().filter("count > 1").count() == 0
    diffs = jobs.feed_correction_diffs(spark, medium_dir)
    assert diffs.count() > 0


def test_warehouse_finds_tables_from_the_publish_log(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, prefix="logcase_")
    wh.create_layers()
    wh.replace(spark.range(3), "bronze", "t")
    wh.replace(spark.range(5), "bronze", "t")
    fresh = Warehouse(spark, scratch_dir, prefix="logcase_other_")
    assert fresh.read("bronze", "t").count() == 5


def test_fact_matches_silver_line_for_line(spark, small_dir):
    recon = jobs.fact_reconciliation(spark, small_dir)
    assert recon.filter(~F.col("agrees")).count() == 0


def test_silver_is_written_without_a_copy_in_between(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, prefix="one_copy_")
    wh.create_layers()
    write_silver(wh, jobs.bronze(spark, small_dir, AT), AT)
    assert {p.name for p in Path(scratch_dir, "silver").iterdir()} <= {"_db", "order_lines"}
    silver = build_silver(jobs.bronze(spark, small_dir, AT), AT)
    silver.collect()
    assert "ReusedExchange" in silver._jdf.queryExecution().executedPlan().toString()
