"""Withdrawn files, repaired keys, lineage, clean-up, export and return predictions."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.operators import dimensional as dim
from ordermill.operators.returning import fit_return_model, predict_returns
from ordermill.plans import feedload, gold, jobs
from ordermill.plans.bronze import load_bronze
from ordermill.plans.silver import cleaned_rows
from ordermill.plans.silver_state import SilverMerger
from ordermill.schemas import ORDER_LINE_KEY
from ordermill.sources import export
from ordermill.sources.warehouse import Warehouse
from test_loads import STAMPS, as_text, extract, feed_file, order_line, rows


@pytest.fixture()
def wh(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, prefix=f"fix{abs(hash(scratch_dir))}_")
    warehouse.create_layers()
    return warehouse


def stop(*_, **__):
    raise RuntimeError("stopped")


def by_key(df):
    return {(r["order_id"], r["product_id"]): r for r in df.collect()}


# -- withdrawal ----------------------------------------------------------------

@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_withdrawing_a_file_equals_never_loading_it(spark, wh, request, monkeypatch, folder):
    data = request.getfixturevalue(folder)
    lines = jobs.feed_lines(spark, data)
    name = lines.agg(F.min(F.struct("landed_at", "file_name"))["file_name"]).first()[0]
    merger = SilverMerger(wh, bucket_lines=500)
    merger.initialize(load_bronze(wh, jobs.extract(spark, data), merger.at))
    merger.merge(feedload.ingest_feed(wh, lines, merger.at))
    before = merger.silver()
    old = rows(before)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merger.withdraw(name)
    assert rows(merger.silver()) == old and name in {r["file_name"] for r in feedload.loaded_rows(wh).collect()}

    changes = by_key(merger.withdraw(name))
    fresh = Warehouse(spark, f"{wh.root}/fresh", prefix=f"{wh.prefix}fresh_")
    other = SilverMerger(fresh)
    other.initialize(jobs.bronze(spark, data))
    other.merge(feedload.ingest_feed(fresh, lines.where(F.col("file_name") != name)))
    after = other.silver().drop(*STAMPS)
    assert rows(wh.read("silver", "order_lines").drop(*STAMPS)) == rows(after)
    assert rows(merger.silver().drop(*STAMPS)) == rows(after)

    measures = ["potential_selling_price", "potential_delivery_charges", "potential_quantities"]
    was, now = by_key(before.drop(*STAMPS, *measures)), by_key(after.drop(*measures))
    expected = {
        k: ("restored" if k in now else "removed", r["sales"], now[k]["sales"] if k in now else None,
            r["order_date"], now[k]["order_date"] if k in now else None)
        for k, r in was.items() if now.get(k) != r
    }
    assert expected and {k: tuple(r)[2:] for k, r in changes.items()} == expected

    # Neither a second withdrawal, nor an unknown file, nor a later load changes anything.
    assert merger.withdraw(name).isEmpty() and merger.withdraw("unknown.csv").isEmpty()
    merger.merge(feedload.ingest_feed(wh, lines))
    assert rows(merger.silver().drop(*STAMPS)) == rows(after)
    assert name not in {r["file_name"] for r in feedload.quarantine_table(wh).select("file_name").collect()}


# -- surrogate keys -------------------------------------------------------------

def test_rows_that_share_a_key_get_their_own(spark):
    given = [("B", "b", 1), ("A", "a", 1), (None, "n", 1), (None, "n", 1), ("C", "c", 7), ("D", "d", 3), ("E", "e", None)]
    members = spark.createDataFrame(given, "product_id string, product_name string, dim_product_key long")
    repaired = dim.with_own_keys(members, "product_id", "dim_product_key")
    expected = [("A", 1, 1), ("B", 1, 8), (None, 1, 9), (None, 1, 10), ("C", 7, 7), ("D", 3, 3), ("E", None, 11)]
    assert rows(repaired.select("product_id", "old_key", "dim_product_key")) == sorted(expected, key=str)
    again = dim.with_own_keys(repaired.drop("old_key"), "product_id", "dim_product_key")
    assert again.where("not old_key <=> dim_product_key").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_star_joins_each_line_to_its_product(spark, request, folder, monkeypatch):
    data = request.getfixturevalue(folder)
    wh, silver, _ = jobs.refreshed_star(spark, data, "key_repair_test")
    tables = [("gold", "dim_product"), ("gold", "fact_sales")]
    old = [wh.current_location(*t) for t in tables]
    with monkeypatch.context() as m:
        m.setattr(gold, "check_fact", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            gold.repair_product_keys(wh, silver)
    assert [wh.current_location(*t) for t in tables] == old

    repaired = gold.repair_product_keys(wh, silver).collect()
    keys = [r["dim_product_key"] for r in repaired]
    assert len(set(keys)) == len(keys) and any(r["old_product_key"] != r["dim_product_key"] for r in repaired)
    counts = {r["product_id"]: r["count"] for r in silver.groupBy("product_id").count().collect()}
    first = {}
    for r in sorted(repaired, key=lambda r: r["dim_product_key"]):
        assert r["fact_lines"] == (counts.get(r["product_id"], 0) if r["product_id"] not in first else 0)
        first[r["product_id"]] = r
    assert sum(r["fact_lines"] for r in repaired) == silver.count()
    assert all(r["old_product_key"] == r["dim_product_key"] for r in gold.repair_product_keys(wh, silver).collect())


# -- lineage -------------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lineage_matches_a_plain_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    columns = [*ORDER_LINE_KEY, "order_date", "landed_at", "row_id", "file_name", "line_no"]
    given = cleaned_rows(jobs.extract(spark, data)).withColumns({c: F.lit(None) for c in ("landed_at", "file_name", "line_no")})
    found = defaultdict(list)
    for r in [*given.select(*columns).collect(), *cleaned_rows(jobs.feed_rows(spark, data)).select(*columns).collect()]:
        found[tuple(r)[:2]].append(tuple(r)[2:])
    expected = []
    for key, sources in found.items():
        best = max(sources, key=lambda s: [(v is not None, v) for v in s])
        expected.append((*key, best[2], best[3], best[4], best[1], len(sources), len({s[3] for s in sources} - {None})))
    lineage = jobs.silver_line_lineage(spark, data)
    assert lineage.columns == ["order_id", "product_id", "row_id", "file_name", "line_no", "landed_at", "source_lines", "feed_files"]
    assert rows(lineage) == sorted(expected, key=str)


# -- clean-up --------------------------------------------------------------------------

def test_clean_up_keeps_the_newest_versions(spark, wh):
    other = Warehouse(spark, wh.root, prefix=wh.prefix)
    foreign = other.stage(spark.range(1), "silver", "order_lines_staged")
    merger = SilverMerger(wh)
    merger.initialize(extract(spark, order_line()))
    for i in range(2, 5):
        merger.merge(feedload.ingest_feed(wh, feed_file(spark, f"{i}.csv", *as_text(order_line(order_id=f"US-2018-{i}", sales=float(i))))))
    leftover = wh.stage(spark.range(1), "silver", "order_lines")
    made = [path for _, _, path in wh._written]
    merger.clean_up(keep=2)
    assert [v.count() for v in merger.versions(2)] == [4, 3]
    gone = [path for path in made if not os.path.exists(path)]
    assert leftover in gone and len(gone) >= 5 and os.path.exists(foreign)
    assert wh.remove_superseded(2, [path for path in made if path not in gone]) == []
    # Loads go on, and remember what they loaded.
    merger.merge(feedload.ingest_feed(wh, feed_file(spark, "5.csv", *as_text(order_line(order_id="US-2018-5")))))
    assert merger.lines().count() == 5 and feedload.loaded_rows(wh).count() == 4
    with pytest.raises(ValueError, match="current version"):
        wh.remove_superseded(0)


def test_monthly_versions(spark, small_dir):
    left = sorted(jobs.silver_version_cleanup(spark, small_dir, keep=3).collect())
    merged = jobs.merged_lines(spark, small_dir)
    assert [r["version_age"] for r in left] == [0, 1, 2]
    assert left[0]["silver_lines"] == merged.count()
    assert left[0]["silver_sales"] == pytest.approx(merged.agg(F.sum("sales")).first()[0])
    month = left[1]["landed_month"]
    lines = jobs.feed_rows(spark, small_dir).where(F.trunc("landed_at", "month") <= F.lit(month))
    keys = cleaned_rows(jobs.extract(spark, small_dir)).select(*ORDER_LINE_KEY).union(cleaned_rows(lines).select(*ORDER_LINE_KEY))
    assert left[1]["silver_lines"] == keys.distinct().count()
    every = jobs.silver_version_cleanup(spark, small_dir, keep=50).collect()
    assert max(every)["landed_month"] is None and max(every)["silver_lines"] == jobs.unpriced_silver(spark, small_dir).count()


# -- export -------------------------------------------------------------------------------

# Made-up texts that CSV files easily spoil.
AWKWARD = [None, "", '""', '"', " both ends ", "a,b", 'say "x", twice', "line\nbreak", "return\r\nboth", "\r", "\\", '\\"', "NULL", "N/A", "\\N", "#", "é😀", "\t"]


def test_exported_files_hold_exactly_silver(spark, wh, monkeypatch):
    given = [order_line(order_id=f"US-2018-{i}", product_name=t, city=t, order_date=f"1/{i % 3 + 1}/2018", sales=i / 7) for i, t in enumerate(AWKWARD)]
    given.append(order_line(order_id=None, product_id=None, order_date=None, ship_date=None, sales=None, postal_code=None))
    silver = jobs.build_silver(jobs.bronze_rows(extract(spark, *given)))
    totals = export.export_silver(wh, silver)
    folder = export.export_folder(wh)
    assert rows(export.read_export(silver, folder).drop("order_month")) == rows(silver.select(*export.EXPORT_COLUMNS))
    assert {r["order_month"]: r["lines"] for r in totals.collect()} == {None: 1, **{date(2018, m, 1): 6 for m in (1, 2, 3)}}
    characters = sum(len(v) for r in silver.select(*export.EXPORT_COLUMNS).collect() for v in r if isinstance(v, str))
    assert sum(r["characters"] for r in totals.collect()) == characters

    with monkeypatch.context() as m:
        m.setattr(export, "_write", lambda lines, path, write=export._write: write(lines.limit(3), path))
        with pytest.raises(export.ExportRejected):
            export.export_silver(wh, silver)
    assert export.export_folder(wh) == folder
    export.export_silver(wh, silver.limit(1))
    assert export.export_folder(wh) != folder and export.read_export(silver, export.export_folder(wh)).count() == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_totals_of_samples(spark, request, folder):
    data = request.getfixturevalue(folder)
    merged = jobs.merged_silver(spark, data).withColumn("order_month", F.trunc("order_date", "month"))
    got, expected = jobs.silver_file_export(spark, data), export.control_totals(merged)
    assert got.drop("sales").exceptAll(expected.drop("sales")).isEmpty() and got.count() == expected.count()


# -- returning customers ---------------------------------------------------------------------

def test_predictions_beat_the_true_share_and_ignore_later_lines(spark, medium_dir):
    cutoff = date(2018, 7, 1)
    got = {r["customer_id"]: r for r in jobs.customer_return_prediction(spark, medium_dir).collect()}
    share = sum(r["returned"] for r in got.values()) / len(got)
    error = sum((r["return_probability"] - r["returned"]) ** 2 for r in got.values()) / len(got)
    assert len(got) >= 1000 and error < share * (1 - share) * 0.97

    lines = jobs.unpriced_silver(spark, medium_dir).where("customer_id is not null and order_date is not null")
    past = lines.where(F.col("order_date") < F.lit(cutoff)).repartition(5)
    again = predict_returns(past, fit_return_model(past, cutoff), cutoff).collect()
    assert {r["customer_id"]: r["return_probability"] for r in again} == {c: r["return_probability"] for c, r in got.items()}
    assert not any(r["returned"] for r in again)


def test_few_or_no_customers(spark):
    schema = "customer_id string, order_id string, order_date date"
    none = spark.createDataFrame([], schema)
    assert predict_returns(none, fit_return_model(none, date(2018, 7, 1)), date(2018, 7, 1)).isEmpty()
    day = date(2018, 6, 30)
    one = spark.createDataFrame([("A", None, day), ("A", "1", day), ("A", "2", date(2018, 12, 31)), ("B", "3", date(2019, 1, 1)), (None, "4", day), ("C", None, day), ("C", "5", date(2019, 1, 1))], schema)
    got = {r["customer_id"]: (r["orders_before"], r["returned"]) for r in predict_returns(one, fit_return_model(one, date(2018, 7, 1)), date(2018, 7, 1)).collect()}
    assert got == {"A": (1, True), "C": (0, False)}
