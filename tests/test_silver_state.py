"""Merging into bucketed silver: splits, stops, and what a repeated load reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.plans import feedload, jobs
from ordermill.plans.bronze import load_bronze
from ordermill.plans.silver_state import SilverMerger
from ordermill.sources.warehouse import Warehouse
from test_loads import STAMPS, as_text, extract, feed_file, order_line, rows


@pytest.fixture()
def wh(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, prefix=f"state{abs(hash(scratch_dir))}_")
    warehouse.create_layers()
    return warehouse


def test_buckets_split_and_a_stopped_merge_loses_nothing(spark, small_dir, wh, monkeypatch):
    merger = SilverMerger(wh, bucket_lines=700)
    merger.initialize(jobs.bronze(spark, small_dir))
    first = {b["bucket"]: b for b in merger._buckets().collect()}
    assert len(first) == 4 and all(0 < b["lines"] <= 1000 for b in first.values())
    old = rows(merger.lines())

    loaded = feedload.ingest_feed(wh, jobs.feed_lines(spark, small_dir)).cache()
    for stopped_at in ("order_line_state", "order_line_buckets"):
        stage = Warehouse.stage

        def stop(self, df, layer, table, *args):
            path = stage(self, df, layer, table, *args)
            if table == stopped_at:
                raise RuntimeError("stopped")
            return path

        with monkeypatch.context() as m:
            m.setattr(Warehouse, "stage", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                merger.merge(loaded)
        assert rows(merger.lines()) == old

    merger = SilverMerger(wh, bucket_lines=250)
    one = loaded.orderBy("file_name", "line_no").limit(1)
    merger.merge(one)
    second = {b["bucket"]: b for b in merger._buckets().collect()}
    # The bucket of that line is split; the others keep their files.
    assert len(second) > len(first) and sum(first.get(b) == second[b] for b in second) == 3
    merger.merge(loaded)
    assert rows(merger.silver().drop(*STAMPS)) == rows(jobs.merged_silver(spark, small_dir).drop(*STAMPS))


def test_deliveries_do_not_write_silver_again(spark, small_dir, wh):
    merger = SilverMerger(wh)
    merger.initialize(jobs.bronze(spark, small_dir))
    start = merger._buckets().collect()
    loaded = feedload.ingest_feed(wh, jobs.feed_lines(spark, small_dir)).cache()
    for third in range(3):
        merger.merge(loaded.where(F.col("line_no") % 3 == third))
    parts = merger._buckets().collect()
    assert len(start) == 1 and start[0] in parts
    # The second delivery is about as large as the first, and may take it up.
    assert 2 <= len(parts) <= 4 and sum(p["lines"] for p in parts) <= start[0]["lines"] + loaded.count()
    assert rows(merger.silver().drop(*STAMPS)) == rows(jobs.merged_silver(spark, small_dir).drop(*STAMPS))


def test_only_deliveries_are_gathered_by_bucket(spark, small_dir, wh, monkeypatch):
    gathered, stage = [], Warehouse.stage

    def watched(self, df, layer, table, *args, **named):
        if table == "order_line_state":
            gathered.append("RebalancePartitions" in df._jdf.queryExecution().optimizedPlan().toString())
        return stage(self, df, layer, table, *args, **named)

    monkeypatch.setattr(Warehouse, "stage", watched)
    merger = SilverMerger(wh, bucket_lines=700)
    merger.initialize(load_bronze(wh, jobs.extract(spark, small_dir)))
    old = rows(merger.lines())
    merger.merge(feedload.ingest_feed(wh, feed_file(spark, "a.csv", *as_text(order_line()))))
    merger.withdraw("a.csv")
    assert gathered == [False, True, False]
    assert rows(merger.lines()) == old


def test_totals_of_all_versions_take_one_shuffle_of_the_lines(spark, wh):
    merger = SilverMerger(wh)
    merger.initialize(jobs.bronze_rows(extract(spark, order_line(), order_line(order_id="US-2018-9", sales=None))))
    for i, sales in enumerate((4.0, 7.0)):
        # The first line is corrected, and another one is new.
        lines = as_text(order_line(row_id=50 + i, sales=sales), order_line(order_id=f"US-2018-{i}", sales=1.0))
        merger.merge(feedload.ingest_feed(wh, feed_file(spark, f"{i}.csv", *lines)))
    totals = merger.version_totals(5)
    want = [(age, v.count(), v.agg(F.sum("sales")).first()[0]) for age, v in enumerate(merger.versions(5))]
    assert [tuple(r) for r in totals.orderBy("version_age").collect()] == want and len(want) == 3
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(order_id") == 1


def test_a_load_reads_the_attempts_of_its_own_files(spark, wh):
    for name in ("a.csv", "b.csv"):
        loaded = feedload.ingest_feed(wh, feed_file(spark, name, *as_text(order_line())))
    assert [r["file_name"] for r in loaded.collect()] == ["b.csv"]
    filters = loaded._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1:]
    assert any(f.startswith(("attempt#", "isnotnull(attempt#")) for f in filters)


REPAIRABLE = [
    dict(row_id=1, order_date="2019-02-03"), dict(row_id=2, sales="$14.20"), dict(row_id=3, sales="7"),
]
HOPELESS = [dict(row_id=5, order_date="2019-02-31"), dict(row_id=6, sales="N/A"), dict(row_id="x", sales="$1")]


def test_repaired_lines_move_from_quarantine_to_bronze_once(spark, wh, monkeypatch):
    # Made-up lines, most of them faulty on purpose.
    comma = as_text(order_line(row_id=4, sales="AMOUNT"))[0].replace("AMOUNT", '"12,50"')
    texts = [*as_text(*[order_line(**v) for v in REPAIRABLE]), comma, *as_text(*[order_line(**v) for v in HOPELESS]), "too,few"]
    lines = feed_file(spark, "a.csv", *texts)
    feedload.ingest_feed(wh, lines)
    assert feedload.quarantine_table(wh).count() == 7 and feedload.loaded_rows(wh).count() == 1

    with monkeypatch.context() as m:
        m.setattr(feedload, "_name_files", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            feedload.reload_quarantine(wh, lines)
    assert feedload.quarantine_table(wh).count() == 7 and feedload.loaded_rows(wh).count() == 1

    repaired = feedload.reload_quarantine(wh, lines)
    got = {(r["row_id"], r["order_date"], r["sales"], r["line_no"], r["reason"]) for r in repaired.collect()}
    assert got == {(1, "03/02/2019", 10.0, 2, "date"), (2, "31/01/2018", 14.2, 3, "sales"), (4, "31/01/2018", 12.5, 5, "sales")}
    assert feedload.reload_quarantine(wh, lines).count() == 0
    assert sorted(r["row_id"] for r in feedload.loaded_rows(wh).collect()) == [1, 2, 3, 4]
    assert sorted(r["line_no"] for r in feedload.quarantine_table(wh).collect()) == [6, 7, 8, 9]
