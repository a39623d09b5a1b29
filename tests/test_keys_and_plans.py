"""Surrogate keys, keep-latest determinism and the shape of the plans."""

from __future__ import annotations

import contextlib
import io
import os
import random
from urllib.parse import urlparse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.cleaning import keep_latest
from ordermill.operators.keys import assign_positions, sort_columns, staged
from ordermill.operators.returning import customer_activity
from ordermill.plans import jobs


def test_parallel_positions_equal_a_global_row_number(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([None, "a", "b", "c", "É"]) , rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v int, i int").repartition(5)
    order = sort_columns(["k", "v", "i"])
    got = assign_positions(df, order, "pos", offset=10)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)) + 10)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(0, 3)),
                          st.integers(0, 3), st.sampled_from(["x", "y", None])), min_size=1, max_size=30),
       st.integers(1, 4))
def test_keep_latest_ignores_row_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, d int, r int, t string")
    a = keep_latest(df, ["k"], ["d", "r"]).collect()
    b = keep_latest(df.repartition(parts).orderBy(F.rand(1)), ["k"], ["d", "r"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    for row in a:
        group = [x for x in rows if x[0] == row["k"]]
        best = max(group, key=lambda x: ((x[1] is not None, x[1] or 0), x[2], (x[3] is not None, x[3] or "")))
        assert tuple(row) == best


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_no_python_functions_in_the_pipelines(spark, small_dir):
    for df in (jobs.silver(spark, small_dir), jobs.feed_rows(spark, small_dir),
               jobs.column_profile(spark, small_dir), jobs.quantity_nearest(spark, small_dir)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_silver_has_no_single_partition_exchange(spark, small_dir):
    text = plan_text(jobs.silver(spark, small_dir))
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text


def test_column_pruning_reaches_the_scan(spark, small_dir):
    scan = jobs.extract(spark, small_dir).select("order_id").filter(F.col("order_id").startswith("CA"))
    formatted = plan_text(scan, "formatted")
    assert "ReadSchema: struct<order_id:string>" in formatted
    assert "PushedFilters: [IsNotNull(order_id), StringStartsWith(order_id,CA)]" in formatted


def test_keep_latest_combines_before_the_shuffle(spark):
    # One key carries a third of the rows; the partial step must reduce it
    # to one row per task before the exchange.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i % 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, d int, r int").repartition(6)
    out = keep_latest(df, ["k"], ["d", "r"])
    text = plan_text(out)
    assert "partial_max" in text and text.index("partial_max") > text.index("Exchange")
    hot = [r for r in out.collect() if r["k"] == "hot"]
    assert hot == [max((x for x in rows if x[0] == "hot"), key=lambda x: (x[1], x[2]))]


def test_staged_rows_are_compressed_files(spark):
    rows = spark.range(20_000).selectExpr("id", "'the same long text in every row' AS text")
    kept = staged(rows)
    size = sum(os.path.getsize(urlparse(f).path) for f in kept.inputFiles())
    assert kept.dtypes == rows.dtypes and kept.count() == 20_000
    assert 0 < size < 20_000 * 10


def test_customer_activity_does_not_multiply_the_lines(spark):
    lines = spark.sql("SELECT 'C1' AS customer_id, 'O1' AS order_id, DATE '2018-01-01' AS order_date")
    activity = customer_activity(lines, [F.lit(f"2018-0{m}-02").cast("date") for m in range(1, 5)])
    assert "Expand" not in activity._jdf.queryExecution().optimizedPlan().toString()
    assert [r["orders_before"] for r in activity.collect()] == [1, 1, 1, 1]
