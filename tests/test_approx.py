"""Estimates against exact counts and ranks on the odd tables."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ordermill.plans import jobs


def test_column_distinct_estimates_within_five_percent(spark, odd_dir):
    got = {r["column_name"]: (r["rows"], r["approx_distinct"]) for r in jobs.approx_column_distinct_counts(spark, odd_dir).collect()}
    ex = jobs.extract(spark, odd_dir)
    n = ex.count()
    for c in ex.columns:
        exact = ex.select(c).filter(F.col(c).isNotNull()).distinct().count()
        assert got[c][0] == n
        assert abs(got[c][1] - exact) <= 0.05 * exact


def test_customer_estimates_within_five_percent(spark, odd_dir):
    got = {(r["order_year"], r["region"]): (r["lines"], r["approx_customers"])
           for r in jobs.approx_distinct_customers(spark, odd_dir).collect()}
    s = jobs.silver(spark, odd_dir)
    exact = s.groupBy(F.year("order_date").alias("y"), "region").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
    want = {(r["y"], r["region"]): (r["n"], r["c"]) for r in exact.collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n and abs(got[k][1] - c) <= 0.05 * c


def test_quantiles_within_rank_error(spark, odd_dir):
    q = jobs.approx_sales_quantiles_by_subcategory(spark, odd_dir).collect()
    s = jobs.silver(spark, odd_dir)
    groups = {}
    for r in s.select("category", "sub_category", "sales").collect():
        if r["sales"] is not None:
            groups.setdefault((r["category"], r["sub_category"]), []).append(r["sales"])
    for r in q:
        vals = sorted(groups.get((r["category"], r["sub_category"]), []))
        assert r["n"] == len(vals)
        if not vals:
            assert r["p50"] is None
            continue
        assert r["p50"] <= r["p90"] <= r["p99"]
        for target, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(vals, got) + 1, bisect.bisect_right(vals, got)
            assert got in vals
            assert min(abs(k - target * len(vals)) for k in range(lo, hi + 1)) <= 0.01 * len(vals) + 1
