"""Each analysis job against its DuckDB statement, on the small sample and on
the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from ordermill.plans import jobs
from ordermill.plans import sql as reference_sql

NAMES = reference_sql.available()

# On the odd tables silver holds products with two names, so every job that
# runs the product upsert is refused by its checks (tested separately).
REFUSED_ON_ODD = {
    "product_dim_upsert", "product_dim_source_mode_upsert", "nightly_load",
    "gold_star_load", "fact_sales_load", "fact_reconciliation", "region_segment_sales",
}


def run_and_compare(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, reference_sql.load(name))
    return diff(df.columns, rows, cols, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_sample(spark, small_dir, name):
    assert run_and_compare(spark, small_dir, name) == ""


@pytest.mark.parametrize("name", [n for n in NAMES if n not in REFUSED_ON_ODD])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert run_and_compare(spark, odd_dir, name) == ""
