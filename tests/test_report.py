"""The exploratory report and the correction diffs against the single jobs."""

from __future__ import annotations

import datetime

import pytest

from ordermill.plans import jobs

AT = datetime.datetime(2024, 1, 2, 3, 4, 5)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_agrees_with_the_single_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.exploratory_analysis_report(spark, data_dir).collect()
    found = {(r["check"], r["item"]): r["value"] for r in rows}
    assert len(found) == len(rows)

    def figure(job):
        return job(spark, data_dir).first()[0]

    assert found["all_null_rows", None] == figure(jobs.all_null_row_count)
    assert found["duplicated_rows", None] == figure(jobs.duplicated_row_count)
    assert found["shipped_before_ordered", None] == figure(jobs.shipped_before_ordered_count)
    assert found["distinct_values", "customer_id"] == figure(jobs.distinct_customer_count)
    assert found["rows_at_lookup_place", None] == jobs.location_lookup_rows(spark, data_dir).count()
    assert found["rows_without_postal_code", None] == jobs.postal_code_null_rows(spark, data_dir).count()
    assert found["test_customer_rows", None] == jobs.test_customer_rows(spark, data_dir).count()
    assert found["initials_mismatches", None] == jobs.customer_initials_mismatches(spark, data_dir).count()
    assert found["initials_mismatches_after_repair", None] == 0
    assert found["duplicate_order_product_keys", None] == jobs.duplicate_order_product_keys(spark, data_dir).count()
    nulls = {r["column_name"]: r["nulls"] for r in jobs.null_counts(spark, data_dir).collect()}
    assert {item: value for (check, item), value in found.items() if check == "nulls"} == nulls
    charges = sum(r["potential_delivery_charge"] or 0 for r in jobs.delivery_charge_rounded(spark, data_dir).collect())
    assert sum(v or 0 for (c, _), v in found.items() if c == "potential_delivery_charges") == pytest.approx(charges)
    highest = [v for (check, _), v in found.items() if check == "highest_sale"]
    assert highest == [r["Max_Sales"] for r in jobs.top_product_city_sales(spark, data_dir).collect()]


def test_correction_diffs_compare_both_silvers(spark, medium_dir):
    def lines(silver):
        return {(r["order_id"], r["product_id"]): (r["sales"], r["order_date"]) for r in silver.collect()}

    old, new = lines(jobs.silver(spark, medium_dir, AT)), lines(jobs.merged_silver(spark, medium_dir, AT))
    expected = {(*key, old[key][0], new[key][0], old[key][1], new[key][1]) for key in old.keys() & new.keys() if old[key] != new[key]}
    found = [tuple(r) for r in jobs.feed_correction_diffs(spark, medium_dir).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected
