"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordermill.functions import (
    double_text,
    id_prefix,
    name_initials,
    parse_day_first,
    postal_code_text,
    replace_prefix,
    round_cents,
    customer_drop_reason,
    unix_date_utc,
)
from ordermill.operators.cleaning import normalize_column_names


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_round_cents_scales_then_rounds_half_away(spark):
    vals = [1.005, 0.125, 2.675, -0.125, 0.004, None, 10.0, 2.5]
    got = [r[0] for r in one_col(spark, vals, "double").select(round_cents("x")).collect()]
    assert got == [1.0, 0.13, 2.68, -0.13, 0.0, None, 10.0, 2.5]


def test_postal_code_text_drops_leading_zeros_and_fills(spark):
    got = [r[0] for r in one_col(spark, [2108.0, 78701.0, None], "double").select(postal_code_text("x")).collect()]
    assert got == ["2108", "78701", "N/A"]


def test_replace_prefix_only_at_start(spark):
    got = [r[0] for r in one_col(spark, ["CA-2017-1", "US-2017-CA", None, "CA"], "string").select(replace_prefix("x")).collect()]
    assert got == ["US-2017-1", "US-2017-CA", None, "US"]


def test_parse_day_first_accepts_both_widths(spark):
    df = one_col(spark, ["8/3/2017", "08/03/2017", None], "string")
    got = [r[0] for r in df.select(parse_day_first("x")).collect()]
    assert got == [datetime.date(2017, 3, 8), datetime.date(2017, 3, 8), None]


def test_parse_day_first_lenient_gives_null(spark):
    df = one_col(spark, ["31/02/2017", "2019-03-04", "1/2/20190"], "string")
    assert [r[0] for r in df.select(parse_day_first("x", strict=False)).collect()] == [None, None, None]


def test_parse_day_first_reads_what_the_format_reads(spark):
    days, months, years = ("0", "1", "01", "29", "30", "31", "32"), ("0", "2", "02", "4", "12", "13"), ("0000", "1582", "1900", "2016", "9999")
    texts = [f"{d}/{m}/{y}" for d in days for m in months for y in years] + ["10/10/1582", " 1/1/2017", "1/1/17", "1-1-2017", "", None]
    df = one_col(spark, texts, "string")
    by_format = F.when(F.col("x").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date("x", "d/M/yyyy"))
    assert df.where(~parse_day_first("x", strict=False).eqNullSafe(by_format)).count() == 0


def test_parse_day_first_strict_fails_on_bad_text(spark):
    df = one_col(spark, ["31/02/2017"], "string")
    with pytest.raises(Exception):
        df.select(parse_day_first("x")).collect()


def test_name_initials_edge_cases(spark):
    names = ["Ann Lee", " Sample Company A", "Cy", "Ann Lee ", "Şeno Gajosto", "Bo  van Dam"]
    got = [r[0] for r in one_col(spark, names, "string").select(name_initials("x")).collect()]
    assert got == ["AL", "A", "CC", "A", "ŞG", "BD"]


def test_id_prefix(spark):
    got = [r[0] for r in one_col(spark, ["AL-1", "nohyphen", None, "-x"], "string").select(id_prefix("x")).collect()]
    assert got == ["AL", "nohyphen", None, ""]


def test_customer_drop_reason_order_and_substrings(spark):
    names = [None, "Desdemona Ray", "EXAMPLE Ltd", "Test sample", "Ann Lee", "SAMPLE"]
    got = [r[0] for r in one_col(spark, names, "string").select(customer_drop_reason("x")).collect()]
    assert got == ["null_name", "demo", "example", "test", None, "sample"]


def test_double_text_never_scientific(spark):
    vals = [0.0004, 12345678.9, 1e20, -0.0, 5.0, 17.84, 1.25e-5, None, -0.0012]
    got = [r[0] for r in one_col(spark, vals, "double").select(double_text("x")).collect()]
    assert got == ["0.0004", "12345678.9", "100000000000000000000.0", "0.0", "5.0", "17.84", "0.0000125", None, "-0.0012"]


def test_unix_date_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2019, 2, 2, 23, 30, tzinfo=datetime.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(unix_date_utc("t")).first()[0] == datetime.date(2019, 2, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_column_names_of_a_file(spark):
    df = spark.createDataFrame([(1, 2)], ["Sub-Category ", "Postal Code"])
    assert normalize_column_names(df).columns == ["sub_category", "postal_code"]
    with pytest.raises(ValueError, match="ship_date"):
        normalize_column_names(spark.createDataFrame([(1, 2)], ["Ship Date", "ship-date  "]))
