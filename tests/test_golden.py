"""A hand-made 13-line extract through bronze and silver, and the profile
figures it must give.  Names, IDs and amounts are made up for the test."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators import profiling, quality
from ordermill.operators.cleaning import extract_rows, fix_order_prefix
from ordermill.plans.bronze import bronze_rows, read_extract_csv
from ordermill.plans.silver import build_silver

GOLDEN_CSV = """Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,CA-2017-1,20/01/2017,25/01/2017,Standard,AL-1,Ann Lee,Consumer,United States,Austin,Texas,78701,Central,P-2,Furniture,Tables,"Desk, 48"" wide",5.0
2,US-2017-1,03/02/2017,06/02/2017,Standard,AL-1,Ann Lee,Consumer,United States,Austin,Texas,78701,Central,P-2,Furniture,Tables,"Desk, 48"" wide",25.0
3,CA-2017-2,8/3/2017,7/3/2017,Express,XX-2,Bo van Dam,Corporate,United States,Burlington,Vermont,,East,P-3,Furniture,Tables,Side table,10.0
3,CA-2017-2,8/3/2017,7/3/2017,Express,XX-2,Bo van Dam,Corporate,United States,Burlington,Vermont,,East,P-3,Furniture,Tables,Side table,10.0
4,CA-2017-3,01/04/2017,02/04/2017,Standard,SC-3, Sample Company A,Corporate,United States,Austin,Texas,78701,Central,P-3,Furniture,Tables,Side table,1.0
5,CA-2017-4,01/04/2017,02/04/2017,Standard,DR-4,Desdemona Ray,Consumer,United States,Austin,Texas,78701,Central,P-3,Furniture,Tables,Side table,2.0
6,CA-2017-5,05/05/2017,09/05/2017,Standard,CC-5,Cy,Consumer,United States,Boston,Massachusetts,02108,East,P-4,Office,Paper,Notepad,9.0
7,CA-2017-5,05/05/2017,09/05/2017,Standard,CC-5,Cy,Consumer,United States,Boston,Massachusetts,02108,East,P-4,Office,Paper,Notepad,2.1
8,US-2017-6,06/05/2017,06/05/2017,Express,CC-5,Cy,Consumer,United States,Boston,Massachusetts,02108,East,P-4,Office,Paper,Notepad,0.7
9,US-2017-CA,07/05/2017,08/05/2017,Express,AL-1,Ann Lee,Consumer,United States,Austin,Texas,78701,Central,P-5,Office,Paper,Card,1.005
10,US-2017-8,01/06/2017,02/06/2017,Standard,AL-1,Ann Lee,Consumer,United States,Austin,Texas,78701,Central,P-6,Office,Labels,Sticker,0.004
11,US-2017-9,02/06/2017,03/06/2017,Standard,AL-1,Ann Lee,Consumer,United States,Austin,Texas,78701,Central,P-6,Office,Labels,Sticker,0.125
,,,,,,,,,,,,,,,,,
"""

EXPECTED_SILVER = {
    ("US-2017-1", "P-2"): (datetime.date(2017, 2, 3), "78701", 25.0, 10.0, 15.0, 3.0),
    ("US-2017-2", "P-3"): (datetime.date(2017, 3, 8), "N/A", 10.0, 10.0, 0.0, 1.0),
    ("US-2017-5", "P-4"): (datetime.date(2017, 5, 5), "2108", 2.1, 0.7, 1.4000000000000001, 4.0),
    ("US-2017-6", "P-4"): (datetime.date(2017, 5, 6), "2108", 0.7, 0.7, 0.0, 1.0),
    ("US-2017-CA", "P-5"): (datetime.date(2017, 5, 7), "78701", 1.0, 0.7, 0.30000000000000004, 2.0),
    ("US-2017-8", "P-6"): (datetime.date(2017, 6, 1), "78701", 0.0, 0.0, 0.0, None),
    ("US-2017-9", "P-6"): (datetime.date(2017, 6, 2), "78701", 0.13, 0.0, 0.13, None),
}

AT = datetime.datetime(2024, 1, 2, 3, 4, 5)


@pytest.fixture()
def golden_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return read_extract_csv(spark, path)


@pytest.fixture()
def golden(spark, scratch_dir, golden_csv):
    """The extract as the pipeline holds it: loaded into a Parquet table."""
    path = os.path.join(scratch_dir, "bronze")
    golden_csv.write.parquet(path)
    return spark.read.parquet(path)


def test_csv_reader_types_by_name_and_keeps_text(golden_csv):
    golden = golden_csv
    types = dict(golden.dtypes)
    assert types["row_id"] == "bigint" and types["postal_code"] == "double" and types["sales"] == "double"
    names = {r["product_name"] for r in golden.collect()}
    assert 'Desk, 48" wide' in names
    assert " Sample Company A" in {r["customer_name"] for r in golden.collect()}
    assert golden.count() == 13


def test_silver_rows_match_the_worked_example(golden):
    silver = build_silver(bronze_rows(golden, AT), AT)
    got = {
        (r["order_id"], r["product_id"]): (
            r["order_date"], r["postal_code"], r["sales"], r["potential_selling_price"],
            r["potential_delivery_charges"], r["potential_quantities"],
        )
        for r in silver.collect()
    }
    assert got == EXPECTED_SILVER
    stamps = silver.select("data_ingestion_timestamp_silver").distinct().collect()
    assert [r[0] for r in stamps] == [AT]


def test_profile_figures(golden):
    assert profiling.all_null_row_count(golden).first()[0] == 1
    assert profiling.duplicated_row_count(golden).first()[0] == 2
    assert profiling.distinct_count_with_null(golden, ["customer_id"], "n").first()[0] == 6
    nulls = {r["column_name"]: r["nulls"] for r in profiling.null_counts(golden).collect()}
    assert nulls["postal_code"] == 3 and all(v == 1 for k, v in nulls.items() if k != "postal_code")
    assert {r[0] for r in quality.distinct_prefixes(golden).collect()} == {"CA", "US", None}


def test_quality_after_repeat_removal(golden):
    t1 = extract_rows(golden)
    assert quality.shipped_before_ordered_count(t1).first()[0] == 1
    mism = quality.customer_initials_mismatches(fix_order_prefix(t1))
    assert sorted(r["customer_id"] for r in mism.collect()) == ["SC-3", "XX-2"]
    repaired = {r["customer_id"]: r["repaired_id"] for r in quality.customer_id_prefix_repair(mism).collect()}
    assert repaired == {"XX-2": "BD-2", "SC-3": "A-3"}
    assert quality.customer_initials_mismatches(
        mism.select(F.col("customer_name"), quality.repaired_customer_id().alias("customer_id"))
    ).count() == 0
    dups = {(r["order_id"], r["product_id"]): r["count"] for r in quality.duplicate_keys(fix_order_prefix(t1)).collect()}
    assert dups == {("US-2017-1", "P-2"): 2, ("US-2017-5", "P-4"): 2}


def test_bad_date_fails_the_silver_build(spark):
    rows = [(1, "US-1", "31/02/2017", "01/03/2017", "Std", "AB-1", "Al Bo", "Consumer", "US", "X", "Y", 1.0, "E",
             "P-1", "C", "S", "N", 1.0)]
    from ordermill.schemas import SOURCE_SCHEMA

    df = spark.createDataFrame(rows, SOURCE_SCHEMA)
    with pytest.raises(Exception):
        build_silver(bronze_rows(df, AT), AT).collect()
