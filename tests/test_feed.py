"""Delta-file lines against a plain Python reading of the same files."""

from __future__ import annotations

import csv
import datetime
import re

from pyspark.sql import functions as F

from ordermill.plans import jobs
from ordermill.schemas import SOURCE_COLUMNS, snake_name
from ordermill.sources import feed

DATE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def real_date(text):
    if not DATE.match(text):
        return False
    d, m, y = (int(x) for x in text.split("/"))
    try:
        datetime.date(y, m, d)
    except ValueError:
        return False
    return True


def expected(lines):
    """Loadable rows and rejection reasons, computed line by line in Python."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    loaded, rejected = {}, {}
    for name, rs in by_file.items():
        rs.sort(key=lambda r: r["line_no"])
        header = [snake_name(h.strip()).replace("-", "_") for h in next(csv.reader([rs[0]["line"]]))]
        for r in rs[1:]:
            fields = next(csv.reader([r["line"]])) if r["line"] else []
            if all(f == "" for f in fields):
                continue
            key = (name, r["line_no"])
            if len(fields) != 18:
                rejected[key] = "field_count"
                continue
            v = dict(zip(header, fields))
            if not re.match(r"^[+-]?[0-9]+$", v["row_id"]):
                rejected[key] = "row_id"
            elif any(v[c] and not real_date(v[c]) for c in ("order_date", "ship_date")):
                rejected[key] = "date"
            elif v["postal_code"] and not v["postal_code"].isdigit():
                rejected[key] = "postal_code"
            elif v["sales"] and not re.match(r"^[+-]?[0-9]+(\.[0-9]+)?$", v["sales"]):
                rejected[key] = "sales"
            else:
                loaded[key] = v
    return loaded, rejected


def test_feed_parse_matches_python_reading(spark, medium_dir):
    lines = jobs.feed_lines(spark, medium_dir)
    want_rows, want_rejects = expected([r.asDict() for r in lines.collect()])
    classified = feed.classify_lines(lines)
    got_rejects = {(r["file_name"], r["line_no"]): r["reason"] for r in feed.rejected_lines(classified).collect()}
    assert got_rejects == want_rejects
    got = {(r["file_name"], r["line_no"]): r for r in feed.typed_rows(classified).collect()}
    assert set(got) == set(want_rows)
    for key, v in want_rows.items():
        row = got[key]
        assert row["order_id"] == (v["order_id"] or None)
        assert row["product_name"] == (v["product_name"] or None)
        assert row["sales"] == (float(v["sales"]) if v["sales"] else None)
        assert row["postal_code"] == (float(v["postal_code"]) if v["postal_code"] else None)
        assert row["row_id"] == int(v["row_id"])


def test_odd_lines(spark):
    # Made-up landed file with a reordered, padded header and broken lines.
    header = "Sales ,Row ID," + ",".join(h for h in [
        "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment", "Country",
        "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category", "Product Name"])
    good = '"12.50",7,US-1,1/2/2019,3/2/2019,Std,AB-1,"Lee, Ann",Consumer,US,Town,State,02108,East,P-1,Cat,Sub,"Desk, 48"" wide"'
    lines = [
        (1, header), (2, good), (3, ""), (4, ",,,,,,,,,,,,,,,,,"), (5, "1,2,3"),
        (6, good.replace("7,US-1", "x7,US-1")), (7, good.replace("1/2/2019", "31/2/2019")),
        (8, good.replace("02108", "0210A")), (9, good.replace('"12.50"', '"12,50"')),
        (10, good.replace(',"Desk, 48"" wide"', ',"unclosed, name')),
    ]
    df = spark.createDataFrame(
        [("f.csv", datetime.datetime(2019, 2, 4), n, t) for n, t in lines],
        "file_name string, landed_at timestamp, line_no bigint, line string",
    )
    classified = feed.classify_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in feed.rejected_lines(classified).collect()}
    assert reasons == {5: "field_count", 6: "row_id", 7: "date", 8: "postal_code", 9: "sales"}
    assert sorted(set(reasons.values()), key=feed.REJECT_REASONS.index) == feed.REJECT_REASONS
    rows = {r["line_no"]: r for r in feed.typed_rows(classified).collect()}
    assert set(rows) == {2, 10}
    assert rows[2]["sales"] == 12.5 and rows[2]["postal_code"] == 2108.0 and rows[2]["customer_name"] == "Lee, Ann"
    assert rows[2]["product_name"] == 'Desk, 48" wide'
    assert rows[10]["product_name"] == "unclosed, name"
    summary = feed.file_summary(classified, df).first()
    assert (summary["data_lines"], summary["loaded"], summary["rejected"], summary["skipped"]) == (9, 2, 5, 2)
    mapping = feed.header_mapping(df).orderBy("position").collect()
    assert mapping[0]["header"] == "Sales " and mapping[0]["column_name"] == "Sales" and mapping[0]["known"]
    assert [c for c in SOURCE_COLUMNS if c not in {snake_name(m["column_name"]) for m in mapping}] == []


def test_late_and_resent_lines(spark, medium_dir):
    rows = jobs.feed_rows(spark, medium_dir)
    late = feed.late_rows(rows, 30)
    bad = late.filter(F.col("lag_days") <= 30).count()
    assert bad == 0
    resent = feed.resent_lines(jobs.feed_lines(spark, medium_dir))
    assert resent.filter(F.col("copies") < 2).count() == 0
