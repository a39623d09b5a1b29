"""Type-1 upserts of the product dimension on small made-up batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import dimensional as dim
from ordermill.operators.quality import product_constraint_violations
from ordermill.plans import gold
from ordermill.schemas import GOLD_TABLES, PRODUCT_ATTRS
from ordermill.sources.warehouse import Warehouse

TUPLE = "product_id string, product_name string, category string, sub_category string"
FIRST = [("P-2", "Desk", "Furniture", "Tables"), ("P-3", "Side table", "Furniture", "Tables"),
         ("P-4", "Notepad", "Office", "Paper"), ("P-5", "Card", "Office", "Paper"), ("P-6", "Sticker", "Office", "Labels")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[-1], str(t[0])))


def empty_dim(spark):
    return spark.createDataFrame([], GOLD_TABLES["dim_product"])


def upsert(current, batch, spark, new_keys=None):
    return dim.scd1_upsert(current, spark.createDataFrame(batch, TUPLE), "product_id", PRODUCT_ATTRS,
                           "dim_product_key", "long", new_keys)


@pytest.fixture()
def loaded(spark):
    return spark.createDataFrame(rows(upsert(empty_dim(spark), FIRST, spark)), GOLD_TABLES["dim_product"])


def test_first_load_numbers_by_product_id(loaded):
    assert [(r[0], r[4]) for r in rows(loaded)] == [("P-2", 1), ("P-3", 2), ("P-4", 3), ("P-5", 4), ("P-6", 5)]


def test_same_or_empty_batch_changes_nothing(spark, loaded):
    assert rows(upsert(loaded, FIRST, spark)) == rows(loaded)
    assert rows(upsert(loaded, [], spark)) == rows(loaded)


def test_rename_keeps_key_and_null_overwrites(spark, loaded):
    out = {r[0]: r for r in rows(upsert(loaded, [("P-3", "Low table", "Furniture", "Tables")], spark))}
    assert out["P-3"] == ("P-3", "Low table", "Furniture", "Tables", 2) and len(out) == 5
    out = {r[0]: r for r in rows(upsert(loaded, [("P-3", None, "Furniture", "Tables")], spark))}
    assert out["P-3"][1] is None and out["P-3"][4] == 2


def test_new_product_stable_and_source_keys(spark, loaded):
    batch = [("P-1", "Lamp", "Furniture", "Lamps")] + FIRST
    stable = {r[0]: r[4] for r in rows(upsert(loaded, batch, spark))}
    assert stable["P-1"] == 6
    cands = spark.createDataFrame(batch, TUPLE)
    source = rows(upsert(loaded, batch, spark, dim.view_numbering(cands)))
    assert [r for r in source if r[0] == "P-1"][0][4] == 1
    assert [r[4] for r in source].count(1) == 2


def test_null_product_id_matches_null(spark, loaded):
    once = upsert(loaded, [(None, "Mystery", "Office", "Paper")], spark)
    once = spark.createDataFrame(rows(once), GOLD_TABLES["dim_product"])
    twice = rows(upsert(once, [(None, "Mystery", "Office", "Paper")], spark))
    assert [r for r in twice if r[0] is None] == [(None, "Mystery", "Office", "Paper", 6)]


def test_violations_found(spark):
    batch = spark.createDataFrame(
        [("P-3", "A", "C", "S"), ("P-3", "B", "C", "S"), ("P-9", "x" * 301, "C", "S"), (None, "y" * 400, "C", "S"),
         ("P-8", "é" * 300, "C", "S")], TUPLE)
    got = sorted((str(r[0]), r[1], r[2]) for r in product_constraint_violations(batch).collect())
    assert got == [("None", "too_long", "product_name"), ("P-3", "duplicate_key", "product_id"),
                   ("P-9", "too_long", "product_name")]


def test_refused_upsert_leaves_dimension_unchanged(spark, scratch_dir, loaded):
    wh = Warehouse(spark, scratch_dir, prefix="upsert_case_")
    wh.create_layers()
    bad_silver = spark.createDataFrame(
        [("P-3", "A", "C", "S"), ("P-3", "B", "C", "S")], TUPLE
    ).withColumn("order_id", F.lit("US-1"))
    wh.replace(bad_silver, "silver", "order_lines")
    wh.replace(loaded, "gold", "dim_product")
    with pytest.raises(gold.LoadRejected):
        gold.upsert_products(wh)
    assert rows(wh.read("gold", "dim_product")) == rows(loaded)
