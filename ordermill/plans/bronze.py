"""Source to bronze: read the extract and load it unchanged, stamped once per run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.cleaning import add_ingestion_timestamp, normalize_column_names
from ordermill.schemas import BRONZE_COLUMNS, SOURCE_COLUMNS, SOURCE_TYPES
from ordermill.sources.warehouse import Warehouse


def read_extract_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headered CSV extract (a file, folder or glob).

    Every field is read as text and the known columns are then cast by name,
    so the file may order its columns freely and no inference pass is needed.
    ``""`` inside a quoted field is a quote.  ``multiline`` allows quoted line
    breaks but makes each file unsplittable, so it is off by default.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .csv(path)
    )
    df = normalize_column_names(raw)
    return df.select(*[
        F.col(c).cast(SOURCE_TYPES[c]).alias(c) if c in SOURCE_TYPES else F.col(c) for c in df.columns
    ])


def bronze_rows(extract: DataFrame, at: datetime | None = None) -> DataFrame:
    """The extract as bronze rows: the 18 columns, unchanged, plus the stamp."""
    return add_ingestion_timestamp(extract.select(*SOURCE_COLUMNS), "bronze", at).select(*BRONZE_COLUMNS)


def load_bronze(warehouse: Warehouse, extract: DataFrame, at: datetime | None = None) -> DataFrame:
    """Replace the bronze order-line table with the extract; returns the table."""
    return warehouse.replace(bronze_rows(extract, at), "bronze", "order_lines")
