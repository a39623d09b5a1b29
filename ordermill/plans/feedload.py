"""Landed delta files into the bronze feed table, each file once.

A load first writes the files' rows, then their rejected lines, and last the
names of the files.  Only rows of named files count, so a load that stops at
any point changes nothing and can simply run again, and a file that was loaded
before is skipped.

Rows are stored by load attempt.  Whoever wants the rows of certain files reads
only the attempts that loaded them, however much was loaded before.

Rejected lines that can be repaired are loaded later by an attempt of their own:
naming it puts them into bronze and takes them out of quarantine in one step.

A file can be withdrawn: its rows then no longer count, and it is not loaded again.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.cleaning import stamp_literal
from ordermill.operators.keys import staged
from ordermill.schemas import BRONZE_STAMP, SOURCE_COLUMNS, SOURCE_SCHEMA
from ordermill.sources import feed
from ordermill.sources.warehouse import Warehouse

FEED_TABLE = "feed_order_lines"
QUARANTINE_TABLE = "feed_quarantine"
FILES_TABLE = "feed_files"
WITHDRAWN_TABLE = "feed_withdrawn_files"

_PLACE = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
]
_ATTEMPT = T.StructField("attempt", T.StringType())
_SCHEMAS = {
    FEED_TABLE: T.StructType([*SOURCE_SCHEMA, *_PLACE, T.StructField(BRONZE_STAMP, T.TimestampNTZType()), _ATTEMPT]),
    QUARANTINE_TABLE: T.StructType([
        *_PLACE, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()), _ATTEMPT
    ]),
    FILES_TABLE: T.StructType([_PLACE[0], _ATTEMPT]),
}


def _path(wh: Warehouse, table: str) -> str:
    return f"{wh.table_dir('bronze', table)}/loads"


def _read(wh: Warehouse, table: str) -> DataFrame:
    try:
        return wh.spark.read.schema(_SCHEMAS[table]).parquet(_path(wh, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return wh.spark.createDataFrame([], _SCHEMAS[table])  # nothing loaded yet


REPAIR = "repair-"


def _append(wh: Warehouse, table: str, rows: DataFrame, attempt: str) -> None:
    """Add rows to a table; those of an attempt lie in a folder of their own."""
    rows.write.mode("append").option("compression", "zstd").parquet(f"{_path(wh, table)}/attempt={attempt}")


def _name_files(wh: Warehouse, rows: DataFrame, attempt: str) -> None:
    """Make an attempt's rows count, all at once: the names go into one file."""
    _append(wh, FILES_TABLE, rows.select("file_name").distinct().coalesce(1), attempt)


def withdrawn_files(wh: Warehouse) -> DataFrame:
    """The names of the files that were taken back."""
    if wh.exists("bronze", WITHDRAWN_TABLE):
        return wh.read("bronze", WITHDRAWN_TABLE)
    return wh.spark.createDataFrame([], "file_name string")


def loaded_files(wh: Warehouse) -> DataFrame:
    """The files whose rows count, with the attempts that loaded them."""
    return _read(wh, FILES_TABLE).join(withdrawn_files(wh), "file_name", "left_anti")


def _loaded(wh: Warehouse, table: str, files: DataFrame | None = None) -> DataFrame:
    """The rows that count, of all files or only of ``files`` (file_name)."""
    named = loaded_files(wh)
    if files is not None:
        named = staged(named.join(files.distinct(), "file_name", "left_semi"))
        # No more attempts than files.
        attempts = [r["attempt"] for r in named.select("attempt").distinct().collect()]
        return _read(wh, table).where(F.col("attempt").isin(attempts)).join(named, ["file_name", "attempt"], "left_semi")
    return _read(wh, table).join(named, ["file_name", "attempt"], "left_semi")


def loaded_rows(wh: Warehouse) -> DataFrame:
    """Every feed row loaded so far: the 18 source columns, file_name, line_no,
    landed_at and the bronze stamp."""
    return _loaded(wh, FEED_TABLE).select(*SOURCE_COLUMNS, "file_name", "line_no", "landed_at", BRONZE_STAMP)


def quarantine_table(wh: Warehouse) -> DataFrame:
    """Every rejected line of the files loaded so far that was not repaired since."""
    repaired = _loaded(wh, FEED_TABLE).where(F.col("attempt").startswith(REPAIR)).select("file_name", "line_no")
    rejected = _loaded(wh, QUARANTINE_TABLE).select("file_name", "line_no", "landed_at", "line", "reason")
    return rejected.join(repaired, ["file_name", "line_no"], "left_anti")


def ingest_feed(wh: Warehouse, lines: DataFrame, at: datetime | None = None) -> DataFrame:
    """Load the files of ``lines`` that have not been loaded yet, stamped with
    the load time; returns the loaded rows of all files of ``lines`` in the 18
    source columns plus file_name, line_no and landed_at."""
    wh.create_layers()
    attempt = uuid.uuid4().hex
    new = lines.join(_read(wh, FILES_TABLE), "file_name", "left_anti")
    # Parsed once: both outputs and the list of files read the staged copy.
    classified = wh.spark.read.parquet(wh.stage(feed.classify_lines(new), "bronze", "feed_classified"))
    _append(wh, FEED_TABLE, feed.typed_rows(classified).withColumn(BRONZE_STAMP, stamp_literal(at or datetime.now())), attempt)
    _append(wh, QUARANTINE_TABLE, feed.rejected_lines(classified), attempt)
    _name_files(wh, classified, attempt)
    loaded = _loaded(wh, FEED_TABLE, lines.select("file_name"))
    return loaded.select(*SOURCE_COLUMNS, "file_name", "line_no", "landed_at")


def reload_quarantine(wh: Warehouse, lines: DataFrame, at: datetime | None = None) -> DataFrame:
    """Load the quarantined lines whose fault has one clear reading into bronze, each
    once, and take them out of quarantine; returns them with the reason for which
    they had been rejected.  ``lines`` has the header line of every such file.

    A run that stops before its end changes nothing.
    """
    attempt = REPAIR + uuid.uuid4().hex
    repaired = feed.repaired_rows(quarantine_table(wh), lines)
    rows = repaired.withColumn(BRONZE_STAMP, stamp_literal(at or datetime.now()))
    path = wh.stage(rows, "bronze", "feed_repaired")
    staged_rows = wh.spark.read.parquet(path)
    _append(wh, FEED_TABLE, staged_rows.drop("reason"), attempt)
    _name_files(wh, staged_rows, attempt)
    return staged_rows.drop(BRONZE_STAMP)
