"""Silver as CSV files for a relational database, with control totals.

Every order month has a folder of its own, and every file a header line.  A NULL is an
empty field and an empty text is ``""``, which is how databases read CSV.  Fields with
commas, quotes or line breaks are quoted, and a quote is written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schemas import BRONZE_STAMP, ORDER_LINE_KEY, SILVER_COLUMNS, SILVER_STAMP
from ordermill.sources.warehouse import Warehouse

EXPORT_COLUMNS = [c for c in SILVER_COLUMNS if c not in (BRONZE_STAMP, SILVER_STAMP)]
TOTALS_TABLE = "order_lines_export_totals"

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# A quoted line break ties a file to one task, so files stay small.
_LINES_PER_FILE = 500_000


class ExportRejected(RuntimeError):
    """The files do not hold what was exported; the previous export stays."""


def _write(lines: DataFrame, path: str) -> None:
    # By range, so that a month with very many lines is shared between tasks.
    spread = lines.repartitionByRange("order_month", *ORDER_LINE_KEY)
    writer = spread.write.mode("errorifexists").partitionBy("order_month").options(**_FORMAT)
    writer.option("nullValue", "").option("emptyValue", '""').option("maxRecordsPerFile", _LINES_PER_FILE).csv(path)


def read_export(like: DataFrame, path: str) -> DataFrame:
    """The lines of an export, with the columns and types of ``like``."""
    schema = T.StructType([*like.select(*EXPORT_COLUMNS).schema, T.StructField("order_month", T.DateType())])
    # The reader turns an empty field into this text and then into NULL.  No other
    # field can equal it, so an empty text stays one.
    null = uuid.uuid4().hex
    reader = like.sparkSession.read.schema(schema).options(**_FORMAT).option("multiLine", True)
    return reader.option("mode", "FAILFAST").option("nullValue", null).option("emptyValue", "").csv(path)


def _contents(lines: DataFrame) -> tuple:
    """A number of rows and a checksum that do not depend on the rows' order."""
    # Hashes pass over NULLs, so where they are is hashed too.
    cells = [c for name in EXPORT_COLUMNS for c in (F.col(name), F.col(name).isNull())]
    return tuple(lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells).cast("decimal(38,0)"))).first())


def control_totals(lines: DataFrame) -> DataFrame:
    """Lines, NULL fields, characters and sales of each order month."""
    texts = [f.name for f in lines.schema if isinstance(f.dataType, T.StringType)]
    nulls = sum((F.col(c).isNull().cast("long") for c in EXPORT_COLUMNS), F.lit(0))
    characters = sum((F.coalesce(F.char_length(c), F.lit(0)).cast("long") for c in texts), F.lit(0))
    return lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(nulls).alias("null_fields"), F.sum(characters).alias("characters"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )


def export_folder(wh: Warehouse) -> str | None:
    """The folder of the current export's files."""
    totals = wh.current_location("silver", TOTALS_TABLE)
    return totals and f"{wh.root}/export/order_lines/{totals.rsplit('/', 1)[1]}"


def export_silver(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Write silver as CSV files and return the control totals of the files read back.

    Each export has new files.  It becomes the current one when its totals are published,
    which happens only if the files hold exactly the rows of ``silver``.
    """
    version = wh.new_version()
    path = f"{wh.root}/export/order_lines/{version}"
    _write(silver.select(*EXPORT_COLUMNS, F.trunc("order_date", "month").alias("order_month")), path)
    written = read_export(silver, path)
    if _contents(written) != _contents(silver):
        raise ExportRejected(f"the files in {path} differ from silver")
    return wh.publish("silver", TOTALS_TABLE, wh.stage(control_totals(written), "silver", TOTALS_TABLE, version=version))
