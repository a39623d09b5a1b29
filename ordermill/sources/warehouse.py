"""The warehouse: bronze, silver and gold namespaces of Parquet tables.

Every write goes to a fresh version folder under the table's folder and is
published only after the write job has committed.  Publishing appends one line
to the warehouse's log, which names the version and all tables that change with
it: either all of them are replaced or none.  A failed write therefore leaves the
published tables as they were, a rerun simply publishes a newer version, and a
DataFrame already read from an older version keeps reading the files it started
with.  Old versions stay for readers that still use them until
:meth:`Warehouse.remove_superseded` clears those that this run wrote.

The log decides which version counts.  The session catalog only gives tables
their names for SQL; a reader that finds it behind the log brings it up to date.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import GOLD_TABLES

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Tables of one warehouse under ``root``; catalog databases are named
    ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._written: list[tuple[str, str, str]] = []  # layer, table and folder

    # -- names ---------------------------------------------------------------
    def db(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # -- setup ---------------------------------------------------------------
    def create_layers(self) -> None:
        """Create the three namespaces if absent, each at an explicit location."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.root}/{layer}/_db'"
            )

    def create_star_tables(self) -> None:
        """Create the six gold dimensions and the sales fact, empty, where
        absent.  Only catalog entries are made; no data is written."""
        self.create_layers()
        for table, schema in GOLD_TABLES.items():
            if not self.exists("gold", table):
                path = f"{self.table_dir('gold', table)}/{self.new_version()}"
                self.spark.catalog.createTable(self.name("gold", table), path=path, source="parquet", schema=schema)

    def setup(self) -> None:
        """Schema setup: namespaces and empty star tables."""
        self.create_star_tables()

    # -- reading -------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.current_location(layer, table) is not None

    def _catalog_location(self, layer: str, table: str) -> str | None:
        name = self.name(layer, table)
        if not self.spark.catalog.databaseExists(self.db(layer)):
            return None
        if not self.spark.catalog.tableExists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def published(self, layer: str, table: str, most: int) -> list[str]:
        """The folders of a table's newest published versions, newest first."""
        words = F.split("value", " ")
        try:
            log = self.spark.read.text(f"{self.root}/_published")
            versions = log.where(F.array_contains(words, f"{layer}.{table}")).select(words[0].alias("version"))
            newest = versions.orderBy(F.desc("version")).limit(most).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing was ever published
        return [f"{self.table_dir(layer, table)}/{v['version']}" for v in newest]

    def _logged_location(self, layer: str, table: str) -> str | None:
        return next(iter(self.published(layer, table, 1)), None)

    def current_location(self, layer: str, table: str) -> str | None:
        return self._logged_location(layer, table) or self._catalog_location(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        """The published version of a table."""
        location, named = self._logged_location(layer, table), self._catalog_location(layer, table)
        if location is None and named is None:
            raise FileNotFoundError(f"table {self.name(layer, table)} has never been published")
        if location is not None and not (named or "").endswith(location.rsplit("/", 1)[1]):
            self._register(layer, table, location)
        return self.spark.table(self.name(layer, table))

    # -- writing -------------------------------------------------------------
    def new_version(self) -> str:
        return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _register(self, layer: str, table: str, location: str) -> None:
        self.create_layers()
        name = self.name(layer, table)
        known = self.spark.catalog.tableExists(name)
        if known and self.spark.table(name).schema != self.spark.read.parquet(location).schema:
            self.spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files stay
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=location, source="parquet")

    def stage(
        self, df: DataFrame, layer: str, table: str, partition_by: Iterable[str] = (), version: str | None = None
    ) -> str:
        """Write ``df`` to a new, unpublished version folder and return it."""
        path = f"{self.table_dir(layer, table)}/{version or self.new_version()}"
        self._written.append((layer, table, path))
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        return path

    def publish(self, layer: str, table: str, path: str) -> DataFrame:
        """Make a staged version the table's current contents."""
        self._switch(path.rsplit("/", 1)[1], [(layer, table)])
        return self.spark.read.parquet(path)

    def _switch(self, version: str, tables: list[tuple[str, str]]) -> None:
        """Publish ``version`` of all ``tables`` with one line of the log."""
        line = " ".join([version, *(f"{layer}.{table}" for layer, table in tables)])
        log = self.spark.createDataFrame([(line,)], "value string")
        log.coalesce(1).write.mode("append").text(f"{self.root}/_published")
        for layer, table in tables:
            self._register(layer, table, f"{self.table_dir(layer, table)}/{version}")

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: Iterable[str] = ()) -> DataFrame:
        """Replace a table's schema and contents; returns the written rows."""
        return self.publish(layer, table, self.stage(df, layer, table, partition_by))

    def replace_together(
        self, tables: dict[tuple[str, str], DataFrame | Callable], check: Callable[[dict], None] | None = None
    ) -> dict[tuple[str, str], DataFrame]:
        """Replace several tables, given by (layer, table), all at once.

        A table may be given as a function of the tables before it as written.  Once
        all are written, ``check`` gets them and may raise to refuse them.  Until the
        end readers see the old version of every table.
        """
        version, written = self.new_version(), {}
        for (layer, table), rows in tables.items():
            rows = rows(written) if callable(rows) else rows
            written[layer, table] = self.spark.read.parquet(self.stage(rows, layer, table, version=version))
        if check:
            check(written)
        self._switch(version, list(tables))
        return written

    def remove_superseded(self, keep: int = 3, in_use: Iterable[str] = ()) -> list[str]:
        """Delete the version folders that this object wrote and nobody needs any more;
        returns them.

        The newest ``keep`` published versions of every table stay, and so do the
        folders ``in_use``.  The rest are older versions, staged copies and what loads
        that stopped left behind.  Folders that other runs wrote are never touched.
        No other load may be under way through this object.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        needed = set(in_use)
        for layer, table in {(layer, table) for layer, table, _ in self._written}:
            needed.update(self.published(layer, table, keep))
        removed = [path for _, _, path in self._written if path not in needed]
        for path in removed:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = [made for made in self._written if made[2] in needed]
        return removed

    def publish_view(self, layer: str, view: str, select_sql: str) -> DataFrame:
        """Create or replace a catalog view; it is evaluated whenever read."""
        self.create_layers()
        name = self.name(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
        return self.spark.table(name)
