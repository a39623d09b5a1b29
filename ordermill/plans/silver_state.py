"""Silver kept current by merging each delivery into what is there.

The state holds rows by (order ID, product ID), in buckets by a hash of that key.
A row never changes its hash, whatever a correction does to its dates.  A delivery
adds a part to the buckets of its own keys, and takes up those earlier parts that
are no larger than it.  So a row is written again only when its part at least doubles,
however many deliveries come, and a bucket has few parts.  Readers keep the latest row
of each key.

New parts are new files; a small table that lists the parts of every bucket is then
replaced, and with it the whole state.  A merge that stops at any point loses nothing.

A bucket is named by the lowest bits of the hashes in it, with a 1 before them.
One that would outgrow its size is split by the next bit, without touching the
others, so a task never gets more than one bucket's rows however large silver is.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import postal_code_text
from ordermill.operators.cleaning import fix_order_prefix, ranked_row, stamp_literal
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, distinct_at_most, null_safe_join
from ordermill.operators.keys import staged
from ordermill.plans.feedload import WITHDRAWN_TABLE, ingest_feed, loaded_files, loaded_rows, withdrawn_files
from ordermill.plans.silver import add_price_measures, cleaned_rows, latest_lines, latest_order
from ordermill.schemas import BRONZE_STAMP, ORDER_LINE_KEY, PRICE_GROUP, SILVER_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from ordermill.sources.warehouse import Warehouse

# Bits of the hash that can tell buckets apart.
_MOST_BITS = 24
# Up to this many buckets, tasks write large tables straight into all of them.
_MOST_OPEN_BUCKETS = 256
# A list of this many buckets is a few MB.
_MOST_BROADCAST_SLOTS = 200_000

BUCKETS = "bucket int, version string, lines long"


def withdrawal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order lines of ``before`` that ``after`` lacks or has with other source values."""
    given = F.struct(*[c for c in SOURCE_COLUMNS if c != "row_id"])
    new = after.select(*ORDER_LINE_KEY, given.alias("new"))
    both = null_safe_join(before.select(*ORDER_LINE_KEY, given.alias("old")), new, ORDER_LINE_KEY)
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *ORDER_LINE_KEY, F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("old.sales").alias("old_sales"), F.col("new.sales").alias("new_sales"),
        F.col("old.order_date").alias("old_order_date"), F.col("new.order_date").alias("new_order_date"),
    )


class SilverMerger:
    """Silver of the warehouse ``wh``, with at most about ``bucket_lines`` lines to
    a bucket."""

    def __init__(self, wh: Warehouse, at: datetime | None = None, bucket_lines: int = 2_000_000):
        self.wh, self.at, self.bucket_lines = wh, at or datetime.now(), bucket_lines
        none = wh.spark.createDataFrame([], T.StructType([*SOURCE_SCHEMA, T.StructField("landed_at", T.TimestampType())]))
        self._schema = self._cleaned(none).schema

    def _buckets(self) -> DataFrame:
        return self.wh.read("silver", "order_line_buckets")

    def _read(self, buckets: list) -> DataFrame:
        """The rows of some parts, given by their rows in the list."""
        folder = self.wh.table_dir("silver", "order_line_state")
        paths = [f"{folder}/{b['version']}/bucket={b['bucket']}" for b in buckets if b["lines"]]
        reader = self.wh.spark.read.schema(self._schema)
        return reader.parquet(*paths) if paths else self.wh.spark.createDataFrame([], self._schema)

    def _placed(self, lines: DataFrame, buckets: list[int]) -> DataFrame:
        """Add to each line its ``bucket`` of those given."""
        spark, depth = self.wh.spark, max(b.bit_length() for b in buckets) - 1
        names = spark.createDataFrame([(b,) for b in sorted(set(buckets))], "bucket int")
        bits = F.length(F.bin("bucket")) - 1
        step = F.pow(F.lit(2), bits).cast("int")
        # All endings of ``depth`` bits that belong to the bucket.
        slots = names.select("bucket", F.explode(F.sequence(F.col("bucket") - step, F.lit((1 << depth) - 1), step)).alias("slot"))
        if 1 << depth <= _MOST_BROADCAST_SLOTS:
            slots = F.broadcast(slots)
        slot = F.xxhash64(*ORDER_LINE_KEY).bitwiseAND(F.lit((1 << depth) - 1)).cast("int")
        return lines.withColumn("slot", slot).join(slots, "slot").drop("slot")

    def _cleaned(self, rows: DataFrame) -> DataFrame:
        """Rows of the source columns and landed_at as rows of the state."""
        stamped = rows.select(*SOURCE_COLUMNS, "landed_at").withColumn(BRONZE_STAMP, stamp_literal(self.at))
        return cleaned_rows(stamped)

    def _current(self, rows: DataFrame) -> DataFrame:
        """The order lines that rows of the state stand for, one for each key."""
        return latest_lines(rows).withColumn("postal_code", postal_code_text("postal_code"))

    def _split(self, bucket: int, lines: int) -> list[int]:
        """The buckets into which one is split so that each takes its share."""
        bits = bucket.bit_length() - 1
        if lines <= self.bucket_lines or bits >= _MOST_BITS:
            return [bucket]
        low, high = bucket ^ (3 << bits), bucket | (2 << bits)
        return [*self._split(low, -(-lines // 2)), *self._split(high, -(-lines // 2))]

    def initialize(self, bronze: DataFrame) -> None:
        """Start from the bronze extract, whose rows count as landed earliest."""
        rows = self._cleaned(bronze.withColumn("landed_at", F.lit(None).cast("timestamp")))
        self._switch(self._written(rows, self._split(1, bronze.count()), [], gather=False))

    def merge(self, feed_rows: DataFrame) -> None:
        """Merge loaded feed rows (source columns and landed_at).  Merging the
        same rows again, or deliveries in another order, gives the same silver."""
        new = staged(latest_lines(self._cleaned(feed_rows)))
        # A few rows for each bucket.
        known = self._buckets().collect()
        counts = self._placed(new, [p["bucket"] for p in known]).groupBy("bucket").count()
        buckets, taken = [], []
        for bucket, arrived in counts.collect():
            parts, lines = [p for p in known if p["bucket"] == bucket], arrived
            full = arrived + sum(p["lines"] for p in parts) > self.bucket_lines
            for part in sorted(parts, key=lambda p: p["lines"]):
                if full or part["lines"] <= lines:
                    taken.append(part)
                    lines += part["lines"]
            buckets += self._split(bucket, lines)
        if not buckets:
            self._switch(self._list([*map(tuple, known)]))
            return
        merged = latest_lines(self._read(taken).unionByName(new)) if taken else new
        self._switch(self._written(merged, buckets, [p for p in known if p not in taken]))

    def _switch(self, buckets: DataFrame) -> None:
        self.wh.replace(buckets, "silver", "order_line_buckets")

    def _list(self, buckets: list[tuple]) -> DataFrame:
        return self.wh.spark.createDataFrame(buckets, BUCKETS).coalesce(1)

    def _written(self, lines: DataFrame, buckets: list[int], untouched: list, gather: bool = True) -> DataFrame:
        """Write ``lines`` into new files of ``buckets``; returns the new list of all.

        Rows are gathered by bucket first, so that a small delivery makes few files.  All
        of silver can do without: each task then writes its own file in every bucket, and
        no row is shuffled.
        """
        placed = self._placed(lines, buckets)
        if gather or len(buckets) > _MOST_OPEN_BUCKETS:
            # A bucket with very many rows is shared between tasks.
            placed = placed.hint("rebalance", F.col("bucket"))
        path = self.wh.stage(placed, "silver", "order_line_state", ["bucket"])
        version, spark = path.rsplit("/", 1)[1], self.wh.spark
        counts = spark.read.schema("bucket int").parquet(path).groupBy("bucket").count()
        written = {r["bucket"]: r["count"] for r in counts.collect()}
        return self._list([*map(tuple, untouched), *((b, version, written.get(b, 0)) for b in buckets)])

    def withdraw(self, file_name: str) -> DataFrame:
        """Take a loaded file back out, as if it had never landed.

        Its rows leave bronze and quarantine, later loads skip it, and the order lines
        that it sent are found again among the bronze extract and the other files.  All
        of this changes at once, together with the silver table and its prices, or not
        at all.  Returns the order lines that changed: 'removed', or 'restored' to
        what other sources say.  A file that is unknown or already withdrawn changes
        nothing.
        """
        spark, wh = self.wh.spark, self.wh
        rows, is_file = loaded_rows(wh), F.col("file_name") == file_name
        keys = staged(self._cleaned(rows.where(is_file)).select(*ORDER_LINE_KEY).distinct())
        bronze = wh.read("bronze", "order_lines").withColumn("landed_at", F.lit(None).cast("timestamp"))
        columns = [*SOURCE_COLUMNS, "landed_at"]
        others = fix_order_prefix(bronze.select(*columns).unionByName(rows.where(~is_file).select(*columns)))
        after = staged(latest_lines(self._cleaned(null_safe_join(others, keys, ORDER_LINE_KEY, "left_semi"))))

        known = self._buckets().collect()
        sent = {r["bucket"] for r in self._placed(keys, [b["bucket"] for b in known]).select("bucket").distinct().collect()}
        held = self._read([b for b in known if b["bucket"] in sent])
        changes = withdrawal_changes(self._current(null_safe_join(held, keys, ORDER_LINE_KEY, "left_semi")), self._current(after))
        if loaded_files(wh).where(is_file).isEmpty():
            return changes

        buckets = self._list([*map(tuple, known)])
        if sent:
            lines = null_safe_join(held, keys, ORDER_LINE_KEY, "left_anti").unionByName(after)
            buckets = self._written(lines, sorted(sent), [b for b in known if b["bucket"] not in sent], gather=False)
        listed = ("silver", "order_line_buckets")
        wh.replace_together({
            listed: buckets,
            ("silver", "order_lines"): lambda written: self._priced(written[listed].collect()),
            ("bronze", WITHDRAWN_TABLE): withdrawn_files(wh).union(spark.createDataFrame([(file_name,)], "file_name string")),
        })
        return changes

    def clean_up(self, keep: int = 3) -> None:
        """Delete what this run wrote and the newest ``keep`` versions do not need."""
        lists = [self.wh.spark.read.parquet(path) for path in self.wh.published("silver", "order_line_buckets", keep)]
        folder = self.wh.table_dir("silver", "order_line_state")
        self.wh.remove_superseded(keep, {f"{folder}/{b['version']}" for listed in lists for b in listed.collect()})

    def versions(self, most: int) -> list[DataFrame]:
        """The lines as of the newest merges, newest first."""
        lists = self.wh.published("silver", "order_line_buckets", most)
        return [self._current(self._read(self.wh.spark.read.parquet(path).collect())) for path in lists]

    def version_totals(self, most: int) -> DataFrame:
        """Lines and sales as of the newest merges: version_age (0 for the last one),
        silver_lines and silver_sales.

        Versions share most of their parts.  Each part is read once, and its rows are
        compared for all versions together.
        """
        ages: dict[tuple, list[int]] = {}
        lists = self.wh.published("silver", "order_line_buckets", most)
        for age, path in enumerate(lists):
            for part in self.wh.spark.read.parquet(path).collect():
                ages.setdefault(tuple(part), []).append(age)
        rows = reduce(DataFrame.unionByName, [
            self._read([Row(bucket=b, version=v, lines=n) for (b, v, n), held in ages.items() if held == own])
            .withColumn("ages", F.array(*map(F.lit, own)))
            for own in map(list, sorted({tuple(held) for held in ages.values()}))
        ])
        row = ranked_row(rows.drop("ages"), ORDER_LINE_KEY, latest_order(rows))
        latest = rows.groupBy(*ORDER_LINE_KEY).agg(
            *[F.max(F.when(F.array_contains("ages", age), row)).alias(f"v{age}") for age in range(len(lists))]
        )
        totals = latest.agg(F.array(*[
            F.struct(
                F.lit(age).alias("version_age"), F.count(f"v{age}").alias("silver_lines"),
                F.coalesce(F.sum(f"v{age}.sales"), F.lit(0.0)).alias("silver_sales"),
            )
            for age in range(len(lists))
        ]).alias("totals"))
        return totals.select(F.inline("totals"))

    def lines(self) -> DataFrame:
        """The lines as of the last merge, without prices."""
        return self._current(self._read(self._buckets().collect()))

    def silver(self) -> DataFrame:
        """Silver as of the last merge, with prices over all of it."""
        return self._priced(self._buckets().collect())

    def _priced(self, parts: list) -> DataFrame:
        rows = self._read(parts)
        small = distinct_at_most(rows, PRICE_GROUP, MOST_BROADCAST_GROUPS)
        priced = add_price_measures(self._current(rows), small)
        return priced.withColumn("data_ingestion_timestamp_silver", stamp_literal(self.at)).select(*SILVER_COLUMNS)

    def daily_sales(self) -> DataFrame:
        """Lines and sales per order date as of the last merge."""
        return self.lines().groupBy("order_date").agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")
        )

    def sink(self):
        """foreachBatch sink: load the batch's files into bronze, then merge
        their rows."""
        def run(batch: DataFrame, batch_id: int) -> None:
            self.merge(ingest_feed(self.wh, batch, self.at))
        return run
