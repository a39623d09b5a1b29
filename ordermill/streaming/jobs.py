"""Streaming jobs over the feed table.

The files of the feed table land in two deliveries.  The stream takes the
first and stops; after the second has landed it is started again and continues
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans import jobs
from ordermill.plans.feedload import loaded_rows
from ordermill.plans.silver_state import SilverMerger
from ordermill.schemas import SOURCE_COLUMNS
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import landing

PARTS_PER_BATCH = 4


def _stream_in_two_deliveries(wh: Warehouse, lines: DataFrame, sink) -> None:
    folder, checkpoint = f"{wh.root}/landing", f"{wh.root}/stream_checkpoint"
    middle = lines.where("line_no = 1").agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early = F.coalesce(F.col("landed_at") <= F.lit(middle), F.lit(False))
    for delivery in (lines.where(early), lines.where(~early)):
        landing.land_lines(delivery, folder)
        stream = landing.landing_lines(wh.spark, folder, PARTS_PER_BATCH)
        landing.run_stream(stream, sink, checkpoint).awaitTermination()


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into bronze; returns the loaded feed rows."""
    wh = jobs.job_warehouse(spark, data_dir, "feed_stream_ingest")
    _stream_in_two_deliveries(wh, jobs.feed_lines(spark, data_dir), landing.ingest_batch(wh))
    return loaded_rows(wh).select(*SOURCE_COLUMNS, "file_name", "line_no", "landed_at")


def _merged_stream(spark: SparkSession, data_dir: str, job: str) -> SilverMerger:
    merger = SilverMerger(jobs.job_warehouse(spark, data_dir, job))
    merger.initialize(jobs.bronze(spark, data_dir, merger.at))
    _stream_in_two_deliveries(merger.wh, jobs.feed_lines(spark, data_dir), merger.sink())
    return merger


def feed_stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by the stream; returns silver after all files."""
    return _merged_stream(spark, data_dir, "feed_stream_silver_upsert").silver()


def feed_stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales kept current by the stream; returns the totals after all files."""
    return _merged_stream(spark, data_dir, "feed_stream_daily_sales").daily_sales()
