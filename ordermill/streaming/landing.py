"""Structured Streaming over landed delta files.

The landing folder holds the physical lines of the files (file_name,
landed_at, line_no, line) as Parquet, all lines of a file in one part, so every
micro-batch has complete files.  Each batch goes to ``foreachBatch``, whose
writes change nothing when a batch is replayed; the query's checkpoint records
which parts were taken, so a restarted stream continues where it stopped.

* :func:`ingest_batch` loads each file into bronze and quarantine once;
* :meth:`SilverMerger.sink` also merges each file's rows into silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.plans.feedload import ingest_feed
from ordermill.sources.warehouse import Warehouse

LINES = "file_name string, landed_at timestamp, line_no bigint, line string"


def land_lines(lines: DataFrame, landing_dir: str) -> None:
    """Add the lines of complete files to the landing folder."""
    lines.select("file_name", "landed_at", "line_no", "line").repartition("file_name").write.mode("append").parquet(landing_dir)


def landing_lines(spark: SparkSession, landing_dir: str, parts_per_batch: int = 1) -> DataFrame:
    """A stream of the lines in the landing folder, oldest part first."""
    return spark.readStream.schema(LINES).option("maxFilesPerTrigger", parts_per_batch).parquet(landing_dir)


def ingest_batch(wh: Warehouse):
    """foreachBatch sink: load each file of the batch into bronze once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_feed(wh, batch)
    return sink


def run_stream(
    lines: DataFrame, sink, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start the stream with ``sink`` as its foreachBatch function.  With
    ``available_now`` it processes what has landed and stops."""
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
