"""Corpora as files of packed token ids.

A file set is a folder with two tables in Parquet.  ``frequencies`` tells how often
each id occurs in the corpus, which is where the range coder starts from.  Each row of
``segments`` holds some whole documents in ascending doc_id order, their ids packed in
blocks that can each be decoded and verified alone.  ``part`` and ``part_start`` place
a segment in the corpus, so that any document's position in the whole sequence of ids
follows without decoding anything.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import range_coder
from ordermill.llm.staging import written
from ordermill.llm.subwords import opened, portions

# A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 16 * range_coder.BLOCK
# Segments are coded together until they hold this many ids.
TOGETHER = 1000 * range_coder.BLOCK

SEGMENTS = "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"


def _encoded(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id and ids of every document, as little-endian unsigned integers of
    ``width`` bytes: two where all its ids fit, else four."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end = opened(vocabulary), np.uint32(end_id)
        for batch in batches:
            at = 0
            for texts in portions(batch["text"]):
                found = [np.append(own, end) for own in subwords.encode_all(texts.to_pylist())]
                widths = [2 if own.max() < 1 << 16 else 4 for own in found]
                ids = [own.astype(f"<u{width}").tobytes() for own, width in zip(found, widths)]
                columns = {"width": pa.array(widths, pa.int32()), "ids": pa.array(ids, pa.binary())}
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), **columns})
                at += len(texts)

    return documents.mapInArrow(encode, "doc_id long, width int, ids binary")


def _counted(encoded: DataFrame) -> DataFrame:
    """How often each id occurs: counted in every task first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for width, ids in zip(batch["width"].to_pylist(), batch["ids"]):
                own = np.bincount(np.frombuffer(ids.as_buffer(), dtype=f"<u{width}"), minlength=len(total))
                own[: len(total)] += total
                total = own
        found = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    return encoded.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _frequencies(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of a file set; no more rows than the vocabulary has ids."""
    table = spark.read.parquet(f"{path}/frequencies").toArrow()
    return table["id"].to_numpy(), table["n"].to_numpy()


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 0, text: str = "text") -> None:
    """Encode every document of ``documents`` (doc_id, text), append ``end_id``
    to each and write the ids to the new folder ``path``.

    NULL texts count as empty.  Documents without doc_id come first; documents
    that share one are kept apart, in no particular order.
    """
    texts = documents.select("doc_id", F.col(text).alias("text"))
    encoded = written(_encoded(texts, vocabulary, end_id))
    _counted(encoded).coalesce(1).write.parquet(f"{path}/frequencies")
    counts = _frequencies(documents.sparkSession, path)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = range_coder.Frequencies(*counts), TaskContext.get().partitionId(), 0
        rows: list[tuple[list[int | None], list[np.ndarray]]] = [([], [])]
        open_ids = waiting = 0

        def packed() -> pa.RecordBatch:
            nonlocal start
            full = [row for row in rows if row[0]]
            sequences = [np.concatenate(ids, dtype=np.uint32) for _, ids in full]
            sizes = [len(s) for s in sequences]
            starts = start + np.cumsum([0, *sizes])
            start = int(starts[-1])
            return pa.record_batch(
                {
                    "part": pa.array([part] * len(full), pa.int32()),
                    "part_start": pa.array(starts[:-1], pa.int64()),
                    "n_ids": pa.array(sizes, pa.int64()),
                    "doc_ids": pa.array([docs for docs, _ in full], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(i) for i in ids] for _, ids in full], pa.list_(pa.int64())),
                    "packed": pa.array(range_coder.pack(sequences, known), pa.binary()),
                }
            )

        for batch in batches:
            for doc_id, width, ids in zip(*(batch[name].to_pylist() for name in ("doc_id", "width", "ids"))):
                if open_ids >= SEGMENT_IDS:
                    if waiting >= TOGETHER:
                        yield packed()
                        rows, waiting = [], 0
                    rows.append(([], []))
                    open_ids = 0
                rows[-1][0].append(doc_id)
                rows[-1][1].append(np.frombuffer(ids, dtype=f"<u{width}"))
                open_ids += len(ids) // width
                waiting += len(ids) // width
        if waiting:
            yield packed()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (number of ids before it in
    the whole corpus) and ``ids``, its ids as little-endian unsigned 32-bit
    integers, end id included.  Every block's checksum is verified."""
    segments, counts = spark.read.parquet(f"{path}/segments"), _frequencies(spark, path)
    # One row for each partition that wrote files.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_offset"))
    placed = segments.join(F.broadcast(starts), "part").withColumn("start", F.col("part_offset") + F.col("part_start"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = range_coder.Frequencies(*counts)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                lengths = [np.array(x, dtype=np.int64) for x in rows["lengths"].to_pylist()]
                begins = [s + np.cumsum(n) - n for s, n in zip(rows["start"].to_pylist(), lengths)]
                ids = [
                    part.astype("<u4").tobytes()
                    for own, n in zip(range_coder.unpack(rows["packed"].to_pylist(), known), lengths)
                    for part in np.split(own, np.cumsum(n)[:-1])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_ids"].flatten(),
                        "start": pa.array(np.concatenate(begins), pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    columns = placed.select("start", "doc_ids", "lengths", "packed")
    return columns.mapInArrow(documents, "doc_id long, start long, ids binary")
