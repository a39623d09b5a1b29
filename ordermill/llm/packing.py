"""Packing documents into training sequences of one length.

Documents are cut where they are longer than a sequence, and the pieces are then
combined so that each sequence comes out full: its longest piece is completed by
the set of shorter ones that fills the rest best.  Which sets there are only
depends on how many pieces of each length there are, and that table has no more
rows than a sequence has tokens, however large the corpus.

A bit set holds the sums that the remaining pieces can reach, so one shift adds a
piece to all of them.  Going back through the bit sets tells how many pieces of
each length make up the best sum, and the same set is used again as often as the
pieces last.

Sets that fill a sequence exactly come first.  The others are strung together,
and the sequences cut from that string, so that only these cut pieces in two.
What remains for the last sequence is cut into powers of two, which need no
padding.

A piece's place follows from its length and from how many pieces of that length
come before it.  Every task numbers its own pieces, so the ids themselves are
never shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from typing import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import written
from ordermill.llm.subwords import opened

PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, number long"


def best_fill(available: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take from ``available`` (length to
    number) so that their sum comes as close to ``room`` as possible without
    exceeding it.  Of equally good sets, one with long pieces is taken."""
    reachable, inside, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        if reachable >> room & 1:
            break
        number = min(available[length], room // length)
        steps.append((length, number, reachable))
        taken = 1
        while number:
            taken = min(taken, number)
            reachable |= reachable << taken * length & inside
            number -= taken
            taken *= 2
    total, chosen = reachable.bit_length() - 1, {}
    for length, number, before in reversed(steps):
        used = next(k for k in range(number + 1) if total >= k * length and before >> total - k * length & 1)
        if used:
            chosen[length] = used
            total -= used * length
    return chosen


@dataclass(frozen=True)
class Filling:
    """Where pieces go in the string of all sequences.

    Row i says that the pieces of length ``length[i]`` from number ``first[i]`` on
    go ``each[i]`` at a time into sets of ``size[i]`` tokens, of which the first
    begins at ``begin[i]``, with the pieces at ``inside[i]`` in their set.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    size: np.ndarray
    begin: np.ndarray
    inside: np.ndarray
    total: int

    def places(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Position of the ``number``-th piece (from 0) of each ``length``."""
        order = self.length << 44 | self.first
        row = np.searchsorted(order, length.astype(np.int64) << 44 | number, side="right") - 1
        filled, within = np.divmod(number - self.first[row], self.each[row])
        return self.begin[row] + filled * self.size[row] + self.inside[row] + within * length


def fill_sequences(pieces: Mapping[int, int], capacity: int) -> Filling:
    """Distribute ``pieces`` (length up to ``capacity``, to their number)."""
    left = {length: number for length, number in pieces.items() if number}
    sets: list[tuple[int, int, dict[int, int]]] = []  # size, how often, number of each length
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = best_fill({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // used for n, used in chosen.items())
        for n, used in chosen.items():
            left[n] -= used * times
            if not left[n]:
                del left[n]
        sets.append((sum(n * used for n, used in chosen.items()), times, chosen))
    sets.sort(key=lambda one: one[0] != capacity)
    rows, given, begin = [], dict.fromkeys(pieces, 0), 0
    for size, times, chosen in sets:
        inside = 0
        for n in sorted(chosen, reverse=True):
            rows.append((n, given[n], chosen[n], size, begin, inside))
            given[n] += chosen[n] * times
            inside += n * chosen[n]
        begin += size * times
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 6).T
    return Filling(*columns, total=begin)


def sequence_bounds(total: int, capacity: int) -> list[int]:
    """Where the sequences after the last full one begin, and the end: the rest is
    cut into powers of two, the largest first."""
    bounds = [total - total % capacity]
    for bit in reversed(range((total - bounds[0]).bit_length())):
        if total - bounds[0] >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    return bounds


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int, end_id: int = 1, text: str = "text") -> DataFrame:
    """The token ids of every document, followed by ``end_id``, in pieces of at most
    ``capacity``: doc_id, start (ids before it in its document), length, doc_tokens
    and ids, as little-endian unsigned 32-bit integers; also the task that cut it and
    the number of pieces of its length which that task had cut before."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, task = opened(vocabulary), TaskContext.get().partitionId()
        given = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), subwords.encode_all(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, start, len(part), len(ids), part.tobytes(), task, given[len(part)]))
                    given[len(part)] += 1
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [()] * len(types)
            names = ("doc_id", "start", "length", "doc_tokens", "ids", "task", "number")
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return documents.select("doc_id", F.col(text).alias("text")).mapInArrow(cut, PIECE)


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, text: str = "text"
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns the pieces: doc_id, ``start`` (ids of its document before it),
    ``length``, ``ids``, ``doc_tokens`` (all ids of its document), ``sequence_id``
    (from 0 without gaps) and ``offset`` in the sequence.  Every sequence is full,
    except that the last ones may be shorter powers of two.  NULL texts count as
    empty and still have their end id; rows that share or lack a doc_id are
    separate documents.
    """
    spark = documents.sparkSession
    # Written with their numbers, which another reading could change.
    pieces = written(cut_documents(documents, vocabulary, capacity, end_id, text))
    # At most one row for each task and length.
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")).toArrow()
    tasks, lengths, n = (counts[name].to_numpy() for name in ("task", "length", "n"))
    cut = np.zeros((int(tasks.max(initial=-1)) + 2, capacity + 1), dtype=np.int64)
    cut[tasks + 1, lengths] = n
    before = np.cumsum(cut, axis=0)
    filling = fill_sequences({length: int(before[-1, length]) for length in np.unique(lengths).tolist()}, capacity)
    shared = spark.sparkContext.broadcast((filling, before, sequence_bounds(filling.total, capacity)))

    @F.arrow_udf("array<struct<skipped: bigint, length: bigint, sequence_id: bigint, offset: bigint>>")
    def place(lengths: pa.Array, tasks: pa.Array, numbers: pa.Array) -> pa.Array:
        filling, before, bounds = shared.value
        length = lengths.to_numpy()
        begins = filling.places(length, before[tasks.to_numpy(), length] + numbers.to_numpy())
        parts, ends = [], [0]
        for first, end in zip(begins.tolist(), (begins + length).tolist()):
            at = first
            while at < end:
                number, offset = divmod(at, capacity)
                following = (number + 1) * capacity
                if at >= bounds[0]:
                    last = bisect_right(bounds, at)
                    number, offset, following = bounds[0] // capacity + last - 1, at - bounds[last - 1], bounds[last]
                upto = min(end, following)
                parts.append((at - first, upto - at, number, offset))
                at = upto
            ends.append(len(parts))
        columns = np.array(parts, dtype=np.int64).reshape(-1, 4).T
        structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["skipped", "length", "sequence_id", "offset"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)

    parts = pieces.withColumn("part", F.explode(place("length", "task", "number")))
    return parts.select(
        "doc_id",
        (F.col("start") + F.col("part.skipped")).alias("start"),
        F.col("part.length").alias("length"),
        F.substring("ids", (4 * F.col("part.skipped") + 1).cast("int"), (4 * F.col("part.length")).cast("int")).alias("ids"),
        "doc_tokens",
        F.col("part.sequence_id").alias("sequence_id"),
        F.col("part.offset").alias("offset"),
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences of :func:`pack_documents`: sequence_id, length and ``ids``.  A
    sequence has at most as many pieces as tokens."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
