"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits belong together, and so
do all documents that a chain of such pairs connects.

Comparing all pairs is out of the question, so fingerprints are embedded: each
is cut into 32 segments of two bits, and the number of set bits of each segment
is a coordinate.  The Manhattan distance of two such points never exceeds the
number of differing bits.  The segments form a grid of up to ``distance + 4``
groups; points within the distance agree completely in all but ``distance`` of
them, so every pair to be found meets in a cell given by four groups' coordinates.  Pairs that
meet are filtered by Manhattan distance and then compared exactly.

Cells full of copies are not expanded into pairs: their members are first
linked to one fingerprint of the cell, and only members that this leaves in
different components are compared with each other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.staging import pin

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Long texts are hashed in windows of this many shingles.
_WINDOW = 1 << 16


def simhash(text: str | None, shingle: int = 4) -> int:
    """Fingerprint of a text's shingles: each bit is 1 if it is set in more than
    half of their hashes.  Texts without words, and None, give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _WINDOW):
        pieces = map(joined.__getitem__, map(slice, starts[at : at + _WINDOW], ends[at : at + _WINDOW]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint of a text as a (signed) bigint column."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    return compute(text)


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits of each two-bit segment, packed in two bits each."""
    low = fingerprint.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(counts: Column, others: Column) -> Column:
    """Manhattan distance of two packed points.  Coordinates are 0, 1 or 2, so
    their difference is odd where the low bits differ, else twice the high bit."""
    differing = counts.bitwiseXOR(others)
    odd = differing.bitwiseAND(F.lit(_LOW_BITS))
    even = F.shiftrightunsigned(differing, 1).bitwiseAND(F.lit(_LOW_BITS)).bitwiseAND(F.bitwise_not(odd))
    return F.bit_count(odd) + 2 * F.bit_count(even)


def grid_cells(points: DataFrame, distance: int) -> DataFrame:
    """Each row once for every set of groups that may be the ones to agree, with the
    ``slot`` of the set and the ``cell``: the coordinates of the segments in it.
    More groups in a set make more rows, but far fewer points to a cell."""
    agreeing = max(1, min(distance, 4))
    groups = np.array_split(np.arange(_SEGMENTS), distance + agreeing)
    masks = [sum(3 << (2 * int(s)) for group in chosen for s in group) for chosen in combinations(groups, agreeing)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    cells = F.array(*[segment_counts(F.col("fp")).bitwiseAND(F.lit(mask)) for mask in signed])
    return points.select("*", F.posexplode(cells).alias("slot", "cell"))


def _near(a: str, b: str, distance: int) -> Column:
    a, b = F.col(a), F.col(b)
    within = manhattan(segment_counts(a), segment_counts(b)) <= distance
    return within & (F.bit_count(a.bitwiseXOR(b)) <= distance)


def link_fingerprints(points: DataFrame, distance: int) -> DataFrame:
    """Components of the distinct fingerprints ``points`` (fp): one row (fp,
    root) for each, where any two within ``distance`` bits share a root."""
    cells = grid_cells(points, distance)
    leaders = cells.groupBy("slot", "cell").agg(F.min("fp").alias("leader"), F.max("fp").alias("last"))
    met = cells.join(leaders.where("leader < last").drop("last"), ["slot", "cell"])
    stars = met.where((F.col("fp") != F.col("leader")) & _near("fp", "leader", distance))
    rooted = connected_components(stars.select(F.col("fp").alias("a"), F.col("leader").alias("b")))

    # The largest component of a cell is compared with the others' members only.
    sizes = rooted.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    own = rooted.join(sizes, "root").select(F.col("node").alias("fp"), "root", "size")
    roots = sizes.select(F.col("root").alias("fp"), "root", "size")
    grouped = own.unionByName(roots)
    known = pin(
        points.join(grouped, "fp", "left").select(
            "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("size", F.lit(0)).alias("size")
        )
    )
    cells = grid_cells(known, distance)
    main = cells.groupBy("slot", "cell").agg(
        F.max(F.struct("size", "root"))["root"].alias("main"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    mixed = main.where("low < high").drop("low", "high")
    members = cells.drop("size").join(mixed, ["slot", "cell"])
    others = members.where("root <> main").select("slot", "cell", F.col("fp").alias("fp2"), F.col("root").alias("root2"))
    once = (F.col("root") == F.col("main")) | (F.col("root") < F.col("root2"))
    pairs = members.join(others, ["slot", "cell"]).where(
        (F.col("root") != F.col("root2")) & once & _near("fp", "fp2", distance)
    )
    merged = connected_components(pairs.select(F.col("root").alias("a"), F.col("root2").alias("b")).distinct())
    joined = known.join(merged.withColumnRenamed("root", "higher"), known["root"] == merged["node"], "left")
    return joined.select("fp", F.coalesce("higher", "root").alias("root"))


def _rooted(hashed: DataFrame, first: Column, distance: int) -> DataFrame:
    """The distinct fingerprints of ``hashed`` (fp): one row (fp, first, root) for
    each, with the aggregate ``first`` of its rows and the root of its component."""
    points = pin(hashed.groupBy("fp").agg(first.alias("first")))
    return pin(points.join(link_fingerprints(points.select("fp"), distance), "fp"))


def group_near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text"
) -> DataFrame:
    """One row for each document: doc_id, ``fingerprint`` and ``component_id``,
    the smallest doc_id that links of at most ``distance`` bits reach.

    Empty and NULL texts have fingerprint 0 and are linked like any other.  A
    group in which no document has a doc_id has component NULL.
    """
    hashed = pin(documents.select("doc_id", fingerprints(text, shingle).alias("fp")))
    rooted = _rooted(hashed, F.min("doc_id"), distance)
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text"
) -> DataFrame:
    """``documents`` with exactly one row of each group left: one with the
    smallest doc_id, or any if none has a doc_id.

    Rows are told apart by a number of their own, so it does not matter whether
    they repeat or lack a doc_id.  The numbers are written with the rows, since
    they could change if the rows were read again.
    """
    numbered = pin(
        documents.select(
            F.struct("*").alias("document"),
            fingerprints(text, shingle).alias("fp"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    doc_id = F.col("document")["doc_id"]
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    rooted = _rooted(numbered, F.min(place), distance)
    kept = rooted.groupBy("root").agg(F.min("first")["row"].alias("row")).select("row")
    return numbered.join(kept, "row", "left_semi").select("document.*")
