"""Mixing sources to target weights by Poisson replication.

Every source has a target repetition rate: its share of the wanted mix over
its share of the corpus.  A document's number of copies is a Poisson draw with
that mean, read off the inverted distribution at a number hashed from the
document's key, or from its content if it has no key, so that a rerun gives the
same mix and no document waits for another.  The copies are then dealt out at random over all partitions.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import pin
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, has_at_most


def _source_sizes(documents: DataFrame, source: str) -> DataFrame:
    return pin(documents.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n")))


def _rates(sizes: DataFrame, weight: Column) -> DataFrame:
    """Repetition rates that bring sources to ``weight`` and keep the total."""
    rows, mass = sizes.agg(F.sum("n"), F.sum(weight)).first()
    if not mass:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (weight / F.lit(mass) * F.lit(rows) / F.col("n")).alias("rate"))


def tempered_rates(documents: DataFrame, temperature: float = 2.0, source: str = "source") -> DataFrame:
    """Rates (source, rate) that make each source's share of the documents
    proportional to its size to the power 1/temperature, keeping the total
    number.  A NULL source counts as one source."""
    return _rates(_source_sizes(documents, source), F.pow(F.col("n"), F.lit(1 / temperature)))


def weighted_rates(documents: DataFrame, weights: Mapping[str, float], source: str = "source") -> DataFrame:
    """Rates (source, rate) that give each source its share of ``weights``,
    keeping the total number; a source without a weight gets rate 0."""
    weight = F.lit(0.0)
    for name, wanted in weights.items():
        weight = F.when(F.col("source") == name, F.lit(float(wanted))).otherwise(weight)
    return _rates(_source_sizes(documents, source), weight)


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... up to
    where it differs from 1 by less than a double can tell."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    first = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), first, add)["steps"]
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(*values: Column) -> Column:
    """A number from 0 up to but not including 1, hashed from ``values``."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def replicate(
    documents: DataFrame, rates: DataFrame, seed: int = 11, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Each document as often as its Poisson draw says, in random order.

    ``rates`` holds one ``rate`` for each ``source``, NULL included; documents
    of other sources are left out.  The columns are those of ``documents`` and
    ``copy``, numbered from 1, which replaces a column of that name.  Rows that
    repeat a key draw the same number, and so do rows without a key whose other
    columns are all equal.
    """
    steps = pin(rates.select(F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps")))
    # Spark cannot tell that this table is small, and would shuffle every text by source.
    if has_at_most(steps, MOST_BROADCAST_GROUPS):
        steps = F.broadcast(steps)
    # Spark cannot hash maps.
    content = [F.col(f"`{c}`") for c, kind in documents.dtypes if c not in (key, "copy") and "map<" not in kind]
    draw = F.when(F.col(key).isNull(), uniform(F.lit(seed), *content)).otherwise(uniform(F.lit(seed), F.col(key)))
    copies = F.size(F.filter("__steps", lambda step: step <= F.col("__draw")))
    counted = (
        documents.drop("copy")
        .join(steps, documents[source].eqNullSafe(steps["__source"]))
        .withColumn("__draw", draw)
        .withColumn("__copies", copies)
        .where("__copies > 0")
        .drop("__source", "__steps", "__draw")
    )
    dealt = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__copies")
    place = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed + 1), *content, F.col("copy"))).otherwise(
        F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy"))
    )
    return dealt.repartition(place).sortWithinPartitions(place)
