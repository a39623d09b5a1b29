"""Join helpers: NULL-safe key matching, size-checked broadcasts, and per-group
statistics joined back to every row.

Per-group extremes over a low-cardinality key (a sub-category) are computed as
a grouped aggregation and joined back, not as a window: a window partitioned by
sub-category sends each whole sub-category to one task, whereas the aggregation
combines map-side and the joined-back table holds one row per group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most groups whose statistics are sent to every executor.  A group's row holds
# its two names and a few numbers, so this is a few MB at most.
MOST_BROADCAST_GROUPS = 10_000


def has_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.  Stops counting past the
    limit, so the check itself is bounded."""
    return df.limit(limit + 1).count() <= limit


def distinct_at_most(df: DataFrame, cols: Sequence[str], limit: int) -> bool:
    """True when ``cols`` take at most ``limit`` distinct value tuples in ``df``.
    Only those columns are scanned."""
    return has_at_most(df.select(*cols).distinct(), limit)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join on equal ``keys`` with NULL matching NULL; the right side's key
    columns are dropped from the result."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__rk{i}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(renamed[f"__rk{i}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rk{i}" for i in range(len(keys))])


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: dict[str, Column],
    broadcast: bool,
) -> DataFrame:
    """Append per-group aggregates ``stats`` (name -> aggregate Column) to every
    row of ``df``; groups by ``keys`` with NULL forming its own group.

    ``broadcast`` should come from a size check such as :func:`distinct_at_most`;
    without it the join shuffles both sides on the keys.
    """
    agg = df.groupBy(*keys).agg(*[c.alias(n) for n, c in stats.items()])
    return null_safe_join(df, agg, keys, "left", broadcast_right=broadcast)
