"""Joins of a fact table to dimension tables, and to its own group aggregates.

A dimension is broadcast only after its size has been measured against
a bound; a larger one goes through a shuffle join, where adaptive execution
splits skewed partitions of the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.stage import shared_dir

# Kilobytes, rounded up for each row, that a dimension may have and still be copied to every task.
DEFAULT_BROADCAST_KB = 200_000


def is_small(df: DataFrame, max_kb: int = DEFAULT_BROADCAST_KB) -> bool:
    """Whether the rows of ``df`` take at most ``max_kb`` kilobytes, each row counting as one at least.

    This is one small job that reads only the text columns and stops once the
    bound is passed, so it stays cheap on a large table.
    """
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    kilobytes = F.floor(reduce(Column.__add__, texts, F.lit(8 * len(df.columns))) / 1000)
    return df.select(F.explode(F.sequence(F.lit(0).cast("long"), kilobytes))).offset(max_kb).isEmpty()


def size_checked_broadcast(df: DataFrame, max_kb: int = DEFAULT_BROADCAST_KB) -> DataFrame:
    """``broadcast(df)`` when ``df`` :func:`is_small`, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_kb) else df


def own_stage(df: DataFrame) -> DataFrame:
    """``df`` again, but computed by generated code of its own rather than together with what follows.

    The JVM only compiles methods of up to 8000 bytes. A wide projection and the
    joins behind it exceed that together, though neither does alone. No row moves:
    coalescing to more partitions than there are changes none.
    """
    return df.coalesce(1_000_000)


def attach_group_stat(df: DataFrame, keys: Sequence[str], stats: Sequence[Column],
                      null_safe: bool = False, save: bool = True) -> DataFrame:
    """Join ``df`` to its own per-group aggregates on ``keys``.

    Grouping uses partial (map-side) aggregation, so a hot key never lands
    whole in one task. The aggregate is saved, so it is computed once, and
    broadcast if it is small; the table itself is then not shuffled. A larger one
    is hashed part by part, so the table is shuffled but not sorted. Without
    ``save``, for small tables, no job runs before the result is used, and none of
    this does if its columns aren't. With ``null_safe`` a NULL key matches the NULL group.
    """
    agg = df.groupBy(*keys).agg(*stats)
    if save:
        shared_dir(df.sparkSession)
        agg = agg.checkpoint()
    renamed = agg.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                         *[F.col(c) for c in agg.columns if c not in keys])
    if save:  # each group has one row, so even the part with the busiest key fits a hash table
        renamed = F.broadcast(renamed) if is_small(renamed) else renamed.hint("shuffle_hash")
    cond = None
    for i, k in enumerate(keys):
        left, right = F.col(k), F.col(f"__key_{i}")
        test = left.eqNullSafe(right) if null_safe else (left == right)
        cond = test if cond is None else (cond & test)
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])
