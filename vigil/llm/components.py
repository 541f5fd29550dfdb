"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sources.stage import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id connected to it) of each node that has an edge and isn't the smallest.

    ``edges`` has two columns of node ids. Alternating large-star and small-star
    steps hang ever more nodes directly on the smallest one; the minimum of each
    node is aggregated before the shuffle, and the joins split large hubs.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = (edges.where(a != b).select(F.greatest(a, b).cast("long").alias("id"), F.least(a, b).cast("long").alias("to"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = (large.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("least").alias("to")), F.struct(F.col("to").alias("id"), F.col("least").alias("to")))))
            .select("col.*").where("id != to").distinct())
        edges = small.checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.withColumnRenamed("to", "component")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum((F.xxhash64("id", "to") % (1 << 40)))).first())
