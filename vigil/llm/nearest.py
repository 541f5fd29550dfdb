"""Nearest neighbours by cosine, from a hierarchical small-world graph per shard.

Rows are dealt evenly into shards. Each shard keeps its vectors on a few layers,
ever fewer on the upper ones, every layer being one flat array of neighbours. A
query walks down the layers of every shard; the shards' best are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.graphs import BATCH, build, search, unit
from vigil.sources.stage import shared_dir

SHARD_ROWS, LEAST_SHARDS, QUERY_ROWS = 32_768, 16, 16_384
DEGREE, WIDTH = 16, 48


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components that are not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def layers_of(vectors: np.ndarray) -> list[np.ndarray]:
    """One graph per layer, the whole set first; a layer holds the first ``1 / DEGREE`` of the one below."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    graphs: list[np.ndarray] = []
    for n in reversed(sizes):
        graphs.insert(0, build(vectors[:n], DEGREE, WIDTH, 1.0, descend(vectors, graphs, vectors[:n]) if graphs else None))
    return graphs


def descend(vectors: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest point that a greedy walk down the given layers reaches."""
    at = np.zeros(len(queries), np.int64)
    for graph in reversed(graphs):
        for i in range(0, len(queries), BATCH):
            at[i:i + BATCH] = search(vectors[:len(graph)], graph, queries[i:i + BATCH], at[i:i + BATCH], 1)[0][:, 0]
    return at


def build_index(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``id``, ``vector``) as graph nodes: shard, node, ids with this vector, vector, neighbours by layer.

    Equal vectors of a shard share one node, so copies cannot fill each other's
    neighbour lists. Vectors of different dimension lie in different shards.
    """
    shards = max(LEAST_SHARDS, math.ceil(vectors.count() / SHARD_ROWS))
    kind = "dimension int, shard long, node int, ids array<long>, vector array<double>, layers array<array<int>>"

    def index(table: pa.Table) -> pa.Table:
        given, ids = matrix(table["vector"]), table["id"].to_numpy()
        own, inverse = np.unique(given, axis=0, return_inverse=True)
        own_order = np.random.default_rng(len(own)).permutation(len(own))
        place = np.empty(len(own), np.int64)
        place[own_order] = np.arange(len(own))
        own, node = own[own_order], place[inverse.ravel()]
        graphs = layers_of(unit(own).astype(np.float32))
        order = np.lexsort((ids, node))
        ends = np.cumsum([0, *np.bincount(node, minlength=len(own))])
        layers = [[g[i][g[i] >= 0].tolist() for g in graphs if i < len(g)] for i in range(len(own))]
        n = len(own)
        return pa.table({
            "dimension": table["dimension"][:n], "shard": table["shard"][:n], "node": np.arange(n, dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[order])),
            "vector": pa.array(own.tolist(), pa.list_(pa.float64())),
            "layers": pa.array(layers, pa.list_(pa.list_(pa.int32())))})

    return (vectors.select(F.size("vector").alias("dimension"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                           F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
            .groupBy("dimension", "shard").applyInArrow(index, kind))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int = 2 * WIDTH) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and cosine ``score`` of the ``k`` nearest rows found for each query.

    Both inputs have an id and a vector. A row is no neighbour of a query with
    its id; ties go to the smaller id. Rows without an id and vectors that are
    not :func:`usable` take no part. Rows that repeat an id and a vector count once.
    """
    shared_dir(vectors.sparkSession)
    vectors, queries = (df.toDF("id", "vector").where(usable(F.col("vector")) & F.col("id").isNotNull())
                        for df in (vectors, queries))
    index = build_index(vectors).checkpoint()
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    asked = queries.select(F.size("vector").alias("dimension"), F.col("id").cast("long").alias("id"),
                           F.col("vector").cast("array<double>").alias("vector"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    shards = index.select("dimension", F.col("shard").alias("in_shard")).distinct()
    asked = asked.join(shards, "dimension")
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def find(graph: pa.Table, query: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if graph.num_rows and query.num_rows:
            graph = graph.sort_by("node")
            exact, wanted = unit(matrix(graph["vector"])), unit(matrix(query["vector"]))
            own, ids, layers = exact.astype(np.float32), graph["ids"].to_pylist(), graph["layers"].to_pylist()
            flat = []
            for layer in range(len(layers[0])):
                lists = [x[layer] for x in layers if layer < len(x)]
                flat.append(np.array([x + [-1] * (DEGREE - len(x)) for x in lists]))
            entry = descend(own, flat[1:], wanted.astype(np.float32))
            for i in range(0, len(wanted), BATCH):
                found, _ = search(own, flat[0], wanted[i:i + BATCH].astype(np.float32), entry[i:i + BATCH],
                                  max(k + 1, min(width, len(own))))
                for j, row in enumerate(found):
                    row, q = row[row >= 0], query["id"][i + j].as_py()
                    score = exact[row] @ wanted[i + j]
                    near = {(-s, v) for s, r in zip(score.tolist(), row, strict=True) for v in ids[r] if v != q}
                    out += [(q, v, -s) for s, v in heapq.nsmallest(k, near)]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    found = (nodes.groupBy("dimension", "shard", "block").cogroup(asked.groupBy("dimension", "in_shard", "block"))
             .applyInArrow(find, "query_id long, vec_id long, score double").distinct())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
