"""Groups of nearly equal vectors with one label.

Every label's vectors are spread over clusters around pivots. A vector also
joins other clusters whose pivot is almost as near as its own, so near copies
meet even where clusters touch. Each cluster, in blocks of bounded size, gets a
graph whose neighbour lists are pruned to differ in direction, and the lists
that a vector has in several clusters are united. Each vector then searches the
blocks of its own cluster from their medoid, going on from every near copy it
finds. A sample of the searches is audited by brute force, each by the share of
its own links that it found; where they missed links, all pairs of that block
are compared. Only counts and one edge for each linked vector leave a task,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.graphs import BATCH, build, unit, within
from vigil.llm.nearest import matrix, usable
from vigil.sources.stage import shared_dir

BLOCK_ROWS = 8192   # one search of a large graph costs less than searches of several small ones
MOST_PIVOTS = 10_000
OVERLAP = 0.2
DEGREE, WIDTH, ALPHA = 24, 32, 1.2
AUDITED, RECALL = 64, 0.999
_KEY = ["label", "dimension", "cluster", "block"]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, overlap: float = OVERLAP) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (id, vector, label).

    Vectors with a cosine of ``least`` or more are linked if their labels are
    equal and not NULL. A component is named by its smallest id, and that row is
    kept. A vector that is not usable, or has no id or label, has no links. Rows
    that repeat an id are one vector.

    ``overlap`` is how much farther, in cosine,
    than its nearest pivot another pivot may be for a vector to join its cluster
    too: pairs that differ by more towards two pivots are missed, which at the
    default is about one in a thousand of those that are just near enough in 64
    dimensions, and fewer of the nearer ones.
    """
    shared_dir(vectors.sparkSession)
    vectors = vectors.toDF("id", "vector", "label")
    valid = vectors.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("label").cast("string").alias("label"), F.size("vector").alias("dimension"), F.col("id").cast("long").alias("id"),
        F.col("vector").cast("array<double>").alias("vector"))
    members = _clustered(valid, overlap).checkpoint()
    blocks = members.groupBy("label", "dimension", "cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    members = members.join(blocks, ["label", "dimension", "cluster"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    near = (members.groupBy(*_KEY).applyInArrow(_neighbours, "label string, id long, near array<long>")
            .groupBy("label", "id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    nodes = members.join(near, ["label", "id"]).withColumn("asking", every)
    key = [*_KEY, "asking"]
    asked = (members.where("home").withColumnRenamed("block", "asking").withColumn("block", every)
             .select(*key, "id", "vector").toDF(*(f"asked_{c}" for c in (*key, "id", "vector"))))

    def links(graph: pa.Table, query: pa.Table) -> pa.Table:
        return _links(graph, query, least)

    linked = (nodes.select(*key, "id", "vector", "near").groupBy(*key).cogroup(asked.groupBy(*(f"asked_{c}" for c in key)))
              .applyInArrow(links, "id long, n long, root long").checkpoint())
    counts = linked.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(linked.select("id", "root"))
    component = F.coalesce("component", F.col("id"))
    return (vectors.select(F.col("id").cast("long").alias("id")).join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def _clustered(valid: DataFrame, overlap: float) -> DataFrame:
    """Each vector in the cluster of its nearest pivot (``home``) and in those of others about as near."""
    one_in = max(BLOCK_ROWS, valid.count() // MOST_PIVOTS)
    pivots: dict[tuple[str, int], list] = {}
    for r in valid.where(F.pmod(F.xxhash64("id", F.lit("pivot")), F.lit(one_in)) == 0).orderBy("id").collect():
        pivots.setdefault((r.label, r.dimension), []).append(r.vector)
    units = {k: unit(np.array(v)) for k, v in pivots.items()}
    kind = "label string, dimension int, id long, vector array<double>, cluster long, home boolean"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["label"].to_pylist(), batch["dimension"].to_pylist(), strict=True))
            row, cluster, home = [], [], []
            for key in set(keys):
                own = np.array([i for i, k in enumerate(keys) if k == key])
                near = np.zeros((len(own), 1))
                if key in units:
                    near = unit(matrix(pa.chunked_array([batch["vector"].take(pa.array(own))]))) @ units[key].T
                i, c = np.nonzero(near >= near.max(1, keepdims=True) - overlap)
                row.append(own[i])
                cluster.append(c)
                home.append(near.argmax(1)[i] == c)
            if row:
                yield pa.record_batch([*batch.take(pa.array(np.concatenate(row))).columns, pa.array(np.concatenate(cluster)),
                                       pa.array(np.concatenate(home))], names=[*batch.schema.names, "cluster", "home"])

    return valid.mapInArrow(assign, kind)


def _neighbours(table: pa.Table) -> pa.Table:
    """The pruned neighbour list of each vector of a block."""
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    order = np.random.default_rng(len(ids)).permutation(len(ids))
    ids, first = ids[order], first[order]
    graph = build(unit(matrix(table["vector"])[first]).astype(np.float32), DEGREE, WIDTH, ALPHA)
    return pa.table({"label": table["label"].take(first), "id": ids,
                     "near": pa.array([ids[g[g >= 0]] for g in graph], pa.list_(pa.int64()))})


def _links(graph: pa.Table, query: pa.Table, least: float) -> pa.Table:
    """How many vectors of the graph each query links to, and for all linked vectors their smallest relative."""
    kind = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])
    if not graph.num_rows or not query.num_rows:
        return kind.empty_table()
    ids, first = np.unique(graph["id"].to_numpy(), return_index=True)
    wanted, own = np.unique(query["asked_id"].to_numpy(), return_index=True)
    exact, asked = unit(matrix(graph["vector"])[first]), unit(matrix(query["asked_vector"])[own])
    lists = graph["near"].take(pa.array(first)).combine_chunks()
    row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    near = lists.flatten().to_numpy()
    to = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    row, to = row[ids[to] == near], to[ids[to] == near]
    number = np.bincount(row, minlength=len(ids))
    flat = np.full((len(ids), max(1, number.max(initial=0))), -1)
    flat[row, np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)] = to
    medoid = int((exact @ exact.mean(0)).argmax())
    vectors, queries, loose = exact.astype(np.float32), asked.astype(np.float32), least - 1e-5

    place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    place = np.where(ids[place] == wanted, place, -1)

    def search(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return within(vectors, flat, queries[some], place[some], medoid, min(WIDTH, len(ids)), loose)

    sample = np.random.default_rng(len(wanted)).permutation(len(wanted))[:AUDITED]
    real = queries[sample] @ vectors.T >= loose
    itself = np.flatnonzero(place[sample] >= 0)
    real[itself, place[sample][itself]] = False
    q, v = search(sample)
    true, found = real.sum(1), np.bincount(q[real[q, v]], minlength=len(sample))
    sound = not true.any() or (found[true > 0] / true[true > 0]).mean() >= RECALL
    every = np.union1d(ids, wanted)
    as_node, as_query = np.searchsorted(every, ids), np.searchsorted(every, wanted)
    count, root = np.zeros(len(every), np.int64), np.arange(len(every))
    for i in range(0, len(wanted), BATCH):
        some = np.arange(i, min(i + BATCH, len(wanted)))
        q, v = search(some) if sound else np.nonzero(queries[some] @ vectors.T >= loose)
        q = q + i
        good = wanted[q] != ids[v]
        unsure = np.flatnonzero(np.einsum("pd,pd->p", queries[q], vectors[v]) < least + 1e-5)
        good[unsure] &= np.einsum("pd,pd->p", asked[q[unsure]], exact[v[unsure]]) >= least
        a, b = as_query[q[good]], as_node[v[good]]
        count += np.bincount(a, minlength=len(every))
        _join(root, a, b)
    linked = np.bincount(root, minlength=len(every))[root] > 1
    return pa.table({"id": every[linked], "n": count[linked], "root": every[root[linked]]})


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of each pair in place; ``root`` holds the smallest member of everyone's group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]
