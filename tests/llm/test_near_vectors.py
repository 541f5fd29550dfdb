from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from vigil.llm import near_vectors
from vigil.llm.components import connected_components
from vigil.llm.near_vectors import near_duplicate_vectors


def components(nodes, edges):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    want = components({n for e in edges for n in e}, edges)
    out = connected_components(spark.createDataFrame(edges, "x int, y int")).collect()
    assert {r.id: r.component for r in out} == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_missed_links_of_small_groups_are_noticed_beside_a_large_one(monkeypatch):
    rng = np.random.default_rng(4)
    group = np.concatenate([np.zeros(900, int), 1 + np.arange(200) // 2])
    x = rng.normal(size=(101, 64))[group]
    vectors, ids = pa.array(x.tolist()), np.arange(len(x))

    def blind_to_pairs(vectors, graph, queries, own, entry, width, least):
        q, v = np.nonzero(queries @ vectors.T >= least)
        seen = (own[q] == v) | (v < 900)
        return q[seen], v[seen]

    monkeypatch.setattr(near_vectors, "within", blind_to_pairs)
    graph = pa.table({"id": ids, "vector": vectors, "near": pa.array([[0]] * len(x), pa.list_(pa.int64()))})
    out = near_vectors._links(graph, pa.table({"asked_id": ids, "asked_vector": vectors}), 0.93)
    assert dict(zip(out["id"].to_pylist(), out["n"].to_pylist(), strict=True)) == {i: 899 if i < 900 else 1 for i in range(len(x))}


def test_equals_brute_force_over_several_clusters_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    spread = rng.choice([0.05, 0.2, 0.35], 500)
    x = centres[rng.integers(0, 40, 500) // 3] + spread[:, None] * rng.normal(size=(500, 16))
    rows = [(i, v.tolist(), int(i % 5 == 0)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, x[0].tolist(), None), (904, [1.0], 1),
           (905, [None] * 16, 0), (906, [], 0)]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(i, j) for i in range(500) for j in range(i) if (u[i] @ u[j] >= 0.93) and rows[i][2] == rows[j][2]]
    group = components([*range(500), *(i for i, _, _ in odd)], links)
    df = spark.createDataFrame(rows + odd, "n long, cluster array<double>, home int")
    out = near_duplicate_vectors(df, overlap=0.8).collect()
    assert len(out) == 507 and len(links) > 500
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out} == {
        i: (sum(i in e for e in links), c, i == c) for i, c in group.items()}
    assert near_duplicate_vectors(df.where("false")).collect() == []
