from __future__ import annotations

import math

import numpy as np

from vigil.llm.nearest import nearest_neighbours
from vigil.llm.queries import nearest_vectors


def expected(vectors, queries, k=5):
    """Scores by brute force."""
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = x @ x[ids.tolist().index(q)]
        out[q] = sorted((round(-s, 9), i) for s, i in zip(score, ids, strict=True) if i != q)[:k]
    return out


def test_recall_and_scores_on_the_whole_table(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    want = expected(rows, [i for i, _ in rows if i % 50 == 0])
    found = nearest_vectors(spark, sf01).collect()
    assert len(found) == 5 * len(want)
    hits = sum((round(-r.score, 9), r.vec_id) in want[r.query_id] for r in found)
    assert hits / len(found) > 0.95
    by_query = {q: [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in list(want)[:20]}
    assert all(rows == sorted(rows) for rows in by_query.values())


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]),
            (8, [math.nan, 1.0]), (9, [math.inf, 1.0]), (10, [1.0, 0.0]), (10, [1.0, 0.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "shard long, layers array<float>")
    out = sorted(map(tuple, nearest_neighbours(df, df.where("shard < 9")).collect()))
    assert out == [(1, 1, 2, 1.0), (1, 2, 10, 1.0), (1, 3, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 10, 1.0), (2, 3, 3, 0.0),
                   (3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 10, 0.0)]
    assert nearest_neighbours(df.where("false"), df).collect() == []
