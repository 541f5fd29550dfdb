from __future__ import annotations

import math

import numpy as np
import pytest

from vigil.llm.negatives import Packed, hard_negatives
from vigil.llm.queries import hard_negative_embeddings


def expected(rows, anchors, scale=256, positives=5, negatives=3):
    """By brute force; rows are (id, vector, label)."""
    rows = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows]
    out = []
    for i, v, label in rows:
        if i in anchors:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, w, other in rows if j != i)
            for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
                near = [(j, -s) for s, j, other in scores if other != label and -50 * p <= -100 * s <= -95 * p]
                out += [(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("reach", [3, 300, 40_000, 1 << 29])
def test_packed_scores_are_exact(reach):
    rng = np.random.default_rng(reach)
    values, anchors = rng.integers(-reach, reach, (7, 9)), rng.integers(-reach, reach, (4, 9))
    got = Packed(np.arange(7), np.zeros(7), values).scores(anchors)
    assert got.tolist() == (anchors.astype(object) @ values.T.astype(object)).tolist()


def test_whole_table_against_brute_force(spark, sf001):
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want = expected(rows, {i for i, _, _ in rows if i % 50 == 0})
    assert want and sorted(map(tuple, hard_negative_embeddings(spark, sf001).collect())) == want


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_ties_and_odd_rows(spark, size):
    a, b, c = [size, 0.0], [size * 0.75, size], [size * 0.75, -size]
    good = [(1, a, 0), (2, a, 0), (3, [size, size], 0), (10, b, 1), (11, b, 1), (12, c, 2), (13, b, 1), (14, [-size, 0.0], 1)]
    odd = [(20, None, 0), (21, [1.0, None], 0), (22, [math.nan, 1.0], 1), (23, [math.inf, 1.0], 1), (24, a, None), (None, a, 0),
           (25, [], 1), (26, [size], 1), (10, b, 1), (1, a, 5), (27, [1e30, 0.0], 0)]
    df = spark.createDataFrame(good + odd, "label long, shard array<double>, id int")
    got = sorted(map(tuple, hard_negatives(df, df.where("label < 3")).collect()))
    assert got and got == expected(good, {1, 2})
    assert hard_negatives(df.where("false"), df).collect() == [] and hard_negatives(df, df.where("false")).collect() == []
