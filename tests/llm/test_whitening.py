from __future__ import annotations

import numpy as np
import pytest

from vigil.llm.queries import whitened_embeddings
from vigil.llm.whitening import principal_directions, whiten


def spread(rng, values, rows=400):
    """Centred rows with the given singular values, in random directions."""
    x = rng.standard_normal((rows, len(values)))
    u = np.linalg.qr(x - x.mean(0))[0]
    return u * values @ np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]


@pytest.mark.parametrize("values", [np.linspace(100, 99, 30), np.logspace(3, -6, 30), np.ones(30),
                                    np.repeat([9.0, 5, 3, 2, 1, 0], 5), np.append(np.linspace(8, 1, 9), np.zeros(21))])
def test_directions_are_the_leading_singular_vectors(values):
    x = spread(np.random.default_rng(3), np.sort(values)[::-1])
    steps = []

    def multiply(z):
        steps.append(1)
        along = x @ z
        return np.append(along @ x, along @ along)

    found = principal_directions(multiply, 30, np.vdot(x, x), 8)
    assert np.allclose(found.T @ found, np.eye(8), atol=1e-12)
    assert np.allclose(np.linalg.norm(x @ found, axis=0), np.sort(values)[::-1][:8], rtol=1e-9)
    assert len(steps) <= 30 and (values.max() < 1000 or len(steps) < 30)


def test_whole_table_against_numpy(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    x = np.floor(1024 * np.array([r.embedding for r in rows])).astype(np.int64) + 100_000
    n, away = len(x), len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    out = whitened_embeddings(spark, sf01).toPandas().sort_values(["component", "vec_id"])
    order = np.argsort([r.vec_id for r in rows])
    assert len(out) == 8 * n and set(out.n) == {n} and out.identity_error.nunique() == 1 and out.identity_error.max() < 1e-9
    for k in range(8):
        part = out[out.component == k + 1]
        want = (away[order] / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(want - part.whitened).max(), np.abs(want + part.whitened).max()) < 1e-8
        assert part.deviation.tolist() == (away[order] ** 2).sum(1).tolist()
        assert np.allclose(part.explained, values[-1 - k] / values.sum(), rtol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [0, 0, 5]), (2, [2, 0, 5]), (2, [2, 0, 5]), (3, [0, 4, 5]), (4, None), (5, [1, None, 2]), (6, []), (7, [1]),
            (8, [1 << 60, 0, 0]), (None, [4, 4, 5])]
    df = spark.createDataFrame(rows, "whitened long, n array<long>")
    out = whiten(df).collect()
    assert len(out) == 5 * 2 and {r.n for r in out} == {5}
    assert sorted((r.vec_id or 0) for r in out) == [0, 0, 1, 1, 2, 2, 2, 2, 3, 3]
    assert {r.deviation for r in out if r.vec_id == 1} == {8 ** 2 + 8 ** 2}
    assert abs(sum(r.explained for r in out if r.vec_id == 1) - 1) < 1e-12 and out[0].identity_error < 1e-12
    assert whiten(df.where("whitened = 2")).collect() == []  # equal vectors have no components
    assert whiten(df.where("false")).collect() == []
