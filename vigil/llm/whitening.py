"""Whitening of vectors onto their principal components.

The components are the right singular vectors of the centred rows X. They come
from Golub-Kahan-Lanczos bidiagonalisation: each step multiplies X by a
direction and the transpose of X by the result, both in one pass over the
distributed rows. What a step leaves behind is as long as one vector, so the
orthogonal bases and the small bidiagonal matrix stay on the driver, and its
singular value decomposition yields components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.nearest import matrix

BLOCK_BYTES = 4 << 20
LIMIT = 1 << 52    # entries as large as this take no part, since centring could overflow
RELATIVE = 1e-13   # error of a component, against the largest deviation, at which it is final
NOTHING = 1e-7     # deviation, against the largest one, that rounding alone can cause

Product = Callable[[np.ndarray], np.ndarray]


def complete(vector: Column) -> Column:
    """True for vectors whose entries are all there and below ``LIMIT``."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | ~x.between(-LIMIT, LIMIT)), F.lit(False))


def centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each whole-numbered row from the mean, exactly."""
    whole, rest = np.divmod(sums, n)
    return n * (values - whole) - rest


def add_up(blocks: DataFrame, dimension: int, part: Product) -> np.ndarray:
    """The sum over all blocks of rows of the array that ``part`` makes of each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                one = part(np.frombuffer(block.as_buffer()).reshape(-1, dimension))
                total = one if total is None else total + one
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    rows = blocks.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def principal_directions(multiply: Product, dimension: int, variation: float, wanted: int) -> np.ndarray:
    """The ``wanted`` right singular vectors of X with the largest singular values, as columns.

    ``multiply(z)`` returns the transpose of X times Xz, and behind it the squared
    length of Xz; ``variation`` is the sum of X's squared entries. Left vectors are
    kept as X times ``source``. Every new vector is made orthogonal to all before
    it. Where a direction leads nowhere new, a random one goes on, so that equal
    singular values are all found. The steps end early once the wanted vectors are
    final and what is still unexplored is too small to hold a larger one.
    """
    random = np.random.default_rng(0)
    right, source, image = (np.zeros((dimension, 0)) for _ in range(3))
    diagonal: list[float] = []
    beside: list[float] = []

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    v, link, most = random.standard_normal(dimension), 0.0, 0.0
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        z = v - link * source[:, -1] if diagonal else v
        *g, squares = multiply(z)
        overlap = source.T @ g
        z, g, squares = z - source @ overlap, g - image @ overlap, squares - overlap @ overlap
        length = np.sqrt(max(squares, 0.0))
        most = max(most, length)
        scale = 1 / length if length > NOTHING * most else 0.0
        diagonal.append(length if scale else 0.0)
        source, image = np.column_stack([source, z * scale]), np.column_stack([image, g * scale])
        after = orthogonal(image[:, -1] - diagonal[-1] * v)
        link = np.linalg.norm(after)
        left, deviations, turned = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
        unexplored = variation - np.square(diagonal).sum() - np.square(beside).sum()
        final = (len(diagonal) >= wanted and np.abs(link * left[-1, :wanted]).max() <= RELATIVE * most
                 and unexplored < deviations[wanted - 1] ** 2)
        if final or len(diagonal) == dimension:
            return right @ turned[:wanted].T
        if link <= NOTHING * most:
            link, after = 0.0, orthogonal(random.standard_normal(dimension))
        v = after / np.linalg.norm(after)
        beside.append(link)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: where the vector lies on it, in standard deviations from the mean.

    ``vectors`` has an id and an array of whole numbers; scale real entries up
    first. Vectors that are NULL, hold a NULL or an entry of 2**52 and more, or
    differ in length from most others take no part. All others count for the
    fit, repeated rows each time, and each gets its rows. Components without
    any deviation are left out, so equal vectors yield no rows. Columns:

    ``vec_id``, ``component`` from 1 by falling variance, ``n`` (vectors fitted on),
    ``deviation`` (sum of squares of n times the distance from the mean, exact; NULL beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance), and
    ``identity_error`` (largest distance of the whitened vectors' covariance from the identity).
    """
    vectors = vectors.toDF("id", "vector").where(complete(F.col("vector"))).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
    kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = F.size("vector")
    common = vectors.where(length > 0).groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], kind)
    dimension, n = common
    vectors = vectors.where(length == dimension)
    sums = np.array([s for _, s in sorted(vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(matrix(pa.chunked_array([batch["vector"]])), n, sums) / n
            step = max(1, BLOCK_BYTES // (8 * dimension))
            yield pa.record_batch({"block": pa.array([rows[i:i + step].tobytes() for i in range(0, len(rows), step)], pa.binary())})

    blocks = vectors.mapInArrow(pack, "block binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        variation = add_up(blocks, dimension, lambda x: np.array([np.vdot(x, x)]))[0]

        def multiply(z: np.ndarray) -> np.ndarray:
            def both(x: np.ndarray) -> np.ndarray:
                along = x @ z
                return np.append(along @ x, along @ along)
            return add_up(blocks, dimension, both)

        found = principal_directions(multiply, dimension, variation, min(components, dimension)) if variation else np.zeros((dimension, 0))

        def covariance(directions: np.ndarray) -> np.ndarray:
            k = directions.shape[1]

            def products(x: np.ndarray) -> np.ndarray:
                along = x @ directions
                return (along.T @ along).ravel()
            return add_up(blocks, dimension, products).reshape(k, k) / n

        variance = np.diag(covariance(found)) if variation else np.zeros(0)
        real = variance > NOTHING ** 2 * variance.max(initial=0)
        found, variance = found[:, real], variance[real]
        scaled = found / np.sqrt(variance)
        error = float(np.abs(covariance(scaled) - np.eye(len(variance))).max()) if len(variance) else 0.0
    finally:
        blocks.unpersist()
    explained = variance * n / variation if variation else variance

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variance)
        for batch in batches:
            away = centred(matrix(pa.chunked_array([batch["vector"]])), n, sums)
            inexact = np.square(away.astype(float)).sum(1)
            yield pa.record_batch({
                "vec_id": batch["id"].take(np.repeat(np.arange(len(away)), k)),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(away)),
                "n": np.full(k * len(away), n),
                "deviation": pa.array(np.repeat(np.square(away).sum(1), k), mask=np.repeat(inexact >= 2.0 ** 63, k)),
                "whitened": ((away / n) @ scaled).ravel(), "explained": np.tile(explained, len(away)),
                "identity_error": np.full(k * len(away), error)})

    return vectors.mapInArrow(place, kind)
