"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of whole numbers. To compute several at once,
the components of several candidates are made non-negative and packed into
separate fields of one wide integer. One product for each component of the
anchor then adds to all their scores, and no field can spill into the next.
Where a whole number is small enough to be held exactly in a double, the
products are matrix products of doubles; else they are Python's long integers.

Rows are dealt into shards by their id. A task keeps one shard packed while all
anchors stream past it, so no row is copied and every anchor meets every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.nearest import matrix

SHARD_ROWS, LEAST_SHARDS = 65_536, 16
ANCHORS = 64                # anchors multiplied at once
DOUBLE_BITS, KEY_BITS = 53, 62


class Packed:
    """Candidates in wide integers, in the order of ``ids``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.low, self.high = int(values.min(initial=0)), int(values.max(initial=1))
        self.packings: dict[int, np.ndarray] = {}

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, one row per anchor; Python integers where a key could exceed ``KEY_BITS``."""
        dimension, least = anchors.shape[1], min(0, int(anchors.min()))
        bits = (dimension * (self.high - self.low)).bit_length() + (int(anchors.max()) - least).bit_length()
        fields = max(1, DOUBLE_BITS // bits)
        packed, values = self._packed(bits, fields), self.values
        if bits > DOUBLE_BITS:
            anchors, packed, values = (x.astype(object) for x in (anchors, packed, values))
            product = (anchors - least) @ packed
        else:
            product = ((anchors - least).astype(np.float64) @ packed.astype(np.float64)).astype(np.int64)
        if bits + len(self.ids).bit_length() > KEY_BITS:
            product = product.astype(object)
        split = np.stack([(product >> (bits * i)) & ((1 << bits) - 1) for i in range(fields)], 2)
        split = split.reshape(len(anchors), -1)[:, :len(self.ids)]
        # (a - least)(v - low) = av - low * a - least * v + least * low, summed over the components
        return split + (self.low * anchors.sum(1) - dimension * self.low * least)[:, None] + least * values.sum(1)

    def _packed(self, bits: int, fields: int) -> np.ndarray:
        """One column for every ``fields`` candidates, a field of ``bits`` bits for each."""
        if bits not in self.packings:
            rows = np.zeros((-(-len(self.ids) // fields) * fields, self.values.shape[1]), np.int64)
            rows[:len(self.ids)] = self.values - self.low
            weights = np.array([1 << (bits * i) for i in range(fields)], np.int64)
            self.packings[bits] = np.einsum("gfd,f->dg", rows.reshape(-1, fields, rows.shape[1]), weights)
        return self.packings[bits]

    def keys(self, anchors: np.ndarray) -> np.ndarray:
        """Scores with the position behind them, so that of equal scores the smaller id is larger."""
        return self.scores(anchors) * len(self.ids) + np.arange(len(self.ids))[::-1]

    def unkeyed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores."""
        score, place = keys // len(self.ids), keys % len(self.ids)
        return self.ids[(len(self.ids) - 1 - place).astype(np.int64)], score.astype(np.int64)


def whole(vector: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vector.astype(np.float64) * scale).astype(np.int64)


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``dimension`` of the rows that take part."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    vector = F.col("vector")
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double") * float(scale * scale))
    # Vectors longer than 2**31 could have scores beyond a long.
    return vectors.toDF("id", "vector", "label").where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists(vector, bad) & (F.size(vector) > 0)
        & (squares < float(1 << 61))).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector",
        F.size(vector).alias("dimension"))


def stream_past(rows: DataFrame, anchors: DataFrame, shards: int, scale: int,
                answer: Callable[[Packed, pa.Table], Iterator[pa.RecordBatch]], kind: str) -> DataFrame:
    """``answer`` for every shard of ``rows`` and every run of ``anchors``, which have the column ``bounds`` besides.

    Of rows that share an id, the first by label and vector counts.
    """
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    both = (rows.select(shard.alias("shard"), "dimension", F.lit(False).alias("asks"), "id", "label", "vector",
                        F.lit(None).cast("array<struct<score:long,id:long>>").alias("bounds"))
            .union(anchors.select(every, "dimension", F.lit(True), "id", "label", "vector", "bounds")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, packed = None, [], None
        for batch in batches:
            place = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "dimension", "asks")])
            edges = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1), len(place)] if len(place) else []
            for a, b in zip(edges, edges[1:], strict=False):
                part, here = pa.Table.from_batches([batch.slice(a, b - a)]), tuple(place[a, :2])
                if here != at:
                    at, waiting, packed = here, [], None
                if not place[a, 2]:
                    values = whole(matrix(part["vector"]), scale)
                    waiting.append((part["id"].to_numpy(), part["label"].to_numpy(), values))
                    continue
                if waiting:
                    ids, labels, values = (np.concatenate(c) for c in zip(*waiting, strict=True))
                    first = np.append(True, ids[1:] != ids[:-1])
                    packed, waiting = Packed(ids[first], labels[first], values[first]), []
                if packed:
                    for i in range(0, part.num_rows, ANCHORS):
                        yield from answer(packed, part.slice(i, ANCHORS))

    return (both.repartition(shards, "shard").sortWithinPartitions("shard", "dimension", "asks", "id", "label", "vector")
            .mapInArrow(run, kind))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score almost as high.

    Both inputs have an id, a vector and a label. A component x counts as
    ``floor(scale * x)`` and a score is the inner product, ties to the smaller id.
    Positives are the highest-scoring other rows with the anchor's label;
    negatives have another label and a score between the two shares of the
    positive's, in ``percent``. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id or a label and vectors that are NULL, empty, hold a NULL
    or non-finite component, or are so long that a score could exceed a long take
    no part. Of rows that share an id, the first by label and vector counts.
    Vectors of different dimension have no score with each other. Anchors with
    no positive or no fitting negative have no row.
    """
    rows = usable_rows(vectors, scale)
    shards = max(LEAST_SHARDS, math.ceil(rows.count() / SHARD_ROWS))
    asked = usable_rows(anchors, scale).groupBy("id").agg(F.min(F.struct("label", "vector", "dimension")).alias("row")).select(
        "id", "row.*")
    low, high = percent

    def best_positives(packed: Packed, part: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        keys = packed.keys(whole(matrix(part["vector"]), scale))
        for anchor, label, row in zip(ids, labels, keys, strict=True):
            found, score = packed.unkeyed(np.sort(row[(packed.labels == label) & (packed.ids != anchor)])[::-1][:positives])
            yield pa.record_batch({"anchor": np.full(len(found), anchor), "id": found, "score": score})

    def best_negatives(packed: Packed, part: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        keys = packed.keys(whole(matrix(part["vector"]), scale))
        size, reach = len(packed.ids), 1 << (KEY_BITS if keys.dtype == np.int64 else 2 * KEY_BITS)
        for anchor, label, row, bounds in zip(ids, labels, keys, part["bounds"].to_pylist(), strict=True):
            others = np.sort(row[packed.labels != label])
            for positive in bounds:
                score = positive["score"]
                # smallest and largest score within the two shares, rounded inwards
                least, most = -(-low * score // 100), high * score // 100
                ends = [min(max(end * size, -reach), reach) for end in (least, most + 1)]
                a, b = np.searchsorted(others, np.array(ends, others.dtype))
                found, scores = packed.unkeyed(others[max(a, b - negatives):max(a, b)][::-1])
                yield pa.record_batch({
                    "anchor_id": np.full(len(found), anchor), "positive_id": np.full(len(found), positive["id"]),
                    "negative_id": found, "positive_score": np.full(len(found), score), "negative_score": scores})

    candidates = stream_past(rows, asked.withColumn("bounds", F.lit(None)), shards, scale, best_positives,
                             "anchor long, id long, score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    bounds = (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
              .groupBy("anchor").agg(F.collect_list(F.struct("score", "id")).alias("bounds")))
    bounded = asked.join(bounds, F.col("id") == F.col("anchor"))
    found = stream_past(rows, bounded, shards, scale, best_negatives,
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
