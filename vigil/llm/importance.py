"""Quality selection by importance resampling.

Two models generate text as a bag of hashed words and word pairs: one is fitted
on documents labelled good, one on all documents. A document's importance is
how much likelier the first makes it than the second. Documents are drawn
without replacement in proportion to it: its logarithm gets standard Gumbel
noise and the largest ``k`` stay. ``k`` is as many as score above nearly all of a second
set of good documents, so good text stays whatever its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import NOT_ALPHANUMERIC, byte_classes, find_words, mixed, pieces
from vigil.sources.stage import shared_dir

BITS = 16
SAMPLE = 20_000        # labelled documents to fit on, at most; all others set the threshold
MISSED = 0.005         # share of good documents that may score below the rest
TYPICAL = 100          # n-grams that every document counts as having, so that length does not matter
_WORD = byte_classes(NOT_ALPHANUMERIC)
_MARK = ~_WORD & (np.arange(256) > 32)
_SLICE = 4096


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word, run of punctuation and pair of neighbours."""
    words, marks = find_words(texts, _WORD), find_words(texts, _MARK)
    starts = np.concatenate([words.starts, marks.starts])
    order = np.argsort(starts, kind="stable")
    one = np.concatenate([words.hashes, marks.hashes])[order]
    text = np.searchsorted(words.offsets, starts[order], "right") - 1
    near = text[1:] == text[:-1]
    two = mixed(one[:-1] * np.uint64(3) + one[1:])[near]
    return np.concatenate([text, text[:-1][near]]), (np.concatenate([one, two]) >> np.uint64(64 - BITS)).astype(np.int64)


def good_documents(labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """All documents labelled good and not toxic: ``good_id``, ``fit`` (true for half of them, at most ``sample``)."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    good = good.select(F.col("doc_id").cast("long").alias("good_id"), F.xxhash64("doc_id").alias("h")).distinct()
    fit = good.where("h % 2 = 0").orderBy("h").limit(sample).select("good_id", F.lit(True).alias("fit"))
    return good.join(F.broadcast(fit), "good_id", "left").select("good_id", F.coalesce("fit", F.lit(False)).alias("fit"))


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """For each bucket, the logarithm of its share in good text over its share in all text."""
    marked = docs.join(F.broadcast(good.where("fit")), F.col("doc_id") == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for part in pieces(batches):
            text, bucket = ngrams(part["text"])
            counts[0] += np.bincount(bucket, minlength=1 << BITS)
            target = np.asarray(part["good"])[text]
            counts[1] += np.bincount(bucket[target], minlength=1 << BITS)
        parts = counts.reshape(2, -1, _SLICE)
        yield pa.record_batch({"slice": np.arange(parts.shape[1]),
                               "counts": pa.array([parts[:, i].tobytes() for i in range(parts.shape[1])], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "slice long, counts binary"
    rows = sorted(marked.mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect())
    if not rows:
        return np.zeros(1 << BITS)
    counts = np.concatenate([np.frombuffer(r.counts, np.int64).reshape(2, -1) for r in rows], 1) + 1.0
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """All columns of ``docs`` and ``log_weight``; 0 for a text that is NULL or has no n-grams."""
    docs = docs.drop("log_weight").withColumn("log_weight", F.lit(None).cast("double"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, bucket = ngrams(batch["text"])
            total = np.bincount(text, ratios[bucket], batch.num_rows)
            number = np.maximum(1, np.bincount(text, minlength=batch.num_rows))
            yield pa.record_batch([*batch.columns[:-1], pa.array(TYPICAL * total / number)], names=batch.schema.names)

    return docs.mapInArrow(score, docs.schema)


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact ``k``-th largest value, by counting in ever finer bins until few values are left."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    inside = values
    while low < high:
        width = (high - low) / 1024
        bins = {r[0]: tuple(r)[1:] for r in inside.groupBy(F.floor((F.col(column) - low) / width)).agg(
            F.count("*"), F.min(column), F.max(column)).collect()}
        for b in sorted(bins, reverse=True):
            if bins[b][0] >= k:
                break
            k -= bins[b][0]
        n, low, high = bins[b]
        inside = inside.where(F.col(column).between(low, high))
        if n <= few:
            return inside.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]
    return low


def select_by_importance(docs: DataFrame, labels: DataFrame, missed: float = MISSED) -> DataFrame:
    """The selected rows of ``docs`` with all columns and ``log_weight``.

    The draw depends only on a row's id and text, so a rerun selects the same
    rows; rows that tie with the last one stay. Without any good document in
    ``labels`` all rows stay.
    """
    shared_dir(docs.sparkSession)
    good = good_documents(labels).checkpoint()
    weighed = weigh(docs, log_ratios(docs.select("doc_id", "text"), good))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("draw")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    key = F.col("log_weight") - F.log(-F.log(uniform))
    scores = weighed.select("doc_id", "log_weight", key.alias("key")).checkpoint()
    held = scores.join(good.where("not fit"), F.col("doc_id") == F.col("good_id")).select("log_weight").checkpoint()
    n = held.count()
    least = kth_largest(held, "log_weight", n - int(missed * (n - 1))) if n else None
    k = scores.where(F.col("log_weight") >= F.lit(least)).count() if n else 0
    return weighed.where(key >= F.lit(kth_largest(scores, "key", k))) if k else weighed
