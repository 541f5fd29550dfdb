"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size that are packed independently.
Within a group the longest pieces go first. A piece goes to the open sequence
that it fills best. If it fits none, a sequence is opened with the length that
costs least for each token that the pieces still to come can put into it. At
the end every sequence shrinks to the shortest permitted length that holds its
contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.bpe import encode_texts
from vigil.llm.sketch import group_count

LENGTHS = (512, 1024, 2048, 4096, 8192)


def sequence_cost(length: int) -> float:
    """Work for one sequence: linear layers, attention that grows with the square, a fixed part."""
    return 64 + length + length * length / 32768


def pack_group(sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost
               ) -> tuple[np.ndarray, list[int]]:
    """Sequence number of each piece, and the final length of each sequence."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    left = np.append(np.cumsum(sizes[order][::-1])[::-1], 0)  # tokens still to be placed
    free: list[tuple[int, int]] = []
    used: list[int] = []
    out = np.empty(len(sizes), np.int64)
    for rank, i in enumerate(order):
        size = int(sizes[i])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, sequence = free.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left[rank]))
            sequence = len(used)
            used.append(0)
        used[sequence] += size
        out[i] = sequence
        insort(free, (room - size, sequence))
    return out, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(docs: DataFrame, vocabulary: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """The tokens of ``docs`` (a ``doc_id`` and a ``text``) laid out in sequences; one row per piece of a document.

    ``doc_id``, ``first_token`` and ``n_tokens`` say which piece it is and ``ids``
    are its tokens; ``sequence_id``, ``sequence_length`` and ``position`` say where it
    lies. A document longer than the longest length is cut there into pieces. The
    rows of a sequence stand one after the other, in order. A text that is NULL or
    empty has one row without tokens and with a NULL sequence. Every row of
    ``docs`` is packed, also one that repeats another.
    """
    groups = group_count(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("salt"))
    return pack_tokens(encode_texts(rows, vocabulary).drop("text"), groups, lengths)


def pack_tokens(encoded: DataFrame, groups: int, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """As :func:`pack_documents`, from ``doc_id``, ``ids`` and ``salt`` (a hash that deals the rows into ``groups``)."""
    most = max(lengths)
    kind = ("doc_id long, first_token long, n_tokens long, sequence_id long, sequence_length int, position long, ids array<int>")

    def pack(table: pa.Table) -> pa.Table:
        size = pc.fill_null(pc.list_value_length(table["ids"]), 0).to_numpy()
        ids = table["doc_id"].combine_chunks()
        order = np.lexsort((table["salt"].to_numpy(), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), -size))
        table, total = table.take(pa.array(order)), size[order].astype(np.int64)
        pieces = np.maximum(1, -(-total // most))
        row = np.repeat(np.arange(len(total)), pieces)
        first = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
        size = np.minimum(most, total[row] - first)
        full = size > 0
        sequence, capacity = np.zeros(len(row), np.int64), np.zeros(len(row), np.int32)
        number, final = pack_group(size[full], lengths)
        sequence[full], capacity[full] = number, np.array(final, np.int32)[number] if len(final) else 0
        order = np.lexsort((np.arange(len(row)), sequence, ~full))
        before = np.cumsum(size[order]) - size[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(sequence[order]) != 0]))
        position = np.empty(len(row), np.int64)
        position[order] = before - np.repeat(before[starts], np.diff([*starts, len(row)]))
        sequence += table["part"][0].as_py() << 32
        # the pieces follow each other in the tokens of all documents
        ends = np.cumsum([0, *size]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), table["ids"].combine_chunks().flatten())
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(row)), "first_token": first, "n_tokens": size,
            "sequence_id": pa.array(sequence, mask=~full), "sequence_length": pa.array(capacity, mask=~full),
            "position": pa.array(position, mask=~full), "ids": tokens}).take(pa.array(order))

    return encoded.withColumn("part", F.pmod("salt", F.lit(groups))).groupBy("part").applyInArrow(pack, kind)
