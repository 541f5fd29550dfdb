"""Removal of passages that an earlier document already has.

A window is a run of consecutive words of one document. A window is a repeat if
the same words also start somewhere in a document with a smaller id; every word
under a repeat is cut. All windows are judged on the texts as given.

Two passes find the repeats. The first counts all windows in a count-min sketch,
which may count too high but never too low. The second sends only the windows
that seem to occur twice or more to be grouped exactly, by 96 bits of hash, so
none is lost and the bulk of the corpus, which is unique, never moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.sketch import by_relay, estimates, group_count, pack, relay_width, repeated_cells, slices, unpack
from vigil.llm.words import SPACES, Words, byte_classes, find_words, windows

WORD = byte_classes(SPACES)
_LAST = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """All columns of ``docs`` with the repeats cut from ``text``, and ``n_words``, ``n_removed``.

    Words are runs without white space. Where a word goes, the white space after
    it goes too. A NULL text stays NULL and has no words. A document without an
    id keeps all its words and is no source for others. Rows that share an id
    count as one document. Columns of ``docs`` named ``n_words`` or ``n_removed``
    are replaced.
    """
    groups = group_count(docs)
    width = relay_width(groups)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    parts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"),
        F.col("doc_id").cast("long").alias("id"), "text",
        F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept) if c != "text"])
        .alias("rest"))

    def keys(table: pa.Table) -> np.ndarray:
        return windows(find_words(table["text"], WORD), size)[1]

    def candidates(table: pa.Table, answers: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words, and the seeming repeats: first word, document and two hashes, in order of the first."""
        words = find_words(table["text"], WORD)
        at, first = windows(words, size)
        often = np.flatnonzero(estimates(first, answers, groups) > 1)
        at, first = at[often], first[often]
        second = windows(words, size, seed=1)[1][often] >> np.uint64(32)
        ids = table["id"].combine_chunks().fill_null(_LAST).to_numpy()
        order = np.lexsort((second, first))
        return words, at[order], ids[words.text_of()[at[order]]], np.stack([first[order], second[order]])

    def runs(pair: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0).any(0)])) if pair.shape[1] else np.zeros(0, int)

    def messages(part: int, pair: np.ndarray, least: np.ndarray, width: int) -> pa.Table:
        """Different windows and their smallest document; the hash's own upper bits name the task that groups them."""
        return _asked([(s, part, pack(pair[0, a:b], True), pack(pair[1, a:b]), pack(least[a:b]))
                       for s, a, b in slices((pair[0] >> np.uint64(32)) * np.uint64(groups), 32, width)])

    def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, ids, pair = candidates(table, answers)
        at = runs(pair)
        return messages(key[0].as_py(), pair[:, at], np.minimum.reduceat(ids, at) if len(at) else ids, width)

    def gather(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows of these messages: their order, where each different one begins in it, they and their smallest document."""
        pair = np.stack([np.concatenate([unpack(x.as_py(), True) for x in table["first"]]),
                         np.concatenate([unpack(x.as_py()) for x in table["second"]])])
        ids = np.concatenate([unpack(x.as_py()) for x in table["least"]]).astype(np.int64)
        order = np.lexsort((pair[1], pair[0]))
        at = runs(pair[:, order])
        return order, at, pair[:, order][:, at], np.minimum.reduceat(ids[order], at)

    def reply(table: pa.Table, order: np.ndarray, at: np.ndarray, least: np.ndarray) -> pa.Table:
        """The smallest document of each window, for each message in the order it asked."""
        every = np.empty(len(order), np.int64)
        every[order] = np.repeat(least, np.diff([*at, len(order)]))
        ends = np.cumsum([int.from_bytes(x.as_py()[:8], "little") for x in table["first"]])
        return _asked([(s, p, b"", b"", pack(every[a:b])) for s, p, a, b in zip(
            table["slice"].to_pylist(), table["part"].to_pylist(), [0, *ends[:-1]], ends, strict=True)])

    def answer(table: pa.Table) -> pa.Table:
        order, at, _, least = gather(table)
        return reply(table, order, at, least)

    def pass_on(key: tuple, table: pa.Table) -> pa.Table:
        _, _, pair, least = gather(table)
        return messages(key[1].as_py(), pair, least, 1)

    def pass_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        order, at, _, _ = gather(table)
        least = np.concatenate([unpack(x.as_py()) for x in answers.sort_by("slice")["least"]]).astype(np.int64)
        return reply(table, order, at, least)

    def cut(table: pa.Table, both: pa.Table) -> pa.Table:
        answers = both.filter(pa.compute.less(both["kind"], 1))
        found = both.filter(pa.compute.equal(both["kind"], 1)).sort_by("slice")
        words, at, ids, pair = candidates(table, answers)
        first = runs(pair)
        least = np.concatenate([unpack(x.as_py()) for x in found["least"]] or [np.zeros(0)]).astype(np.int64)
        least = np.repeat(least, np.diff([*first, len(ids)])) if len(first) else least
        depth = np.zeros(len(words.starts) + 1, np.int64)
        hit = at[(least < ids) & (ids < _LAST)]
        np.add.at(depth, hit, 1)
        np.add.at(depth, hit + size, -1)
        gone = np.cumsum(depth)[:-1] > 0
        text = _without(words, gone)
        text = pa.compute.if_else(table["text"].combine_chunks().is_null(), None, text)
        removed = np.add.reduceat(np.concatenate([gone, [False]]).astype(np.int64), words.bounds[:-1])
        return pa.table({"text": text, "rest": table["rest"], "n_words": words.counts,
                         "n_removed": np.where(words.counts > 0, removed, 0)})

    estimated = repeated_cells(parts, keys, groups)
    asked = parts.groupBy("part").cogroup(estimated.groupBy("part")).applyInArrow(ask, _ASKED)
    if width == 1:
        answered = asked.groupBy("slice").applyInArrow(answer, _ASKED)
    else:
        passed = asked.groupBy(*by_relay(asked, width)).applyInArrow(pass_on, _ASKED).groupBy("slice").applyInArrow(answer, _ASKED)
        back = passed.groupBy((F.col("slice") - F.pmod("slice", F.lit(width))).alias("slice"), F.col("part").alias("relay"))
        answered = asked.groupBy(*by_relay(asked, width)).cogroup(back).applyInArrow(pass_back, _ASKED)
    empty = F.lit(None).cast("binary")
    both = (estimated.select("part", "slice", "cells", "counts", empty.alias("least"), F.lit(0).alias("kind"))
            .unionByName(answered.select("part", "slice", empty.alias("cells"), empty.alias("counts"), "least",
                                         F.lit(1).alias("kind"))))
    kind = parts.select("text", "rest", F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_removed")).schema
    result = parts.groupBy("part").cogroup(both.groupBy("part")).applyInArrow(cut, kind)
    return result.select(*[F.col("text") if c == "text" else F.col("rest")[f"c{i}"].alias(c)
                           for i, c in enumerate(kept)], "n_words", "n_removed")


_ASKED = "slice long, part long, first binary, second binary, least binary"


def _asked(rows: list[tuple]) -> pa.Table:
    kinds = {"slice": pa.int64(), "part": pa.int64(), "first": pa.binary(), "second": pa.binary(), "least": pa.binary()}
    return pa.Table.from_pylist([dict(zip(kinds, r, strict=True)) for r in rows], schema=pa.schema(kinds))


def _without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some words and what stands between each of these and the next word."""
    ends = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[1:][words.text_of()])
    edge = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edge, words.starts[gone], 1)
    np.add.at(edge, ends[gone], -1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    before = np.concatenate([[0], np.cumsum(keep)])
    return pa.LargeStringArray.from_buffers(
        len(words.counts), pa.py_buffer(before[words.offsets].astype(np.int64)),
        pa.py_buffer(words.data[keep])).cast(pa.string())
