"""A count-min sketch of unlimited width, kept in slices that no task holds whole.

Documents are dealt into groups of bounded size. Each group counts its own keys
in the cells of the sketch and sends the non-empty cells, packed, to the slice
they belong to. A slice adds up what the groups sent and answers each group with
those of its cells whose total is at least two. The width follows the number of
keys, so the estimates stay as good on a large corpus as on a small one, and
nothing is broadcast or collected.

A group writes to at most ``FAN`` places. In a larger corpus these are relays,
each of which adds up what some groups have in a range of slices and passes it
on; answers go back the same way. So messages grow in proportion to the corpus
and don't become ever smaller.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
LEAST_GROUPS = 64
DEPTH = 2
FAN = 1024
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def group_count(docs: DataFrame, text: str = "text") -> int:
    """How many groups of about ``GROUP_BYTES`` of text the documents make."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(LEAST_GROUPS, math.ceil(total / GROUP_BYTES))


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Integers compressed byte plane by byte plane; ascending ones as steps."""
    v = values.astype(np.uint64)
    if ascending:
        v[1:] = v[1:] - v[:-1]
    planes = v.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(v).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * 8, "zstd"), np.uint8).reshape(8, n)
    v = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(v, dtype=np.uint64) if ascending else v


def cells(keys: np.ndarray, row: int, groups: int) -> np.ndarray:
    """Cell of each key in a row of the sketch: the slice in the upper bits, 24 bits within it."""
    h = keys * np.uint64(_FACTORS[row])
    h ^= h >> np.uint64(29)
    h *= np.uint64(_FACTORS[row])
    return ((h >> np.uint64(40)) | (((h & np.uint64(0xFFFFFFFF)) % np.uint64(groups)) << np.uint64(24)))


def relay_width(groups: int) -> int:
    """How many slices a group writes to with one message, and how many groups share a relay."""
    return math.ceil(groups / FAN)


def slices(sorted_cells: np.ndarray, shift: int = 24, width: int = 1) -> list[tuple[int, int, int]]:
    """(first slice, from, to) of each run of sorted cells that belongs to the same ``width`` slices."""
    part = (sorted_cells >> np.uint64(shift)).astype(np.int64) // width * width
    edges = np.flatnonzero(np.diff(part)) + 1
    return [(int(part[a]), int(a), int(b)) for a, b in
            zip([0, *edges], [*edges, len(part)], strict=True)] if len(part) else []


def by_relay(messages: DataFrame, width: int) -> tuple[Column, Column]:
    """The relay that a message from a group goes through: its slices, and its group's neighbours."""
    return F.col("slice"), F.floor(messages["part"] / width).alias("relay")


def repeated_cells(grouped: DataFrame, keys: Callable[[pa.Table], np.ndarray], groups: int) -> DataFrame:
    """Per group and sketch row, the group's cells that are counted twice or more in all, with counts.

    ``grouped`` has a column ``part`` with the number of the group; ``keys`` gives
    a group's 64-bit keys, each as often as it counts. ``slice`` counts on over the sketch's rows.
    """
    width = relay_width(groups)

    def count(table: pa.Table) -> pa.Table:
        found, out = keys(table), []
        part = table["part"][0].as_py()
        for row in range(DEPTH):
            cell, n = np.unique(cells(found, row, groups), return_counts=True)
            out += [(row * groups + s, part, pack(cell[a:b], True), pack(n[a:b])) for s, a, b in slices(cell, width=width)]
        return _rows(out)

    def add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """All cells of these messages in order, each with its total."""
        cell = np.concatenate([unpack(c.as_py(), True) for c in table["cells"]])
        order = np.argsort(cell, kind="stable")
        at = np.flatnonzero(np.concatenate([[True], np.diff(cell[order]) > 0]))
        return cell[order][at], np.add.reduceat(np.concatenate([unpack(n.as_py()) for n in table["counts"]])[order], at)

    def answer(table: pa.Table, often: np.ndarray, total: np.ndarray) -> pa.Table:
        """For each message, those of its cells that are among ``often``."""
        out = []
        for number, part, own in zip(table["slice"].to_pylist(), table["part"].to_pylist(), table["cells"], strict=True):
            own = unpack(own.as_py(), True)
            i = np.searchsorted(often, own)
            i = i[(i < len(often)) & (often[np.minimum(i, len(often) - 1)] == own)] if len(often) else i[:0]
            if len(i):
                out.append((number, part, pack(often[i], True), pack(total[i])))
        return _rows(out)

    def merge(table: pa.Table) -> pa.Table:
        cell, total = add_up(table)
        return answer(table, cell[total > 1], total[total > 1])

    def pass_on(key: tuple, table: pa.Table) -> pa.Table:
        cell, total = add_up(table)
        first_row = key[0].as_py() // groups * groups
        return _rows([(first_row + s, key[1].as_py(), pack(cell[a:b], True), pack(total[a:b])) for s, a, b in slices(cell)])

    def pass_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _rows([])
        return answer(table, *add_up(answers))

    kind = "slice long, part long, cells binary, counts binary"
    sent = grouped.groupBy("part").applyInArrow(count, kind)
    if width == 1:
        return sent.groupBy("slice").applyInArrow(merge, kind)
    passed = sent.groupBy(*by_relay(sent, width)).applyInArrow(pass_on, kind)
    merged = passed.groupBy("slice").applyInArrow(merge, kind)
    within = F.pmod("slice", F.lit(groups))
    back = merged.groupBy((F.col("slice") - F.pmod(within, F.lit(width))).alias("slice"), F.col("part").alias("relay"))
    return sent.groupBy(*by_relay(sent, width)).cogroup(back).applyInArrow(pass_back, kind)


def estimates(keys: np.ndarray, answers: pa.Table, groups: int) -> np.ndarray:
    """Estimated total of each key of a group, never too low; 1 where it is the only one."""
    out = np.full(len(keys), np.iinfo(np.int64).max)
    rows = answers["slice"].to_numpy() // groups if answers.num_rows else np.zeros(0)
    for row in range(DEPTH):
        live = np.flatnonzero(out > 1)
        mine = np.flatnonzero(rows == row)
        if not len(mine):
            return np.ones(len(keys), np.int64)
        cell = np.concatenate([unpack(answers["cells"][int(i)].as_py(), True) for i in mine])
        total = np.concatenate([unpack(answers["counts"][int(i)].as_py()) for i in mine])
        order = np.argsort(cell)
        cell, total = cell[order], total[order].astype(np.int64)
        own = cells(keys[live], row, groups)
        i = np.minimum(np.searchsorted(cell, own), len(cell) - 1)
        out[live] = np.minimum(out[live], np.where(cell[i] == own, total[i], 1))
    return out


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = {"slice": pa.int64(), "part": pa.int64(), "cells": pa.binary(), "counts": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
    return pa.table({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})
