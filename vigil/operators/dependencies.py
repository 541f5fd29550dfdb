"""Columns that nearly always determine another column of the same table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 0.98
STRIDES = (16, 4, 1)  # every 16th row refutes most rules; then every 4th, and at last all, refute others
CHUNK = 1 << 19       # rows that one task compares with each other at a time
PARTS = 32            # the value combinations of a table are dealt into so many parts
ROUNDS = (1, 3, 9)    # parts read to rule out what fails already there, before all are read
MARGIN = 1.05         # a combination count this much over the limit, as estimated, settles the matter

Columns = tuple[int, ...]


def nearly_determined(table: DataFrame, share: float = SHARE) -> list[tuple[Columns, int, int, float]]:
    """Rules ``(determinants, dependent, exceptions, share)`` that hold for at least ``share`` of the rows.

    Columns are given by position. A rule says that rows with equal values in
    the determinants, at most two columns, have equal values in the dependent
    one; NULL equals NULL and repeated rows count. Its exceptions are the fewest
    rows to remove to make it hold. Rules that hold with fewer of their
    determinants are left out, and so are determinants with more combinations of
    values than half the rows. An empty table has no rules.

    Most rules are ruled out on hashes of the values, by rows that contradict each
    other, so that the rows aren't moved for each rule; those that are returned
    have been counted on the values themselves. The list is bounded by the
    number of columns, whatever the number of rows.
    """
    table = table.persist()
    columns = [F.col(f"`{c}`").cast("string") for c in table.columns]
    cells = table.select(F.array(*columns).alias("cells"))
    codes = [F.xxhash64(c, c.isNull()) for c in columns]
    hashes = table.select(F.array(*codes).alias("cells"))
    n, width = table.count(), len(table.columns)
    found: dict[tuple[Columns, int], int] = {}
    possible = {chosen: [d for d in range(width) if d not in chosen] for size in range(3) for chosen in combinations(range(width), size)}
    for stride in STRIDES if n else ():
        rows = table.where(F.monotonically_increasing_id() % stride == 0).select(*[c.alias(f"c{i}") for i, c in enumerate(codes)])
        if stride > 1:  # rows that lie together, as those of one day do, are too alike to contradict each other
            rows = rows.repartition(table.sparkSession.sparkContext.defaultParallelism)
        fewest = _contradictions(rows, possible)
        possible = {c: left for c, ds in possible.items() if (left := [d for d in ds if (n - fewest.get((c, d), 0)) / n >= share])}
    for size in range(3 if n else 0):
        open_rules = {}
        for chosen in (c for c in possible if len(c) == size):
            smaller = [s for k in range(size) for s in combinations(chosen, k)]
            dependents = [d for d in possible[chosen] if not any((s, d) in found for s in smaller)]
            if dependents:
                open_rules[chosen] = dependents
        if size:
            open_rules = _repeating(hashes, open_rules, n)
        for parts in (*ROUNDS, PARTS) if size else (PARTS,):
            counted = _exceptions(cells if parts == PARTS else hashes, open_rules, parts)
            holding = {rule: e for rule, (e, groups) in counted.items() if (n - e) / n >= share and 2 * groups <= max(n, 2)}
            # A part without any row of a rule's has no exceptions to show.
            failed = counted.keys() - holding.keys()
            open_rules = {c: left for c, ds in open_rules.items() if (left := [d for d in ds if (c, d) not in failed])}
        found |= holding
    table.unpersist()
    return [(chosen, d, e, (n - e) / n) for (chosen, d), e in sorted(found.items())]


def _contradictions(hashes: DataFrame, rules: Mapping[Columns, list[int]]) -> dict[tuple[Columns, int], int]:
    """For each rule, a number of exceptions that ``hashes``, one column for each of the table's, has at least.

    Of two rows with equal determinants and different dependents one must go, so
    disjoint pairs of such rows are never more than the exceptions. They are
    formed within each chunk of rows, without a shuffle.
    """
    chosen = list(rules)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            rows = np.random.default_rng(0).permutation(chunk)
            values = rows.astype(np.uint32)  # values that become equal only hide contradictions
            counts = [_contradicting(_key(rows, c), values, rules[c]) for c in chosen]
            yield pa.RecordBatch.from_pydict({
                "rule": pa.array([i for i, c in enumerate(chosen) for _ in rules[c]], pa.int32()),
                "dependent": pa.array([d for c in chosen for d in rules[c]], pa.int32()),
                "n": pa.array(np.concatenate(counts), pa.int64())})

    if not rules:
        return {}
    sums = hashes.mapInArrow(count, "rule int, dependent int, n bigint").groupBy("rule", "dependent").agg(F.sum("n").alias("n"))
    return {(chosen[r.rule], r.dependent): r.n for r in sums.collect()}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of ``batches`` as matrices of about ``CHUNK`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(np.column_stack([c.to_numpy() for c in batch.columns]))
        n += batch.num_rows
        if n >= CHUNK:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _key(rows: np.ndarray, chosen: Columns) -> np.ndarray:
    """One hash for the values that each row has in the ``chosen`` columns."""
    key = np.zeros(len(rows), np.int64)
    for c in chosen:
        key = key * np.int64(0x1E3779B97F4A7C15) + rows[:, c]
    return key


def _contradicting(key: np.ndarray, values: np.ndarray, dependents: list[int]) -> np.ndarray:
    """How many disjoint pairs of rows with equal keys differ, for each dependent."""
    order = np.argsort(key)
    key, at = key[order], np.arange(len(key))
    starts = np.concatenate([[True], key[1:] != key[:-1]])
    place = at - np.maximum.accumulate(np.where(starts, at, 0))
    second = np.flatnonzero(place % 2)
    return (values[order[second]] != values[order[second - 1]]).sum(axis=0)[dependents]


def _read(cells: DataFrame, chosen: Mapping[Columns, list[int]]) -> DataFrame:
    """Each row once for each set of determinants: ``one`` and ``two``, their values, and the dependents."""
    sets = F.array(*[F.struct(F.lit(c[0] if c else None).cast("int").alias("one"),
                              F.lit(c[1] if len(c) > 1 else None).cast("int").alias("two"),
                              F.array(*[F.lit(d) for d in ds]).alias("dependents")) for c, ds in chosen.items()])
    return cells.select("cells", F.inline(sets)).withColumns(
        {"value_one": F.get("cells", "one"), "value_two": F.get("cells", "two")})


def _repeating(hashes: DataFrame, rules: Mapping[Columns, list[int]], n: int) -> dict[Columns, list[int]]:
    """The rules, less those whose determinants clearly have too many combinations of values.

    The estimate's standard error is 0.4%, so the margin is over ten of them;
    what lies within it is counted exactly later.
    """
    if not rules:
        return {}
    sketch = F.hll_sketch_agg(F.xxhash64("value_one", "value_two"), F.lit(16))
    sizes = _read(hashes, rules).groupBy("one", "two").agg(F.hll_sketch_estimate(sketch).alias("n"))
    few = {tuple(c for c in (r.one, r.two) if c is not None) for r in sizes.collect() if r.n <= MARGIN * max(n, 2) / 2}
    return {c: ds for c, ds in rules.items() if c in few}


def _exceptions(cells: DataFrame, rules: Mapping[Columns, list[int]], parts: int) -> dict[tuple[Columns, int], tuple[int, int]]:
    """Exceptions and combinations of determinants for each rule, in so many parts of all combinations.

    All rows of a combination are in one part, so a part never shows more
    exceptions than the table has.
    """
    if not rules:
        return {}
    keys = ["one", "two", "value_one", "value_two", "dependent"]
    rows = (_read(cells, rules).where(F.pmod(F.xxhash64("value_one", "value_two"), F.lit(PARTS)) < parts)
            .withColumn("dependent", F.explode("dependents")).withColumn("value", F.get("cells", "dependent")))
    counts = rows.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    groups = counts.groupBy(*keys).agg((F.sum("n") - F.max("n")).alias("exceptions"))
    sums = groups.groupBy("one", "two", "dependent").agg(F.sum("exceptions").alias("exceptions"), F.count("*").alias("groups"))
    return {(tuple(c for c in (r.one, r.two) if c is not None), r.dependent): (r.exceptions, r.groups) for r in sums.collect()}
