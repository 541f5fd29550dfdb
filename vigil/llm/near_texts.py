"""Groups of documents whose sets of word n-grams are nearly equal.

Two sets with a Jaccard similarity of ``t`` share at least ``t`` of the larger
one. So if both are sorted by the same order, their prefixes of ``1 - t`` of all
n-grams, and one more, have one in common, whatever the order is. Several
orders are used, each with rare n-grams first: candidates must share an n-gram
of the prefix in every one of them. How many documents have an n-gram comes
from a sketch over the whole corpus. Most documents have so many n-grams of
their own that their prefixes hold nothing else, and these drop out at once.

The rest is linked without ever listing all pairs of a group. Equal sets are
one from the start. Documents that could be linked form blocks. In a block, all
are first compared with a few hubs and with a share of the others, which joins
most of a group of copies; then what isn't joined is compared with the whole
block. Pairs that are already connected are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.sketch import estimates, group_count, pack, repeated_cells, unpack
from vigil.llm.words import SPACES, Words, byte_classes, find_words, lower_table, mixed, windows
from vigil.sources.stage import shared_dir

ORDERS = 3
CHUNK, HUBS = 512, 4
_WORD, _LOWER = byte_classes(SPACES), lower_table()
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each distinct run of ``size`` words, or of all words where there are fewer; sorted."""
    at, h = windows(words, size)
    text = [words.text_of()[at]]
    hashes = [h]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            whole = mixed(whole + words.hashes[words.bounds[short] + k])
        text.append(short)
        hashes.append(mixed(whole + np.uint64(n)))
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate([[True], (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])])[:len(text)]
    return text[new], hashes[new]


def near_duplicate_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Words are runs without white space, A-Z in lower case. Documents are linked
    if ``percent`` of the union of their n-grams of ``size`` words is common to
    both. ``component_id`` is the smallest id that links lead to. A document
    without words, or without an id, is linked with nothing. Rows that share an
    id count as one document that has the links of each.
    """
    shared_dir(docs.sparkSession)
    groups = group_count(docs)
    parts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"),
                        F.col("doc_id").cast("long").alias("id"), "text")

    def keys(table: pa.Table) -> np.ndarray:
        return shingles(find_words(table["text"], _WORD, _LOWER), size)[1]

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        text, h = shingles(find_words(table["text"], _WORD, _LOWER), size)
        n = np.bincount(text, minlength=table.num_rows)
        ends = np.concatenate([[0], np.cumsum(n)])
        often = estimates(h, answers, groups)
        common = np.concatenate([[0], np.cumsum(often > 1)])
        prefix = n - -(-percent * n // 100) + 1
        ids = table["id"].to_pylist()
        out, known = {c: [] for c in ("id", "n", "first", "second", "prefixes", "grams")}, set()
        for i in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])):
            a, b = ends[i], ends[i + 1]
            row = (ids[i], int(n[i]), None, None, None, None)
            if ids[i] is not None and n[i] and n[i] - (common[b] - common[a]) < prefix[i]:
                own = h[a:b]
                sign = tuple(int(x) for x in (own.sum(dtype=np.uint64).view(np.int64),
                                              np.bitwise_xor.reduce(mixed(own * _FACTORS[1])).view(np.int64)))
                row = (*row[:2], *sign, None, None)
                if sign not in known:
                    known.add(sign)
                    found = []
                    for factor in _FACTORS[:ORDERS]:
                        first = np.lexsort((mixed(own * factor), often[a:b]))[:prefix[i]]
                        found.append(own[first][often[a:b][first] > 1].view(np.int64).tolist())
                    row = (*row[:4], found, pack(own >> np.uint64(24), True))
            for c, v in zip(out, row, strict=True):
                out[c].append(v)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        return pa.table({c: pa.array(v, k) for (c, v), k in zip(out.items(), kinds, strict=True)})

    described = (parts.groupBy("part").cogroup(repeated_cells(parts, keys, groups).groupBy("part")).applyInArrow(
        describe, "id long, n long, first long, second long, prefixes array<array<long>>, grams binary").checkpoint())
    heads = described.where("first is not null").groupBy("first", "second").agg(F.min("id").alias("head"))
    copies = described.where("first is not null").select("id", "first", "second").join(heads, ["first", "second"])
    sets = (described.where("grams is not null").join(heads, ["first", "second"]).where("id = head")
            .select("id", "first", "second", "n", "prefixes", "grams"))
    links = _linked(sets, percent).union(copies.select("id", "head"))
    groups_ = connected_components(links)
    return (described.select("id", F.col("n").alias("n_shingles")).join(groups_, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (id, root) that connect the sets as their links do."""
    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, percent)

    grams = sets.select("id", F.explode(F.col("prefixes")[0]).alias("gram"))
    hubs = grams.groupBy("gram").agg(F.min("id").alias("hub"), F.count("*").alias("c")).where("c > 1")
    near = connected_components(grams.join(hubs, "gram").select("id", "hub"))
    near = near.union(near.select(F.col("component").alias("id"), "component").distinct())
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    blocks = (sets.join(near, "id").join(sizes, "component").withColumnRenamed("component", "block")
              .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks"))).checkpoint())
    every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    hub = F.pmod(F.xxhash64("id", F.lit("hub")), F.ceil(F.col("chunks") * CHUNK / HUBS)) == 0
    first = blocks.withColumn("to", F.explode(F.when(hub, every).otherwise(F.array("chunk"))))
    kind, columns = "id long, root long", ["id", "first", "second", "n", "prefixes", "grams"]
    edges = first.select("block", "to", *columns).groupBy("block", "to").applyInArrow(compare, kind).checkpoint()

    large = blocks.where("chunks > 1")
    if large.isEmpty():
        return edges
    joined = large.select("block", "id").join(connected_components(edges), "id", "left").select(
        "block", "id", F.coalesce("component", "id").alias("component"))
    main = (joined.groupBy("block", "component").count().groupBy("block")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    apart = joined.join(main, "block").where("component != main").select("id").distinct()
    apart = large.join(apart, "id").withColumn("some", F.col("chunk"))
    asking = apart.select("block", "some").distinct()
    both = (apart.withColumn("to", F.explode(every)).select("block", "some", "to", *columns)
            .union(large.withColumnRenamed("chunk", "to").join(asking, "block").select("block", "some", "to", *columns)))
    return edges.union(both.groupBy("block", "some", "to").applyInArrow(compare, kind))


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Link the sets of one task; sets of sets are bits of integers, so that each test is one operation.

    An id can have several sets. A set that came twice is one.
    """
    keys, first = np.unique(np.stack([table[c].to_numpy() for c in ("id", "first", "second")], 1), axis=0, return_index=True)
    ids, table = keys[:, 0], table.take(pa.array(first))
    size, prefixes = table["n"].to_pylist(), table["prefixes"].to_pylist()
    holders: list[dict[int, int]] = [{} for _ in range(ORDERS)]
    for i, orders in enumerate(prefixes):
        for held, grams in zip(holders, orders, strict=True):
            for g in grams:
                held[g] = held.get(g, 0) | 1 << i
    grams = [unpack(g, True) for g in table["grams"].to_pylist()]
    value, count = np.unique(np.concatenate(grams), return_counts=True)
    value = value[count > 1]
    bits = []
    for g in grams:
        flags = np.zeros(len(value) + 1, bool)
        at = np.minimum(np.searchsorted(value, g), max(len(value) - 1, 0))
        flags[at[value[at] == g] if len(value) else []] = True
        bits.append(int.from_bytes(np.packbits(flags).tobytes()))
    group = [1 << i for i in range(len(ids))]
    for i, orders in enumerate(prefixes):
        near = -1
        for held, grams_ in zip(holders, orders, strict=True):
            some = 0
            for g in grams_:
                some |= held[g]
            near &= some
        near &= ~group[i]
        while near:
            j = (near & -near).bit_length() - 1
            common = (bits[i] & bits[j]).bit_count()
            if 100 * common >= percent * (size[i] + size[j] - common):
                both = group[i] | group[j]
                for k in range(len(ids)):
                    if both >> k & 1:
                        group[k] = both
                near &= ~both
            else:
                near &= ~(1 << j)
    root = np.array([ids[(g & -g).bit_length() - 1] for g in group], np.int64)
    return pa.table({"id": ids[root != ids], "root": root[root != ids]})
