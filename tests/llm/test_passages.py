from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import sketch
from vigil.llm.passages import remove_repeated_passages
from vigil.llm.queries import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    first: dict[tuple, int] = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - size + 1):
            if i is not None and first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in df.collect()), key=str)


@pytest.mark.parametrize("fan", [sketch.FAN, 5])
def test_equals_brute_force(spark, monkeypatch, fan):
    monkeypatch.setattr(sketch, "FAN", fan)
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "ß x", "longer", "ü" * 40]
    passage = [rng.choice(vocabulary) for _ in range(12)]
    rows = [(i, " \t\n"[i % 3].join(rng.choices(vocabulary, k=rng.randrange(25)) + passage * rng.randrange(3)))
            for i in range(60)]
    rows += [(70, None), (71, ""), (72, "  \n"), (None, " ".join(passage)), (3, rows[3][1]), (80, rows[9][1] + " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for size in (1, 4, 13):
        assert found(remove_repeated_passages(df, size)) == expected(rows, size)


def test_unchanged_text_keeps_its_layout_and_other_columns_stay(spark):
    text = "  one\ttwo  three\r\nfour "
    df = spark.createDataFrame([(2, text, 7, [1], "x"), (1, None, None, None, "y")],
                               "doc_id long, text string, part int, rest array<int>, n_words string")
    out = remove_repeated_passages(df, 3)
    assert out.columns == ["doc_id", "text", "part", "rest", "n_words", "n_removed"]
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == {2: (text, 7, [1], 4, 0), 1: (None, None, None, 0, 0)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).collect() == []


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    import hashlib

    want = [(i, n, k, hashlib.sha256(t.encode()).hexdigest()) for i, n, k, t in expected(rows, 13)]
    assert sorted(map(tuple, repeated_passages(spark, sf001).collect()), key=str) == want
    assert repeated_passages(spark, sf001).agg(F.sum("n_removed")).first()[0] > 0


@pytest.mark.parametrize("groups", [64, 1024, 5000, 1_000_000])
def test_messages_of_a_group_stay_few_however_large_the_corpus(groups):
    keys = np.random.default_rng(groups).integers(0, 1 << 63, 700_000, dtype=np.uint64)
    width = sketch.relay_width(groups)
    sent = sketch.slices(np.sort(sketch.cells(keys, 0, groups)), width=width)
    assert len(sent) <= min(groups, sketch.FAN) and sum(b - a for _, a, b in sent) == len(keys)
    assert all(s % width == 0 and s < groups for s, _, _ in sent) and -(-groups // width) <= sketch.FAN
