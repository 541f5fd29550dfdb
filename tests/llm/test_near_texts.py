from __future__ import annotations

import random
import re

import pytest

from vigil.llm import near_texts, sketch
from vigil.llm.near_texts import near_duplicate_texts
from vigil.llm.queries import near_duplicate_documents


def expected(rows, size, percent):
    """Every pair of documents that share a shingle, compared in full."""
    sets, owners = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        for s in sets[i]:
            owners.setdefault(s, []).append(i)
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in {(x, y) for o in owners.values() for x in o for y in o if x < y}:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return sorted((i, len(sets[i]), top(i)) for i, _ in rows)


def copies():
    rng = random.Random(6)
    base = [rng.choices(["the", "of", "é", "no", "x1", "and", "so"], k=80) for _ in range(6)]
    rows = []
    for i in range(300):
        w = [x for x in base[rng.choice([0, 0, 0, 1, 2, 3, 4, 5])]]
        for _ in range(rng.randrange(7)):
            w[rng.randrange(80)] = rng.choice(["the", f"new{rng.randrange(9)}"])
        rows.append((i, " ".join(w[rng.randrange(3):])))
    return rows + [(400, None), (401, ""), (402, "One two"), (403, "one  TWO"), (404, "one"), (405, " \n"), (406, "É"), (407, "é")]


@pytest.mark.parametrize(("size", "percent", "fan"), [(3, 90, 1024), (5, 80, 1024), (1, 70, 1024), (3, 90, 5)])
def test_equals_brute_force_with_groups_over_several_tasks(spark, monkeypatch, size, percent, fan):
    monkeypatch.setattr(near_texts, "CHUNK", 20)
    monkeypatch.setattr(sketch, "FAN", fan)
    rows = copies()
    out = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert sorted(map(tuple, out.collect())) == expected(rows, size, percent)


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = expected(rows, 3, 90)
    assert sorted(map(tuple, near_duplicate_documents(spark, sf001).collect())) == want
    assert any(i != c for i, _, c in want)


@pytest.mark.parametrize("chunk", [2, 512])
def test_two_texts_under_one_id_have_the_links_of_each(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_texts, "CHUNK", chunk)
    common = " ".join(f"c{i}" for i in range(8))
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, f"{a} {common}"), (1, f"{b} {common}"), (2, f"{a} {common} x"), (3, f"{b} {common} y"), (4, common)]
    out = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "a b c d"), (1, "a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in near_duplicate_texts(df, 3, 90).collect()))) == [
        "(1, 2, 1)", "(1, 2, 1)", "(None, 2, None)", "(None, 2, None)"]
    assert near_duplicate_texts(df.where("false")).collect() == []
