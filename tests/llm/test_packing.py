from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from vigil.llm.bpe import Codec
from vigil.llm.packing import LENGTHS, pack_documents, pack_group, pack_tokens


def test_every_token_has_one_place(spark):
    sizes = [0, None, 1, 511, 512, 513, 8192, 8193, 30_000, *([700] * 300)]
    rows = [(i, list(range(i, i + (n or 0))), i * 7919) for i, n in enumerate(sizes)] + [(5, list(range(5, 518)), 39595), (None, [0] * 9, 3)]
    out = pack_tokens(spark.createDataFrame(rows, "doc_id long, ids array<int>, salt long"), 64).collect()
    total, held, length = defaultdict(int), defaultdict(list), {}
    for r in out:
        start = r.first_token + r.doc_id if r.doc_id is not None else 0
        assert r.ids == (list(range(start, start + r.n_tokens)) if r.doc_id is not None else [0] * 9)
        total[r.doc_id] += r.n_tokens
        if r.n_tokens:
            held[r.sequence_id].append((r.position, r.n_tokens))
            length[r.sequence_id] = r.sequence_length
        else:
            assert r.sequence_id is None
    assert total == {i: (n or 0) * (1 + (i == 5)) for i, n in enumerate(sizes)} | {None: 9}
    for s, places in held.items():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [p for p, _ in sorted(places)] == [0, *ends[:-1]]
        assert length[s] == min(n for n in LENGTHS if n >= ends[-1])


def test_little_is_padding():
    sizes = np.random.default_rng(0).lognormal(6.5, 1, 4000).astype(int) % 8192 + 1
    number, lengths = pack_group(sizes, LENGTHS)
    assert sizes.sum() / sum(lengths) > 0.97
    assert len(pack_group(np.zeros(0, int), LENGTHS)[1]) == 0


def test_sequences_hold_the_texts(spark):
    long = " " * 3_000_000 + "x"
    rows = [(1, None), (2, ""), (3, "two words"), (4, long), (5, "é" * 50_000), (3, "two words"), (6, "a b " * 9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = pack_documents(df, vocabulary).collect()
    with open(vocabulary, encoding="utf-8") as f:
        codec = Codec(f.read())
    texts = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.doc_id, r.first_token)):
        texts[r.doc_id] += r.ids
    assert {i: codec.decode(ids) for i, ids in texts.items()} == {i: t or "" for i, t in rows} | {3: "two words" * 2}
    assert {r.doc_id for r in out if r.sequence_id is None} == {1, 2}
    assert pack_documents(df.where("false"), vocabulary).collect() == []
