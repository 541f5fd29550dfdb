from __future__ import annotations

import re

import pyarrow as pa

from vigil.llm.licenses import _LOWER, _WORD, NOTICES, PHRASES, NoticeSearch, find_licenses
from vigil.llm.words import find_words


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for w in [p.split()]
              for i in range(len(words)) if words[i:i + len(w)] == w]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_brute_force(spark, sf001):
    texts = [None, "", "MIT  License", "mit", "license mit", "the Apache-License, cc by. CC BY", "mit license" * 3, "é mit\nlicense ñ"]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for docs in (odd, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")):
        rows = {r.doc_id: r.text for r in docs.collect()}
        out = find_licenses(docs).collect()
        assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out} == {
            i: expected(t) for i, t in rows.items()}


def test_misspelt_notices_are_found_where_they_stand(spark):
    lines = ["Licensed under the Apache Licence, Version 2.0", "Redistribtion and use in sorce and binary forms",
             "Redistribution of the binary"]
    df = spark.createDataFrame([(i, "é ü. " + t + ". end") for i, t in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_licenses(df.coalesce(1)).collect()}
    assert [found[i].labels for i in range(3)] == ["apache", "bsd", ""]
    assert (found[1].notices[0].start, found[1].notices[0].errors) == (5, 2)
    assert 0.9 < found[1].score < 1 and found[2].score == 0
    assert find_licenses(df.where("false")).collect() == []


def test_notices_are_found_where_they_stand_whatever_comes_before():
    search = NoticeSearch()
    notice, label = next((n, x) for n, x in NOTICES.items() if len(n) > 60)
    for letter in ("a", "é", "語", "😀"):
        for before in range(14, 30):
            for typo in (notice, notice[:30] + notice[31:]):
                words = find_words(pa.array([letter * before + " " + typo + " " + letter * 9]), _WORD, _LOWER)
                assert (0, label, before + 1, before + 1 + len(typo)) in [s[:4] for s in search.spans(words)]
