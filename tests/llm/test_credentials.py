"""All secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from vigil.llm.credentials import KINDS, _window, default_network, example_findings, find_secrets, mask_secrets
from vigil.llm.queries import secrets_in_documents

TEXTS = [None, "", "é password = 'abc123' x", 'API_Key":"zz" token: abcdef', "token = " + "0f" * 20, "AKIA" + "Z9" * 9,
         "AKIAAKIA123", "deadbeef" * 3 + "DEADBEEF", "api_key:token :abcdefg", "pa\u017f\u017fword=abcdefgh",
         "secret=secret=secret=1", "a" * 100]


def patterns(text):
    """Search all texts in full, whatever they hold."""
    text, found = text or "", []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_patterns_equal_a_full_search(spark, sf001, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet"))
    for folder in (str(tmp_path), sf001):
        rows = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        out = secrets_in_documents(spark, folder).collect()
        assert len(out) == len(rows)
        for r in out:
            want = patterns(rows[r.doc_id])
            digest = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in want)
            assert r.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
            assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in want) for n in range(3)]
            assert {s for s in digest.split(",") if s} <= set(r.spans.split(","))


def test_network_on_findings_it_has_not_seen():
    net, held = default_network(), example_findings(1500, seed=77)
    x = np.stack([_window(f.before.encode(), f.candidate.encode(), f.after.encode()) for f in held])
    said, secret = net.probability(x) >= net.threshold, np.array([f.secret for f in held])
    assert said[secret].mean() > 0.95 and said[~secret].mean() < 0.02


def test_keys_anywhere_in_a_long_run(spark):
    path, key = "docs/articles/how-to-set-up/the-new-client-for-testing/", "q7TzR4mWc9XbK2vLs8JdY5nHf3PgA6eU"
    texts = [f"é {path}{key} end", f"é {path}{key}/{path}{path}index end", f"see {'0f' * 16}/{key} end", f"see {path * 3} end"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        found, at = [s for s in r.secrets if s.kind == "model"], texts[r.doc_id].find(key)
        assert len(found) == (at >= 0)
        assert all(s.start <= at and at + len(key) <= s.end <= at + len(key) + 40 and s.start > at - 40 for s in found)


def test_letters_only_keys_and_long_plain_words(spark):
    keys = ["qZtRmWcXbKvLsJdYnHfPgAeUxQwTkBzN", "XQZKVJWPTHGBRMCLDFNYSXKQWZVJTRPB", "xqzkvjwpthgbrmcldfnysxkqwzvjtrpb"]
    words = ["Donaudampfschifffahrtsgesellschaft", "incomprehensibilities", "INTERNATIONALISATION", "anticonstitutionnellement"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(f"see {t} there" for t in keys + words)), "doc_id long, text string"))
    assert {r.doc_id for r in rows.collect() if r.secrets} == set(range(len(keys)))


def test_masking_keeps_all_else(spark):
    rows = [(1, "ü token = " + "0f" * 20 + " end", 3), (2, "clean", 4), (3, None, 5)]
    out = mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int")).collect()
    assert sorted(map(tuple, out)) == [(1, "ü <secret> end", 3), (2, "clean", 4), (3, None, 5)]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
