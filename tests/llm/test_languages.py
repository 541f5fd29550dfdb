from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vigil.llm.languages import Language, count_phrases, identify_languages, learn_languages, suffix_automaton, symbols
from vigil.llm.queries import document_languages


def phrases(text: bytes, learned: bytes) -> int:
    """By trying ever longer substrings."""
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in learned:
            end += 1
        n, at = n + 1, end
    return n


def automaton_of(learned: bytes) -> Language:
    edges = [(s, b, t) for s, after in enumerate(suffix_automaton(learned)) for b, t in after.items()]
    return Language("", len(learned), *np.array(edges, np.int32).T)


def test_phrases_against_substring_search():
    rng = np.random.default_rng(5)
    for letters in (2, 4):
        learned = bytes(rng.integers(97, 97 + letters, 300).tolist())
        texts = [bytes(rng.integers(97, 98 + letters, n).tolist()) for n in (0, 1, 2, 7, 60, 400)]
        one = automaton_of(learned)
        classes = np.full(256, letters, np.int32)
        classes[97:97 + letters] = np.arange(letters)
        data = np.frombuffer(b"".join(texts), np.uint8)
        found = count_phrases(data, np.cumsum([0, *map(len, texts)]), one.table(classes), classes)
        assert found.tolist() == [phrases(t, learned) for t in texts]


def test_symbols_fold_case_and_runs_of_other_characters():
    data, offsets = symbols(pa.array(["Ab -- 12É", None, "", "  x", "!!"]))
    assert [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:], strict=False)][:3] == ["ab é", "", ""]


def test_accuracy_on_documents_that_were_not_learned(spark, sf01):
    held = document_languages(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.99 and 0 <= right[1] <= right[2] <= 1


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("the cat", "en"), ("the cat", "en"),
                                      (None, "de"), ("der", None), ("", "xx")], "language string, hash string")
    learned = learn_languages(labelled)
    rows = [(1, "The dog, and the cat!"), (2, "le chien"), (3, None), (4, ""), (5, "12 *"), (6, "Ω"), (1, "the dog"), (7, "the dog " * 50_000)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, language string")
    out = identify_languages(docs, learned)
    assert out.columns == ["doc_id", "text", "language", "score"]
    got = sorted((r.doc_id, r.language) for r in out.collect())
    assert got[:2] == [(1, "en")] * 2 and got[2:6] == [(2, "fr"), (3, "und"), (4, "und"), (5, "und")] and got[7] == (7, "en")
    assert got[6][1] in ("en", "fr", "xx")
    assert {r.language for r in identify_languages(docs, []).collect()} == {"und"}
    assert identify_languages(docs.where("false"), learned).collect() == [] and learn_languages(labelled.where("false")) == []
