from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm.credentials import pattern_spans


def test_each_stage_takes_effect(spark, sf001, tmp_path):
    docs = given = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == given.dtypes
    quality, single, cut, hidden, packed = rows.values()
    texts = [r.text for r in single]
    assert len(quality) < given.count() and len(single) < len(quality) and len(set(texts)) == len(texts)
    assert len(cut) == len(hidden) == len(single)
    assert sum(len(r.text) for r in cut) < sum(len(t) for t in texts)
    assert any(pattern_spans(r.text) for r in cut) and not any(pattern_spans(r.text) for r in hidden)
    assert all(r.n_chars == len(r.text) for r in hidden)
    assert {r.doc_id for r in packed} == {r.doc_id for r in single}


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, "a"), (2, "", None), (None, "one two three", "b"), (4, "one two three", "b"), (4, "one two three", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, part string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((r.doc_id or 0, r.n_tokens) for r in out.collect()) == [(0, 3), (1, 0), (2, 0), (4, 3), (4, 3)]


def test_a_stopped_run_goes_on_behind_the_last_finished_stage(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    ran, broken = [], ["third"]

    def stage(name):
        def step(spark, docs, folder):
            ran.append(name)
            if name in broken:
                raise RuntimeError(name)
            return docs.withColumn("text", F.concat("text", F.lit(f" {name}")))
        return name, step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n) for n in ("first", "second", "third", "fourth")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    broken.clear()
    out = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    assert ran == ["first", "second", "third", "third", "fourth"]
    assert {r.text for r in out.collect()} == {f"{t} first second third fourth" for t in ("one two three", "four")}


def test_columns_named_like_those_of_the_steps_keep_their_values(spark, sf001):
    rows = [(1, "one two three", 7.5, "a", 3, None), (2, "four five", None, "b", None, [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_weight double, n_words string, component_id int, "
                                       "aside array<int>")
    for df in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            out = stage(spark, df, sf001)
            assert out.dtypes == docs.dtypes and sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
        kept = corpus_pipeline.STAGES[0][1](spark, df, sf001)
        assert kept.dtypes == docs.dtypes and {tuple(map(str, r)) for r in kept.collect()} <= {tuple(map(str, r)) for r in rows}
        assert corpus_pipeline.STAGES[-1][1](spark, df, sf001).count() == df.count()
