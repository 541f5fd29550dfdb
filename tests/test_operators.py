"""Generic operators against brute-force answers on small hand-made rows."""

# Every row below is made up for these tests; the malformed values are deliberate.

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from vigil.functions.numeric import ceil_ratio, floor_div, round_half_up_ratio
from vigil.operators import joins
from vigil.operators import (argmax_column, attach_group_stat, correlate, exact_lower_median,
                             flag_families, quality_matrix, share_of_total, summary_statistics, top_per_group)
from vigil.operators.columns import prefix_columns, sentinel_to_null, trim_strings


def test_exact_integer_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10_000, 10_000), rng.randint(1, 400)) for _ in range(300)]
    pairs += [(1005, 1000), (-1005, 1000), (15, 10), (-15, 10), (0, 3), (7, 0)]
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select("s", "c", ceil_ratio("s", "c").alias("ce"), floor_div("s", F.col("c")).alias("fl"),
                    round_half_up_ratio("s", "c", 2).alias("r")).collect()
    for row in got:
        if row.c == 0:
            assert row.ce is None and row.r is None
            continue
        q = Fraction(row.s, row.c)
        assert row.ce == math.ceil(q) and row.fl == math.floor(q)
        scaled = abs(q) * 100
        expect = math.floor(scaled + Fraction(1, 2)) * (1 if q >= 0 else -1) / 100
        assert row.r == pytest.approx(expect, abs=1e-12)


def test_argmax_column(spark):
    df = spark.createDataFrame([(0.4, 0.4, None, 0.1), (None, None, None, None), (0.1, 0.2, 0.3, 0.3),
                                (None, None, 0.0, None)], "a double, b double, c double, d double")
    assert [r[0] for r in df.select(argmax_column(["a", "b", "c", "d"])).collect()] == ["a", None, "c", "c"]


def test_correlate_complete_pairs_and_zero_filled(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 9.0)], "x double, y double")
    r = correlate(df, "x", "y").first()
    assert r.r == pytest.approx(1.0) and r.n_pairs == 3
    assert r.r_zero_filled == pytest.approx(-0.302636, abs=1e-6)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert correlate(const, "x", "y").first().r is None
    one = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    assert correlate(one, "x", "y").first().r is None


def test_attach_group_stat_null_safe(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), (None, 7), ("b", None)], "k string, v int")
    safe = {(r.k, r.v): r.m for r in attach_group_stat(df, ["k"], [F.max("v").alias("m")], True).collect()}
    plain = {(r.k, r.v): r.m for r in attach_group_stat(df, ["k"], [F.max("v").alias("m")]).collect()}
    assert safe[(None, 5)] == 7 and plain[(None, 5)] is None and safe[("a", 1)] == 3
    assert safe[("b", None)] is None


def test_attach_group_stat_sorts_no_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda *_: False)
    df = spark.range(1000).selectExpr("nullif(id % 7, 0) as k", "id as v")
    joined = attach_group_stat(df, ["k"], [F.max("v").alias("m")], null_safe=True)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert {(r.k, r.m) for r in joined.collect()} == {(k or None, max(v for v in range(1000) if v % 7 == k)) for k in range(7)}


def test_top_per_group_breaks_ties_on_keys(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", None), (2, None, 3), (2, "z", 3),
                                (None, "q", 1)], "g int, code string, v int")
    out = top_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("code").asc_nulls_last()])
    assert sorted((r.g if r.g is not None else -1, r.code) for r in out.collect()) == [(-1, "q"), (1, "a"), (2, "z")]


def test_exact_lower_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, rng.randint(0, 9) / 10])) for k in "abc" for _ in range(rng.randint(1, 30))]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_lower_median(df, "k", "v").collect()}
    for k in "abc":
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        if vals:
            assert got[k] == vals[math.ceil(len(vals) / 2) - 1]
    assert "d" not in got


def test_summary_statistics(spark):
    df = spark.createDataFrame([(0.1, 0.5), (0.3, None), (0.2, 0.7), (None, 0.9)], "x double, t double")
    out = {r.measure: r for r in summary_statistics(df, ["x", "t"], "t").collect()}
    x = out["x"]
    assert (x.n, x.n_missing, x.min, x.max, x.median) == (3, 1, 0.1, 0.3, 0.2)
    assert x.mean == pytest.approx(0.2) and x.sd == pytest.approx(0.1)
    assert x.corr_target == pytest.approx(1.0)
    assert out["t"].corr_target == 1.0


def test_quality_matrix_counts_sum_to_rows(spark):
    df = spark.createDataFrame([("MD", "FE"), ("TR", None), ("C", "I"), (None, "S"), ("MY", "T")],
                               "qa_a string, qa_b string")
    m = {r.flag: r for r in quality_matrix(df).collect()}
    a = m["qa_a"]
    assert (a.n_m, a.n_f, a.n_i, a.n_s, a.n_t, a.n_null, a.n_other) == (2, 0, 0, 0, 1, 1, 1)
    for r in m.values():
        assert sum(r[c] for c in ("n_m", "n_f", "n_i", "n_s", "n_t", "n_null", "n_other")) == 5


def test_share_of_total_rounds_half_up(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 7), (None, 192)], "sex string, n long")
    got = {r.sex: r.share for r in share_of_total(counts).collect()}
    assert got == {"a": 0.01, "b": 0.04, None: 0.96}


def test_column_helpers(spark):
    df = spark.createDataFrame([(" a ", 1, "?"), ("?", 2, "x")], "s string, n int, t string")
    assert trim_strings(df).first().s == "a"
    assert [r.s for r in sentinel_to_null(df).collect()] == [" a ", None]
    assert prefix_columns(df, "p_").columns == ["p_s", "p_n", "p_t"]


def test_flag_families_keep_other_codes(spark):
    df = spark.createDataFrame([("MY", "FO", "x"), ("TR", "C", "MY"), (None, "", None)], "qa_a string, qa_b string, c string")
    families = flag_families(df)
    assert [tuple(r) for r in families.collect()] == [("M", "F", "x"), ("T", "C", "MY"), (None, "", None)]
    matrix = {r.flag: tuple(r)[1:] for r in quality_matrix(df).collect()}
    assert matrix == {"qa_a": (1, 0, 0, 0, 1, 1, 0), "qa_b": (0, 1, 0, 0, 0, 0, 2)}
