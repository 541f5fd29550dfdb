"""Approximate jobs against exact brute-force answers within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigil.functions.text import to_int
from vigil.plans.aviation import jobs
from vigil.sources.files import load_raw


def test_delay_quantiles_within_rank_error(spark, sf001):
    got = {r.origin: r for r in jobs.flight_delay_quantiles(spark, sf001).collect()}
    raw = load_raw(spark, sf001, "flights").select("origin", to_int("dep_delay").alias("d"))
    exact = raw.where(F.col("d").isNotNull()).groupBy("origin").agg(F.sort_array(F.collect_list("d")).alias("v"))
    for row in exact.collect():
        values = row.v
        n = len(values)
        g = got[row.origin]
        assert g.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks, (row.origin, col)
            assert min(abs(r - rank) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_planes_within_five_percent(spark, sf001):
    got = {r.carrier: r for r in jobs.distinct_planes_per_carrier(spark, sf001).collect()}
    raw = load_raw(spark, sf001, "flights")
    exact = raw.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("tailnum").alias("d"))
    for row in exact.collect():
        g = got[row.carrier]
        assert g.n_flights == row.n
        assert abs(g.n_planes - row.d) <= math.ceil(0.05 * row.d)
