"""Held-out quality of the two learned jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from raw_tables import data_root
from vigil.plans.census import jobs as census
from vigil.plans.communities import jobs as communities


def test_income_classifier_beats_majority(spark, sf001):
    out = census.census_income_classifier(spark, sf001)
    rows = out.select(F.regexp_replace("income", r"\.$", "").alias("truth"), "predicted",
                      "probability").collect()
    assert rows
    n = len(rows)
    accuracy = sum(r.truth == r.predicted for r in rows) / n
    majority = max(sum(r.truth == ">50K" for r in rows), sum(r.truth == "<=50K" for r in rows)) / n
    assert accuracy >= majority + 0.03
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.predicted in ("<=50K", ">50K") for r in rows)


def test_crime_regression_beats_mean(spark):
    base = os.path.join(data_root(), "sf0.1")
    out = communities.violent_crime_regression(spark, base).collect()
    assert out and all(0.0 <= r.predicted <= 1.0 for r in out)
    prepared = communities.communities_prepare(spark, base)
    train_mean = (prepared.where(F.trim("fold").isin(*[str(i) for i in range(1, 10)])
                                 & F.col("ViolentCrimesPerPop").isNotNull())
                  .agg(F.avg("ViolentCrimesPerPop")).first()[0])
    known = [r for r in out if r.actual is not None]
    model_mae = sum(abs(r.actual - r.predicted) for r in known) / len(known)
    base_mae = sum(abs(r.actual - train_mean) for r in known) / len(known)
    assert model_mae <= 0.85 * base_mae
    assert {r.fold.strip() for r in out} == {"10"}
