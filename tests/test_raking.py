"""Raked weights reproduce every margin, and nobody is dropped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from raw_tables import data_root

from vigil.plans.census import jobs as census
from vigil.plans.census.core import rake_weights
from vigil.sources.files import load_raw


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_people_stay_and_all_margins_hold(spark, scale):
    base = os.path.join(data_root(), scale)
    out = census.census_weight_raking(spark, base).cache()
    assert out.count() == load_raw(spark, base, "census").count()
    for margin, column in (("age", "age_band"), ("sex", "sex"), ("race", "race")):
        want = {r.category: r.population for r in load_raw(spark, base, "population_controls").where(
            F.col("margin") == margin).collect()}
        found = {r[0]: r[1] for r in out.where("raked_weight is not null").groupBy(column).agg(F.sum("raked_weight")).collect()}
        assert found == pytest.approx(want, rel=1e-6)
    assert out.where("raked_weight is null and age >= 16 and sex is not null and race is not null "
                     "and sex != '?' and race != '?'").count() == 0


def test_two_margins_and_people_who_cannot_be_placed(spark):
    rows = [("a", "x", 1.0), ("a", "y", 1.0), ("b", "x", 1.0), ("b", "y", 3.0), (None, "x", 1.0), ("c", "y", 1.0), ("a", "x", None)]
    out = rake_weights(spark.createDataFrame(rows, "g string, h string, w double"), "w",
                       {"g": {"a": 4.0, "b": 4.0}, "h": {"x": 3.0, "y": 5.0}}).collect()
    assert len(out) == len(rows) and sum(r.raked_weight is None for r in out) == 3
    for column, want in ((0, {"a": 4.0, "b": 4.0}), (1, {"x": 3.0, "y": 5.0})):
        assert {v: sum(r.raked_weight or 0 for r in out if r[column] == v) for v in want} == pytest.approx(want)
