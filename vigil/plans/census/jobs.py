"""Census jobs over the raw ``census`` table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans.census import core
from vigil.sources.files import load_raw


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.prepare_census(load_raw(spark, base_dir, "census"))


def census_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir)


def census_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.flag_census(load_raw(spark, base_dir, "census"))


def census_age_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.repair_age(_prepared(spark, base_dir))


def high_earners_by_workclass(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.high_earners_by_workclass(_prepared(spark, base_dir))


def weekly_hours_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.weekly_hours_by_race(_prepared(spark, base_dir))


def population_share_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.population_share_by_sex(_prepared(spark, base_dir))


def census_income_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.income_classifier(_prepared(spark, base_dir))


def census_weight_raking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with a weight that matches the population by age band, sex and race.

    The totals come from ``population_controls``. People whose age, sex or race
    is unknown or not in these totals keep their row and have no raked weight.
    """
    people = _prepared(spark, base_dir)
    controls = load_raw(spark, base_dir, "population_controls").collect()
    band = F.lit(None).cast("string")
    for c in controls:
        if c.margin == "age":
            band = F.when(F.col("age").between(c.age_from, c.age_to), F.lit(c.category)).otherwise(band)
    margins = {column: {c.category: c.population for c in controls if c.margin == margin}
               for column, margin in (("age_band", "age"), ("sex", "sex"), ("race", "race"))}
    return core.rake_weights(people.withColumn("age_band", band), "fnlwgt", margins)


def census_weighted_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated population and share of high earners for each value of each characteristic."""
    return core.weighted_tallies(_prepared(spark, base_dir))


def census_earnings_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.earnings_gap(_prepared(spark, base_dir))
