"""Communities jobs over the raw ``communities`` table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.communities import core
from vigil.sources.files import load_raw


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.prepare_communities(load_raw(spark, base_dir, "communities"))


def communities_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir)


def top_police_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_by_max(_prepared(spark, base_dir), "PolicOperBudg")


def top_violent_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_by_max(_prepared(spark, base_dir), "ViolentCrimesPerPop")


def top_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_by_max(_prepared(spark, base_dir), "population")


def top_black_population_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_by_max(_prepared(spark, base_dir), "racepctblack")


def top_youth_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_by_max(_prepared(spark, base_dir), "agePct12t21")


def top_wage_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_wage_share(_prepared(spark, base_dir))


def corr_crime_police_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.correlation(_prepared(spark, base_dir), "ViolentCrimesPerPop", "PolicOperBudg")


def corr_white_police_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.correlation(_prepared(spark, base_dir), "PctPolicWhite", "PolicOperBudg")


def corr_population_police_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.correlation(_prepared(spark, base_dir), "population", "PolicOperBudg")


def corr_population_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.correlation(_prepared(spark, base_dir), "population", "ViolentCrimesPerPop")


def corr_family_income_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.correlation(_prepared(spark, base_dir), "medFamInc", "ViolentCrimesPerPop")


def top_crime_largest_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_crime_largest_group(_prepared(spark, base_dir))


def communities_summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.communities_summary(_prepared(spark, base_dir))


def violent_crime_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.violent_crime_regression(_prepared(spark, base_dir))


def communities_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.missing_profile(_prepared(spark, base_dir))
