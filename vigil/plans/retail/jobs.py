"""Retail jobs over the raw ``retail`` table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.retail import core
from vigil.sources.files import load_raw


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.clean_retail(load_raw(spark, base_dir, "retail", spread=True))


def retail_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.flag_retail(load_raw(spark, base_dir, "retail", spread=True))


def retail_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sales(spark, base_dir)


def gift_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.gift_units(_sales(spark, base_dir))


def gift_units_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.gift_units_by_month(_sales(spark, base_dir))


def sample_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.sample_units(_sales(spark, base_dir))


def best_selling_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.best_selling_products(_sales(spark, base_dir))


def best_seller_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.best_seller_per_month(_sales(spark, base_dir))


def sales_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.sales_by_hour(_sales(spark, base_dir))


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.sales_by_month(_sales(spark, base_dir))


def top_earner_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.top_earner_per_month(_sales(spark, base_dir))


def sale_lines_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.sale_lines_by_country(_sales(spark, base_dir))


def manual_returns_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.manual_returns_by_country(_sales(spark, base_dir))


def invoices_by_top_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.invoices_by_top_price(_sales(spark, base_dir))


def invoices_by_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.invoices_by_line_count(_sales(spark, base_dir))


def most_frequent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.most_frequent_customers(_sales(spark, base_dir))


def gift_units_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.gift_units_net(load_raw(spark, base_dir, "retail", spread=True))


def retail_customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.customer_recency(_sales(spark, base_dir))


def retail_cancellation_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.match_cancellations(_sales(spark, base_dir))


def retail_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.bought_together(_sales(spark, base_dir))


def retail_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.price_changes(_sales(spark, base_dir))


def retail_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.customer_cohorts(_sales(spark, base_dir))
