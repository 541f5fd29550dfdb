"""Suggestions for new quality rules, drawn from the raw tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.dependencies import nearly_determined
from vigil.sources.files import load_raw

TABLES = ("airports", "planes", "flights", "retail")


def quality_rule_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that nearly always determine another one, with the number of rows that break the rule.

    See :func:`vigil.operators.dependencies.nearly_determined`. A rule without
    determinants says that the column is almost constant.
    """
    rules = []
    for name in TABLES:
        table = load_raw(spark, base_dir, name, spread=True)
        for chosen, dependent, exceptions, share in nearly_determined(table):
            one, two = (*(table.columns[c] for c in chosen), None, None)[:2]
            rules.append((name, one, two, table.columns[dependent], exceptions, share))
    return spark.createDataFrame(rules, "table_name string, determinant_1 string, determinant_2 string, dependent string, "
                                        "n_exceptions bigint, share double")
