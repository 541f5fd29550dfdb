"""Projections and whole-table column rewrites, each as one ``select``.

Rewriting many columns with one projection keeps the analysed plan small:
one ``Project`` node instead of one per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column, so one table can join in several roles."""
    return df.select(*[F.col(n).alias(prefix + n) for n in df.columns])


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def trim_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip spaces at both ends of text columns; other types are left alone."""
    targets = set(cols) if cols is not None else set(_string_columns(df))
    targets &= set(_string_columns(df))
    return df.select(*[(F.trim(F.col(n)).alias(n) if n in targets else F.col(n))
                       for n in df.columns])


def sentinel_to_null(df: DataFrame, tokens: tuple[str, ...] = ("?",),
                     cols: Iterable[str] | None = None) -> DataFrame:
    """Turn cells equal to a missing-value token into NULL."""
    targets = set(cols) if cols is not None else set(_string_columns(df))
    return df.select(*[
        (F.when(~F.col(n).isin(*tokens), F.col(n)).alias(n) if n in targets else F.col(n))
        for n in df.columns
    ])
