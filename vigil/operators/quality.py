"""Quality flags and the reports built on them.

Flags are added in one projection per table. Reports over flags avoid
exploding rows across the shuffle: the code counts stack each row into
(flag, code) pairs inside the scan stage and count them with a partial
aggregate, so only small per-code counts cross the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.rules import Flag
from vigil.operators.analytics import value_counts
from vigil.operators.joins import own_stage

FAMILIES = ("M", "F", "I", "S", "T")
_NO_CODE = "\0"


def add_flags(df: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """All input columns unchanged, plus one column per flag, in one projection."""
    return df.select(*[F.col(c) for c in df.columns], *[f.column() for f in flags])


def custom_flag(df: DataFrame, name: str, columns: Sequence[str], rule: Callable[..., str | None]) -> DataFrame:
    """``df`` and the flag ``name``, which holds what ``rule`` returns for the row's values of ``columns``.

    ``rule`` is any Python function that takes as many values and returns a code
    or None; it must not depend on other rows. It gets the values as they are,
    NULL as None. Rows reach it in Arrow batches. Use this for rules that column
    expressions cannot state; for others :class:`Flag` is much faster. A column
    called ``name`` is replaced.
    """
    return df.withColumn(name, F.udf(rule, "string", useArrow=True)(*[F.col(f"`{c}`") for c in columns]))


def flag_columns(df: DataFrame, marker: str = "qa_") -> list[str]:
    return [c for c in df.columns if marker in c]


def flag_family(c: Column) -> Column:
    """Codes starting M, F, I, S or T shrink to that letter; other codes pass through."""
    first = F.substring(c, 1, 1)
    return F.when(first.isin(*FAMILIES), first).otherwise(c)


def flag_families(df: DataFrame, marker: str = "qa_") -> DataFrame:
    flags = set(flag_columns(df, marker))
    return df.select(*[(flag_family(F.col(c)).alias(c) if c in flags else F.col(c))
                       for c in df.columns])


def quality_matrix(df: DataFrame, flags: Sequence[str] | None = None) -> DataFrame:
    """Per flag: rows whose code starts M, F, I, S, T; NULL rows; any other code.

    Only the first letter of a code matters, so a row's flags become one short
    text. Most rows fail few rules, so these texts are far fewer than the rows. They
    are counted first, and only the counts are spread over the flags.
    """
    flags = list(flags) if flags is not None else flag_columns(df)
    letters = F.concat(*[F.rpad(F.coalesce(F.col(f), F.lit(_NO_CODE)), 1, " ") for f in flags])
    rows = value_counts(own_stage(df.select(*flags)).select(letters.alias("letters")), ["letters"], "rows")
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.substring("letters", i, 1).alias("letter")) for i, f in enumerate(flags, 1)])
    counts = rows.select("rows", F.inline(pairs)).groupBy("flag").agg(
        *[F.sum(F.when(F.col("letter") == letter, F.col("rows"))).alias(f"n_{name}") for name, letter in
          [*[(f.lower(), f) for f in FAMILIES], ("null", _NO_CODE)]],
        F.sum(F.when(~F.col("letter").isin(*FAMILIES, _NO_CODE), F.col("rows"))).alias("n_other"))
    listed = df.sparkSession.createDataFrame([(f,) for f in flags], "flag string")
    return listed.join(counts, "flag", "left").select(
        "flag", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns if c != "flag"])


def top_flags(matrix: DataFrame, count_col: str, k: int = 5) -> DataFrame:
    """The ``k`` flags with the largest ``count_col``, ties by flag name."""
    return (matrix.select("flag", count_col)
            .orderBy(F.col(count_col).desc_nulls_last(), F.col("flag").asc_nulls_last())
            .limit(k))


def _stack_flags(df: DataFrame, pairs: Sequence[tuple[str, str | None]], table_name: str,
                 with_value: bool) -> DataFrame:
    parts = []
    for flag, source in pairs:
        fields = [F.lit(flag).alias("flag"), F.col(flag).alias("code")]
        if with_value:
            fields.append(F.col(source).cast("string").alias("value"))
        parts.append(F.struct(*fields))
    return df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*parts)))


def code_counts(df: DataFrame, table_name: str, flags: Sequence[str] | None = None) -> DataFrame:
    """Rows per (flag, code), NULL being its own code."""
    flags = list(flags) if flags is not None else flag_columns(df)
    long = _stack_flags(df.select(*flags), [(f, None) for f in flags], table_name, False)
    return value_counts(long, ["table_name", "flag", "code"])


def single_column_flags(df: DataFrame, marker: str = "qa_") -> list[tuple[str, str]]:
    """(flag, source) for flags named ``qa_`` + an existing input column."""
    return [(c, c[len(marker):]) for c in flag_columns(df, marker)
            if c.startswith(marker) and c[len(marker):] in df.columns]


def flag_value_pairs(df: DataFrame, table_name: str) -> DataFrame:
    """Per failed single-column rule: each distinct raw value that failed it and how often."""
    pairs = single_column_flags(df)
    cols = sorted({c for p in pairs for c in p})
    long = _stack_flags(df.select(*cols), pairs, table_name, True)
    return value_counts(long.where(F.col("code").isNotNull()), ["table_name", "flag", "code", "value"])
