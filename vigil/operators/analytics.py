"""Aggregates, rankings, shares, correlations and distribution summaries.

Every aggregate here is decomposable (partial then final), so a key holding a
large share of the rows is combined map-side before the shuffle. Rankings use
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by
a merge, and per-group winners rank only already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.numeric import ceil_ratio, round_half_up_ratio


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per value combination, NULL included."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group with rank error about 1/accuracy of the group size.

    The sketch is mergeable, so it is built map-side and no group's values
    are ever gathered into one task.
    """
    q = F.percentile_approx(F.col(col), list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.col(col)).alias("n"), q.alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def ceil_mean(col: str | Column, name: str) -> Column:
    """Ceiling of the mean of an integer column over non-NULL rows, exactly; NULL if none."""
    c = F.col(col) if isinstance(col, str) else col
    return ceil_ratio(F.sum(c), F.count(c)).alias(name)


def rounded_mean(col: str | Column, name: str, digits: int = 2) -> Column:
    """Mean of an integer column rounded half up to ``digits`` places from the exact mean."""
    c = F.col(col) if isinstance(col, str) else col
    return round_half_up_ratio(F.sum(c), F.count(c), digits).alias(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """First ``k`` rows of a total order (all rows when ``k`` is None)."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def ranking_order(value: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """``value`` (largest first, NULL last), then each key ascending with NULL last."""
    v = F.col(value)
    first = v.desc_nulls_last() if descending else v.asc_nulls_last()
    return [first, *[F.col(k).asc_nulls_last() for k in keys]]


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  n: int = 1) -> DataFrame:
    """The best ``n`` rows per group under ``order``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, and callers pass rows that are already aggregated, so each
    group holds one row per candidate rather than raw rows.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def share_of_total(counts: DataFrame, count_col: str = "n", name: str = "share",
                   digits: int = 2) -> DataFrame:
    """Each group's count over the grand total, rounded half up from the exact ratio.

    ``counts`` must already be aggregated (one row per group); the grand
    total is a window over those few rows.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(name, round_half_up_ratio(F.col(count_col), total, digits))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL with fewer than two such rows or when either side has no variance.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlate(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``r`` over complete pairs, ``n_pairs``, and ``r_zero_filled`` with NULL as 0."""
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    zx, zy = F.coalesce(cx, F.lit(0.0)), F.coalesce(cy, F.lit(0.0))
    return df.agg(
        pearson(cx, cy).alias("r"),
        F.count_if(cx.isNotNull() & cy.isNotNull()).alias("n_pairs"),
        pearson(zx, zy).alias("r_zero_filled"),
    )


def unpivot_measures(df: DataFrame, cols: Sequence[str], name_col: str = "measure",
                     value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per (input row, measure)."""
    parts = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
             for c in cols]
    return df.select(*keep, F.inline(F.array(*parts)))


def exact_lower_median(long: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: the value at position ceil(n/2) of its non-NULL values in ascending order.

    Values are first counted per (key, value) with a partial aggregate, then a
    running count over the distinct values finds the position. The window
    sorts distinct values only, never the raw rows of a group.
    """
    counts = (long.where(F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias("__c")))
    w_run = Window.partitionBy(key).orderBy(F.col(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(key)
    ranked = (counts.withColumn("__run", F.sum("__c").over(w_run))
              .withColumn("__n", F.sum("__c").over(w_all)))
    hit = ranked.where(F.col("__run") >= -F.floor(-F.col("__n") / 2))
    return hit.groupBy(key).agg(F.min(F.col(value)).alias("median"))


def summary_statistics(df: DataFrame, measures: Sequence[str], target: str) -> DataFrame:
    """Per measure column: n, n_missing, min, max, mean, sd, median and correlation with ``target``.

    Moments and correlations for all measures come from one aggregate over
    the wide table; only the median needs the long form.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    t = F.col(target).cast("double")
    for i, m in enumerate(measures):
        c = F.col(m).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"), F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
            F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"sd{i}"),
            pearson(c, t).alias(f"corr{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [F.struct(
        F.lit(m).alias("measure"), F.col(f"n{i}").alias("n"),
        (F.col("__rows") - F.col(f"n{i}")).alias("n_missing"),
        F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("sd"),
        (F.when(F.col(f"n{i}") > 0, F.lit(1.0)) if m == target else F.col(f"corr{i}")).alias("corr_target"),
    ) for i, m in enumerate(measures)]
    stats = wide.select(F.inline(F.array(*rows)))
    medians = exact_lower_median(unpivot_measures(df, measures), "measure", "value")
    return (stats.join(medians, "measure", "left")
            .select("measure", "n", "n_missing", "min", "max", "mean", "sd", "median", "corr_target"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append same-schema tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
