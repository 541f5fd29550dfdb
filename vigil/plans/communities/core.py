"""Communities and crime: preparation, rankings, correlations, summaries and a regression.

Communities is a reference table (one row per community), but every job is
still written as distributed aggregates: rankings aggregate per name before a
top-k, correlations come from mergeable co-moment aggregates, and the
regression is fitted by Spark ML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import DECIMAL_PATTERN, to_double
from vigil.operators.analytics import correlate, ranking_order, summary_statistics, top_k
from vigil.operators.enrich import argmax_column
from vigil.sources.schemas import COMMUNITY_IDS

TARGET = "ViolentCrimesPerPop"

# Population-share columns compared by the largest-group report, in tie-break order.
SHARE_COLUMNS = ("racepctblack", "racePctWhite", "racePctAsian", "racePctHisp")


def prepare_communities(raw: DataFrame, missing: str = "?") -> DataFrame:
    """``?`` becomes NULL everywhere; identifying columns stay text, measures become doubles."""
    out = []
    for name in raw.columns:
        c = F.when(F.col(name) != missing, F.col(name))
        if name in COMMUNITY_IDS:
            out.append(c.alias(name))
        else:
            out.append(to_double(c, DECIMAL_PATTERN).alias(name))
    return raw.select(*out)


def measure_columns(prepared: DataFrame) -> list[str]:
    return [c for c in prepared.columns if c not in COMMUNITY_IDS]


def top_by_max(prepared: DataFrame, column: str, k: int = 20) -> DataFrame:
    """Community names ranked by the largest ``column`` value under that name."""
    per_name = prepared.groupBy("communityname").agg(F.max(column).alias("max_value"))
    return top_k(per_name, ranking_order("max_value", ["communityname"]), k)


def top_wage_share(prepared: DataFrame, k: int = 20) -> DataFrame:
    per_name = prepared.groupBy("communityname").agg(
        F.max("pctWWage").alias("max_pctWWage"), F.max("perCapInc").alias("max_perCapInc"))
    return top_k(per_name, ranking_order("max_pctWWage", ["communityname"]), k)


def correlation(prepared: DataFrame, x: str, y: str) -> DataFrame:
    return correlate(prepared, x, y)


def top_crime_largest_group(prepared: DataFrame, k: int = 20) -> DataFrame:
    """Rows with the highest violent-crime rate, each with its largest population-share column.

    The share columns were scaled separately, so the name says which scaled
    value is largest, not which group is the majority.
    """
    rows = prepared.select("communityname", TARGET,
                           argmax_column(SHARE_COLUMNS).alias("largest_share_column"))
    return top_k(rows, ranking_order(TARGET, ["communityname", "largest_share_column"]), k)


def communities_summary(prepared: DataFrame) -> DataFrame:
    return summary_statistics(prepared, measure_columns(prepared), TARGET)


def violent_crime_regression(prepared: DataFrame, train_folds: tuple[str, ...] = tuple(map(str, range(1, 10))),
                             test_fold: str = "10") -> DataFrame:
    """Fit the crime rate on folds 1-9 and predict fold 10.

    Missing measures are imputed with the training median, then a
    regularised linear regression is fitted; predictions are clipped to the
    0-1 range the measures are scaled to.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    features = [c for c in measure_columns(prepared) if c != TARGET]
    fold = F.trim(F.col("fold"))
    train = prepared.where(fold.isin(*train_folds) & F.col(TARGET).isNotNull())
    test = prepared.where(fold == test_fold)
    imputed = [f"{c}__imp" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="__features", handleInvalid="keep"),
        LinearRegression(featuresCol="__features", labelCol=TARGET, predictionCol="__pred",
                         regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    pred = F.least(F.greatest(F.col("__pred"), F.lit(0.0)), F.lit(1.0))
    return scored.select("communityname", "fold", F.col(TARGET).alias("actual"),
                         pred.alias("predicted"))


def missing_profile(prepared: DataFrame) -> DataFrame:
    """Rows and missing values of every measure in every state."""
    measures = [c for c in prepared.columns if c not in COMMUNITY_IDS]
    wide = prepared.groupBy("state").agg(F.count("*").alias("n_rows"), *[F.count(c).alias(c) for c in measures])
    long = wide.select("state", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), (F.col("n_rows") - F.col(c)).alias("n_missing")) for c in measures])))
    return long.select("measure", "state", "n_rows", "n_missing", (F.col("n_missing") / F.col("n_rows")).alias("missing_share"))
