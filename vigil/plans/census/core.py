"""Census income records: preparation, flags, reports, an income classifier and weight raking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.rules import Flag
from vigil.operators.analytics import ceil_mean, share_of_total
from vigil.operators.columns import trim_strings
from vigil.operators.quality import add_flags

# The eight work classes a person may report.
WORK_CLASSES = ("Federal-gov", "Local-gov", "Never-worked", "Private", "Self-emp-inc",
                "Self-emp-not-inc", "State-gov", "Without-pay")

HIGH_INCOME = ">50K"
LOW_INCOME = "<=50K"


def prepare_census(raw: DataFrame) -> DataFrame:
    """Trim spaces around text columns only; numbers, NULL, ``?`` and final periods are kept."""
    return trim_strings(raw)


def census_flags() -> list[Flag]:
    age, wc = F.col("age"), F.col("workclass")
    return [
        Flag("qa_age", lambda: [("M", age.isNull()), ("I", age < 0)], "age"),
        Flag("qa_workclass", lambda: [("C", ~F.trim(wc).isin(*WORK_CLASSES))], "workclass"),
    ]


def flag_census(raw: DataFrame) -> DataFrame:
    return add_flags(raw, census_flags())


def repair_age(prepared: DataFrame) -> DataFrame:
    """Negative ages become 0; NULL and every other age are kept."""
    age = F.col("age")
    return prepared.withColumn("age", F.when(age < 0, F.lit(0)).otherwise(age))


def high_earners_by_workclass(prepared: DataFrame) -> DataFrame:
    return (prepared.where(F.col("income") == HIGH_INCOME)
            .groupBy("workclass").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("workclass").asc_nulls_last()))


def weekly_hours_by_race(prepared: DataFrame) -> DataFrame:
    return (prepared.groupBy("race").agg(ceil_mean("hours_per_week", "mean_hours"))
            .orderBy(F.col("mean_hours").desc_nulls_last(), F.col("race").asc_nulls_last()))


def population_share_by_sex(prepared: DataFrame) -> DataFrame:
    counts = prepared.groupBy("sex").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", "share", 2)


# ---------------------------------------------------------------- income classifier

CATEGORICAL = ("workclass", "education", "marital_status", "occupation", "relationship", "race",
               "sex", "native_country")
NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")


def income_classifier(prepared: DataFrame) -> DataFrame:
    """Learn ``>50K`` from the other columns; train on labels without a period, test on those with.

    Categories (NULL and ``?`` included as their own level) are one-hot
    encoded, numbers imputed with the training median and standardised, and
    a logistic regression is fitted by Spark ML. Each test row gets the
    predicted label and the predicted chance of ``>50K``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                    VectorAssembler)
    from pyspark.ml.functions import vector_to_array

    income = F.col("income")
    label = F.when(F.regexp_replace(income, r"\.$", "") == HIGH_INCOME, 1.0).otherwise(0.0)
    base = prepared.withColumn("__label", label)
    for c in CATEGORICAL:
        base = base.withColumn(f"{c}__cat", F.coalesce(F.col(c), F.lit("__null__")))
    for c in NUMERIC:
        base = base.withColumn(f"{c}__num", F.col(c).cast("double"))
    train = base.where(income.isin(LOW_INCOME, HIGH_INCOME))
    test = base.where(income.isin(LOW_INCOME + ".", HIGH_INCOME + "."))
    cats = [f"{c}__cat" for c in CATEGORICAL]
    nums = [f"{c}__num" for c in NUMERIC]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                      handleInvalid="keep"),
        Imputer(inputCols=nums, outputCols=[f"{c}__imp" for c in nums], strategy="median"),
        VectorAssembler(inputCols=[f"{c}__imp" for c in nums], outputCol="__num_vec"),
        StandardScaler(inputCol="__num_vec", outputCol="__num_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["__num_scaled", *[f"{c}__vec" for c in cats]],
                        outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="__label", maxIter=100,
                           regParam=0.001, predictionCol="__pred",
                           probabilityCol="__prob", rawPredictionCol="__raw"),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    prob = vector_to_array(F.col("__prob"))[1]
    return scored.select(
        *prepared.columns,
        F.when(F.col("__pred") == 1.0, F.lit(HIGH_INCOME)).otherwise(F.lit(LOW_INCOME)).alias("predicted"),
        prob.alias("probability"),
    )


# ---------------------------------------------------------------- survey weights

CHARACTERISTICS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                   "native_country")


def weighted_tallies(prepared: DataFrame) -> DataFrame:
    """Rows, weighted population, its share, and the weighted share of high earners, per characteristic and value."""
    weight = F.col("fnlwgt").cast("bigint")
    high = F.rtrim(F.regexp_replace("income", r"\.$", "")) == HIGH_INCOME
    long = prepared.select(weight.alias("weight"), high.alias("high"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("value")) for c in CHARACTERISTICS])))
    tallies = long.groupBy("characteristic", "value").agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("population"),
        F.try_divide(F.sum(F.when(F.col("high"), F.col("weight")).when(~F.col("high"), 0)),
                     F.sum(F.when(F.col("high").isNotNull(), F.col("weight")))).alias("high_earner_share"))
    total = F.sum("population").over(Window.partitionBy("characteristic"))
    return tallies.select("characteristic", "value", "n_rows", "population",
                          F.try_divide("population", total).alias("share"), "high_earner_share")


def rake_weights(people: DataFrame, weight: str, margins: Mapping[str, Mapping[str, float]],
                 tolerance: float = 1e-9, most_passes: int = 1000) -> DataFrame:
    """``people`` with ``raked_weight``, whose totals match every margin.

    ``margins`` gives, per column, the population of each of its values. Each
    pass scales the weights to one margin after the other, until all hold.
    Only the weighted totals per combination of listed values are gathered for
    this, so what reaches the driver is bounded by the margins, not by the
    people. Someone with an unlisted value or without a weight cannot be placed
    and has a NULL raked weight. Margins that differ in total cannot all be
    met; the last one then is.
    """
    keys = list(margins)
    placed = F.col(weight).isNotNull()
    for k in keys:
        placed &= F.coalesce(F.col(k).isin(list(margins[k])), F.lit(False))
    cells = people.where(placed).groupBy(*keys).agg(F.sum(F.col(weight).cast("double"))).collect()
    factor = {tuple(c[:-1]): 1.0 for c in cells}
    for _ in range(most_passes):
        worst = 0.0
        for i, k in enumerate(keys):
            now: dict[str, float] = {}
            for *cell, total in cells:
                now[cell[i]] = now.get(cell[i], 0.0) + total * factor[tuple(cell)]
            scale = {v: margins[k][v] / n if n else 1.0 for v, n in now.items()}
            worst = max([worst, *(abs(x - 1) for x in scale.values())])
            factor = {cell: f * scale[cell[i]] for cell, f in factor.items()}
        if worst < tolerance:
            break
    table = people.sparkSession.createDataFrame(
        [(*cell, f) for cell, f in factor.items()], ", ".join(f"`{k}` string" for k in keys) + ", __factor double")
    joined = people.join(F.broadcast(table), keys, "left")
    return joined.select(*people.columns, (F.col(weight) * F.col("__factor")).alias("raked_weight"))


# ---------------------------------------------------------------- earnings compared like with like

def earnings_gap(prepared: DataFrame) -> DataFrame:
    """Weighted share of high earners by sex in each education and occupation, and over all for an equal mix.

    The rows of level ``group`` compare women and men of one education and
    occupation; NULL and ``?`` are groups of their own. The row of level ``all``
    weighs each group's shares with its part of the population of both sexes, so
    that it shows what is left of the gap if both had the same education and jobs.
    Groups without people of one sex have no gap and stay out of it.
    """
    weight, high = F.col("fnlwgt").cast("bigint"), F.regexp_replace("income", r"\.$", "") == HIGH_INCOME
    people = prepared.where(F.col("sex").isin("Female", "Male") & F.col("income").isNotNull())

    def share(sex: str) -> Column:
        of_sex = F.col("sex") == sex
        return F.try_divide(F.sum(F.when(of_sex & high, weight).when(of_sex, 0)), F.sum(F.when(of_sex, weight)))

    groups = people.groupBy("education", "occupation").agg(
        share("Female").alias("female_share"), share("Male").alias("male_share"), F.sum(weight).alias("people"))
    gap = F.col("male_share") - F.col("female_share")
    compared = F.when(gap.isNotNull(), F.col("people"))
    mixed = groups.select("education", "occupation", "female_share", "male_share", gap.alias("gap"),
                          F.try_divide(compared, F.sum(compared).over(Window.partitionBy())).alias("mix_share"))
    overall = mixed.agg(*[F.sum(F.col("mix_share") * F.col(c)).alias(c) for c in ("female_share", "male_share", "gap")],
                        F.max(F.when(F.col("gap").isNotNull(), 1.0)).alias("mix_share"))
    return mixed.select(F.lit("group").alias("level"), "*").unionByName(
        overall.select(F.lit("all").alias("level"), "*"), allowMissingColumns=True)
