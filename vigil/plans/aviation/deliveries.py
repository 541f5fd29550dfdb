"""Route totals over flights that arrive in deliveries, each read only once.

For every delivery taken in, a small table keeps what later totals need. How
long flights with unknown air time took is guessed from all known air times of
their route, which later deliveries change; so these flights are kept as counts
by distance, and their air time is filled in when totals are asked for.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.numeric import ceil_ratio
from vigil.functions.text import to_int
from vigil.plans.aviation.cleaning import clean_flights
from vigil.sources.files import even_scans

ROUTE = ["origin", "dest"]


def _taken(spark: SparkSession, state: str) -> DataFrame:
    """Names of the deliveries that were written completely, and the part that holds each."""
    try:
        return spark.read.parquet(posixpath.join(state, "taken"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "delivery string, part string")


def take_delivery(flights: DataFrame, name: str, state: str) -> bool:
    """Add the raw ``flights`` of the delivery called ``name`` to the folder ``state``; False if it was there already.

    A delivery counts once its name is noted, which is the last step. What a
    stopped run has left never counts, so the delivery can be handed in again. Run
    one delivery at a time.
    """
    spark, part = flights.sparkSession, uuid.uuid4().hex
    if not _taken(spark, state).where(F.col("delivery") == name).isEmpty():
        return False
    # Cleaning without the means of each route, which only all deliveries together can tell.
    known = clean_flights(flights.withColumn("flight", F.col("air_time")), air_time=False).withColumn("air_time", to_int("flight"))
    unknown = F.col("air_time").isNull()
    kept = known.groupBy(*ROUTE, "tailnum", unknown.alias("guessed"), F.when(unknown, F.col("air_time_projected")).alias("projected")).agg(
        F.count("*").alias("n_flights"), F.sum("air_time").alias("air_time"), F.max("dep_datetime").alias("last_departure"))
    with even_scans(spark):
        kept.withColumn("part", F.lit(part)).write.parquet(posixpath.join(state, "parts", part))
    spark.createDataFrame([(name, part)], "delivery string, part string").coalesce(1).write.mode("append").parquet(posixpath.join(state, "taken"))
    return True


def route_totals(spark: SparkSession, state: str) -> DataFrame:
    """Flights, planes, expected and total air time and latest departure per route, over all deliveries in ``state``.

    Flights with unknown air time count with the greater of the mean of their route
    and what their distance suggests.
    """
    parts = spark.read.parquet(posixpath.join(state, "parts", "*")).join(_taken(spark, state), "part", "left_semi")
    known = ~F.col("guessed")
    # Distances of a route hardly differ, so the guesses of a route are few.
    guesses = parts.where("guessed").groupBy(*ROUTE, "projected").agg(F.sum("n_flights").alias("n")).groupBy(*ROUTE).agg(
        F.collect_list(F.struct("projected", "n")).alias("guesses"))
    totals = parts.groupBy(*ROUTE).agg(
        F.sum("n_flights").alias("n_flights"), F.count_distinct("tailnum").alias("n_planes"),
        ceil_ratio(F.sum(F.when(known, F.col("air_time"))), F.sum(F.when(known, F.col("n_flights")))).alias("air_time_expected"),
        F.sum("air_time").alias("known"), F.max("last_departure").alias("last_departure"))
    guessed = guesses.select(F.col("origin").alias("from"), F.col("dest").alias("to"), "guesses")
    joined = totals.join(guessed, F.col("origin").eqNullSafe(F.col("from")) & F.col("dest").eqNullSafe(F.col("to")), "left")
    minutes = F.transform("guesses", lambda g: F.greatest(g.projected.cast("long"), F.col("air_time_expected")) * g.n)
    filled = F.filter(minutes, lambda m: m.isNotNull())
    added = F.when(F.size(filled) > 0, F.aggregate(filled, F.lit(0).cast("long"), lambda a, b: a + b))
    total = F.when(F.col("known").isNotNull() | added.isNotNull(), F.coalesce("known", F.lit(0)) + F.coalesce(added, F.lit(0)))
    return joined.select(*ROUTE, "n_flights", "n_planes", "air_time_expected", total.cast("long").alias("total_air_time"), "last_departure")
