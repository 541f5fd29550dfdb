"""Nearest other place on the globe, without comparing every pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.stage import shared_dir

EARTH_MILES = 3958.8
# Sides of the grid cells that are searched one after the other, in earth radii: 16, 127 and 1013 miles, and everything.
CELL_SIDES = (0.004, 0.032, 0.256, 2.0)


def _cell(side: float, *moves: Column) -> list[Column]:
    return [(F.floor(F.col(axis) / side) + move).alias(f"cell_{axis}")
            for axis, move in zip("xyz", moves or (F.lit(0),) * 3, strict=True)]


def great_circle(a: str, b: str) -> Column:
    """Miles between two points given as structs of ``x``, ``y``, ``z`` on the unit sphere; exact at any distance."""
    def length(sign: int) -> Column:
        return F.sqrt(reduce(Column.__add__, [F.pow(F.col(f"{a}.{c}") + sign * F.col(f"{b}.{c}"), 2.0) for c in "xyz"]))
    return 2 * EARTH_MILES * F.atan2(length(-1), length(1))


def nearest_other(places: DataFrame, tie_miles: float = 0.001) -> DataFrame:
    """``key``, ``nearest`` and ``miles`` for each key in ``places`` (a key, latitude and longitude in degrees).

    A key may have several places; the closest pair of places counts. Of keys
    nearly as near as the nearest, by ``tie_miles``, the smallest is returned; NULL
    if there is no other key. Rows with a NULL take no part.

    Places lie in a grid on the unit sphere and meet only those of the cells
    around them. Who finds nobody within one cell's side looks on in a coarser
    grid. Few are left by then, since they have no neighbours nearby.
    """
    shared_dir(places.sparkSession)
    lat, lon = F.radians("lat"), F.radians("lon")
    points = places.toDF("key", "lat", "lon").dropna().distinct().select(
        "key", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")).checkpoint()
    # However many keys share a place, two of them are enough to answer everybody.
    at_place = Window.partitionBy("x", "y", "z").orderBy("key")
    listed = points.withColumn("n", F.row_number().over(at_place)).where("n <= 2").drop("n")
    moves = F.array(*[F.struct(*[F.lit(m).alias(c) for m, c in zip((i, j, k), "ijk", strict=True)])
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    waiting, found = points, []
    for side in CELL_SIDES:
        around = waiting.withColumn("move", F.explode(moves)).select(
            "key", F.struct("x", "y", "z").alias("here"), *_cell(side, F.col("move.i"), F.col("move.j"), F.col("move.k")))
        others = listed.select(F.col("key").alias("other"), F.struct("x", "y", "z").alias("there"), *_cell(side))
        near = (around.join(others, ["cell_x", "cell_y", "cell_z"]).where("key != other")
                .select("key", "other", great_circle("here", "there").alias("distance")))
        least = near.groupBy("key").agg(F.min("distance").alias("miles"))
        if side != CELL_SIDES[-1]:  # something nearer could lie beyond the cells around
            least = least.where(F.col("miles") + tie_miles <= side * EARTH_MILES)
        best = (near.join(least, "key").where(F.col("distance") <= F.col("miles") + tie_miles)
                .groupBy("key", "miles").agg(F.min("other").alias("nearest")).checkpoint())
        found.append(best)
        waiting = waiting.join(best, "key", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return (points.select("key").distinct().join(reduce(DataFrame.unionByName, found), "key", "left")
            .select("key", "nearest", "miles"))
