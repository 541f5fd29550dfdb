"""Business questions over the wide flight table.

Every report reads the columns it needs from the wide table (Catalyst prunes
the rest down to the scan) and counts each joined row. "Per side" reports
group once by origin region and once by destination region; "per kind"
reports look at departure and arrival delay separately. Both are expressed
as one ``inline`` of two structs right before a partial aggregate, so the
doubled rows never cross the shuffle. NULL keys form their own groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.analytics import ceil_mean, ranking_order, rounded_mean, top_k


def _by_kind(star: DataFrame, *keep: Column) -> DataFrame:
    """Rows (kind, delay, *keep) for kinds dep and arr."""
    kinds = F.array(
        F.struct(F.lit("dep").alias("kind"), F.col("flights_dep_delay").alias("delay")),
        F.struct(F.lit("arr").alias("kind"), F.col("flights_arr_delay").alias("delay")),
    )
    return star.select(*keep, F.inline(kinds))


def _by_side(star: DataFrame, *keep: Column) -> DataFrame:
    """Rows (side, region, *keep) for sides origin and dest."""
    sides = F.array(
        F.struct(F.lit("origin").alias("side"), F.col("origin_region").alias("region")),
        F.struct(F.lit("dest").alias("side"), F.col("dest_region").alias("region")),
    )
    return star.select(*keep, F.inline(sides))


def _year() -> Column:
    return F.year("flights_dep_datetime").alias("year")


def airports_per_region(star: DataFrame) -> DataFrame:
    """Distinct airport names served per side and region."""
    sides = F.array(
        F.struct(F.lit("origin").alias("side"), F.col("origin_region").alias("region"),
                 F.col("origin_name").alias("name")),
        F.struct(F.lit("dest").alias("side"), F.col("dest_region").alias("region"),
                 F.col("dest_name").alias("name")),
    )
    # distinct (side, region, name) first: a partial aggregate that collapses repeats map-side
    names = star.select(F.inline(sides)).distinct()
    return names.groupBy("side", "region").agg(F.count("name").alias("n_airports"))


def largest_altitude_drop(star: DataFrame, k: int = 5, no_drop: int | None = None) -> DataFrame:
    """Routes by how much lower the destination lies; ``no_drop`` stands for routes that are level, rise or are unknown."""
    drop = F.col("origin_alt") - F.col("dest_alt")
    routes = star.select(
        F.col("flights_origin").alias("origin"), F.col("flights_dest").alias("dest"),
        F.when(drop > 0, drop).otherwise(F.lit(no_drop)).alias("altitude_drop"),
    ).distinct()
    return top_k(routes, ranking_order("altitude_drop", ["origin", "dest"]), k)


def _late(delay: Column, on_time: bool) -> Column:
    """Late flights only, or also those exactly ``on_time``; early ones never."""
    return delay >= 0 if on_time else delay > 0


def mean_delay(star: DataFrame, on_time: bool = False) -> DataFrame:
    """Two rows (dep, arr): ceiling of the mean positive delay, NULL when there is none.

    With ``on_time`` flights without delay count too, as 0.
    """
    dep, arr = F.col("flights_dep_delay"), F.col("flights_arr_delay")
    one = star.agg(ceil_mean(F.when(_late(dep, on_time), dep), "dep"), ceil_mean(F.when(_late(arr, on_time), arr), "arr"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("dep").alias("kind"), F.col("dep").alias("mean_delay")),
        F.struct(F.lit("arr").alias("kind"), F.col("arr").alias("mean_delay")),
    )))


def _mean(column: str, name: str, whole: bool) -> Column:
    """Mean to two places, or the ``whole`` number above it."""
    return ceil_mean(column, name) if whole else rounded_mean(column, name)


def mean_delay_by_regions(star: DataFrame, on_time: bool = False, whole: bool = False) -> DataFrame:
    """Mean delay of late flights between regions; see :func:`mean_delay` for ``on_time``."""
    long = _by_kind(star, F.col("origin_region"), F.col("dest_region")).where(_late(F.col("delay"), on_time))
    return long.groupBy("kind", "origin_region", "dest_region").agg(_mean("delay", "mean_delay", whole))


def total_delay_by_year(star: DataFrame, on_time: bool = False) -> DataFrame:
    """Delay per kind and year; with ``on_time`` a year without any delay has a row too."""
    long = _by_kind(star, _year()).where(_late(F.col("delay"), on_time))
    return long.groupBy("kind", "year").agg(F.sum("delay").cast("bigint").alias("total_delay"))


def total_delay_by_year_region(star: DataFrame) -> DataFrame:
    kinds = _by_kind(star, _year(), F.col("origin_region"), F.col("dest_region"))
    kinds = kinds.where(F.col("delay") >= 0)
    long = _by_side(kinds, F.col("kind"), F.col("year"), F.col("delay"))
    return long.groupBy("kind", "year", "side", "region").agg(
        F.sum("delay").cast("bigint").alias("total_delay"))


def mean_air_time(star: DataFrame) -> DataFrame:
    return star.agg(ceil_mean("flights_air_time", "mean_air_time"))


def mean_air_time_by_region(star: DataFrame, whole: bool = False) -> DataFrame:
    """Mean air time to two places, or the ``whole`` number of minutes above it."""
    long = _by_side(star, F.col("flights_air_time"))
    return long.groupBy("side", "region").agg(_mean("flights_air_time", "mean_air_time", whole))


def mean_air_time_by_route(star: DataFrame) -> DataFrame:
    return (star.groupBy(F.col("flights_origin").alias("origin"), F.col("flights_dest").alias("dest"))
            .agg(ceil_mean("flights_air_time", "mean_air_time")))


def total_air_time_by_year(star: DataFrame) -> DataFrame:
    return star.groupBy(_year()).agg(
        F.sum("flights_air_time").cast("bigint").alias("total_air_time"))


def total_air_time_by_region(star: DataFrame) -> DataFrame:
    long = _by_side(star, F.col("flights_air_time"))
    return long.groupBy("side", "region").agg(
        F.sum("flights_air_time").cast("bigint").alias("total_air_time"))


def mean_distance(star: DataFrame) -> DataFrame:
    return star.agg(ceil_mean("flights_distance", "mean_distance"))


def mean_distance_by_region(star: DataFrame) -> DataFrame:
    long = _by_side(star, F.col("flights_distance"))
    return long.groupBy("side", "region").agg(
        F.avg(F.col("flights_distance").cast("double")).alias("mean_distance"))


def mean_distance_by_route(star: DataFrame) -> DataFrame:
    return (star.groupBy(F.col("flights_origin").alias("origin"), F.col("flights_dest").alias("dest"))
            .agg(ceil_mean("flights_distance", "mean_distance")))


def total_distance_by_year(star: DataFrame) -> DataFrame:
    return star.groupBy(_year()).agg(
        F.sum("flights_distance").cast("bigint").alias("total_distance"))


def total_distance_by_year_region(star: DataFrame) -> DataFrame:
    long = _by_side(star, _year(), F.col("flights_distance"))
    return long.groupBy("year", "side", "region").agg(
        F.sum("flights_distance").cast("bigint").alias("total_distance"))


def mean_seats_by_route(star: DataFrame) -> DataFrame:
    return (star.groupBy(F.col("flights_origin").alias("origin"), F.col("flights_dest").alias("dest"))
            .agg(F.avg(F.col("planes_seats").cast("double")).alias("mean_seats")))


def total_seats_by_year(star: DataFrame) -> DataFrame:
    return star.groupBy(_year()).agg(F.sum("planes_seats").cast("bigint").alias("total_seats"))


def busiest_destinations(star: DataFrame, k: int = 5) -> DataFrame:
    counts = star.groupBy(F.col("flights_dest").alias("dest")).agg(
        F.count("flights_dest").alias("n_flights"))
    return top_k(counts, ranking_order("n_flights", ["dest"]), k)


def destinations_by_seats(star: DataFrame, k: int = 5) -> DataFrame:
    sums = star.groupBy(F.col("flights_dest").alias("dest")).agg(
        F.sum("planes_seats").cast("bigint").alias("total_seats"))
    return top_k(sums, ranking_order("total_seats", ["dest"]), k)


def longest_routes_from(star: DataFrame, origin: str = "PDX", k: int = 5) -> DataFrame:
    routes = (star.where(F.col("flights_origin") == origin)
              .groupBy(F.col("flights_dest").alias("dest"))
              .agg(F.max("flights_distance").alias("max_distance")))
    ranked = top_k(routes, ranking_order("max_distance", ["dest"]), k)
    return ranked.select(F.lit(origin).alias("origin"), "dest", "max_distance")


def busiest_destination_months(star: DataFrame, k: int = 5) -> DataFrame:
    counts = star.groupBy(F.col("flights_dest").alias("dest"),
                          F.month("flights_dep_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"))
    return top_k(counts, ranking_order("n_flights", ["dest", "month"]), k)


def most_flown_models(star: DataFrame, k: int = 5) -> DataFrame:
    counts = star.groupBy(F.col("planes_model").alias("model")).agg(
        F.count(F.lit(1)).alias("n_flights"))
    return top_k(counts, ranking_order("n_flights", ["model"]), k)


def top_model_destinations(star: DataFrame, k: int = 5) -> DataFrame:
    counts = (star.where(F.col("planes_model").isNotNull())
              .groupBy(F.col("planes_model").alias("model"), F.col("flights_dest").alias("dest"))
              .agg(F.count(F.lit(1)).alias("n_flights")))
    return top_k(counts, ranking_order("n_flights", ["model", "dest"]), k)


def mean_engines_by_haul(star: DataFrame) -> DataFrame:
    return (star.where(F.col("planes_engines").isNotNull())
            .groupBy(F.col("flights_haul_duration").alias("haul_duration"))
            .agg(ceil_mean("planes_engines", "mean_engines"))
            .orderBy(F.col("haul_duration").asc_nulls_first()))


def flights_by_season(star: DataFrame) -> DataFrame:
    return star.groupBy(F.col("flights_dep_season").alias("dep_season")).agg(
        F.count(F.lit(1)).alias("n_flights"))


def top_season_destinations(star: DataFrame, k: int = 20) -> DataFrame:
    counts = star.groupBy(F.col("flights_dep_season").alias("dep_season"),
                          F.col("flights_dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("n_flights"))
    return top_k(counts, ranking_order("n_flights", ["dep_season", "dest"]), k)


def _not_early(star: DataFrame) -> DataFrame:
    c = F.col("flights_dep_delay_category")
    return star.where(c.isNull() | (c != "ANTECIPATED"))


def flights_by_delay_category(star: DataFrame) -> DataFrame:
    return _not_early(star).groupBy(
        F.col("flights_dep_delay_category").alias("dep_delay_category")).agg(
        F.count(F.lit(1)).alias("n_flights"))


def top_delay_category_routes(star: DataFrame, k: int = 5) -> DataFrame:
    counts = _not_early(star).groupBy(
        F.col("flights_dep_delay_category").alias("dep_delay_category"),
        F.col("flights_dest").alias("dest"), F.col("flights_origin").alias("origin"),
    ).agg(F.count(F.lit(1)).alias("n_flights"))
    return top_k(counts, ranking_order("n_flights", ["dep_delay_category", "dest", "origin"]), k)


def delay_by_carrier_month(star: DataFrame) -> DataFrame:
    """Punctual share and mean lateness per carrier and calendar month, at both ends of the flight."""
    def punctual(delay: str) -> Column:
        return F.avg(F.when(F.col(delay) <= 0, 1.0).otherwise(0.0))

    def lateness(delay: str) -> Column:
        return F.avg(F.when(F.col(delay) > 0, F.col(delay)))

    return star.groupBy(F.col("flights_carrier").alias("carrier"), F.month("flights_dep_datetime").alias("month")).agg(
        F.count("*").alias("n_flights"),
        punctual("flights_dep_delay").alias("dep_on_time_share"), lateness("flights_dep_delay").alias("mean_dep_delay"),
        punctual("flights_arr_delay").alias("arr_on_time_share"), lateness("flights_arr_delay").alias("mean_arr_delay"))


FLIGHT_REPORTS = {
    "airports_per_region": airports_per_region,
    "largest_altitude_drop": largest_altitude_drop,
    "mean_delay": mean_delay,
    "mean_delay_by_regions": mean_delay_by_regions,
    "total_delay_by_year": total_delay_by_year,
    "total_delay_by_year_region": total_delay_by_year_region,
    "mean_air_time": mean_air_time,
    "mean_air_time_by_region": mean_air_time_by_region,
    "mean_air_time_by_route": mean_air_time_by_route,
    "total_air_time_by_year": total_air_time_by_year,
    "total_air_time_by_region": total_air_time_by_region,
    "mean_distance": mean_distance,
    "mean_distance_by_region": mean_distance_by_region,
    "mean_distance_by_route": mean_distance_by_route,
    "total_distance_by_year": total_distance_by_year,
    "total_distance_by_year_region": total_distance_by_year_region,
    "mean_seats_by_route": mean_seats_by_route,
    "total_seats_by_year": total_seats_by_year,
    "busiest_destinations": busiest_destinations,
    "destinations_by_seats": destinations_by_seats,
    "longest_routes_from": longest_routes_from,
    "busiest_destination_months": busiest_destination_months,
    "most_flown_models": most_flown_models,
    "top_model_destinations": top_model_destinations,
    "mean_engines_by_haul": mean_engines_by_haul,
    "flights_by_season": flights_by_season,
    "top_season_destinations": top_season_destinations,
    "flights_by_delay_category": flights_by_delay_category,
    "top_delay_category_routes": top_delay_category_routes,
}
