"""Flight reports over a few made-up rows of the wide table, with answers worked out by hand.

The rows hold a repeated flight, a tie, NULL keys and an unmatched plane.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from vigil.plans.aviation.reports import FLIGHT_REPORTS

COLUMNS = {
    "flights_origin": "string", "flights_dest": "string", "flights_dep_datetime": "timestamp_ntz",
    "flights_dep_delay": "int", "flights_arr_delay": "int", "flights_air_time": "int", "flights_distance": "int",
    "flights_haul_duration": "string", "flights_dep_season": "string", "flights_dep_delay_category": "string",
    "flights_carrier": "string", "origin_region": "string", "dest_region": "string", "origin_name": "string",
    "dest_name": "string", "origin_alt": "int", "dest_alt": "int", "planes_model": "string", "planes_seats": "int",
    "planes_engines": "int",
}
MAY, JUNE = datetime(2021, 5, 1, 9), datetime(2022, 6, 30, 9)
ROWS = [
    ("PDX", "SEA", MAY, 10, 0, 40, 100, "SHORT-HAUL", "SPRING", "MINOR", "AA", "W", "W", "Portland", "Seattle", 30, 10, "B1", 100, 2),
    ("PDX", "SEA", MAY, 10, 0, 40, 100, "SHORT-HAUL", "SPRING", "MINOR", "AA", "W", "W", "Portland", "Seattle", 30, 10, "B1", 100, 2),
    ("PDX", "JFK", JUNE, 75, 61, 301, 2001, "MEDIUM-HAUL", "SUMMER", "MAJOR", "AA", "W", "E", "Portland", "Kennedy", 30, 50, "B2", 201, 4),
    ("JFK", "PDX", JUNE, -5, 20, None, 2001, None, "SUMMER", "ANTECIPATED", "BB", "E", "W", "Kennedy", "Portland", 50, 30, None, None, None),
    (None, "XXX", None, 0, 0, 50, None, "SHORT-HAUL", "WINTER", "INTIME", None, None, None, None, None, None, None, "B2", 201, 3),
]
ANSWERS = {
    "airports_per_region": [("origin", "W", 1), ("origin", "E", 1), ("origin", None, 0),
                            ("dest", "W", 2), ("dest", "E", 1), ("dest", None, 0)],
    "largest_altitude_drop": [("JFK", "PDX", 20), ("PDX", "SEA", 20), ("PDX", "JFK", None), (None, "XXX", None)],
    "mean_air_time": [(108,)],
    "mean_air_time_by_route": [("PDX", "SEA", 40), ("PDX", "JFK", 301), ("JFK", "PDX", None), (None, "XXX", 50)],
    "total_air_time_by_year": [(2021, 80), (2022, 301), (None, 50)],
    "mean_distance": [(1051,)],
    "mean_distance_by_route": [("PDX", "SEA", 100), ("PDX", "JFK", 2001), ("JFK", "PDX", 2001), (None, "XXX", None)],
    "total_distance_by_year": [(2021, 200), (2022, 4002), (None, None)],
    "total_seats_by_year": [(2021, 200), (2022, 201), (None, 201)],
    "busiest_destinations": [("SEA", 2), ("JFK", 1), ("PDX", 1), ("XXX", 1)],
    "destinations_by_seats": [("JFK", 201), ("XXX", 201), ("SEA", 200), ("PDX", None)],
    "busiest_destination_months": [("SEA", 5, 2), ("JFK", 6, 1), ("PDX", 6, 1), ("XXX", None, 1)],
    "most_flown_models": [("B1", 2), ("B2", 2), (None, 1)],
    "top_model_destinations": [("B1", "SEA", 2), ("B2", "JFK", 1), ("B2", "XXX", 1)],
    "flights_by_season": [("SPRING", 2), ("SUMMER", 2), ("WINTER", 1)],
    "flights_by_delay_category": [("MINOR", 2), ("MAJOR", 1), ("INTIME", 1)],
    "mean_delay": [("dep", 32), ("arr", 41)],
    "mean_delay_by_regions": [("dep", "W", "W", 10), ("dep", "W", "E", 75), ("arr", "W", "E", 61), ("arr", "E", "W", 20)],
    "total_delay_by_year_region": [
        ("dep", 2021, "origin", "W", 20), ("dep", 2021, "dest", "W", 20), ("dep", 2022, "origin", "W", 75),
        ("dep", 2022, "dest", "E", 75), ("dep", None, "origin", None, 0), ("dep", None, "dest", None, 0),
        ("arr", 2021, "origin", "W", 0), ("arr", 2021, "dest", "W", 0), ("arr", 2022, "origin", "W", 61),
        ("arr", 2022, "dest", "E", 61), ("arr", 2022, "origin", "E", 20), ("arr", 2022, "dest", "W", 20),
        ("arr", None, "origin", None, 0), ("arr", None, "dest", None, 0)],
    "mean_air_time_by_region": [("origin", "W", 127), ("origin", "E", None), ("origin", None, 50),
                                ("dest", "W", 40), ("dest", "E", 301), ("dest", None, 50)],
    "total_air_time_by_region": [("origin", "W", 381), ("origin", "E", None), ("origin", None, 50),
                                 ("dest", "W", 80), ("dest", "E", 301), ("dest", None, 50)],
    "mean_distance_by_region": [("origin", "W", 2201 / 3), ("origin", "E", 2001), ("origin", None, None),
                                ("dest", "W", 2201 / 3), ("dest", "E", 2001), ("dest", None, None)],
    "total_distance_by_year_region": [
        (2021, "origin", "W", 200), (2021, "dest", "W", 200), (2022, "origin", "W", 2001), (2022, "dest", "E", 2001),
        (2022, "origin", "E", 2001), (2022, "dest", "W", 2001), (None, "origin", None, None), (None, "dest", None, None)],
    "mean_seats_by_route": [("PDX", "SEA", 100), ("PDX", "JFK", 201), ("JFK", "PDX", None), (None, "XXX", 201)],
    "longest_routes_from": [("PDX", "JFK", 2001), ("PDX", "SEA", 100)],
    "mean_engines_by_haul": [("SHORT-HAUL", 3), ("MEDIUM-HAUL", 4)],
    "top_season_destinations": [("SPRING", "SEA", 2), ("SUMMER", "JFK", 1), ("SUMMER", "PDX", 1), ("WINTER", "XXX", 1)],
    "top_delay_category_routes": [("MINOR", "SEA", "PDX", 2), ("MAJOR", "JFK", "PDX", 1), ("INTIME", "XXX", None, 1)],
    "total_delay_by_year": [("dep", 2021, 20), ("dep", 2022, 75), ("arr", 2022, 81)],
}


@pytest.mark.parametrize("name", FLIGHT_REPORTS)
def test_report(spark, name):
    star = spark.createDataFrame(ROWS, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    found = [tuple(r) for r in FLIGHT_REPORTS[name](star).collect()]
    assert sorted(found, key=str) == sorted(ANSWERS[name], key=str)


# The same reports with their options.
VARIANTS = [
    ("largest_altitude_drop", {"no_drop": 0}, [("JFK", "PDX", 20), ("PDX", "SEA", 20), ("PDX", "JFK", 0), (None, "XXX", 0)]),
    ("mean_delay", {"on_time": True}, [("dep", 24), ("arr", 17)]),
    ("mean_delay_by_regions", {"on_time": True}, [
        ("dep", "W", "W", 10), ("dep", "W", "E", 75), ("dep", None, None, 0), ("arr", "W", "W", 0), ("arr", "W", "E", 61),
        ("arr", "E", "W", 20), ("arr", None, None, 0)]),
    ("total_delay_by_year", {"on_time": True}, [("dep", 2021, 20), ("dep", 2022, 75), ("dep", None, 0), ("arr", 2021, 0),
                                                ("arr", 2022, 81), ("arr", None, 0)]),
    ("mean_air_time_by_region", {"whole": True}, [("origin", "W", 127), ("origin", "E", None), ("origin", None, 50),
                                                  ("dest", "W", 40), ("dest", "E", 301), ("dest", None, 50)]),
]


@pytest.mark.parametrize(("name", "options", "answer"), VARIANTS)
def test_report_with_options(spark, name, options, answer):
    star = spark.createDataFrame(ROWS, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    assert sorted(map(tuple, FLIGHT_REPORTS[name](star, **options).collect()), key=str) == sorted(answer, key=str)


def test_whole_minutes_are_rounded_up(spark):
    star = spark.createDataFrame([("W", "W", 1, 1), ("W", "W", 2, 1), ("W", "W", 1, 1)],
                                 "origin_region string, dest_region string, flights_dep_delay int, flights_arr_delay int")
    delays = {whole: FLIGHT_REPORTS["mean_delay_by_regions"](star, whole=whole).where("kind = 'dep'").first().mean_delay
              for whole in (False, True)}
    assert delays == {False: 1.33, True: 2}
