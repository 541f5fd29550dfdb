"""Reports that relate flights, prices or people to each other, over made-up rows with answers worked out by hand."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from raw_tables import data_root

from vigil.operators.fitting import robust_line
from vigil.operators.nearest import nearest_other
from vigil.operators.similar_names import close_pairs
from vigil.plans.aviation import jobs as aviation
from vigil.plans.aviation.network import earliest_arrivals, late_aircraft
from vigil.plans.census.core import earnings_gap
from vigil.plans.retail.core import customer_cohorts, price_changes


def at(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2022, 5, day, hour, minute)


def test_delay_that_a_plane_brings_along(spark):
    rows = [("N1", at(8), 5, 40), ("N1", at(10), 30, 20), ("N1", at(10), 7, 25), ("N1", at(12), 60, -4), ("N1", at(14), 9, 0),
            ("N1", at(1, day=2), 8, 0), ("", at(8), 0, 50), ("", at(9), 50, 0), (None, at(9), 4, 0), ("N2", None, 3, 3), ("NA", at(9), 2, 0),
            ("N1", at(14), 9, 0)]
    flights = spark.createDataFrame([("AA", str(i), t, "PDX", "SEA", d, late, arr) for i, (t, d, late, arr) in enumerate(rows)],
                                    "carrier string, flight string, tailnum string, origin string, dest string, "
                                    "dep_datetime timestamp_ntz, dep_delay int, arr_delay int")
    got = {int(r.flight): tuple(r)[-3:] for r in late_aircraft(flights).collect()}
    assert got == {0: (None, None, 0), 1: (at(8), 40, 30), 2: (at(8), 40, 7), 3: (at(10), 25, 25), 4: (at(12), -4, 0), 5: (None, None, 0),
                   7: (None,) * 3, 8: (None,) * 3, 9: (None,) * 3, 10: (None,) * 3, 11: (at(12), -4, 0)}


def test_price_changes_and_cohorts(spark):
    def line(month, day, price, units=1, customer="1", invoice="5", year=2022):
        return (invoice, "MUG", units, datetime(year, month, day), Decimal(price), customer)

    # January at 2, one bulk line at 1; February tied between 3 and 2; April and May at 3; then 2 again a year later
    rows = [line(1, 5, 2), line(1, 6, 2), line(1, 7, 1, 100), line(2, 1, 3), line(2, 2, 2), line(4, 9, 3, 4, "2"), line(4, 8, 5, 1, "2"),
            line(4, 3, 3, 1, None), line(5, 1, 3), line(5, 2, 2, 7, "1", "C5"), line(4, 1, 2, year=2023), line(4, 2, 0, year=2023)]
    sales = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp_ntz, "
                                        "UnitPrice decimal(18,4), CustomerID string")
    assert sorted(map(tuple, price_changes(sales).collect())) == [
        ("MUG", date(2022, 4, 3), Decimal(2), Decimal(3), 104, 7), ("MUG", date(2023, 4, 1), Decimal(3), Decimal(2), 7, 1)]
    january, april = date(2022, 1, 1), date(2022, 4, 1)
    assert sorted(map(tuple, customer_cohorts(sales).collect())) == [
        (january, 0, 1, 1.0), (january, 1, 1, 1.0), (january, 4, 1, 1.0), (january, 15, 1, 1.0), (april, 0, 1, 1.0)]
    assert price_changes(sales.where("false")).collect() == customer_cohorts(sales.where("false")).collect() == []


def test_earnings_gap_for_an_equal_mix(spark):
    rows = [("BA", "Sales", "Female", 10, ">50K"), ("BA", "Sales", "Female", 30, "<=50K."), ("BA", "Sales", "Male", 20, ">50K."),
            ("BA", "Sales", "Male", 20, "<=50K"), (None, "?", "Female", 10, "<=50K"), (None, "?", "Male", 10, ">50K"),
            ("MA", "Sales", "Male", 99, ">50K"), ("MA", "Sales", "Female", 9, None), ("MA", "Sales", None, 9, ">50K")]
    people = spark.createDataFrame(rows, "education string, occupation string, sex string, fnlwgt int, income string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in earnings_gap(people).collect()}
    assert got == {("group", "BA", "Sales"): (0.25, 0.5, 0.25, 0.8), ("group", None, "?"): (0.0, 1.0, 1.0, 0.2),
                   ("group", "MA", "Sales"): (None, 1.0, None, None), ("all", None, None): (0.2, 0.6000000000000001, 0.4, 1.0)}
    assert [tuple(r) for r in earnings_gap(people.where("sex = 'Male'")).where("level = 'all'").collect()] == [("all",) + (None,) * 6]


def miles(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_airport_against_all_pairs(spark, scale):
    places: dict[str, set] = {}
    for r in aviation.airport_cleaning(spark, f"{data_root()}/{scale}").collect():
        if r.faa and r.lat is not None and r.lon is not None and abs(r.lat) <= 90 and abs(r.lon) <= 180:
            places.setdefault(r.faa, set()).add((r.lat, r.lon))
    got = {r.faa: r for r in aviation.airport_nearest_alternate(spark, f"{data_root()}/{scale}").collect()}
    assert got.keys() == places.keys()
    for faa, here in places.items():
        away = {o: min(miles(a, b) for a in here for b in there) for o, there in places.items() if o != faa}
        least = min(away.values())
        assert got[faa].nearest_faa == min(o for o, d in away.items() if d <= least + 0.001)
        assert math.isclose(got[faa].distance_miles, least, abs_tol=1e-6)


def test_nearest_place_across_the_date_line_the_poles_and_the_globe(spark):
    rows = [("A", 0.0, 179.9), ("B", 0.0, -179.9), ("B", 50.0, 50.0), ("C", 89.9, 10.0), ("D", 89.9, -170.0), ("E", -60.0, 0.0),
            ("F", 0.0, 179.9), ("G", 0.0, 179.9), ("F", 0.0, 179.9), ("H", None, 0.0)]
    df = spark.createDataFrame(rows, "key string, lat double, lon double")
    got = {r.key: (r.nearest, r.miles) for r in nearest_other(df).collect()}
    assert {k: v[0] for k, v in got.items()} == {"A": "F", "B": "A", "C": "D", "D": "C", "E": "B", "F": "A", "G": "A"}
    assert got["A"][1] == 0 and math.isclose(got["C"][1], miles((89.9, 10), (89.9, -170)))
    assert math.isclose(got["E"][1], miles((-60, 0), (50, 50)))
    assert [tuple(r) for r in nearest_other(df.where("key = 'A'")).collect()] == [("A", None, None)]


def test_close_texts_against_all_pairs(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randrange(9))) for _ in range(120)} | {"a" * 300, "a" * 301, "b" + "a" * 300}

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {(frozenset((a, b)), n) for a in texts for b in texts if a < b and abs(len(a) - len(b)) < 3 and (n := edits(a, b)) <= 2}
    got = [(frozenset((r.a, r.b)), r.edits) for r in close_pairs(spark.createDataFrame([(t,) for t in texts], "t string")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_earliest_arrivals(spark):
    def leg(origin, dest, hour, minute, air, day=1):
        return (origin, dest, at(hour, minute, day), air)

    # C is reached at 12:00 by three flights or by two, over a later arrival in B
    rows = [leg("P", "A", 8, 0, 60), leg("A", "B", 9, 0, 30), leg("P", "B", 8, 0, 120), leg("B", "C", 10, 0, 120), leg("B", "C", 11, 0, 61),
            leg("C", "D", 22, 0, 180), leg("D", "P", 23, 0, 5), leg("P", "A", 8, 0, 60), leg("Z", "A", 1, 0, 5), leg("P", None, 8, 0, 5),
            leg("P", "Q", 9, 0, None), leg("P", "E", 9, 0, 15, 2), leg("E", "F", 10, 15, 10, 2), leg("E", "G", 10, 14, 10, 2)]
    flights = spark.createDataFrame(rows, "origin string, dest string, dep_datetime timestamp_ntz, air_time int")
    airports = spark.createDataFrame([("P", 0.0), ("A", 0.0), ("B", 0.0), ("C", 0.0), ("D", None), ("E", 1.0), ("Z", 0.0), ("P", 0.0), ("P", None)],
                                     "faa string, tz double")
    got = sorted(map(tuple, earliest_arrivals(flights, airports, "P").collect()))
    first, second = date(2022, 5, 1), date(2022, 5, 2)
    assert got == [(first, "A", at(9), 1), (first, "B", at(9, 30), 2), (first, "C", at(12), 2), (first, "D", at(1, 0, 2), 3),
                   (second, "E", at(9, 15, 2), 1), (second, "F", at(9, 25, 2), 2)]


def test_search_does_not_shuffle_flights_again_for_each_step(spark, monkeypatch):
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", noted)
    flights = spark.createDataFrame([(a, b, at(8 + i), 30) for i, (a, b) in enumerate(("PA", "AB", "BC"))],
                                    "origin string, dest string, dep_datetime timestamp_ntz, air_time int")
    airports = spark.createDataFrame([(a, 0.0) for a in "PABC"], "faa string, tz double")
    assert earliest_arrivals(flights, airports, "P").count() == 3
    steps = 0
    for plan in plans:
        joins = [i for i, line in enumerate(plan) if "HashJoin [day" in line and "[day" in line and "Inner" in line]
        for i in joins:
            kept = next(j for j in range(i, len(plan)) if "InMemoryTableScan" in plan[j])
            assert not any("Exchange" in line for line in plan[i:kept])
            steps += 1
    assert steps == 3


def test_line_that_gross_errors_hardly_bend(spark):
    rng = random.Random(1)
    points = [(x, 20 + x // 8 + rng.randrange(-6, 7)) for x in range(50, 3000, 7)] + [(x, 490) for x in range(60, 900, 9)]
    at_zero, slope = robust_line(spark.createDataFrame(points, "`a.b` int, y int"), 10)

    def cost(a: float, b: float) -> float:
        return sum(d * d if d <= 10 else 20 * d - 100 for d in (abs(y - a - b * x) for x, y in points))

    best = cost(at_zero, slope)
    assert all(cost(at_zero + da, slope + db) >= best for da in (-0.01, 0, 0.01) for db in (-1e-5, 0, 1e-5))
    assert robust_line(spark.createDataFrame([(1, 2), (1, 5), (None, 3)], "x int, y int"), 10) is None
