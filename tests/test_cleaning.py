"""Cleaning steps on small hand-made rows: typing, repairs, imputations, classes."""

# Every row below is made up for these tests; the malformed values are deliberate.

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vigil.plans.aviation.cleaning import clean_airports, clean_flights, clean_planes, flight_departure_text
from vigil.plans.census.core import prepare_census, repair_age
from vigil.plans.communities.core import prepare_communities
from vigil.plans.retail.core import clean_retail
from vigil.sources.schemas import AIRPORTS, CENSUS, COMMUNITIES, FLIGHTS, PLANES, RETAIL


def _airports(spark, rows):
    base = dict(faa="AAA", name="Town Airport", lat="45", lon="-100", alt="10", tz="-8", dst="E")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in AIRPORTS.fields) for r in rows],
                                 AIRPORTS)


def test_airport_region_and_repairs(spark):
    rows = [dict(lat="45", lon="-124"), dict(lat="45", lon="-95"), dict(lat="21", lon="-158"),
            dict(lat="18", lon="-66"), dict(lat="40", lon="-80"), dict(lat="NA", lon="west"),
            dict(alt="-40"), dict(alt="NA"), dict(tz="-6", dst="E"), dict(tz="3", dst="U"),
            dict(tz=None, dst="N")]
    out = clean_airports(_airports(spark, rows)).collect()
    assert [r.region for r in out[:6]] == ["MAINLAND-WEST", "MAINLAND-WEST", "ALASKA", "OFFSHORE",
                                           "MAINLAND-EAST", None]
    assert out[6].alt == 0 and out[7].alt is None
    assert out[8].dst == "A" and out[9].dst == "A" and out[10].dst == "N"


@pytest.mark.parametrize("name,kind,military,admin", [
    ("Town Afb", None, True, None), ("Town Basel", None, False, None), (None, None, False, None),
    ("Portland Intl Airport", "AP", False, "I"), ("Lake Aerodrome", "AD", False, None),
    ("Green Aero Park", "AK", False, None), ("Navy Air Station", "AS", False, None),
    ("Smith Field", "FL", False, None), ("City Muni Airport", "AP", False, "I"),
    ("Metro County Fld", "FL", False, "R"), ("Natl Heliport", "AP", False, "N"),
    ("Town  Nas", None, True, None), ("Town NAS Base", None, True, None), ("Town nas", None, False, None),
])
def test_airport_name_classes(spark, name, kind, military, admin):
    out = clean_airports(_airports(spark, [dict(name=name)])).first()
    assert (out.type, out.military, out.administration) == (kind, military, admin)


def _planes(spark, rows):
    base = dict(tailnum="N123AB", year="2001", type="Rotorcraft", manufacturer="X", model="a",
                engines="2", seats="9", speed=None, engine="Turbo-fan")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in PLANES.fields) for r in rows],
                                 PLANES)


def test_plane_year_imputation(spark):
    rows = [dict(manufacturer="X", model="a", year="2001"), dict(manufacturer="X", model="b", year="1990"),
            dict(manufacturer="X", model="a", year=None), dict(manufacturer="X", model="c", year="NA"),
            dict(manufacturer="Y", model="a", year=None), dict(manufacturer=None, model="a", year=None),
            dict(manufacturer="Z", model="q", year="0"), dict(manufacturer="Z", model="q", year=None)]
    out = clean_planes(_planes(spark, rows)).collect()
    assert [r.year for r in out] == [2001, 1990, 2001, 1990, None, None, 1996, 1996]
    assert out[0].age == 21 and out[4].age is None


@pytest.mark.parametrize("seats,speed", [("9", 25), ("10", 28), (None, None), ("0", 0), ("-9", -25)])
def test_plane_speed_from_seats(spark, seats, speed):
    assert clean_planes(_planes(spark, [dict(seats=seats, speed=None)])).first().speed == speed


@pytest.mark.parametrize("kw,field,value", [
    (dict(engine="Turbo-fan"), "engine_type", "FAN"), (dict(engine="Turbo-shaft"), "engine_type", "SHAFT"),
    (dict(engine="4 Cycle"), "engine_type", "CYCLE"), (dict(engine="Turbo fan"), "engine_type", "Turbo fan"),
    (dict(engine="Turbo-Fan"), "engine_type", "Turbo-Fan"), (dict(engine=None), "engine_type", None),
    (dict(model="DC-9-82 (MD-82)"), "model", "DC-9-82"), (dict(model="CL-215 ((1A10))"), "model", "CL-215 ()"),
    (dict(manufacturer="AIRBUS INDUSTRIE"), "manufacturer", "AIRBUS"),
    (dict(manufacturer="MCDONNELL CORP"), "manufacturer", "MCDONNELL DOUGLAS"),
    (dict(manufacturer="BARKER JACK L"), "manufacturer", "BARKER JACK"),
    (dict(manufacturer="boeing"), "manufacturer", "boeing"),
    (dict(type="Fixed wing single engine"), "type", "SINGLE_ENG"),
    (dict(type="Fixed Wing single engine"), "type", None),
    (dict(tailnum="N123AB"), "tailchar", "AB"), (dict(tailnum="N1A2BC"), "tailchar", "ABC"),
])
def test_plane_recodes(spark, kw, field, value):
    assert clean_planes(_planes(spark, [kw])).first()[field] == value


def _flights(spark, rows):
    base = dict(year="2021", month="3", day="4", dep_time="905", dep_delay="5", arr_time="1130",
                arr_delay="-3", carrier="AS", tailnum="N123AB", flight="0123", origin="PDX",
                dest="SEA", air_time="120", distance="1000", hour="9", minute="5")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in FLIGHTS.fields) for r in rows],
                                 FLIGHTS)


def test_flight_imputations(spark):
    rows = [
        dict(dep_time="NA", hour="9", minute="5"),                       # rebuilt from schedule
        dict(dep_time="2330", arr_time="NA", air_time="45"),             # wraps past midnight
        dict(dep_time="2400", arr_time=None, air_time="45"),             # invalid clock: no arrival
        dict(hour="24", minute="0", day="5"),                            # midnight, same date
        dict(month="2", day="30"),                                       # impossible date
        dict(dep_delay="NA", arr_delay=None),                            # unknown delays become 0
        dict(origin="AAA", dest="BBB", air_time="100"), dict(origin="AAA", dest="BBB", air_time="101"),
        dict(origin="AAA", dest="BBB", air_time="NA", distance="100"),   # route mean wins: 101
        dict(origin=None, dest="CCC", air_time="50"), dict(origin=None, dest="CCC", air_time=None,
                                                          distance="2000"),  # projection wins: 220
        dict(origin="CCC", dest=None, air_time=None, distance="49"),     # no route mean: 24
    ]
    out = clean_flights(_flights(spark, rows)).collect()
    assert out[0].dep_time == "0905"
    assert out[1].arr_time == "0015"
    assert out[2].arr_time is None
    assert out[3].dep_datetime == dt.datetime(2021, 3, 5, 0, 0)
    assert out[4].dep_datetime is None and out[4].dep_season == "WINTER"
    assert (out[5].dep_delay, out[5].arr_delay, out[5].dep_delay_category) == (0, 0, "INTIME")
    assert out[8].air_time_expected == 101 and out[8].air_time == 101
    assert out[10].air_time == 220 and out[10].air_time_expected == 50
    assert out[11].air_time == 24 and out[11].air_time_expected is None
    assert out[11].haul_duration == "SHORT-HAUL"


@pytest.mark.parametrize("month,day,hour,minute,season", [
    ("3", "20", "15", "32", "WINTER"), ("3", "20", "15", "33", "SPRING"), ("6", "21", "10", "14", "SPRING"),
    ("6", "21", "10", "15", "SUMMER"), ("9", "23", "2", "4", "SUMMER"), ("9", "23", "2", "5", "FALL"),
    ("12", "21", "21", "48", "FALL"), ("12", "21", "21", "49", "WINTER"), ("1", "1", "0", "0", "WINTER"),
])
def test_flight_season(spark, month, day, hour, minute, season):
    row = dict(month=month, day=day, hour=hour, minute=minute)
    assert clean_flights(_flights(spark, [row])).first().dep_season == season


@pytest.mark.parametrize("air,haul", [("19", None), ("20", "SHORT-HAUL"), ("179", "SHORT-HAUL"),
                                      ("180", "MEDIUM-HAUL"), ("359", "MEDIUM-HAUL"), ("360", "LONG-HAUL")])
def test_flight_haul(spark, air, haul):
    assert clean_flights(_flights(spark, [dict(air_time=air)])).first().haul_duration == haul


@pytest.mark.parametrize("delay,category", [("-1", "ANTECIPATED"), ("0", "INTIME"), ("1", "MINOR"),
                                            ("59", "MINOR"), ("60", "MAJOR")])
def test_flight_delay_category(spark, delay, category):
    assert clean_flights(_flights(spark, [dict(dep_delay=delay)])).first().dep_delay_category == category


@pytest.mark.parametrize("kw,text", [
    (dict(), "2021-03-04 09:05:00"), (dict(month="13"), "2021-13-04 09:05:00"),
    (dict(hour="24"), "2021-03-04 24:05:00"), (dict(year="12345"), "12345-03-04 09:05:00"),
    (dict(day=" 7 "), "2021-03-07 09:05:00"), (dict(minute=""), None), (dict(hour=None), None),
])
def test_departure_text(spark, kw, text):
    assert flight_departure_text(_flights(spark, [kw])).first().dep_datetime_text == text


def _lines(spark, rows):
    base = dict(InvoiceNo="500001", StockCode="10001", Description="ITEM", Quantity="6",
                InvoiceDate="3/4/2015 7:05", UnitPrice="2,55", CustomerID="12345", Country="France")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in RETAIL.fields) for r in rows],
                                 RETAIL)


def test_retail_cleaning(spark):
    rows = [dict(), dict(Quantity="-6"), dict(UnitPrice="0,07", Quantity="100"),
            dict(UnitPrice="-3,50", Quantity="2"), dict(InvoiceDate="unknown"),
            dict(InvoiceDate="2022-03-04 10:15"), dict(InvoiceDate="30/2/2022 10:15"),
            dict(InvoiceNo="c500002"), dict(StockCode="gift_0001_20"), dict(Quantity="1,5"),
            dict(UnitPrice="2.55"), dict(Quantity=" 7 ")]
    out = clean_retail(_lines(spark, rows)).collect()
    assert out[0].InvoiceDate == dt.datetime(2015, 4, 3, 7, 5) and out[0].Sale == 16
    assert out[1].Sale == 16 and out[1].Quantity == -6
    assert out[2].Sale == 7 and out[2].UnitPrice == Decimal("0.0700")
    assert out[3].UnitPrice == Decimal("0") and out[3].Sale == 0
    assert out[4].InvoiceDate is None and out[5].InvoiceDate is None and out[6].InvoiceDate is None
    assert out[7].InvoiceNo == "C500002" and out[8].StockCode == "gift_0001"
    assert out[9].Quantity is None and out[9].Sale is None
    assert out[10].UnitPrice == Decimal("2.5500") and out[11].Quantity == 7


def test_communities_prepare(spark):
    names = [f.name for f in COMMUNITIES.fields]
    row = {n: "0.5" for n in names}
    row.update(state="12", county="?", community=" 7", communityname=" Town ", fold="3",
               population="1.5", householdsize="?", racepctblack="0.", racePctWhite=".25",
               racePctAsian="abc", racePctHisp=" 0.19 ", ViolentCrimesPerPop="")
    out = prepare_communities(spark.createDataFrame([tuple(row[n] for n in names)], COMMUNITIES)).first()
    assert out.county is None and out.community == " 7" and out.communityname == " Town "
    assert (out.population, out.householdsize, out.racepctblack, out.racePctWhite) == (1.5, None, 0.0, 0.25)
    assert out.racePctAsian is None and out.racePctHisp == 0.19 and out.ViolentCrimesPerPop is None


def test_census_prepare_and_age(spark):
    row = (-1, " Private", 100, " Bachelors", 13, " Never-married", " ?", " Own-child", " White",
           " Male", 0, 0, 40, " United-States", " >50K.")
    df = spark.createDataFrame([row, (None,) + row[1:], (35,) + row[1:]], CENSUS)
    prepared = prepare_census(df)
    first = prepared.first()
    assert (first.workclass, first.occupation, first.income, first.age) == ("Private", "?", ">50K.", -1)
    ages = [r.age for r in repair_age(prepared).collect()]
    assert ages == [0, None, 35]
