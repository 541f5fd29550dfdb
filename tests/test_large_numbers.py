"""Single extreme values, made up for these tests, give a value or NULL and never stop a job."""

from __future__ import annotations

from vigil.plans.aviation.cleaning import clean_flights, clean_planes
from vigil.plans.retail.core import clean_retail
from vigil.sources.schemas import RAW_SCHEMAS


def _row(spark, table, **cells):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(cells.get(n) for n in schema.names)], schema)


def test_flights(spark):
    for cells in ({"distance": "2147483600"}, {"air_time": "2147483600", "dep_time": "1200"}):
        row = clean_flights(_row(spark, "flights", **cells)).first()
        assert row.distance == 2147483600 or row.arr_time == "1320"


def test_planes(spark):
    assert clean_planes(_row(spark, "planes", seats="99999999")).first().speed == 277777775
    assert clean_planes(_row(spark, "planes", seats="2147483647")).first().speed is None
    assert clean_planes(_row(spark, "planes", year="-2147483000")).first().age is None


def test_retail(spark):
    assert clean_retail(_row(spark, "retail", Quantity="-2147483648", UnitPrice="1")).first().Sale == 2147483648
    assert clean_retail(_row(spark, "retail", Quantity="2000000000", UnitPrice="99999999999")).first().Sale is None
