"""Boundary cases of the quality rules on small hand-made rows, odd rows included."""

# Every row below is made up for these tests; the malformed values are deliberate.

from __future__ import annotations

import pytest
from vigil.plans.retail.core import flag_retail
from vigil.sources.schemas import AIRPORTS, FLIGHTS, PLANES, RETAIL


def _airport(**kw):
    row = dict(faa="PDX", name="Portland Intl", lat="45.5", lon="-122.6", alt="30", tz="-8", dst="A")
    row.update(kw)
    return tuple(row[f.name] for f in AIRPORTS.fields)


def _plane(**kw):
    row = dict(tailnum="N123AB", year="2001", type="Rotorcraft", manufacturer="BOEING", model="737",
               engines="2", seats="100", speed="100", engine="Turbo-fan")
    row.update(kw)
    return tuple(row[f.name] for f in PLANES.fields)


def _flight(**kw):
    row = dict(year="2014", month="3", day="4", dep_time="905", dep_delay="5", arr_time="1130",
               arr_delay="-3", carrier="AS", tailnum="N123AB", flight="0123", origin="PDX",
               dest="SEA", air_time="120", distance="1000", hour="9", minute="5")
    row.update(kw)
    return tuple(row[f.name] for f in FLIGHTS.fields)


def _line(**kw):
    row = dict(InvoiceNo="500001", StockCode="10001", Description="ITEM", Quantity="6",
               InvoiceDate="3/4/2015 7:05", UnitPrice="2,55", CustomerID="12345", Country="France")
    row.update(kw)
    return tuple(row[f.name] for f in RETAIL.fields)


@pytest.mark.parametrize("kw,flag,code", [
    (dict(), "qa_InvoiceNo", None), (dict(InvoiceNo="C500001"), "qa_InvoiceNo", "A"),
    (dict(InvoiceNo="c500001"), "qa_InvoiceNo", "F"), (dict(InvoiceNo=""), "qa_InvoiceNo", "F"),
    (dict(InvoiceNo=None), "qa_InvoiceNo", "M"), (dict(InvoiceNo="12345A"), "qa_InvoiceNo", "A"),
    (dict(StockCode="1234A"), "qa_StockCode", "A"), (dict(StockCode="POST"), "qa_StockCode", "F"),
    (dict(StockCode=None), "qa_StockCode", "M"),
    (dict(Quantity=""), "qa_Quantity", "M"), (dict(UnitPrice=None), "qa_UnitPrice", "M"),
    (dict(InvoiceDate=""), "qa_InvoiceDate", "M"),
    (dict(CustomerID="A1234"), "qa_CustomerID", "A"), (dict(CustomerID="123"), "qa_CustomerID", "F"),
    (dict(CustomerID=None), "qa_CustomerID", "M"),
    (dict(Country="Zone 9"), "qa_Country", "A"), (dict(Country=""), "qa_Country", "M"),
])
def test_retail_flags(spark, kw, flag, code):
    df = spark.createDataFrame([_line(**kw)], RETAIL)
    assert flag_retail(df).first()[flag] == code
