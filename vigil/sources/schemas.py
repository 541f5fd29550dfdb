"""Declared schemas of the raw input tables, in file column order.

Aviation, retail and communities tables are all text, as a CSV reader hands
them over. Census carries its numbers as integers.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


AIRPORTS = _text("faa", "name", "lat", "lon", "alt", "tz", "dst")

PLANES = _text("tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed",
               "engine")

FLIGHTS = _text("year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay",
                "carrier", "tailnum", "flight", "origin", "dest", "air_time", "distance",
                "hour", "minute")

RETAIL = _text("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
               "CustomerID", "Country")

# Identifying columns first, then the measures kept for reporting; the last is the target.
COMMUNITY_IDS = ("state", "county", "community", "communityname", "fold")
COMMUNITY_MEASURES = (
    "population", "householdsize", "racepctblack", "racePctWhite", "racePctAsian", "racePctHisp",
    "agePct12t21", "agePct12t29", "agePct65up", "pctUrban", "medIncome", "pctWWage", "medFamInc",
    "perCapInc", "PctUnemployed", "PctPolicWhite", "PolicOperBudg", "PolicPerPop",
    "LemasPctOfficDrugUn", "ViolentCrimesPerPop",
)
COMMUNITIES = _text(*COMMUNITY_IDS, *COMMUNITY_MEASURES)

CENSUS = StructType([
    StructField("age", IntegerType(), True),
    StructField("workclass", StringType(), True),
    StructField("fnlwgt", IntegerType(), True),
    StructField("education", StringType(), True),
    StructField("education_num", IntegerType(), True),
    StructField("marital_status", StringType(), True),
    StructField("occupation", StringType(), True),
    StructField("relationship", StringType(), True),
    StructField("race", StringType(), True),
    StructField("sex", StringType(), True),
    StructField("capital_gain", IntegerType(), True),
    StructField("capital_loss", IntegerType(), True),
    StructField("hours_per_week", IntegerType(), True),
    StructField("native_country", StringType(), True),
    StructField("income", StringType(), True),
])

POPULATION_CONTROLS = StructType([
    StructField("category", StringType(), True),
    StructField("margin", StringType(), True),
    StructField("age_from", IntegerType(), True),
    StructField("age_to", IntegerType(), True),
    StructField("population", LongType(), True),
])

RAW_SCHEMAS = {
    "airports": AIRPORTS,
    "planes": PLANES,
    "flights": FLIGHTS,
    "retail": RETAIL,
    "communities": COMMUNITIES,
    "census": CENSUS,
    "population_controls": POPULATION_CONTROLS,
}
