"""Retail, communities and census reports over a few made-up raw rows, with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from vigil.plans.census import core as census
from vigil.plans.communities import core as communities
from vigil.plans.retail import core as retail

# A line and its repeat, a cancelled one, a voucher, a free sample, a manual return, a line without most cells.
LINES = [
    ("500001", "11111", "MUG", "3", "1/2/2022 9:05", "2,50", "10001", "France"),
    ("500001", "11111", "MUG", "3", "1/2/2022 9:05", "2,50", "10001", "France"),
    ("c500002", "11111", "MUG", "-1", "2/2/2022 10:00", "2,50", "10001", "France"),
    ("500003", "gift_0001_20", "VOUCHER", "2", "3/3/2022 9:59", "16,67", None, "Spain"),
    ("500003", "S", "SAMPLES", "5", "3/3/2022 9:59", "0,00", None, "Spain"),
    ("500004", "M", "MANUAL", "-2", "4/3/2022 12:00", "1,00", "10002", "France"),
    (None, "22222", "CUP", None, "unknown", "4,00", "10001", None),
    ("C500005", "gift_0001_20", "VOUCHER", "-1", "4/3/2022 12:30", "16,67", None, "Spain"),
]
RETAIL = {
    "gift_units": [("gift_0001", 2)],
    "gift_units_by_month": [("gift_0001", 3, 2)],
    "sample_units": [("S", 5)],
    "best_selling_products": [("11111", 5), ("S", 5), ("gift_0001", 1), ("M", -2), ("22222", None)],
    "best_seller_per_month": [(2, "11111", 5), (3, "S", 5), (None, "22222", None)],
    "top_earner_per_month": [(2, "11111", 19), (3, "gift_0001", 51), (None, "22222", None)],
    "sales_by_hour": [(9, 50), (12, 19), (10, 3), (None, None)],
    "sales_by_month": [(3, 53), (2, 19), (None, None)],
    "sale_lines_by_country": [("France", 4), ("Spain", 3), (None, 0)],
    "manual_returns_by_country": [("France", 1)],
    "invoices_by_top_price": [("500003", Decimal("16.67")), ("500001", Decimal("2.5")), ("500004", Decimal(1))],
    "invoices_by_line_count": [("500001", 2), ("500003", 2), ("500004", 1)],
    "most_frequent_customers": [("10001", 2), ("10002", 1)],
    "monthly_sales": [(2022, 2, 3, 19), (2022, 3, 4, 53), (None, None, 1, None)],
    "customer_recency": [("10001", 31, 1, 16), ("10002", 0, 1, 2)],
    "match_cancellations": [
        ("C500002", "11111", "10001", datetime(2022, 2, 2, 10), -1, "500001", datetime(2022, 2, 1, 9, 5)),
        ("C500005", "gift_0001", None, datetime(2022, 3, 4, 12, 30), -1, None, None)],
    "bought_together": [("S", "gift_0001", 1, 1.0, 1.0, 2.0)],
}
RANKED = {"best_selling_products", "sales_by_hour", "sales_by_month", "sale_lines_by_country", "invoices_by_top_price",
          "invoices_by_line_count", "most_frequent_customers"}


def _lines(spark):
    columns = "InvoiceNo StockCode Description Quantity InvoiceDate UnitPrice CustomerID Country".split()
    return spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in columns))


@pytest.mark.parametrize("name", RETAIL)
def test_retail_report(spark, name):
    found = [tuple(r) for r in getattr(retail, name)(retail.clean_retail(_lines(spark))).collect()]
    if name in RANKED:
        assert found == RETAIL[name]
    assert sorted(found, key=str) == sorted(RETAIL[name], key=str)


def test_gift_units_net_of_returns(spark):
    assert [tuple(r) for r in retail.gift_units_net(_lines(spark)).collect()] == [(1,)]


# Two communities share a name; one row has no name.
PLACES = [
    ("1", "Ada", "0.2", "0.1", "0.1", "0.1", "0.5", "0.5", "0.1", "?"),
    ("2", "Ada", "0.9", "0.05", "?", "0.3", "?", "?", "?", "?"),
    ("2", "Bell", "0.9", "0.7", "0.3", "0.3", "0.1", "0.2", "0.3", "0.4"),
    ("2", "?", "?", "?", "0.2", "?", "?", "0.", "?", "?"),
]


def _places(spark):
    columns = ["state", "communityname", "pctWWage", "perCapInc", "PolicOperBudg", communities.TARGET, *communities.SHARE_COLUMNS]
    return communities.prepare_communities(spark.createDataFrame(PLACES, ", ".join(f"{c} string" for c in columns)))


def test_community_reports(spark):
    places = _places(spark)
    assert [tuple(r) for r in communities.top_by_max(places, communities.TARGET).collect()] == [
        ("Ada", 0.3), ("Bell", 0.3), (None, None)]
    assert [tuple(r) for r in communities.top_wage_share(places).collect()] == [
        ("Ada", 0.9, 0.1), ("Bell", 0.9, 0.7), (None, None, None)]
    assert [tuple(r) for r in communities.top_crime_largest_group(places).collect()] == [
        ("Ada", 0.3, None), ("Bell", 0.3, "racePctHisp"), ("Ada", 0.1, "racepctblack"), (None, None, "racePctWhite")]
    missing = {(r.measure, r.state): (r.n_rows, r.n_missing) for r in communities.missing_profile(places).collect()}
    assert missing["PolicOperBudg", "1"] == (1, 0) and missing["PolicOperBudg", "2"] == (3, 1)


def test_correlation_over_complete_pairs_and_with_zeros(spark):
    found = communities.correlation(_places(spark), communities.TARGET, "PolicOperBudg").first()
    assert tuple(found) == pytest.approx((1, 2, -0.005 / (0.0675 * 0.05) ** 0.5))


def test_census_reports(spark):
    rows = [(" Private", " White", " Male", 40, " >50K"), (" Private", " White", " Male", 41, " >50K."),
            (" Private", " Black", " Female", 10, " >50K"), (" ?", " White", None, None, " <=50K"),
            (None, None, " Female", None, " >50K"), (" ?", " White", " Male", 40, None)]
    people = census.prepare_census(spark.createDataFrame(
        rows, "workclass string, race string, sex string, hours_per_week int, income string"))
    assert [tuple(r) for r in census.high_earners_by_workclass(people).collect()] == [("Private", 2), (None, 1)]
    assert [tuple(r) for r in census.weekly_hours_by_race(people).collect()] == [("White", 41), ("Black", 10), (None, None)]
    shares = {r.sex: (r.n, float(r.share)) for r in census.population_share_by_sex(people).collect()}
    assert shares == {"Male": (3, 0.5), "Female": (2, 0.33), None: (1, 0.17)}
