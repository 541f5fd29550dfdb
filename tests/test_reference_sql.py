"""Every job with reference SQL gives the same rows as DuckDB running that SQL.

Rows are compared as multisets, floats to 9 places; for reports whose order
is part of the answer the order is compared too.
"""

from __future__ import annotations

import decimal
import math
import os

import pytest

from raw_tables import data_root, duckdb_over
from vigil.plans.aviation import jobs as aviation
from vigil.plans.census import jobs as census
from vigil.plans.communities import jobs as communities
from vigil.plans.retail import jobs as retail
from vigil.reference_sql import reference_sql

MODULES = (aviation, retail, communities, census)
SQL = reference_sql()

# Reports whose row order is part of the answer.
ORDERED = {
    "largest_altitude_drop", "busiest_destinations", "destinations_by_seats", "longest_routes_from",
    "busiest_destination_months", "most_flown_models", "top_model_destinations",
    "mean_engines_by_haul", "top_season_destinations", "top_delay_category_routes",
    "most_missing_flags", "most_malformed_flags", "most_out_of_range_flags", "best_selling_products",
    "sales_by_hour", "sales_by_month", "sale_lines_by_country", "manual_returns_by_country",
    "invoices_by_top_price", "invoices_by_line_count", "most_frequent_customers",
    "top_police_budget", "top_violent_crime", "top_population", "top_black_population_share",
    "top_youth_share", "top_wage_share", "top_crime_largest_group", "high_earners_by_workclass",
    "weekly_hours_by_race", "gift_units_by_month",
}


def _job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == m.__name__:
            return fn
    return None


JOBS = sorted(n for n in SQL if _job(n) is not None)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, scale):
    base = os.path.join(data_root(), scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    con = duckdb_over(base)
    df = _job(name)(spark, base)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(SQL[name])
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
