"""Master records, user flags and deliveries, over made-up rows with answers worked out by hand."""

from __future__ import annotations

import shutil
from datetime import datetime

from vigil.operators.quality import custom_flag
from vigil.plans.aviation.deliveries import route_totals, take_delivery
from vigil.plans.aviation.master import master_records
from vigil.sources.schemas import RAW_SCHEMAS


def flight(spark, *rows):
    """(day, tailnum, air_time, distance) of flights from PDX to SEA at 9:30."""
    names = RAW_SCHEMAS["flights"].fieldNames()
    base = dict(year="2022", month="5", hour="9", minute="30", origin="PDX", dest="SEA", dep_delay="0", arr_delay="0")
    cells = [base | dict(zip(("day", "tailnum", "air_time", "distance"), r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(c.get(n) for n in names) for c in cells], RAW_SCHEMAS["flights"])


def test_deliveries_count_once_and_later_ones_change_earlier_guesses(spark, tmp_path):
    state = str(tmp_path / "state")
    first = flight(spark, ("1", "N1", "30", "100"), ("1", "N1", "NA", "100"), ("2", None, "NA", None))
    assert take_delivery(first, "a", state)
    nine = datetime(2022, 5, 2, 9, 30)
    assert [tuple(r) for r in route_totals(spark, state).collect()] == [("PDX", "SEA", 3, 1, 30, 90, nine)]
    shutil.rmtree(f"{state}/taken")  # as if the first run had been stopped before its end
    assert take_delivery(first, "a", state) and not take_delivery(first, "a", state)
    assert take_delivery(flight(spark, ("1", "N2", "51", "100"), ("1", "N1", "30", "100")), "b", state)
    # the mean is 37 now, and so are both guesses
    assert [tuple(r) for r in route_totals(spark, state).collect()] == [("PDX", "SEA", 5, 2, 37, 111 + 74, nine)]


def test_master_records_settle_each_column_by_itself(spark):
    rows = [("A", "x", "bad", None, "F"), ("A", "y", "ok", None, None), ("A", "y", "bad", None, "F"), ("A", None, "bad", None, "F"),
            ("B", "b", "2", None, None), ("B", "a", "2", None, None), (None, "a", "2", None, None)]
    df = spark.createDataFrame([(*r[:3], r[3], None, r[4]) for r in rows], "k string, name string, v string, qa_k string, qa_name string, qa_v string")
    got = sorted((tuple(r.record), r.n_rows, r.n_conflicts) for r in master_records(df, "k").collect())
    assert got == [(("A", "y", "ok"), 4, 2), (("B", "a", "2"), 2, 1)]


def test_flag_from_any_function(spark):
    df = spark.createDataFrame([("ab", "ba"), ("ab", None), ("ab", "c"), ("ab", "ba")], "`a.b` string, c string")
    got = custom_flag(df, "qa_mirror", ["a.b", "c"], lambda a, c: None if c and a == c[::-1] else "F")
    assert got.columns == ["a.b", "c", "qa_mirror"] and [r.qa_mirror for r in got.collect()] == [None, "F", "F", None]
