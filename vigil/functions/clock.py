"""Local clock times written as ``HMM`` or ``HHMM`` text.

Flight times are wall-clock text without a zone. Arithmetic happens on the
minute of the day so that adding a flight's duration wraps past midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.text import col_of

# Hour 0-23 in one or two digits, then minute 00-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3])[0-5][0-9]\z"


def clock_minutes(c: str | Column) -> Column:
    """Minute of the day for valid ``HMM``/``HHMM`` text (hour 0-23, minute 0-59), else NULL."""
    t = F.trim(col_of(c))
    n = t.try_cast("int")
    return F.when(t.rlike(CLOCK_PATTERN), (n - F.floor(n / 100) * 40).cast("int"))


def is_valid_clock(c: str | Column) -> Column:
    return F.coalesce(F.trim(col_of(c)).rlike(CLOCK_PATTERN), F.lit(False))


def minutes_to_clock(m: Column) -> Column:
    """Minute count to ``HHmm`` text, wrapping modulo 24 hours."""
    day = F.pmod(m.cast("bigint"), F.lit(1440))
    hh = F.lpad(F.floor(day / 60).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(day, F.lit(60)).cast("string"), 2, "0")
    return F.when(m.isNotNull(), F.concat(hh, mm))
