"""Exact integer arithmetic for means and rounding.

Means of integer measures are reported as a ceiling or rounded half up to a
fixed number of places. Doing that on a floating-point average can land on the
wrong side of a boundary, so these helpers work on the integer sum and count
and use only integral division (SQL ``div``, which truncates toward zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.text import col_of


def int_div(a: Column, b: Column) -> Column:
    """SQL integral division ``a div b`` (truncates toward zero)."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def _as_long(v: str | Column | int) -> Column:
    return F.lit(v).cast("bigint") if isinstance(v, int) else col_of(v).cast("bigint")


def floor_div(a: str | Column | int, b: str | Column | int) -> Column:
    """floor(a / b), exact for any integer ``a``; NULL unless the divisor is positive."""
    a, b = _as_long(a), _as_long(b)
    return F.when(b > 0, int_div(a - F.pmod(a, b), b))


def ceil_ratio(total: str | Column, count: str | Column) -> Column:
    """ceil(total / count) computed exactly; NULL when count is 0 or NULL."""
    s, c = _as_long(total), _as_long(count)
    return F.when(c > 0, -floor_div(-s, c))


def round_half_up_ratio(total: str | Column, count: str | Column, digits: int = 2) -> Column:
    """total / count rounded half away from zero to ``digits`` places, exactly.

    round(q) = floor((2 * 10^d * |s| + c) / (2c)) / 10^d, carrying the sign of s.
    """
    s, c = _as_long(total), _as_long(count)
    scale = 10 ** digits
    q = int_div(F.abs(s) * (2 * scale) + c, c * 2)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(c > 0, signed.cast("double") / F.lit(float(scale)))
