"""Row-wise enrichment that compares several columns of the same row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_column(cols: Sequence[str]) -> Column:
    """Name of the row's largest column among ``cols``.

    NULLs are skipped, the first listed column wins ties, and the result is
    NULL when every column is NULL. ``greatest`` ignores NULLs, so the first
    column equal to it is the answer.
    """
    values = [F.col(c).cast("double") for c in cols]
    top = F.greatest(*values) if len(values) > 1 else values[0]
    expr = F.when(values[0] == top, F.lit(cols[0]))
    for c, v in zip(cols[1:], values[1:]):
        expr = expr.when(v == top, F.lit(c))
    return expr
