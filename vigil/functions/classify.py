"""Keyword classes and numeric buckets as single ``CASE`` expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.text import col_of


def keyword_class(c: str | Column, classes: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Label of the first class having a keyword contained in ``c`` (case-sensitive), else NULL."""
    c = col_of(c)
    expr = None
    for label, words in classes:
        hit = None
        for w in words:
            test = c.contains(w)
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def bucket(c: str | Column, bounds: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """Label of the first (label, low, high) band holding ``c``; bounds inclusive, None open."""
    c = col_of(c)
    expr = None
    for label, low, high in bounds:
        test = None
        if low is not None:
            test = c >= low
        if high is not None:
            t2 = c <= high
            test = t2 if test is None else (test & t2)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def any_token(c: str | Column, tokens: Sequence[str], sep: str = " ") -> Column:
    """True when a ``sep``-separated word of ``c`` equals one of ``tokens``; False for NULL."""
    words = F.split(col_of(c), re.escape(sep))
    return F.coalesce(F.arrays_overlap(words, F.array(*[F.lit(t) for t in tokens])), F.lit(False))
