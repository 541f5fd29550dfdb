"""Ordered quality rules compiled into a single ``CASE`` expression.

A quality flag holds the code of the first rule that fails, or NULL when every
rule passes. Rules are plain ``(code, predicate)`` pairs, so a domain's rule
set is data and the same builder serves every table. A predicate that
evaluates to NULL counts as "not failed", exactly like ``CASE WHEN``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failing(rules: Sequence[Rule], otherwise: str | None = None) -> Column:
    """Code of the first rule whose predicate is true, else ``otherwise``."""
    if not rules:
        return F.lit(otherwise).cast("string")
    code, predicate = rules[0]
    expr = F.when(predicate, F.lit(code))
    for code, predicate in rules[1:]:
        expr = expr.when(predicate, F.lit(code))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return expr.cast("string")


@dataclass(frozen=True)
class Flag:
    """A named flag: output column plus its ordered rules.

    ``source`` names the single input column the flag judges, or is None for a
    flag that reads several columns.
    """

    name: str
    rules: Callable[[], Sequence[Rule]]
    source: str | None = None
    otherwise: str | None = None

    def column(self) -> Column:
        return first_failing(self.rules(), self.otherwise).alias(self.name)
