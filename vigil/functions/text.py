"""Column expressions for reading raw text cells.

Raw tables arrive as text, exactly as a CSV reader hands them over. These
helpers decide whether a cell is missing, whether it spells a number, and turn
it into a typed value without ever raising: every parse is guarded by an
anchored pattern and done with ``try_cast``, so ANSI mode can stay on.

All patterns are anchored with ``^`` and ``\\z`` (end of input), because Java's
``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored patterns for text that spells a number, tested after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NEGATIVE_OR_PLAIN_INTEGER_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces (only spaces, as SQL ``trim`` does)."""
    return F.trim(col_of(c))


def is_null_or_empty(c: str | Column) -> Column:
    """True for NULL or the empty string, without trimming."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: str | Column, tokens: tuple[str, ...] = ("NA",)) -> Column:
    """True for NULL, or text that is empty or one of ``tokens`` after trimming."""
    c = col_of(c)
    t = F.trim(c)
    return c.isNull() | t.isin("", *tokens)


def matches(c: str | Column, pattern: str) -> Column:
    """Anchored regular-expression test; NULL stays NULL."""
    return col_of(c).rlike(pattern)


def is_integer_text(c: str | Column, pattern: str = INTEGER_PATTERN) -> Column:
    return F.coalesce(matches(trimmed(c), pattern), F.lit(False))


def is_number_text(c: str | Column, pattern: str = NUMBER_PATTERN) -> Column:
    return F.coalesce(matches(trimmed(c), pattern), F.lit(False))


def _typed(c: str | Column, pattern: str, type_name: str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(pattern), t.try_cast(type_name))


def to_int(c: str | Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Integer value of integer text (after trimming), else NULL (also on overflow)."""
    return _typed(c, pattern, "int")


def to_double(c: str | Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Double value of number text (after trimming), else NULL."""
    return _typed(c, pattern, "double")


def to_decimal(c: str | Column, precision: int = 18, scale: int = 4,
               pattern: str = DECIMAL_PATTERN) -> Column:
    return _typed(c, pattern, f"decimal({precision},{scale})")


def has_letter(c: str | Column) -> Column:
    return col_of(c).rlike("[A-Za-z]")


def has_digit(c: str | Column) -> Column:
    return col_of(c).rlike("[0-9]")


def lpad_keep(c: str | Column, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width``; text already as wide or wider is kept whole.

    SQL ``lpad`` truncates longer input, which would silently change data.
    """
    c = col_of(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, pad))
