"""Column expressions: text tests and parses, rule chains, clock math, exact rounding."""

from vigil.functions.classify import any_token, bucket, keyword_class
from vigil.functions.clock import clock_minutes, is_valid_clock, minutes_to_clock
from vigil.functions.numeric import ceil_ratio, floor_div, int_div, round_half_up_ratio
from vigil.functions.rules import Flag, Rule, first_failing
from vigil.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NEGATIVE_OR_PLAIN_INTEGER_PATTERN,
    NUMBER_PATTERN,
    has_digit,
    has_letter,
    is_blank,
    is_integer_text,
    is_null_or_empty,
    is_number_text,
    lpad_keep,
    to_decimal,
    to_double,
    to_int,
    trimmed,
)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "NEGATIVE_OR_PLAIN_INTEGER_PATTERN", "NUMBER_PATTERN",
    "Flag", "Rule", "any_token", "bucket", "ceil_ratio", "clock_minutes", "first_failing",
    "floor_div", "has_digit", "has_letter", "int_div", "is_blank",
    "is_integer_text", "is_null_or_empty", "is_number_text", "is_valid_clock", "keyword_class",
    "lpad_keep", "minutes_to_clock", "round_half_up_ratio", "to_decimal",
    "to_double", "to_int", "trimmed",
]
