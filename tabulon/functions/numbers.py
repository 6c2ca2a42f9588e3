"""Guarded number parsing. Text is cast only after it matches a plain decimal or exponent form,
so forms such as '12d', '0x1p3', 'inf' or '1_000' never parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.text import ANY_WHITESPACE, col_, strip_ws

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number_text(c) -> Column:
    return F.coalesce(col_(c).rlike(NUMBER_PATTERN), F.lit(False))


def total_text(c) -> Column:
    """Total-cost text as the cost gate reads it: every comma removed, then trimmed."""
    return strip_ws(F.regexp_replace(col_(c), ",", ""))


def parse_decimal(c, scale: int, precision: int = 38) -> Column:
    """Exact decimal of number-shaped text, rounded half-up to ``scale`` places; else null."""
    t = col_(c)
    return F.when(is_number_text(t), t.try_cast(f"decimal({precision},{scale})"))


def parse_double(c) -> Column:
    t = col_(c)
    return F.when(is_number_text(t), t.try_cast("double"))


def numeric_cell(c) -> Column:
    """True when a cell holds a number once all whitespace and commas are removed."""
    return is_number_text(F.regexp_replace(col_(c), ANY_WHITESPACE + "|,", ""))


