"""Strict numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Rejects nan, inf, commas and
# surrounding whitespace.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Unsigned decimal integer (ASCII digits only).
UNSIGNED_PATTERN = r"^\d+\z"

# Optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def parse_double(text: Column) -> Column:
    """``text`` as a finite double, or null when it is not a decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_unsigned_long(text: Column) -> Column:
    """``text`` as a long when it is an unsigned integer that fits, else null."""
    return F.when(text.rlike(UNSIGNED_PATTERN), text.try_cast("bigint"))


def parse_long(text: Column) -> Column:
    """``text`` as a long when it is a signed integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone; null
    when it lies beyond the calendar."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))
