"""Strict conversions from text to numbers and flags.

Spark's built-in casts are too lenient for raw input: they read ``1d`` as a number, ``NaN`` as a
price and ``yes`` as true. These return null (0 for flags) instead, regardless of ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a decimal point, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_flag(text: Column) -> Column:
    """Return 1 for the exact string ``True`` and 0 for anything else, including null."""
    return text.eqNullSafe("True").cast("bigint")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def is_whole(number: Column) -> Column:
    """Return whether a finite double has no fractional part."""
    return number == rint(number)
