"""Strict text-to-number conversions.

Raw extracts are read as text and typed in silver.  Each function accepts only
text of the stated form and returns NULL for anything else, so a bad value never
aborts a load under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.util import as_col

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Digits with an optional sign, as ``type_name``; out-of-range gives NULL."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def whole_number_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Digits, optionally with a zero fraction such as ``12.0``, as an integer.

    A fraction that is not zero gives NULL.
    """
    c = as_col(c)
    d = c.try_cast("decimal(38,6)")
    whole = c.rlike(DECIMAL_TEXT) & (d == F.floor(d))
    return F.when(whole, d.try_cast(type_name))


def number_text(c: Column | str, type_name: str = "double") -> Column:
    """A decimal number (optional exponent) as ``type_name``."""
    c = as_col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(type_name))


def scaled_decimal_text(c: Column | str, factor: int, type_name: str = "int") -> Column:
    """Decimal text times ``factor``, computed exactly and rounded half up.

    '4.1' scaled by 1000 gives 4100; floating point would give 4099.
    """
    c = as_col(c)
    d = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(30,8)"))
    return F.round(d * F.lit(factor), 0).try_cast(type_name)


def flag_text(c: Column | str, true_value: str = "1", false_value: str = "0") -> Column:
    """'1' to true, '0' to false, anything else to NULL."""
    c = as_col(c)
    return F.when(c == true_value, F.lit(True)).when(c == false_value, F.lit(False))


def round_half_up(c: Column | str, places: int, type_name: str = "double") -> Column:
    """Round half up via DECIMAL so that binary fractions do not tip the result."""
    return F.round(as_col(c).try_cast("decimal(38,12)"), places).cast(type_name)
