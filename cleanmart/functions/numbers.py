"""Parse numeric strings. Invalid input becomes null and never raises, even in ANSI mode.

A numeric string has an optional sign, ASCII digits with at most one decimal point, and an optional
exponent, surrounded only by ASCII whitespace. Every cast is guarded by a regex, because Spark's
own casts are more permissive (``4d``, ``inf``) and are slow on invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.values import ColumnOrName, as_column

_NUMERAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_INTEGER = r"^\d{1,18}+(?:\.0*+)?\z"
_ZERO = r"^[^1-9eE]*+(?:[eE]|\z)"
# More significant digits than any 64-bit integer has.
_OVER_19_DIGITS = r"^[^1-9eE]*+(?:\d\.?){19}[0.]*+[1-9]"


def coerce_number(column: ColumnOrName) -> Column:
    """Parse a numeric string as a finite double, or return null."""
    text = as_column(column)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMERAL) & (F.abs(value) < float("inf")), value)


def coerce_integer(column: ColumnOrName) -> Column:
    """Parse a numeric string as an exact 64-bit integer, or return null.

    ``42.00``, ``0042`` and ``4.2e1`` all parse to 42. There is no rounding or floating-point
    precision loss.
    """
    text = as_column(column)
    decimal_value = text.try_cast("decimal(38,19)")
    in_range = F.abs(text.try_cast("double")).between(1, 1e19) & ~text.rlike(
        _OVER_19_DIGITS
    )
    return (
        F.when(
            text.rlike(_PLAIN_INTEGER),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_NUMERAL), None)
        .when(text.rlike(_ZERO), 0)
        .when(in_range & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def coerce_decimal(column: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Parse a numeric string as a decimal, rounding half away from zero. Overflow returns null."""
    text = as_column(column)
    data_type = f"decimal({precision},{scale})"
    # Check the magnitude as a double first: rescaling extreme exponents exactly would take hours.
    magnitude = F.abs(coerce_number(text))
    return F.when(magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(data_type)).when(
        magnitude <= 10.0 ** (precision - scale), text.try_cast(data_type)
    )
