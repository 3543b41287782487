"""Number parsing and arithmetic that behave the same with and without ANSI mode.

Missing results are always null. Nothing here returns NaN, which Spark would sort above infinity
and treat as positive.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns only restrict the allowed characters. The cast validates the number format.
_DECIMAL_PATTERN = r"\A[-+.0-9eE ]++\z"
_INTEGER_PATTERN = r"\A[-+0-9 ]++\z"
_INT64_LIMIT = 2.0**63


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_present(value: Column) -> Column:
    """Return true if ``value`` is neither null nor NaN. Infinities count as present."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    A sign, an exponent and surrounding spaces are allowed. A plain cast would also accept ``NaN``,
    ``12d`` and hexadecimal forms.
    """
    parsed = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(parsed), parsed)


def parse_whole(text: Column) -> Column:
    """Parse a whole number (``2020``, ``2020.0``) as a bigint, returning null if it is invalid."""
    parsed = text.try_cast("double")
    is_whole = (
        text.rlike(_DECIMAL_PATTERN)
        & (parsed == F.rint(parsed))
        & (F.abs(parsed) < _INT64_LIMIT)
    )
    exact_integer = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    return exact_integer.when(is_whole, parsed.try_cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the result is undefined.

    A non-zero numerator divided by zero gives infinity with the numerator's sign.
    """
    zero_division_case = F.when(denominator == 0, numerator * math.inf)
    return nan_to_null(
        zero_division_case.otherwise(F.try_divide(numerator, denominator))
    )


def change(old: Column, new: Column) -> Column:
    """Return ``new - old``, or null if the difference is undefined."""
    return nan_to_null(new - old)


def percent_change(old: Column, new: Column) -> Column:
    """Return the change as a percentage of ``old``. Division by zero follows :func:`ratio`."""
    return ratio(new - old, old) * 100


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null for a zero total or undefined result."""
    return nan_to_null(F.try_divide(part, total)) * 100


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range from ``lower`` to ``upper``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_hundredths(value: Column) -> Column:
    """Convert to whole hundredths, rounding half to even, so sums do not depend on row order."""
    return F.rint(value * 100)


def two_decimals(value: Column) -> Column:
    """Round to two decimals in binary floating point, matching NumPy rather than ``bround``."""
    return to_hundredths(value) / 100
