"""Predicates and formatting helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbook.functions.numeric import two_decimals


def has_content(text: Column) -> Column:
    """Return true if ``text`` is not blank. Tabs and Unicode spaces count as whitespace."""
    return null_to_empty(text).rlike(r"(?U)\S")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def percent_text(percent: Column) -> Column:
    """Format a percentage as a string such as ``12.30%``, preserving nulls."""
    return F.when(percent.isNotNull(), F.format_string("%.2f%%", two_decimals(percent)))
