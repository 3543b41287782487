"""Display units for the indicators on the dashboard."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbook.functions.numeric import two_decimals
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT


class Unit(NamedTuple):
    """A display unit's label and the divisor that converts raw values to it."""

    label: str
    divisor: float


# Display units for the main indicators. All others fall back to DEFAULT_UNIT.
UNITS = {
    POPULATION: Unit("Millionen", 1e6),
    GDP: Unit("Milliarden US$", 1e9),
    GDP_PER_CAPITA: Unit("Tsd. US$", 1e3),
    UNEMPLOYMENT: Unit("%", 1.0),
}
DEFAULT_UNIT = Unit("Wert", 1.0)


def _unit_field(indicator: Column, field: str) -> Column:
    cases = [
        F.when(indicator == code, getattr(unit, field)) for code, unit in UNITS.items()
    ]
    return F.coalesce(*cases, F.lit(getattr(DEFAULT_UNIT, field)))


def unit_label(indicator: Column) -> Column:
    """Return the label of the indicator's display unit."""
    return _unit_field(indicator, "label")


def unit_divisor(indicator: Column) -> Column:
    """Return the divisor of the indicator's display unit."""
    return _unit_field(indicator, "divisor")


def scaled(value: Column, indicator: Column) -> Column:
    """Convert ``value`` to the indicator's display unit, rounded to two decimals."""
    return two_decimals(value / unit_divisor(indicator))
