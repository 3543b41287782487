"""Indicator codes used by the jobs, and the year range that a refresh covers."""

from datetime import date
from typing import NamedTuple

POPULATION = "SP.POP.TOTL"
GDP = "NY.GDP.MKTP.CD"
UNEMPLOYMENT = "SL.UEM.TOTL.ZS"
GDP_PER_CAPITA = "GDP.PER.CAP.CALC"
GDP_PER_CAPITA_NAME = "GDP per capita (calc)"

FETCHED_INDICATORS = (POPULATION, GDP, UNEMPLOYMENT)

FIRST_YEAR = 2000


class YearRange(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int


def reporting_years(run_year: int | None = None) -> YearRange:
    """Return the years with complete data as of ``run_year`` (default: the current year)."""
    return YearRange(FIRST_YEAR, (run_year or date.today().year) - 1)
