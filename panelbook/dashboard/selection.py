"""Dashboard filter settings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbook.functions.panel import is_indicator
from panelbook.indicators import POPULATION, YearRange


def _matches_filter(column: str, allowed_values: Sequence[str] | None) -> Column:
    return (
        F.col(column).isNotNull()
        if allowed_values is None
        else F.col(column).isin(list(allowed_values))
    )


@dataclass(frozen=True)
class Selection:
    """A user's filter settings. The defaults match the dashboard's initial state.

    ``regions`` and ``incomes`` hold display labels. For both, ``None`` matches any value and an
    empty list matches nothing. Rows with a null region or income group never match. An empty
    ``countries`` list matches all countries. If ``indicator`` is ``None``, it is resolved by
    :func:`panelbook.dashboard.options.apply_selection_defaults`.
    """

    indicator: str | None = POPULATION
    years: YearRange | None = None
    regions: Sequence[str] | None = None
    incomes: Sequence[str] | None = None
    countries: Sequence[str] = ()

    def in_groups(self) -> Column:
        """Return a predicate for rows that match both the region and income group filters."""
        return _matches_filter("region_de", self.regions) & _matches_filter(
            "income_level_de", self.incomes
        )

    def in_scope(self) -> Column:
        """Return a predicate for rows that match all filters."""
        condition = is_indicator(self.indicator) & self.in_groups()
        if self.years is not None:
            condition &= F.col("year").between(*self.years)
        if self.countries:
            condition &= _matches_filter("country_code", self.countries)
        return condition

    def for_all_countries(self) -> "Selection":
        """Return a copy of this selection without the country filter."""
        return replace(self, countries=())


DEFAULT_SELECTION = Selection()
EMPTY_SELECTION = Selection(indicator=None)
