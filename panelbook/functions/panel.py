"""Column expressions for filtering and aggregating panel data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_indicator(*codes: str) -> Column:
    """Return true if the row's indicator code is one of ``codes``."""
    return F.col("indicator_code").isin(*codes)


def value_where(condition: Column) -> Column:
    """Aggregate a group to the value of its single row matching ``condition``, or null if none."""
    return F.max(F.when(condition, F.col("value")))


def indicator_value(indicator: str) -> Column:
    """Aggregate a country-year group to the value of ``indicator``, or null if it is missing."""
    return value_where(is_indicator(indicator))


def latest_year(df: DataFrame) -> Column:
    """Return the latest year in ``df`` as a scalar subquery."""
    return df.agg(F.max("year")).scalar()
