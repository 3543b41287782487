"""Time series calculations for each country and indicator.

A panel has one row per series and year, so the number of years bounds the size of every window
partition in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelbook.functions.numeric import change, percent_change
from panelbook.functions.panel import latest_year
from panelbook.schemas import OBSERVATION_KEY, SERIES_KEY


def series_window(series_key: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by year."""
    return Window.partitionBy(*series_key).orderBy("year")


def previous_year_value(column: str, series_key: Sequence[str] = SERIES_KEY) -> Column:
    """Return ``column`` for the previous calendar year, or null if the series lacks that year."""
    window = series_window(series_key)
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
    )


def with_previous_observation(
    df: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the previous observation, skipping gaps, and the absolute and percent change from it."""
    lagged_df = df.withColumns(
        {
            f"prev_{name}": F.lag(name).over(series_window(series_key))
            for name in ("year", "value")
        }
    )
    old, new = F.col("prev_value"), F.col("value")
    return lagged_df.withColumns(
        {"delta": change(old, new), "delta_pct": percent_change(old, new)}
    )


def changes(df: DataFrame, span: int = 5) -> DataFrame:
    """Compute the change from the previous observation and from exactly ``span`` years earlier."""
    base_value = F.max("value").over(series_window().rangeBetween(-span, -span))
    with_base_df = df.select(*OBSERVATION_KEY, "value", base_value.alias("base"))
    span_change_pct = percent_change(F.col("base"), F.col("value"))
    return (
        with_previous_observation(with_base_df)
        .withColumn(f"change_{span}y_pct", span_change_pct)
        .drop("base")
    )


def summarize_coverage(df: DataFrame) -> DataFrame:
    """Return each series' year range, latest value, lag behind the panel's latest year and gaps."""
    gap_length = F.try_subtract(F.col("year"), F.lag("year").over(series_window())) - 1
    coverage_df = (
        df.select(
            *OBSERVATION_KEY, "value", F.coalesce(gap_length, F.lit(0)).alias("skipped")
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max_by("value", "year").alias("latest_value"),
            F.count("*").alias("observed_years"),
            F.count_if(F.col("skipped") > 0).alias("gaps"),
            F.max("skipped").alias("longest_gap"),
        )
    )
    return coverage_df.select(
        *SERIES_KEY,
        "first_year",
        "last_year",
        "latest_value",
        F.try_subtract(latest_year(df), F.col("last_year")).alias("years_behind"),
        "observed_years",
        "gaps",
        "longest_gap",
    )


def interpolate_gaps(df: DataFrame) -> DataFrame:
    """Fill missing years within each series by linear interpolation. Values must be finite."""
    observation = F.struct("year", "value")
    segments_df = df.select(
        *SERIES_KEY,
        observation.alias("start"),
        F.lead(observation).over(series_window()).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    years = F.sequence(start["year"], F.greatest(end["year"] - 1, start["year"]))
    is_filled = F.col("year") > start["year"]
    fraction = (F.col("year") - start["year"]) / (end["year"] - start["year"])
    interpolated_value = start["value"] + (end["value"] - start["value"]) * fraction
    return segments_df.withColumn("year", F.explode(years)).select(
        *OBSERVATION_KEY,
        F.when(is_filled, interpolated_value).otherwise(start["value"]).alias("value"),
        is_filled.alias("is_filled"),
    )
