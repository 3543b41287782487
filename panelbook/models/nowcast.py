"""Nowcast a year's GDP from the preceding years."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.panel import is_indicator, latest_year, indicator_value
from panelbook.indicators import GDP, POPULATION
from panelbook.models.linear import fit_linear, deterministic_mean
from panelbook.operators.cleaning import (
    filter_finite_values,
    get_positive_indicator_values,
)
from panelbook.operators.joins import with_group_aggregates
from panelbook.operators.series import series_window, previous_year_value
from panelbook.schemas import COUNTRY_YEAR_KEY
from panelbook.scratch import stage

_COUNTRY_KEY = ["country_code"]
_FEATURES = ("excess", "earlier_excess", "usual_excess", "population_excess")
# Doubling or halving within a year is treated as a unit error rather than real growth.
_MAX_ABS_LOG_GROWTH = math.log(2)


def _log_growth(column: str) -> Column:
    return F.ln(column) - F.ln(previous_year_value(column, _COUNTRY_KEY))


def _null_if_outlier(growth: Column) -> Column:
    return F.when(F.abs(growth) < _MAX_ABS_LOG_GROWTH, growth)


def _build_examples(history_df: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``next_growth`` label per country and year with GDP.

    Features are centred on the year's cross-country mean, because a common shock is gone a year
    later, whereas a country's excess growth tends to persist.
    """
    levels_df = history_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        indicator_value(GDP).alias("gdp"),
        indicator_value(POPULATION).alias("population"),
    )
    growth_df = levels_df.filter(F.col("gdp") > 0).select(
        *COUNTRY_YEAR_KEY,
        "gdp",
        _log_growth("gdp").alias("step"),
        _null_if_outlier(_log_growth("gdp")).alias("growth"),
        _null_if_outlier(_log_growth("population")).alias("population_growth"),
    )
    with_means_df = with_group_aggregates(
        stage(growth_df, "growth"),
        ["year"],
        common=deterministic_mean("growth"),
        population_common=deterministic_mean("population_growth"),
    )
    country_window = series_window(_COUNTRY_KEY)
    excess_growth = F.col("growth") - F.col("common")
    is_unit_error = (
        F.col("growth").isNull() & F.lag("growth").over(country_window).isNotNull()
    )
    return with_means_df.select(
        *COUNTRY_YEAR_KEY,
        "gdp",
        excess_growth.alias("excess"),
        F.lag(excess_growth).over(country_window).alias("earlier_excess"),
        F.avg(excess_growth).over(country_window).alias("usual_excess"),
        (F.col("population_growth") - F.col("population_common")).alias(
            "population_excess"
        ),
        F.when(is_unit_error, F.col("step") - F.col("common")).alias("slip"),
        F.lead("growth").over(country_window).alias("next_growth"),
    ).fillna(0.0, [*_FEATURES, "slip"])


def nowcast_gdp(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Predict GDP in ``year`` for every country with a GDP value in the previous year.

    A single linear model of next-year growth is fitted across all countries, using only data from
    before ``year``. ``year`` defaults to the latest year with GDP data, so the prediction can be
    backtested against ``actual``; pass the following year for a true nowcast.
    """
    gdp_df = get_positive_indicator_values(panel, GDP)
    target_year = latest_year(gdp_df) if year is None else F.lit(year)
    history_df = filter_finite_values(panel).filter(
        is_indicator(GDP, POPULATION) & (F.col("year") < target_year)
    )
    examples_df = stage(_build_examples(history_df), "nowcast")
    predicted_growth = fit_linear(examples_df, _FEATURES, "next_growth")
    predictions_df = examples_df.filter(F.col("year") == target_year - 1).select(
        "country_code",
        (F.col("year") + 1).alias("year"),
        F.col("gdp").alias("previous"),
        (F.col("gdp") * F.exp(predicted_growth - F.col("slip"))).alias("predicted"),
    )
    actuals_df = gdp_df.filter(F.col("year") == target_year).select(
        *_COUNTRY_KEY, F.col("value").alias("actual")
    )
    return predictions_df.join(actuals_df, _COUNTRY_KEY, "left").select(
        *COUNTRY_YEAR_KEY, "previous", "actual", "predicted"
    )
