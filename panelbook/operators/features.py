"""Metrics derived from multiple indicators for the same country and year."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import ratio
from panelbook.functions.panel import is_indicator, indicator_value
from panelbook.indicators import (
    GDP,
    GDP_PER_CAPITA,
    GDP_PER_CAPITA_NAME,
    POPULATION,
    UNEMPLOYMENT,
)
from panelbook.operators.descriptions import get_country_attributes
from panelbook.operators.joins import lookup
from panelbook.schemas import (
    APPENDED_ROW_NO,
    COUNTRY_YEAR_KEY,
    OBSERVATION_KEY,
    PANEL_COLUMNS,
)
from panelbook.scratch import stage

WIDE_COLUMNS = {POPULATION: "population", GDP: "gdp", UNEMPLOYMENT: "unemployment"}


def pivot_indicators(
    panel_df: DataFrame, columns: Mapping[str, str] = WIDE_COLUMNS
) -> DataFrame:
    """Pivot to one row per country and year. ``columns`` maps indicator codes to column names."""
    value_columns = [
        indicator_value(code).alias(name) for code, name in columns.items()
    ]
    return panel_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        *value_columns, F.count("*").alias("indicator_count")
    )


def _ratios(panel_df: DataFrame) -> DataFrame:
    """Compute GDP per capita for each country and year, flagging which inputs have a row."""
    return panel_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.lit(GDP_PER_CAPITA).alias("indicator_code"),
        ratio(indicator_value(GDP), indicator_value(POPULATION)).alias("value"),
        F.bool_or(is_indicator(GDP)).alias("has_gdp"),
        F.bool_or(is_indicator(POPULATION)).alias("has_population"),
    )


def _has_gdp_and_population(ratios_df: DataFrame) -> DataFrame:
    return ratios_df.agg(F.bool_or("has_gdp") & F.bool_or("has_population"))


def compute_gdp_per_capita(panel_df: DataFrame) -> DataFrame:
    """Compute GDP per capita for each country and year in the panel; null if an input is missing.

    The result is empty if GDP or population is absent from the whole panel.
    """
    ratios_df = stage(_ratios(panel_df), "ratios")
    return ratios_df.filter(_has_gdp_and_population(ratios_df).scalar()).drop(
        "has_gdp", "has_population"
    )


def _derive_gdp_per_capita(panel_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the staged GDP per capita rows and whether the panel has both input indicators."""
    enriched_df = lookup(
        _ratios(panel_df), get_country_attributes(panel_df), ["country_code"], "left"
    )
    staged_df = stage(enriched_df, "derived")
    has_inputs = bool(_has_gdp_and_population(staged_df).first()[0])
    derived_df = staged_df.withColumns(
        {"row_no": F.lit(APPENDED_ROW_NO), "indicator_name": F.lit(GDP_PER_CAPITA_NAME)}
    )
    return (
        derived_df.filter(F.lit(has_inputs)).select("row_no", *PANEL_COLUMNS),
        has_inputs,
    )


def build_gdp_per_capita_rows(panel_df: DataFrame) -> DataFrame:
    """Return GDP per capita as panel rows, with attributes from each country's first row."""
    return _derive_gdp_per_capita(panel_df)[0]


def add_gdp_per_capita(panel_df: DataFrame) -> DataFrame:
    """Build the processed panel by upserting derived GDP per capita rows into the clean panel."""
    derived_df, has_inputs = _derive_gdp_per_capita(panel_df)
    reported_df = (
        panel_df.filter(~is_indicator(GDP_PER_CAPITA)) if has_inputs else panel_df
    )
    return reported_df.select(*derived_df.columns).unionByName(derived_df)


def per_capita(panel_df: DataFrame, denominator: str = POPULATION) -> DataFrame:
    """Divide all other indicators by the ``denominator`` value for the same country and year."""
    denominators_df = panel_df.filter(is_indicator(denominator)).select(
        *COUNTRY_YEAR_KEY, F.col("value").alias("population")
    )
    numerators_df = panel_df.filter(~is_indicator(denominator)).select(
        *OBSERVATION_KEY, "value"
    )
    return lookup(numerators_df, denominators_df, COUNTRY_YEAR_KEY, "left").withColumn(
        "per_capita", ratio(F.col("value"), F.col("population"))
    )
