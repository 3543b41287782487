"""Top-ten tables for the printed report, sorted ascending for horizontal bar charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_change, two_decimals
from panelbook.functions.panel import is_indicator, latest_year, value_where
from panelbook.indicators import POPULATION
from panelbook.operators.cleaning import with_display_name
from panelbook.operators.features import compute_gdp_per_capita
from panelbook.operators.joins import with_group_aggregates
from panelbook.operators.picking import (
    RANKING_SIZE,
    descending_order,
    ascending_order,
    top_k,
)
from panelbook.sources.tables import create_small_table


def _build_bottom_k_report(
    df: DataFrame, measure: str, k: int, *extra_columns: str
) -> DataFrame:
    return top_k(with_display_name(df), ascending_order(measure), k).select(
        "position",
        "country_code",
        F.col("country_name_de").alias("label"),
        *extra_columns,
        measure,
    )


def build_top_values_report(
    df: DataFrame, year: Column, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the top ``k`` values in ``year`` from the rows of a single indicator.

    Rows with null values are included when there are fewer than ``k`` non-null values.
    """
    top_df = top_k(df.filter(F.col("year") == year), descending_order("value"), k)
    return _build_bottom_k_report(top_df, "value", k, "year")


def top_population(panel: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the most populous countries in the panel's latest year.

    The result is empty if that year has no population data.
    """
    return build_top_values_report(
        panel.filter(is_indicator(POPULATION)), latest_year(panel), k
    )


def top_gdp_per_capita(panel: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the countries with the highest GDP per capita in the latest year of a clean panel.

    Ratios are computed in one pass, and names are looked up only for the top ``k`` countries.
    """
    ratios_df = compute_gdp_per_capita(panel)
    latest_df = ratios_df.filter(F.col("year") == latest_year(ratios_df))
    ranked_df = top_k(latest_df, descending_order("value"), k).select(
        "country_code", "year", "value"
    )
    # Collect the top k so their codes can be pushed down to the scan as literals, before any cleaning.
    top_rows = ranked_df.collect()
    top_df = create_small_table(panel.sparkSession, top_rows, ranked_df.schema.toDDL())
    is_top_country = F.col("country_code").isin([row.country_code for row in top_rows])
    names_df = (
        with_display_name(panel.filter(is_top_country))
        .groupBy("country_code")
        .agg(F.min_by("country_name_de", "row_no").alias("country_name_de"))
    )
    return _build_bottom_k_report(
        names_df.join(top_df, "country_code"), "value", k, "year"
    )


def population_change(panel: DataFrame) -> DataFrame:
    """Compute each country's rounded percent change in population.

    The start and end years are the earliest and latest across all population rows. Countries
    missing a value in either year are excluded.
    """
    population_df = with_group_aggregates(
        panel.filter(is_indicator(POPULATION)),
        (),
        start_year=F.min("year"),
        end_year=F.max("year"),
    )
    by_country = with_display_name(population_df).groupBy("country_code")
    start_end_df = by_country.agg(
        *[
            F.min_by(name, "row_no").alias(name)
            for name in ("country_name", "country_name_de")
        ],
        value_where(F.col("year") == F.col("start_year")).alias("v_start"),
        value_where(F.col("year") == F.col("end_year")).alias("v_end"),
    )
    growth_pct = two_decimals(percent_change(F.col("v_start"), F.col("v_end")))
    return start_end_df.dropna(subset=["v_start", "v_end"]).withColumn(
        "rel_change_pct", growth_pct
    )


def population_change_top(panel: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the countries with the highest population growth."""
    top_df = top_k(population_change(panel), descending_order("rel_change_pct"), k)
    return _build_bottom_k_report(top_df, "rel_change_pct", k)


def population_change_bottom(panel: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the countries with the lowest population growth, which is not necessarily negative."""
    return _build_bottom_k_report(population_change(panel), "rel_change_pct", k)
