"""Population-weighted regional and global aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_of
from panelbook.functions.panel import is_indicator, indicator_value
from panelbook.functions.text import null_to_empty
from panelbook.indicators import GDP, POPULATION, UNEMPLOYMENT
from panelbook.operators.cleaning import filter_finite_values
from panelbook.schemas import COUNTRY_YEAR_KEY


def _join_population(panel: DataFrame, indicator: str) -> DataFrame:
    """Return the population and ``indicator`` value of each country and year with population > 0.

    The region is taken from the population row.
    """
    region = F.max(F.when(is_indicator(POPULATION), F.col("region")))
    return (
        filter_finite_values(panel)
        .filter(is_indicator(POPULATION, indicator))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            null_to_empty(region).alias("region"),
            indicator_value(POPULATION).alias("population"),
            indicator_value(indicator).alias("figure"),
        )
        .filter(F.col("population") > 0)
    )


def compute_regional_rates(
    panel: DataFrame, indicator: str = UNEMPLOYMENT
) -> DataFrame:
    """Compute a rate's population-weighted mean per year and region, since rates are not additive.

    ``coverage_pct`` is the share of the region's population in countries that reported the rate.
    """
    population = F.col("population")
    rate = F.col("figure")
    covered_population = F.sum(F.when(rate.isNotNull(), population).otherwise(0.0))
    return (
        _join_population(panel, indicator)
        .groupBy("year", "region")
        .agg(
            F.count(rate).alias("countries"),
            F.try_divide(F.sum(rate * population), covered_population).alias("rate"),
            percent_of(covered_population, F.sum(population)).alias("coverage_pct"),
        )
    )


def compute_theil_index(panel: DataFrame) -> DataFrame:
    """Compute the yearly Theil index of GDP per capita across countries, with its decomposition.

    The index is 0 if all countries have the same GDP per capita, and decomposes exactly into
    between-region and within-region components.
    """
    population = F.col("population")
    gdp = F.col("gdp")
    entropy = gdp * F.ln(gdp / population)
    regions_df = (
        _join_population(panel, GDP)
        .withColumnRenamed("figure", "gdp")
        .filter(gdp > 0)
        .groupBy("year", "region")
        .agg(
            F.count("*").alias("countries"),
            F.sum(population).alias("population"),
            F.sum(gdp).alias("gdp"),
            F.sum(entropy).alias("country_entropy"),
        )
    )
    log_world_gdp_per_capita = F.ln(F.sum(gdp) / F.sum(population))
    theil_total = F.sum("country_entropy") / F.sum(gdp) - log_world_gdp_per_capita
    theil_between = F.sum(entropy) / F.sum(gdp) - log_world_gdp_per_capita
    return regions_df.groupBy("year").agg(
        F.sum("countries").alias("countries"),
        theil_total.alias("theil"),
        theil_between.alias("between_regions"),
        (theil_total - theil_between).alias("within_regions"),
    )
