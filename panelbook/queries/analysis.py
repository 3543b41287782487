"""Time series and cross-sectional analyses, and models fitted to the stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.indicators import GDP, GDP_PER_CAPITA, UNEMPLOYMENT
from panelbook.models import (
    clusters,
    convergence,
    correlations,
    effects,
    imputation,
    income,
    nowcast,
    peers,
    profiles,
    trends,
)
from panelbook.operators import cross_sections, rollups, series, weighted
from panelbook.operators.cleaning import (
    filter_finite_values,
    get_indicator_values,
    get_positive_indicator_values,
    filter_present_values,
)
from panelbook.queries.inputs import load_clean_panel, stored_panel
from panelbook.scratch import new_scratch_path
from panelbook.sources.tables import write_table

_HOLDOUT_MODULUS = 7


def series_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each value's change from the previous observation and from five years earlier."""
    return series.changes(filter_present_values(stored_panel(spark, folder)))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the latest value, staleness and gaps of each series in the newly fetched data."""
    return series.summarize_coverage(load_clean_panel(spark, folder))


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the interior gaps of each series by linear interpolation."""
    return series.interpolate_gaps(filter_finite_values(stored_panel(spark, folder)))


def yearly_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries per indicator and year, both overall and within their region."""
    return cross_sections.compute_rankings(
        filter_present_values(stored_panel(spark, folder))
    )


def change_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect year-over-year changes that are outliers relative to other countries."""
    return cross_sections.detect_change_outliers(
        filter_finite_values(stored_panel(spark, folder))
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles across countries for each indicator and year."""
    return cross_sections.estimate_value_quantiles(
        filter_finite_values(stored_panel(spark, folder))
    )


def approx_overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per region and income group, and estimate all distinct counts from them."""
    sketches = rollups.build_group_sketches(
        filter_present_values(stored_panel(spark, folder))
    )
    return rollups.estimate_counts_by_level(
        write_table(sketches, new_scratch_path(spark, "sketches"))
    )


def weighted_region_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population-weighted unemployment rate and its coverage per region and year."""
    return weighted.compute_regional_rates(stored_panel(spark, folder))


def income_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the yearly Theil index of GDP per capita, decomposed between and within regions."""
    return weighted.compute_theil_index(stored_panel(spark, folder))


def indicator_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise indicator correlations across countries for each year."""
    return correlations.compute_indicator_correlations(
        filter_finite_values(stored_panel(spark, folder))
    )


def trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series three years past its last observation using a linear trend."""
    return trends.linear_forecast(filter_finite_values(stored_panel(spark, folder)))


def gdp_trend_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each country's GDP into a smooth trend and a cycle (the yearly ratio to trend)."""
    return trends.decompose_trend_cycle(
        get_positive_indicator_values(stored_panel(spark, folder), GDP)
    )


def _load_gdp_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return get_positive_indicator_values(stored_panel(spark, folder), GDP_PER_CAPITA)


def country_year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare GDP per capita with the fit of a country and year fixed effects model."""
    return effects.fit_country_year_effects(_load_gdp_per_capita(spark, folder))


def growth_convergence_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate beta convergence per region: whether poorer countries grew faster than richer ones."""
    return convergence.regress_growth_on_initial_level(
        _load_gdp_per_capita(spark, folder)
    )


def convergence_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each country to its GDP per capita convergence club, if any."""
    return convergence.assign_convergence_clubs(_load_gdp_per_capita(spark, folder))


def approx_nearest_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each country's five approximate nearest neighbors by size, wealth and unemployment."""
    return peers.find_nearest_peers(
        profiles.build_country_features(stored_panel(spark, folder))
    )


def country_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group countries into five clusters by size, wealth and unemployment."""
    return clusters.cluster_countries(
        profiles.build_country_features(stored_panel(spark, folder))
    )


def gdp_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's GDP from earlier years and return it with the reported value."""
    return nowcast.nowcast_gdp(stored_panel(spark, folder))


def income_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each country's income group, holding out one fifth of the labelled countries."""
    return income.classify_income(stored_panel(spark, folder))


def learned_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute all missing unemployment rates, plus a holdout of one seventh of the observed rates."""
    observed_rates = get_indicator_values(stored_panel(spark, folder), UNEMPLOYMENT)
    return imputation.impute_missing_rates(
        observed_rates, hidden=F.col("row_no") % _HOLDOUT_MODULUS == 0
    )
