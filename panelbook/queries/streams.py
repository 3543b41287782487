"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from panelbook.queries.inputs import VALID_YEARS, current_catalog, stored_panel
from panelbook.scratch import new_scratch_path
from panelbook.sources.tables import stream_table
from panelbook.streaming.figures import GdpPerCapita, LatestValues, RegionShares
from panelbook.streaming.pages import PageIngest
from panelbook.streaming.records import (
    DailyQuality,
    ObservationCleaning,
    RevisionAlerts,
)


def _read_observation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "observation_feed")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations from each page's latest successful response."""
    job = PageIngest(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "api_pages"))


def stream_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast and enrich feed records, marking each ok or with a quarantine reason."""
    job = ObservationCleaning(
        spark, new_scratch_path(spark, "stream"), current_catalog(spark, data_dir)
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each country, indicator and year in the feed."""
    return LatestValues(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_observation_feed(spark, data_dir)
    )


def stream_gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita from the feed's latest GDP and population values."""
    return GdpPerCapita(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_observation_feed(spark, data_dir)
    )


def stream_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's records, duplicates and data quality violations per fetch date."""
    job = DailyQuality(spark, new_scratch_path(spark, "stream"), VALID_YEARS)
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records that differ from the stored value by more than 10%."""
    job = RevisionAlerts(
        spark, new_scratch_path(spark, "stream"), stored_panel(spark, data_dir)
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))


def stream_region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's yearly population, share and most populous country after revisions."""
    job = RegionShares(
        spark, new_scratch_path(spark, "stream"), current_catalog(spark, data_dir)
    )
    return job.catch_up(_read_observation_feed(spark, data_dir))
