"""Shared query inputs, loaded from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from panelbook.dashboard.labels import build_dashboard_rows
from panelbook.indicators import reporting_years
from panelbook.operators.catalog import build_catalog
from panelbook.operators.cleaning import clean, localize_names
from panelbook.operators.star import StarSchema
from panelbook.plans.fetch import build_pulls
from panelbook.sources.recording import BASE_URL, build_recording
from panelbook.sources.service import HttpService
from panelbook.sources.tables import read_table

# Pin the run year to 2025 so that query results do not depend on the current date.
VALID_YEARS = reporting_years(run_year=2025)
# Enough connections to keep a core busy while each one pauses between requests.
_REPLAY_CONNECTIONS_PER_CORE = 8


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Load the processed panel from a previous refresh."""
    return read_table(spark, folder, "stored_panel")


def load_clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the raw panel."""
    return clean(read_table(spark, folder, "raw_panel"))


def load_localized_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the raw panel, then add German country names."""
    return localize_names(
        load_clean_panel(spark, folder), read_table(spark, folder, "territory_names")
    )


def load_labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored panel as dashboard rows with display labels."""
    return build_dashboard_rows(
        stored_panel(spark, folder), read_table(spark, folder, "display_labels")
    )


def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog from the latest record for each country."""
    return build_catalog(read_table(spark, folder, "country_records"))


def load_stored_star(spark: SparkSession, folder: str) -> StarSchema:
    """Load the stored star schema."""
    return StarSchema(
        *[read_table(spark, folder, f"star_{name}") for name in StarSchema._fields]
    )


def build_replay_service(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, HttpService]:
    """Return the configured pulls for all recorded sources and an HTTP client that replays them.

    Retrying would only replay the same failure and a recording needs little throttling, so the
    client uses one attempt per request and a short pause. Page size and timeout match a live fetch.
    There is no server to overload, so the connection count scales with the cluster.
    """
    recorded_responses = read_table(spark, folder, "service_answers")
    service = HttpService(
        BASE_URL,
        VALID_YEARS,
        pause=0.01,
        attempts=1,
        connections=_REPLAY_CONNECTIONS_PER_CORE
        * spark.sparkContext.defaultParallelism,
        open_url=build_recording(recorded_responses),
    )
    return build_pulls(spark, sources=recorded_responses), service
