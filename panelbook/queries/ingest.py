"""Queries that fetch, audit and parse pages and records from the statistics API."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.functions.numeric import parse_decimal
from panelbook.operators import catalog, revisions
from panelbook.plans.fetch import fetch_pulls, build_fetch_report, resume_aborted_pulls
from panelbook.plans.ingest import read_catalog, read_observations, write_raw_snapshot
from panelbook.queries.inputs import current_catalog, build_replay_service
from panelbook.scratch import new_scratch_path, stage
from panelbook.session import run_concurrently
from panelbook.sources.pages import (
    RECORD_KEY,
    LandedPages,
    is_catalog_page,
    filter_pulls_with_pages,
)
from panelbook.sources.tables import read_table

_COMBINED_RECORD_SCHEMA = f"iso2Code string, {schemas.OBSERVATION_RECORD}"


def _load_landed_pages(responses: DataFrame) -> LandedPages:
    landed_pages = LandedPages(responses)
    landed_pages.report_aborted()
    return landed_pages


def live_service_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and land the catalog and the indicators of every source; return each page's outcome.

    The HTTP client replays recorded responses instead of using the network.
    ``python -m panelbook fetch`` runs the same job against the live service.
    """
    landing_path = new_scratch_path(spark, "landing")
    fetch_pulls(*build_replay_service(spark, folder), landing_path)
    return build_fetch_report(spark, landing_path).drop("run_no")


def fetch_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch, then resume aborted pulls using the latest responses; return each page's outcome."""
    pulls, service = build_replay_service(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    fetch_pulls(pulls, service, landing_path)
    resume_service = replace(service, open_url=replace(service.open_url, latest=True))
    resume_aborted_pulls(spark, resume_service, landing_path)
    return build_fetch_report(spark, landing_path)


def pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pull's missing and failed page counts, and the page to resume from."""
    return LandedPages(read_table(spark, folder, "api_pages")).audit()


def paged_source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record key and identifying fields of every record from complete pulls."""
    records = _load_landed_pages(read_table(spark, folder, "api_pages")).records(
        _COMBINED_RECORD_SCHEMA
    )
    return records.select(
        *RECORD_KEY,
        "endpoint",
        F.coalesce("iso2Code", "country.id").alias("country_code"),
        F.col("indicator.id").alias("indicator_code"),
        F.col("date").alias("year"),
    )


def ingest_country_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the country catalog from the landed pages, excluding aggregates."""
    responses = filter_pulls_with_pages(
        read_table(spark, folder, "api_pages"), is_catalog_page()
    )
    return read_catalog(_load_landed_pages(responses))


def ingest_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed observations as the raw CSV snapshot; return them with a numeric value."""
    landed_pages = _load_landed_pages(read_table(spark, folder, "api_pages"))
    countries, observations = run_concurrently(
        spark,
        lambda: stage(read_catalog(landed_pages), "catalog"),
        lambda: read_observations(landed_pages),
    )
    enriched = catalog.attach_catalog(observations, countries)
    raw = stage(enriched.select(*RECORD_KEY, *schemas.RAW_COLUMNS), "raw")
    write_raw_snapshot(raw, new_scratch_path(spark, "raw_snapshot"))
    return raw.withColumn("value_number", parse_decimal(F.col("value")))


def _load_flattened_feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, "observation_feed")
    return catalog.flatten_observations(feed, revisions.RELEASE_ORDER)


def enrich_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the feed and join the catalog attributes, dropping countries not in the catalog."""
    enriched = catalog.attach_catalog(
        _load_flattened_feed(spark, folder), current_catalog(spark, folder)
    )
    return enriched.select("record_id", *schemas.RAW_COLUMNS)


def enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each feed record with the region and income group as of its fetch time."""
    country_records = read_table(spark, folder, "country_records")
    return catalog.classify_as_of(_load_flattened_feed(spark, folder), country_records)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each country's region and income group."""
    history = catalog.build_classification_history(
        read_table(spark, folder, "country_records")
    )
    return history.select(
        "iso2",
        "version",
        "region",
        "income_level",
        "valid_from",
        "valid_to",
        "is_current",
    )


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the revisions to each feed observation between its first and latest release."""
    feed = read_table(spark, folder, "observation_feed")
    return revisions.summarize_revisions(revisions.get_valid_observations(feed))


def figure_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value of each feed observation as of the end of every quarter."""
    feed = read_table(spark, folder, "observation_feed")
    return revisions.build_quarterly_vintages(revisions.get_valid_observations(feed))
