"""Streaming ingestion of API pages into an observation table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.operators.catalog import flatten_observations
from panelbook.operators.cleaning import cast_numeric_columns
from panelbook.sources.pages import (
    PAGE_KEY,
    RECORD_KEY,
    explode_records,
    failure_reason,
    is_indicator_page,
    is_success,
)
from panelbook.streaming.job import StreamJob
from panelbook.streaming.tables import AppendTable, UpsertTable

_FAILED_RESPONSES_SCHEMA = """
    response_id bigint, pull_id bigint, page_no int, endpoint string, fetched_at timestamp_ntz,
    http_status int, reason string"""
_PAGES_SCHEMA = "pull_id bigint, page_no int, response_id bigint"
_OBSERVATIONS_SCHEMA = """
    pull_id bigint, page_no int, record_no bigint, response_id bigint, country_code string,
    indicator_code string, year bigint, value double"""


class PageIngest(StreamJob):
    """Ingests observations from each page's latest successful response and records failures.

    A small lookup table maps each page to its current response. Upserting a new response ID
    atomically supersedes all rows of the old response, even if the new page is shorter or empty.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self.failed = AppendTable(
            spark, f"{output}/failed_responses", _FAILED_RESPONSES_SCHEMA
        )
        self._pages = UpsertTable(
            spark, f"{output}/pages", _PAGES_SCHEMA, PAGE_KEY, order=["response_id"]
        )
        self._observations = AppendTable(
            spark, f"{output}/observations", _OBSERVATIONS_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_indicator_page())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, storing observations before the page table references them."""
        failures_df = batch_df.filter(~is_success()).withColumn(
            "reason", failure_reason()
        )
        stored_failures_df = self.failed.write(failures_df, batch_id)
        latest_responses_df = (
            batch_df.join(
                stored_failures_df.select("response_id"), "response_id", "left_anti"
            )
            .groupBy(*PAGE_KEY)
            .agg(F.max("response_id").alias("response_id"))
        )
        records_df = explode_records(
            batch_df,
            latest_responses_df.select("response_id"),
            schemas.OBSERVATION_RECORD,
        )
        observations_df = cast_numeric_columns(
            flatten_observations(records_df, [*RECORD_KEY, "response_id"])
        )
        self._observations.write(observations_df, batch_id)
        self._pages.write(latest_responses_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current observations, one row per record."""
        current_ids_df = self._pages.read().select("response_id")
        observations_df = self._observations.read().join(
            current_ids_df, "response_id", "left_semi"
        )
        return observations_df.select(*self._observations.columns)
