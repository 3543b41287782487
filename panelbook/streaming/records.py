"""Streaming jobs that process each observation exactly once, even with duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.indicators import YearRange
from panelbook.operators.catalog import attach_catalog, flatten_observations
from panelbook.operators.cleaning import cast_numeric_columns_keeping_text
from panelbook.operators.quality import is_year_out_of_range
from panelbook.operators.revisions import (
    find_deviations,
    parse_observations,
    get_valid_observations,
)
from panelbook.schemas import OBSERVATION_KEY
from panelbook.scratch import job_scratch, stage
from panelbook.streaming.buckets import NUM_BUCKETS, BucketedTable
from panelbook.streaming.job import StreamJob
from panelbook.streaming.seen import RecordTable, deduplicate_across_batches
from panelbook.streaming.tables import UpsertTable

_PUBLISHED_SCHEMA = (
    "country_code string, indicator_code string, year bigint, value double"
)
_OBSERVATION_SCHEMA = f"record_id bigint, {_PUBLISHED_SCHEMA}"
_ACCEPTED_SCHEMA = f"{_OBSERVATION_SCHEMA}, region string, income_level string"
_QUARANTINE_SCHEMA = (
    f"{_ACCEPTED_SCHEMA}, status string, year_text string, value_text string"
)
_ALERTS_SCHEMA = f"{_OBSERVATION_SCHEMA}, stored_value double, revision_pct double"

_QUALITY_FLAG_COLUMNS = (
    "missing_country",
    "year_out_of_range",
    "missing_value",
    "negative_value",
)
_COUNT_COLUMNS = ("records", "repeats", *_QUALITY_FLAG_COLUMNS)
_CHECKED_RECORDS_SCHEMA = ", ".join(
    [
        "record_id bigint, fetch_day date",
        *(f"{name} int" for name in _QUALITY_FLAG_COLUMNS),
    ]
)
_DAILY_QUALITY_SCHEMA = ", ".join(
    ["fetch_day date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


class ObservationCleaning(StreamJob):
    """Appends valid, enriched observations to one table and invalid ones to a quarantine table."""

    def __init__(self, spark: SparkSession, output: str, catalog_df: DataFrame):
        super().__init__(output)
        self._catalog = catalog_df
        self.accepted = RecordTable(spark, f"{output}/observations", _ACCEPTED_SCHEMA)
        self.quarantine = RecordTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        typed_df = cast_numeric_columns_keeping_text(
            flatten_observations(stream_df, ["record_id"])
        )
        return typed_df.drop("country_name", "indicator_name")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch against earlier ones, then validate and write the new records."""
        is_missing_code = (
            F.col("country_code").isNull() | F.col("indicator_code").isNull()
        )
        status = (
            F.when(is_missing_code, "missing_code")
            .when(F.col("region").isNull(), "unknown_country")
            .when(F.col("year").isNull(), "bad_year")
            .when(F.col("value").isNull(), "bad_value")
            .otherwise("ok")
        )
        deduped_df = deduplicate_across_batches(
            batch_df, batch_id, self.accepted, self.quarantine
        )
        enriched_df = attach_catalog(deduped_df, self._catalog, "left").withColumn(
            "status", status
        )
        with job_scratch(self.accepted.spark):
            staged_df = stage(enriched_df, "records")
            self.accepted.write(staged_df.filter(F.col("status") == "ok"), batch_id)
            self.quarantine.write(staged_df.filter(F.col("status") != "ok"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all records with their ``status``: ``ok`` or the quarantine reason."""
        accepted_df = self.accepted.read(before).withColumn("status", F.lit("ok"))
        return accepted_df.unionByName(
            self.quarantine.read(before).select(*accepted_df.columns)
        )


class RevisionAlerts(StreamJob):
    """Appends an alert when a record deviates from its published value by more than ``tolerance``.

    ``published_df`` is copied to a table bucketed by key once per ``edition``, so use a new edition
    name when the published data changes. Each batch reads only the buckets that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        published_df: DataFrame,
        tolerance: float = 0.1,
        edition: str = "first",
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(output)
        self._published = published_df
        self._copy = BucketedTable(
            spark,
            f"{output}/published/{edition}",
            _PUBLISHED_SCHEMA,
            OBSERVATION_KEY,
            buckets,
        )
        self._tolerance = tolerance
        self._alerts = RecordTable(spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_observations(stream_df).select(
            "record_id", *OBSERVATION_KEY, "value"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the alerts for a batch, skipping those already raised by an earlier batch."""
        if not self._copy.has_state(0):
            self._copy.write(self._published, 0)
        published_df = self._copy.read(self._copy.buckets_of(batch_df), 0)
        deduped_df = deduplicate_across_batches(batch_df, batch_id, self._alerts)
        self._alerts.write(
            find_deviations(deduped_df, published_df, self._tolerance), batch_id
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()


class DailyQuality(StreamJob):
    """Counts records, duplicate deliveries and failed quality checks per fetch day."""

    def __init__(self, spark: SparkSession, output: str, years: YearRange):
        super().__init__(output)
        self._years = years
        self._checked = RecordTable(
            spark, f"{output}/checked_records", _CHECKED_RECORDS_SCHEMA
        )
        self._daily = UpsertTable(
            spark, f"{output}/daily_counts", _DAILY_QUALITY_SCHEMA, ["fetch_day"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        quality_flags = {
            "missing_country": F.col("country_code").isNull(),
            "year_out_of_range": is_year_out_of_range(self._years),
            "missing_value": F.col("value").isNull(),
            "negative_value": F.col("value") < 0,
        }
        return parse_observations(stream_df).select(
            "record_id",
            F.col("fetched_at").cast("date").alias("fetch_day"),
            *[
                F.when(flag, 1).otherwise(0).alias(name)
                for name, flag in quality_flags.items()
            ],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the running counts for the fetch days present in a batch."""
        deduped_df = deduplicate_across_batches(batch_df, batch_id, self._checked)
        # All deliveries are counted as repeats below, so subtract one for each new record.
        new_records_df = self._checked.write(deduped_df, batch_id).withColumns(
            {"records": F.lit(1), "repeats": F.lit(-1)}
        )
        deliveries_df = batch_df.groupBy("fetch_day").agg(F.count("*").alias("repeats"))
        previous_df = self._daily.read(before=batch_id).join(
            deliveries_df, "fetch_day", "left_semi"
        )
        counts_df = (
            previous_df.unionByName(new_records_df.drop("record_id"))
            .unionByName(deliveries_df, allowMissingColumns=True)
            .groupBy("fetch_day")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        self._daily.write(counts_df, batch_id)

    def read(self) -> DataFrame:
        """Return the counts for each fetch day."""
        return self._daily.read()
