"""Revision tracking for the observation feed, which may contain duplicate and revised records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_change
from panelbook.operators.catalog import flatten_observations
from panelbook.operators.cleaning import (
    cast_numeric_columns,
    drop_incomplete,
    filter_finite_values,
)
from panelbook.operators.joins import lookup
from panelbook.operators.ordering import with_previous_non_null
from panelbook.operators.picking import last_per_key
from panelbook.schemas import OBSERVATION_KEY

RELEASE_ORDER = ("fetched_at", "record_id")


def parse_observations(feed: DataFrame) -> DataFrame:
    """Flatten all feed records, casting unparseable years and values to null."""
    return cast_numeric_columns(flatten_observations(feed, RELEASE_ORDER))


def get_valid_observations(feed: DataFrame) -> DataFrame:
    """Return the feed records with country and indicator codes, an integer year and a finite value."""
    return drop_incomplete(parse_observations(feed))


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each observation, regardless of arrival order."""
    return last_per_key(observations, OBSERVATION_KEY, RELEASE_ORDER)


def summarize_revisions(observations: DataFrame) -> DataFrame:
    """Return each observation's revision count, change since first release and last revision time."""
    versions_df = observations.select(
        *OBSERVATION_KEY, *RELEASE_ORDER, "value"
    ).distinct()
    sort_key = F.struct(*RELEASE_ORDER)
    is_revision = F.col("value") != F.col("previous")
    summary_df = (
        with_previous_non_null(
            versions_df, "value", "previous", OBSERVATION_KEY, RELEASE_ORDER
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_revision).alias("revisions"),
            F.min_by("value", sort_key).alias("initial_value"),
            F.max_by("value", sort_key).alias("latest_value"),
            F.max(F.when(is_revision, F.col("fetched_at"))).alias("last_revised_at"),
        )
    )
    revision_pct = percent_change(F.col("initial_value"), F.col("latest_value"))
    return summary_df.withColumn("revision_pct", revision_pct)


def build_quarterly_vintages(observations: DataFrame) -> DataFrame:
    """Return each observation's value as of every quarter end, from its first release onwards.

    ``quarter`` is the first day of the quarter. Filter on it to reproduce a point-in-time report.
    """
    quarter = F.trunc(F.col("fetched_at").cast("date"), "quarter")
    releases_df = observations.select(
        *OBSERVATION_KEY, *RELEASE_ORDER, "value", quarter.alias("released")
    )
    next_release = F.lead("released").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("released")
    )
    current_quarter = releases_df.agg(F.max("released")).scalar()
    last_quarter = F.coalesce(F.add_months("following", -3), current_quarter)
    quarters = F.sequence("released", last_quarter, F.expr("INTERVAL 3 MONTHS"))
    return (
        last_per_key(releases_df, [*OBSERVATION_KEY, "released"], RELEASE_ORDER)
        .withColumn("following", next_release)
        .withColumn("quarters", quarters)
        .select(
            *OBSERVATION_KEY,
            F.explode("quarters").alias("quarter"),
            "value",
            "record_id"
        )
    )


def find_deviations(
    observations: DataFrame, published_df: DataFrame, tolerance: float
) -> DataFrame:
    """Return observations that differ from the published value by more than the relative ``tolerance``."""
    stored_value = F.col("stored_value")
    stored_df = filter_finite_values(published_df).select(
        *OBSERVATION_KEY, F.col("value").alias("stored_value")
    )
    return (
        lookup(
            observations.select("record_id", *OBSERVATION_KEY, "value"),
            stored_df,
            OBSERVATION_KEY,
        )
        .filter(F.abs(F.col("value") - stored_value) > tolerance * F.abs(stored_value))
        .withColumn("revision_pct", percent_change(stored_value, F.col("value")))
    )
