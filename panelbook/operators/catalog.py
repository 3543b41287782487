"""Build the country catalog and its history, and enrich observations with catalog attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.functions.text import has_content, null_to_empty
from panelbook.operators.joins import lookup
from panelbook.operators.ordering import number_rows, with_previous_non_null
from panelbook.operators.picking import last_per_key

# Source API labels for the region of a country aggregate and for a missing income group.
AGGREGATE_REGION = "Aggregates"
UNCLASSIFIED_INCOME = "Not classified"


def flatten_countries(
    records_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten country records, dropping aggregates and records without a code.

    A territory is considered sovereign if it has an income group, a capital and coordinates.
    """
    income_level = null_to_empty(F.col("incomelevel.value"))
    is_sovereign = income_level != UNCLASSIFIED_INCOME
    for field in ("capitalcity", "latitude", "longitude"):
        is_sovereign &= has_content(F.col(field))
    countries_df = records_df.select(
        *extra_columns,
        F.col("iso2code").alias("iso2"),
        F.col("id").alias("iso3"),
        "name",
        null_to_empty(F.col("region.value")).alias("region"),
        income_level.alias("income_level"),
        is_sovereign.alias("is_sovereign"),
    )
    return countries_df.filter(
        (F.col("iso2") != "") & (F.col("region") != AGGREGATE_REGION)
    )


def build_catalog(
    records_df: DataFrame, order: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the last record by ``order`` for each country code, without merging fields."""
    return last_per_key(flatten_countries(records_df, order), ["iso2"], order).drop(
        *order
    )


def flatten_observations(
    records_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten observation records, leaving year and value as raw strings."""
    return records_df.select(
        *extra_columns,
        F.col("country.id").alias("country_code"),
        F.col("country.value").alias("country_name"),
        F.col("indicator.id").alias("indicator_code"),
        F.col("indicator.value").alias("indicator_name"),
        F.col("date").alias("year"),
        "value",
    )


def attach_catalog(
    observations_df: DataFrame, catalog_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add region, income group and sovereignty. An inner join drops unmatched countries."""
    attributes_df = catalog_df.select(
        F.col("iso2").alias("country_code"), "region", "income_level", "is_sovereign"
    )
    return lookup(observations_df, attributes_df, ["country_code"], how)


def build_classification_history(records_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each country's region and income group.

    Each version is valid from the fetch that first returned it until the next version begins.
    """
    snapshots_df = last_per_key(
        flatten_countries(records_df, ["record_id", "fetched_at"]),
        ["iso2", "fetched_at"],
        ["record_id"],
    ).select("iso2", "fetched_at", F.struct("region", "income_level").alias("state"))
    changes_df = (
        with_previous_non_null(
            snapshots_df, "state", "previous", ["iso2"], ["fetched_at"]
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select("iso2", "state.*", F.col("fetched_at").alias("valid_from"))
    )
    versions_df = number_rows(changes_df, ["valid_from"], "version", within=["iso2"])
    valid_to_df = versions_df.select(
        "iso2",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions_df.join(valid_to_df, ["iso2", "version"], "left").withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def classify_as_of(observations_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """As-of join each distinct observation to its country's classification at fetch time.

    Both inputs are unioned into one timeline per country, and the latest catalog record is
    forward-filled. A range join would pair every observation with every record of its country.
    """
    classification = F.struct(
        F.col("record_id").alias("catalog_record_id"), "region", "income_level"
    )
    catalog_events_df = flatten_countries(
        records_df, ["record_id", "fetched_at"]
    ).select(
        "record_id",
        "fetched_at",
        F.col("iso2").alias("country_code"),
        F.lit(False).alias("is_observation"),
        classification.alias("listed"),
    )
    observation_events_df = (
        observations_df.select("record_id", "fetched_at", "country_code")
        .distinct()
        .withColumn("is_observation", F.lit(True))
    )
    timeline_df = with_previous_non_null(
        catalog_events_df.unionByName(observation_events_df, allowMissingColumns=True),
        "listed",
        "known",
        within=["country_code"],
        order=["fetched_at", "is_observation", "record_id"],
    )
    return timeline_df.filter("is_observation").select(
        "record_id", "fetched_at", "country_code", "known.*"
    )
