"""Individual refresh and dashboard steps, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.dashboard import saved, views
from panelbook.functions.units import scaled, unit_label
from panelbook.operators import catalog, cleaning, descriptions, features, star
from panelbook.plans.refresh import write_processed_snapshot
from panelbook.queries.inputs import (
    load_clean_panel,
    current_catalog,
    load_labelled_rows,
    load_localized_panel,
    stored_panel,
    load_stored_star,
)
from panelbook.scratch import new_scratch_path, stage
from panelbook.sources.snapshots import read_csv
from panelbook.sources.tables import read_table


def exclude_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the country records, excluding aggregates and adding a sovereignty flag."""
    return catalog.flatten_countries(
        read_table(spark, data_dir, "country_records"), ["record_id"]
    )


def country_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the parsed country records, keeping the latest record per code."""
    return current_catalog(spark, data_dir)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed record's nested codes and names into top-level columns."""
    feed = read_table(spark, data_dir, "observation_feed")
    return catalog.flatten_observations(feed, ["record_id"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw year and value columns to numeric types, with null for unparseable strings."""
    return cleaning.cast_numeric_columns(read_table(spark, data_dir, "raw_panel"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed raw rows with a null key column or value, without deduplicating."""
    return cleaning.drop_incomplete(coerce_numeric(spark, data_dir))


def entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's names, region and income group from its first stored row."""
    return descriptions.get_country_attributes(stored_panel(spark, data_dir))


def derive_ratio_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived GDP per capita rows that are appended to the newly fetched data."""
    derived = features.build_gdp_per_capita_rows(
        stage(load_localized_panel(spark, data_dir), "clean")
    )
    return derived.select(*schemas.PANEL_COLUMNS)


def csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored panel as a processed CSV snapshot and read it back."""
    path = new_scratch_path(spark, "processed_snapshot")
    write_processed_snapshot(stored_panel(spark, data_dir), path)
    return read_csv(spark, path, schemas.PROCESSED_SNAPSHOT)


def dimension_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each country code in the stored star schema."""
    return star.COUNTRY_DIMENSION.keys(
        load_stored_star(spark, data_dir).countries
    ).dropna()


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map newly fetched rows to facts using the stored surrogate keys, dropping unmatched rows."""
    stored_star = load_stored_star(spark, data_dir)
    return star.resolve_keys(
        load_clean_panel(spark, data_dir), stored_star.countries, stored_star.indicators
    )


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the German display labels for each dashboard row."""
    label_cols = ("indicator_name_de", "region_de", "income_level_de")
    return load_labelled_rows(spark, data_dir).select(
        *schemas.OBSERVATION_KEY, *label_cols
    )


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each value to its indicator's display unit."""
    indicator = F.col("indicator_code")
    return cleaning.filter_present_values(stored_panel(spark, data_dir)).select(
        *schemas.OBSERVATION_KEY,
        scaled(F.col("value"), indicator).alias("value_scaled"),
        unit_label(indicator).alias("unit"),
    )


def latest_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panel's non-missing observations for the latest year."""
    return views.filter_latest_year(
        cleaning.filter_present_values(stored_panel(spark, data_dir))
    )


def selection_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that match each saved selection."""
    selections = read_table(spark, data_dir, "saved_selections")
    selected_df = saved.scopes(load_labelled_rows(spark, data_dir), selections)
    return selected_df.select("selection_id", *schemas.OBSERVATION_KEY, "value")


def region_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's most populous country in the latest year."""
    return views.get_most_populous_by_region(load_labelled_rows(spark, data_dir))
