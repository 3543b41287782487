"""Queries that build, validate, read and upsert into the star schema."""

from pyspark.sql import DataFrame, SparkSession

from panelbook.operators import rollups, star
from panelbook.plans.maintenance import upsert_star
from panelbook.queries.inputs import (
    load_clean_panel,
    load_localized_panel,
    stored_panel,
    load_stored_star,
)
from panelbook.scratch import new_scratch_path
from panelbook.sources.star_store import StarStore
from panelbook.sources.tables import read_table


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored panel into a new star schema and return its fact table.

    The result is empty if the load is rejected. Registers ``countries``, ``indicators`` and
    ``facts`` as views for use with ``spark.sql``.
    """
    store = StarStore(spark, new_scratch_path(spark, "star"))
    store.load(star.build_star(stored_panel(spark, data_dir)))
    store.register_views()
    return store.read().facts


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored panel's country dimension, with ids in order of first appearance."""
    return star.build_dimension(stored_panel(spark, data_dir), star.COUNTRY_DIMENSION)


def dim_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored panel's indicator dimension, with ids in order of first appearance."""
    return star.build_dimension(stored_panel(spark, data_dir), star.INDICATOR_DIMENSION)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting dimension attributes in the newly fetched data."""
    return star.find_attribute_conflicts(load_localized_panel(spark, data_dir))


def star_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes, duplicate fact keys and orphaned foreign keys in the star schema."""
    return star.find_constraint_violations(load_stored_star(spark, data_dir))


def star_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star schema into a flat panel."""
    return star.to_panel(load_stored_star(spark, data_dir))


def star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched data into a copy of the star schema and return each fact's action."""
    target = StarStore(spark, new_scratch_path(spark, "star"))
    territory_names = read_table(spark, data_dir, "territory_names")
    merged = upsert_star(
        load_stored_star(spark, data_dir),
        load_clean_panel(spark, data_dir),
        target,
        territory_names,
    )
    return star.join_dimension_codes(merged).select(
        *star.FACT_KEY, "value", "country_code", "indicator_code", "action"
    )


def region_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population and GDP facts by year, region and income group, with subtotals."""
    return rollups.build_economy_rollup(load_stored_star(spark, data_dir))
