"""Queries for the full refresh (raw panel to reports), its steps, and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.functions.panel import is_indicator
from panelbook.indicators import GDP, GDP_PER_CAPITA
from panelbook.operators import cleaning, features, quality, reports, updates
from panelbook.operators.joins import join_on_panel_key
from panelbook.operators.ordering import number_rows
from panelbook.operators.star import COUNTRY_DIMENSION, join_dimension_codes, to_panel
from panelbook.plans import maintenance, refresh
from panelbook.plans.edition import Edition
from panelbook.queries.inputs import (
    VALID_YEARS,
    load_clean_panel,
    current_catalog,
    load_localized_panel,
    build_replay_service,
    stored_panel,
    load_stored_star,
)
from panelbook.scratch import new_scratch_path, stage
from panelbook.session import run_concurrently
from panelbook.sources.panel_table import PanelTable
from panelbook.sources.snapshots import load_snapshot, read_csv
from panelbook.sources.star_store import StarStore
from panelbook.sources.tables import read_table, table_path, write_table


def _run_refresh(
    spark: SparkSession, folder: str, output_path: str, **options: object
) -> Edition:
    return refresh.run_refresh(
        spark,
        table_path(folder, "api_pages"),
        output_path,
        names_path=table_path(folder, "territory_names"),
        years=VALID_YEARS,
        **options,
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh from the landed pages; return the processed snapshot as written."""
    edition = _run_refresh(spark, folder, new_scratch_path(spark, "edition"))
    return read_csv(spark, edition.processed_snapshot, schemas.PROCESSED_SNAPSHOT)


def service_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch from the replay service and publish in one call; return the rows the dashboard loads.

    ``position`` numbers the rows in snapshot order, which matches the fetch order.
    """
    edition = refresh.fetch_and_refresh(
        *build_replay_service(spark, folder),
        new_scratch_path(spark, "edition"),
        names_path=table_path(folder, "territory_names"),
        years=VALID_YEARS,
    )
    snapshot = load_snapshot(spark, edition.processed_snapshot)
    return number_rows(snapshot, ["line_no"], "position").select(
        "position", *schemas.PANEL_COLUMNS
    )


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart a refresh over an existing edition; return the star schema's facts.

    The first run stops before writing the star schema.
    """
    output_path = new_scratch_path(spark, "edition")
    refresh.publish_panel(stored_panel(spark, folder), output_path)
    _run_refresh(spark, folder, output_path, stop_after="processed_snapshot")
    edition = _run_refresh(spark, folder, output_path)
    return join_dimension_codes(edition.star.read()).select(
        "country_id", "indicator_id", *schemas.OBSERVATION_KEY, "value"
    )


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cast, validate and deduplicate the raw panel, then add German country names."""
    return load_localized_panel(spark, folder)


def raw_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw row dropped during cleaning, with the reason."""
    return cleaning.audit_dropped_rows(read_table(spark, folder, "raw_panel"))


def featured_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw panel, append GDP per capita and write the processed CSV snapshot."""
    raw = read_table(spark, folder, "raw_panel")
    panel = refresh.process_raw_panel(raw, read_table(spark, folder, "territory_names"))
    refresh.write_processed_snapshot(
        panel, new_scratch_path(spark, "processed_snapshot")
    )
    return panel.select(*schemas.PANEL_COLUMNS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four data quality checks on the raw and processed panels."""
    return quality.check_raw_and_processed(
        read_table(spark, folder, "raw_panel"), VALID_YEARS
    )


def pivot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot to one row per country and year, with a column for each main indicator."""
    return features.pivot_indicators(load_clean_panel(spark, folder))


def per_capita_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each observation by the country's population in the same year."""
    return features.per_capita(load_clean_panel(spark, folder))


def population_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's relative population change from the first to the last year."""
    return reports.population_change(load_localized_panel(spark, folder))


def _published(report: DataFrame) -> DataFrame:
    return write_table(report, new_scratch_path(report.sparkSession, "report"))


def report_top_population(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ten most populous countries in the latest year."""
    return _published(reports.top_population(load_localized_panel(spark, folder)))


def report_top_gdp_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ten countries with the highest GDP per capita in the latest year."""
    return _published(reports.top_gdp_per_capita(load_localized_panel(spark, folder)))


def report_population_change_top(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ten countries with the highest population growth."""
    return _published(
        reports.population_change_top(load_localized_panel(spark, folder))
    )


def report_population_change_bottom(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ten countries with the lowest population growth."""
    return _published(
        reports.population_change_bottom(load_localized_panel(spark, folder))
    )


def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the new fetch against the stored panel; return added, removed and revised rows."""
    return updates.diff_panels(
        stored_panel(spark, folder), load_clean_panel(spark, folder)
    )


def panel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a copy of the stored panel; return each row with its merge action."""
    feed = read_table(spark, folder, "observation_feed")
    catalog = current_catalog(spark, folder)
    territory_names = read_table(spark, folder, "territory_names")
    merged, changes = maintenance.merge_feed(
        stored_panel(spark, folder), feed, catalog, territory_names
    )
    table = PanelTable(spark, new_scratch_path(spark, "panel"))
    table.publish(merged)
    observations = table.read().select(*schemas.OBSERVATION_KEY, "value")
    return join_on_panel_key(observations, changes.drop("value")).fillna(
        {"action": "kept"}
    )


def indicator_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replace GDP in a copy of the stored panel with the new fetch; return each row's origin."""
    table = PanelTable(spark, new_scratch_path(spark, "panel"))
    table.publish(stored_panel(spark, folder))
    territory_names = read_table(spark, folder, "territory_names")
    maintenance.backfill_indicator(
        table, load_clean_panel(spark, folder), GDP, territory_names
    )
    origin = (
        F.when(is_indicator(GDP), "fetched")
        .when(is_indicator(GDP_PER_CAPITA), "derived")
        .otherwise("stored")
    )
    return table.read().select(
        *schemas.OBSERVATION_KEY, "value", origin.alias("origin")
    )


def update_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three update jobs; return the stored German names of the countries each job adds."""
    stored = stored_panel(spark, folder)
    star = load_stored_star(spark, folder)
    feed = read_table(spark, folder, "observation_feed")
    catalog = current_catalog(spark, folder)
    territory_names = read_table(spark, folder, "territory_names")
    fetched = stage(load_clean_panel(spark, folder), "fetched")
    upsert_table, backfill_table = (
        PanelTable(spark, new_scratch_path(spark, "panel")) for _ in range(2)
    )
    star_store = StarStore(spark, new_scratch_path(spark, "star"))
    backfill_table.publish(stored)
    run_concurrently(
        spark,
        lambda: upsert_table.publish(
            maintenance.merge_feed(stored, feed, catalog, territory_names)[0]
        ),
        lambda: maintenance.backfill_indicator(
            backfill_table, fetched, GDP, territory_names
        ),
        lambda: maintenance.upsert_star(star, fetched, star_store, territory_names),
    )

    def get_new_countries(
        job: str, updated: DataFrame, existing: DataFrame
    ) -> DataFrame:
        by_country = updated.groupBy(
            F.lit(job).alias("job"), "country_code", "country_name_de"
        )
        row_counts = by_country.agg(F.count("*").alias("row_count"))
        new_countries = row_counts.join(
            existing.select("country_code").distinct(), "country_code", "left_anti"
        )
        return new_countries.dropna(subset=["country_code"]).select(*row_counts.columns)

    return (
        get_new_countries("panel_upsert", upsert_table.read(), stored)
        .unionByName(
            get_new_countries("indicator_backfill", backfill_table.read(), stored)
        )
        .unionByName(
            get_new_countries(
                "star_upsert",
                to_panel(star_store.read()),
                COUNTRY_DIMENSION.keys(star.countries),
            )
        )
    )
