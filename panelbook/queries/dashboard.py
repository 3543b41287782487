"""Dashboard view queries for the default selection and all saved selections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.dashboard import options, saved, views
from panelbook.dashboard.labels import build_dashboard_rows
from panelbook.dashboard.selection import DEFAULT_SELECTION
from panelbook.operators.picking import first_per_key
from panelbook.plans.dashboard import (
    Dashboard,
    build_dashboard,
    compute_control_totals,
    write_export,
)
from panelbook.plans.refresh import publish_panel
from panelbook.queries.inputs import VALID_YEARS, load_labelled_rows, stored_panel
from panelbook.schemas import OBSERVATION_KEY
from panelbook.scratch import new_scratch_path, stage
from panelbook.sources.snapshots import load_snapshot, parse_snapshot_lines
from panelbook.sources.tables import read_table, table_path


def dashboard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid rows of the archived CSV snapshot for the dashboard."""
    return load_snapshot(spark, table_path(folder, "snapshot_lines"))


def dashboard_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write all views of the archived snapshot and return a row count and control total for each."""
    written_views = build_dashboard(
        spark,
        table_path(folder, "snapshot_lines"),
        DEFAULT_SELECTION,
        new_scratch_path(spark, "views"),
        read_table(spark, folder, "display_labels"),
    )
    return compute_control_totals(written_views)


def default_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default selection for each archived file, treating it as a separate snapshot."""
    lines = parse_snapshot_lines(
        read_table(spark, folder, "snapshot_lines"), "file_name"
    )
    panels = stage(
        first_per_key(lines, ["file_name", *OBSERVATION_KEY], ["line_no"]), "snapshots"
    )
    dashboard_rows = build_dashboard_rows(
        panels, read_table(spark, folder, "display_labels")
    )
    return options.get_default_selections(dashboard_rows, ["file_name"])


def _capture_front_page(dashboard: Dashboard, phase: str) -> DataFrame:
    overview = dashboard.view("overview_kpis", DEFAULT_SELECTION)
    counts = overview.select(F.struct("indicators", "years")).scalar()
    top_ranking = dashboard.view("latest_ranking", DEFAULT_SELECTION).filter(
        F.col("side") == "top"
    )
    page = top_ranking.select(
        F.lit(phase).alias("phase"), "position", "country_code", "year", "value"
    )
    page_with_counts = page.withColumns(
        {name: counts[name] for name in ("indicators", "years")}
    )
    return stage(page_with_counts, "front_page")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten shown by a running dashboard before and after a data refresh."""
    initial_panel = stored_panel(spark, folder)
    edition = publish_panel(
        initial_panel, new_scratch_path(spark, "edition"), steps=["processed_snapshot"]
    )
    with Dashboard(edition) as dashboard:
        before = _capture_front_page(dashboard, "before")
        dashboard.refresh(
            table_path(folder, "api_pages"),
            names_path=table_path(folder, "territory_names"),
            years=VALID_YEARS,
        )
        return before.unionByName(_capture_front_page(dashboard, "after"))


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for each dashboard filter."""
    return options.filter_facets(load_labelled_rows(spark, folder))


def indicator_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label, unit, coverage and range of each indicator."""
    return options.profile_indicators(load_labelled_rows(spark, folder))


def _load_unlabelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load dashboard rows for views that do not display labels."""
    return build_dashboard_rows(stored_panel(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI counts and whether a logarithmic scale can be used."""
    return views.overview(_load_unlabelled_rows(spark, folder))


def latest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and bottom ten countries by population in the latest year."""
    return views.latest_ranking(_load_unlabelled_rows(spark, folder))


def yoy_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year changes for the ten countries whose population rose most in the last year."""
    return views.top_movers(_load_unlabelled_rows(spark, folder))


def start_end_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest absolute population increases from the first to the last year."""
    return views.start_end_comparison(_load_unlabelled_rows(spark, folder))


def population_growth_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten fastest-growing and ten fastest-shrinking populations."""
    return views.population_growth_extremes(_load_unlabelled_rows(spark, folder))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's population share and most populous country in the latest year."""
    return views.region_share(load_labelled_rows(spark, folder))


def display_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data table of all population values, with row numbers."""
    return views.display_table(load_labelled_rows(spark, folder))


def filtered_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the selected rows to CSV and return them as written."""
    return write_export(
        views.export_rows(load_labelled_rows(spark, folder)),
        new_scratch_path(spark, "export"),
    )


def _load_rows_and_selections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_labelled_rows(spark, folder), read_table(
        spark, folder, "saved_selections"
    )


def selection_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI counts for each saved selection."""
    return saved.compute_overviews(*_load_rows_and_selections(spark, folder))


def selection_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest year's top and bottom ten for each saved selection."""
    return saved.compute_rankings(*_load_rows_and_selections(spark, folder))


def selection_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year changes for the top ten movers in each saved selection."""
    return saved.top_movers(*_load_rows_and_selections(spark, folder))


def selection_start_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest increases for each saved selection."""
    return saved.largest_rises(*_load_rows_and_selections(spark, folder))


def selection_region_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest year's regional shares for each saved selection."""
    return saved.region_shares(*_load_rows_and_selections(spark, folder))
