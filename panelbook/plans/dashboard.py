"""Publish the dashboard tables in a batch job, or serve them from a long-lived session."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.dashboard import options, views
from panelbook.dashboard.labels import build_dashboard_rows
from panelbook.dashboard.selection import EMPTY_SELECTION, Selection
from panelbook.functions.numeric import is_finite
from panelbook.operators.picking import first_per_key
from panelbook.plans.edition import Edition
from panelbook.plans.refresh import fetch_and_refresh, run_refresh
from panelbook.scratch import job_scratch, stage, staging_in, temporary_dir
from panelbook.session import run_concurrently
from panelbook.sources.service import Service
from panelbook.sources.snapshots import load_snapshot, read_csv, write_csv
from panelbook.sources.tables import write_table


class ViewSpec(NamedTuple):
    """The function that computes a view, and the column summed for its control total."""

    compute: Callable[[DataFrame, Selection], DataFrame]
    measure: str


EXPORT_VIEW = "filtered_export"
VIEWS = {
    "filter_facets": ViewSpec(lambda df, _: options.filter_facets(df), "position"),
    "overview_kpis": ViewSpec(views.overview, "countries"),
    "latest_ranking": ViewSpec(views.latest_ranking, "value"),
    "yoy_top_movers": ViewSpec(views.top_movers, "delta_pct"),
    "start_end_comparison": ViewSpec(views.start_end_comparison, "delta"),
    "population_growth_extremes": ViewSpec(
        lambda df, _: views.population_growth_extremes(df), "rel_change_pct"
    ),
    "region_share": ViewSpec(views.region_share, "value_scaled"),
    "display_table": ViewSpec(views.display_table, "wert"),
    EXPORT_VIEW: ViewSpec(views.export_rows, "value"),
}


def write_export(export: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` and return the data read back from it."""
    write_csv(export, path)
    return read_csv(export.sparkSession, path, schemas.EXPORT)


def build_dashboard(
    spark: SparkSession,
    snapshot_path: str,
    selection: Selection,
    output_dir: str,
    labels: DataFrame | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Write every view of a processed snapshot under ``output_dir`` and return the written tables.

    The CSV is parsed once for all views and deduplicated by key, keeping the first row. If no
    indicator is selected, the views default to population or, if that is absent, the first indicator.
    """

    def publish_view(name: str, df: DataFrame) -> DataFrame:
        write_fn = write_export if name == EXPORT_VIEW else write_table
        return write_fn(VIEWS[name].compute(df, selection), f"{output_dir}/{name}")

    with job_scratch(spark):
        snapshot_df = load_snapshot(spark, snapshot_path, multiline).withColumnRenamed(
            "line_no", "row_no"
        )
        panel = first_per_key(snapshot_df, schemas.OBSERVATION_KEY, ["row_no"])
        dashboard_df = stage(build_dashboard_rows(panel, labels), "dashboard")
        selection = options.apply_selection_defaults(dashboard_df, selection)
        view_dfs = run_concurrently(
            spark, *[partial(publish_view, name, dashboard_df) for name in VIEWS]
        )
    return dict(zip(VIEWS, view_dfs, strict=True))


def compute_control_totals(view_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each view's row count and sum of finite measure values, for reconciling two builds."""

    def compute_view_totals(name: str) -> DataFrame:
        measure = F.col(VIEWS[name].measure).cast("double")
        total = F.coalesce(F.sum(F.when(is_finite(measure), measure)), F.lit(0.0))
        return view_dfs[name].agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            total.alias("total"),
        )

    return reduce(DataFrame.unionByName, map(compute_view_totals, view_dfs))


class Dashboard:
    """Serves views of a published edition, and can refresh it while running.

    Views read a staged copy of the parsed snapshot, so they stay available while a refresh rewrites
    the edition and after a failed refresh. Use as a context manager to clean up the copy on exit.
    """

    def __init__(self, edition: Edition, labels: DataFrame | None = None):
        self._edition = edition
        self._labels = labels
        self._loaded: tuple[str, DataFrame] | None = None
        self._cleanup = ExitStack()

    def __enter__(self) -> "Dashboard":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def view(self, name: str, selection: Selection = EMPTY_SELECTION) -> DataFrame:
        """Return one of :data:`VIEWS`. The result is valid until the loaded snapshot is discarded."""
        self._loaded = self._loaded or self._load()
        staging_dir, dashboard_df = self._loaded
        with staging_in(staging_dir):
            return VIEWS[name].compute(
                dashboard_df, options.apply_selection_defaults(dashboard_df, selection)
            )

    def refresh(self, pages_path: str, **kwargs: object) -> None:
        """Run a full refresh, passing ``kwargs`` to ``run_refresh``. Later views use the new data."""
        run_refresh(self._edition.spark, pages_path, self._edition.root, **kwargs)
        self.discard()

    def fetch_and_refresh(
        self, requests_df: DataFrame, service: Service, **kwargs: object
    ) -> None:
        """Like :meth:`refresh`, but fetch the input data from the service first."""
        fetch_and_refresh(requests_df, service, self._edition.root, **kwargs)
        self.discard()

    def discard(self) -> None:
        """Drop the loaded snapshot, so that the next view reloads it from the edition."""
        self._loaded = None
        self._cleanup.close()

    def _load(self) -> tuple[str, DataFrame]:
        spark = self._edition.spark
        staging_dir = self._cleanup.enter_context(temporary_dir(spark))
        with staging_in(staging_dir):
            snapshot_df = load_snapshot(spark, self._edition.processed_snapshot)
        return staging_dir, build_dashboard_rows(
            snapshot_df.withColumnRenamed("line_no", "row_no"), self._labels
        )
