"""Full refresh: build snapshots, quality checks, a star schema and reports from landed pages."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import files, schemas
from panelbook.functions.panel import latest_year
from panelbook.indicators import GDP_PER_CAPITA, POPULATION, YearRange, reporting_years
from panelbook.operators import reports
from panelbook.operators.catalog import attach_catalog
from panelbook.operators.cleaning import clean, drop_incomplete, localize_names
from panelbook.operators.features import add_gdp_per_capita
from panelbook.operators.quality import check_panel, check_key_counts, count_raw_keys
from panelbook.operators.star import build_star
from panelbook.plans.edition import INGEST_STEP, STEPS, Edition
from panelbook.plans.fetch import fetch_pulls
from panelbook.plans.ingest import read_catalog, read_observations, write_raw_snapshot
from panelbook.scratch import job_scratch, stage
from panelbook.session import run_concurrently
from panelbook.sources.pages import LandedPages
from panelbook.sources.panel_table import PanelTable
from panelbook.sources.service import Service
from panelbook.sources.snapshots import write_csv
from panelbook.sources.tables import empty_table, read_parquet, write_table
from panelbook.sources.territories import read_territory_names

log = logging.getLogger(__name__)


def process_raw_panel(raw_panel: DataFrame, territory_names: DataFrame) -> DataFrame:
    """Clean a raw panel, add German names and append GDP per capita."""
    return add_gdp_per_capita(
        stage(localize_names(clean(raw_panel), territory_names), "clean")
    )


def write_processed_snapshot(panel: DataFrame, path: str) -> None:
    """Overwrite the processed panel's CSV snapshot in fetch order, with appended rows sorted by key."""
    write_csv(
        panel, path, schemas.PANEL_COLUMNS, order=["row_no", *schemas.OBSERVATION_KEY]
    )


def run_refresh(
    spark: SparkSession,
    pages_path: str,
    output: str,
    *,
    names_path: str | None = None,
    years: YearRange | None = None,
    strict: bool = False,
    stop_after: str = STEPS[-1],
) -> Edition:
    """Rebuild all outputs in the folder ``output`` from the responses at ``pages_path``.

    If an earlier run with the same inputs was interrupted or ended at ``stop_after``, only the
    remaining steps run. Failed checks and a rejected star schema load are reported but do not stop
    the run. Aborted pulls fail the run only in ``strict`` mode, before anything is written.

    ``names_path`` points to a table of German country names and defaults to the Unicode locale data.
    ``years`` is the valid year range for the quality checks.
    """
    requested_steps = STEPS[: STEPS.index(stop_after) + 1]
    years = years or reporting_years()
    responses = read_parquet(spark, pages_path, schemas.RESPONSES)
    territory_names = read_territory_names(spark, names_path)
    edition = Edition(spark, output)
    with job_scratch(spark):
        landed_pages = LandedPages(responses).require_whole() if strict else None
        edition.start_run(_fingerprint_inputs(responses, territory_names, years))
        if INGEST_STEP in edition.pending_steps():
            _ingest(
                landed_pages or LandedPages(responses), territory_names, years, edition
            )
            edition.finish(INGEST_STEP)
    remaining_steps = [
        step for step in edition.pending_steps() if step in requested_steps
    ]
    _publish_from_panel(edition, years, remaining_steps)
    return edition


def fetch_and_refresh(
    pulls: DataFrame, service: Service, output: str, **refresh_kwargs: object
) -> Edition:
    """Fetch ``pulls`` and publish the results, passing ``refresh_kwargs`` to :func:`run_refresh`.

    Each call writes its responses to a new folder under ``landings``, which is retained. If a strict
    run fails on aborted pulls, the fetch can be resumed and the refresh rerun from that folder.
    """
    spark = pulls.sparkSession
    landing_path = Edition(spark, output).path(
        f"landings/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    fetch_pulls(pulls, service, landing_path)
    if not files.exists(spark, landing_path):
        write_table(empty_table(spark, schemas.LANDING), landing_path)
    return run_refresh(spark, landing_path, output, **refresh_kwargs)


@contextmanager
def updating(edition: Edition, years: YearRange | None = None) -> Iterator[PanelTable]:
    """Yield the edition's panel table for an update, then rebuild the downstream outputs.

    The panel is marked incomplete from its first change until the block exits. After a crash in
    between, nothing is published from it and further updates are rejected until a refresh.
    """
    if INGEST_STEP in edition.pending_steps():
        raise FileNotFoundError(
            f"There is no whole panel in {edition.root}. Run a refresh first."
        )
    with job_scratch(edition.spark):
        yield PanelTable(
            edition.spark, edition.panel.path, before_swap=edition.start_run
        )
    edition.finish(INGEST_STEP)
    _publish_from_panel(edition, years or reporting_years(), edition.pending_steps())


def publish_panel(
    panel: DataFrame, output: str, steps: Sequence[str] = ("processed_snapshot", "star")
) -> Edition:
    """Publish an already processed panel (e.g. an archived one) as a snapshot, star schema or both."""
    edition = Edition(panel.sparkSession, output)
    actions = {
        "processed_snapshot": partial(
            write_processed_snapshot, panel, edition.processed_snapshot
        ),
        "star": partial(_load_star, panel, None, edition),
    }
    edition.start_run()
    _run_steps(edition, actions, steps)
    return edition


def _publish_from_panel(
    edition: Edition, years: YearRange, steps: Sequence[str]
) -> None:
    panel = edition.panel.read()
    actions = {
        "checks": lambda: _write_checks(check_panel(panel, years), "featured", edition),
        "processed_snapshot": partial(
            write_processed_snapshot, panel, edition.processed_snapshot
        ),
        "star": partial(_load_star, panel, edition.catalog(), edition),
        "reports": partial(_write_reports, edition),
    }
    _run_steps(edition, actions, steps)


def _run_steps(
    edition: Edition, actions: Mapping[str, Callable], steps: Sequence[str]
) -> None:
    def run_step(step: str) -> None:
        actions[step]()
        edition.finish(step)

    with job_scratch(edition.spark):
        run_concurrently(edition.spark, *[partial(run_step, step) for step in steps])


def _fingerprint_inputs(
    responses: DataFrame, territory_names: DataFrame, years: YearRange
) -> str:
    """Fingerprint all inputs. Responses are hashed by file metadata to avoid reading their bodies."""
    file_metadata = responses.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    hashes = file_metadata.select(F.xxhash64("*").alias("hash")).union(
        territory_names.select(F.xxhash64("*"))
    )
    return f"{hashes.agg(F.bit_xor('hash')).first()[0]}:{years.first}:{years.last}"


def _ingest(
    landed_pages: LandedPages,
    territory_names: DataFrame,
    years: YearRange,
    edition: Edition,
) -> None:
    catalog, observations = run_concurrently(
        edition.spark,
        lambda: write_table(read_catalog(landed_pages), edition.path("catalog")),
        lambda: read_observations(landed_pages),
    )
    enriched = attach_catalog(observations, catalog)
    raw_panel = stage(
        enriched.select("row_no", *schemas.RAW_COLUMNS), "raw", compression="zstd"
    )
    run_concurrently(
        edition.spark,
        lambda: _check_and_process(raw_panel, territory_names, years, edition),
        lambda: write_raw_snapshot(raw_panel, edition.path("raw_snapshot")),
        lambda: write_table(landed_pages.aborted(), edition.path("aborted_pulls")),
        landed_pages.report_aborted,
    )


def _check_and_process(
    raw_panel: DataFrame, territory_names: DataFrame, years: YearRange, edition: Edition
) -> None:
    key_counts = stage(
        localize_names(count_raw_keys(raw_panel), territory_names),
        "keys",
        compression="zstd",
    )
    run_concurrently(
        edition.spark,
        lambda: edition.panel.publish(add_gdp_per_capita(drop_incomplete(key_counts))),
        lambda: _write_checks(check_key_counts(key_counts, years), "raw", edition),
    )


def _write_checks(checks: DataFrame, stage_name: str, edition: Edition) -> None:
    stored_checks = write_table(checks, edition.path(f"checks/stage={stage_name}"))
    for check in stored_checks.filter(~F.col("passed")).collect():
        log.warning(
            "%d %s rows fail the check %s",
            check.violations,
            stage_name,
            check.check_name,
        )


def _load_star(panel: DataFrame, catalog: DataFrame | None, edition: Edition) -> None:
    violations = edition.star.load(build_star(panel, catalog))
    write_table(violations, edition.path("star_violations"))


def _write_reports(edition: Edition) -> None:
    year = latest_year(edition.panel.read())
    population = edition.panel.read(POPULATION)
    # The service may also return rows with the derived indicator code; rank only the rows we computed.
    gdp_per_capita = edition.panel.read(GDP_PER_CAPITA).filter(
        F.col("row_no") == schemas.APPENDED_ROW_NO
    )
    tables = {
        "top_population": reports.build_top_values_report(population, year),
        "top_gdp_per_capita": reports.build_top_values_report(gdp_per_capita, year),
        "population_change_top": reports.population_change_top(population),
        "population_change_bottom": reports.population_change_bottom(population),
    }
    write_tasks = [
        partial(write_table, table, edition.path(f"reports/{name}"))
        for name, table in tables.items()
    ]
    run_concurrently(edition.spark, *write_tasks)
