"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelbook import schemas
from panelbook.dashboard.labels import create_standard_labels
from panelbook.dashboard.selection import Selection
from panelbook.indicators import FETCHED_INDICATORS, YearRange, reporting_years
from panelbook.operators.cleaning import clean
from panelbook.plans import fetch, maintenance
from panelbook.plans.dashboard import build_dashboard, compute_control_totals
from panelbook.plans.edition import STEPS, Edition
from panelbook.plans.refresh import fetch_and_refresh, run_refresh, updating
from panelbook.queries import all_queries
from panelbook.session import build_session
from panelbook.sources.pages import AbortedPullsError, LandedPages
from panelbook.sources.service import HttpService
from panelbook.sources.star_store import StarStore
from panelbook.sources.tables import read_parquet, create_small_table, stream_parquet
from panelbook.sources.territories import read_territory_names
from panelbook.streaming.buckets import NUM_BUCKETS
from panelbook.streaming.figures import GdpPerCapita, LatestValues, RegionShares
from panelbook.streaming.job import StreamJob
from panelbook.streaming.pages import PageIngest
from panelbook.streaming.records import (
    DailyQuality,
    ObservationCleaning,
    RevisionAlerts,
)

Arguments = argparse.Namespace


def _create_service(args: Arguments) -> HttpService:
    return HttpService(
        args.base_url,
        years=args.years,
        page_size=args.page_size,
        timeout=args.timeout,
        pause=args.pause,
        connections=args.connections,
    )


def _pulls(spark: SparkSession, args: Arguments) -> DataFrame:
    sources_df = create_small_table(
        spark, [(source,) for source in args.sources], "source_id bigint"
    )
    return fetch.build_pulls(spark, args.indicators, sources_df)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Fetch from the live service and publish a whole edition, in one run."""
    refresh_kwargs = {
        "names_path": args.names,
        "years": args.years,
        "strict": args.strict,
    }
    fetch_and_refresh(
        _pulls(spark, args), _create_service(args), args.edition, **refresh_kwargs
    )


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch the catalog and the indicators from the live service and land the responses."""
    if args.resume:
        fetch.resume_aborted_pulls(spark, _create_service(args), args.landing)
    else:
        fetch.fetch_pulls(_pulls(spark, args), _create_service(args), args.landing)
    landed_pages = LandedPages(fetch.read_landing(spark, args.landing))
    landed_pages.audit().show(truncate=False)
    landed_pages.require_whole()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish snapshots, checks, star schema and reports from landed responses."""
    run_refresh(
        spark,
        args.landing,
        args.edition,
        names_path=args.names,
        years=args.years,
        strict=args.strict,
        stop_after=args.stop_after,
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's tables for one selection."""
    if args.labels:
        labels_df = read_parquet(spark, args.labels, schemas.LABELS)
    else:
        labels_df = create_standard_labels(spark)
    selection = Selection(
        args.indicator, args.years, args.regions, args.incomes, args.countries
    )
    outputs = build_dashboard(
        spark, args.snapshot, selection, args.output, labels_df, args.multiline
    )
    compute_control_totals(outputs).show(truncate=False)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge an observation feed into an edition."""
    edition = Edition(spark, args.edition)
    feed_df = read_parquet(spark, args.feed, schemas.OBSERVATION_FEED)
    with updating(edition) as table:
        names_df = read_territory_names(spark, args.names)
        changes_df = maintenance.upsert_feed(
            table, feed_df, edition.catalog(), names_df
        )
        changes_df.groupBy("action").count().show()


def _read_clean_panel(spark: SparkSession, args: Arguments) -> DataFrame:
    return clean(read_parquet(spark, args.raw_panel, schemas.RAW_PANEL))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Replace one indicator in an edition."""
    panel_df = _read_clean_panel(spark, args)
    names_df = read_territory_names(spark, args.names)
    with updating(Edition(spark, args.edition)) as table:
        maintenance.backfill_indicator(table, panel_df, args.indicator, names_df)


def _star_upsert(spark: SparkSession, args: Arguments) -> None:
    """Write a star schema with a raw panel merged into it, keeping its ids."""
    star = StarStore(spark, args.star).read()
    target_store = StarStore(spark, args.output)
    maintenance.upsert_star(
        star,
        _read_clean_panel(spark, args),
        target_store,
        read_territory_names(spark, args.names),
    )


def _open_edition(spark: SparkSession, args: Arguments) -> Edition:
    if args.edition is None:
        raise SystemExit(f"The stream {args.job} needs --edition.")
    return Edition(spark, args.edition)


def _alerts(spark: SparkSession, args: Arguments) -> RevisionAlerts:
    edition = _open_edition(spark, args)
    published_df = edition.panel.read()
    run_id = edition.run_id()
    return RevisionAlerts(
        spark, args.output, published_df, args.tolerance, run_id, args.buckets
    )


_STREAM_JOB_FACTORIES: dict[str, Callable[[SparkSession, Arguments], StreamJob]] = {
    "pages": lambda spark, args: PageIngest(spark, args.output),
    "latest-values": lambda spark, args: LatestValues(spark, args.output),
    "gdp-per-capita": lambda spark, args: GdpPerCapita(spark, args.output),
    "quality": lambda spark, args: DailyQuality(spark, args.output, args.years),
    "clean": lambda spark, args: ObservationCleaning(
        spark, args.output, _open_edition(spark, args).catalog()
    ),
    "region-shares": lambda spark, args: RegionShares(
        spark, args.output, _open_edition(spark, args).catalog(), args.buckets
    ),
    "alerts": _alerts,
}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream landed responses (job "pages") or an observation feed (all other jobs)."""
    schema = schemas.RESPONSES if args.job == "pages" else schemas.OBSERVATION_FEED
    job = _STREAM_JOB_FACTORIES[args.job](spark, args)
    job.start(
        stream_parquet(spark, args.source, schema), args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a folder of tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parse_year_range(text: str) -> YearRange:
    first, _, last = text.partition(":")
    return YearRange(int(first), int(last or first))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelbook", description="Jobs for indicator panels."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *positionals: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser.add_argument

    years_kwargs = {"type": _parse_year_range, "metavar": "FIRST:LAST"}
    names_kwargs = {"help": "Parquet table of German country names"}
    strict_kwargs = {
        "action": "store_true",
        "help": "publish nothing if a pull was aborted",
    }

    def add_service_options(add_arg: Callable) -> Callable:
        add_arg("--indicators", nargs="+", default=FETCHED_INDICATORS)
        add_arg(
            "--sources",
            nargs="+",
            type=int,
            default=[1],
            help="fill {source_id} in the URL",
        )
        add_arg("--years", default=reporting_years(), **years_kwargs)
        add_arg("--page-size", type=int, default=HttpService.page_size)
        add_arg(
            "--timeout",
            type=float,
            default=HttpService.timeout,
            help="seconds per request",
        )
        add_arg(
            "--pause",
            type=float,
            default=HttpService.pause,
            help="seconds after each request",
        )
        add_arg("--connections", type=int, default=HttpService.connections)
        return add_arg

    add_arg = add_service_options(
        add_command("publish", _publish, "base_url", "edition")
    )
    add_arg("--names", **names_kwargs)
    add_arg("--strict", **strict_kwargs)

    add_arg = add_service_options(add_command("fetch", _fetch, "base_url", "landing"))
    add_arg(
        "--resume", action="store_true", help="fetch only what aborted pulls still lack"
    )

    add_arg = add_command("refresh", _refresh, "landing", "edition")
    add_arg("--names", **names_kwargs)
    add_arg("--years", help="years that the checks accept", **years_kwargs)
    add_arg("--strict", **strict_kwargs)
    add_arg("--stop-after", choices=STEPS, default=STEPS[-1])

    add_arg = add_command("dashboard", _dashboard, "snapshot", "output")
    add_arg("--labels", help="Parquet table of display labels")
    add_arg("--multiline", action="store_true", help="quoted fields may span lines")
    add_arg(
        "--indicator", help="by default population or, if that is absent, the first"
    )
    add_arg("--years", **years_kwargs)
    add_arg("--regions", nargs="*", help="as displayed")
    add_arg("--incomes", nargs="*", help="as displayed")
    add_arg("--countries", nargs="*", default=())

    add_command("upsert", _upsert, "feed", "edition")("--names", **names_kwargs)
    add_command("backfill", _backfill, "indicator", "raw_panel", "edition")(
        "--names", **names_kwargs
    )
    add_command("star-upsert", _star_upsert, "raw_panel", "star", "output")(
        "--names", **names_kwargs
    )

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=_STREAM_JOB_FACTORIES)
    add_arg("source")
    add_arg("output")
    add_arg("--edition", help="supplies the catalog and the published figures")
    add_arg("--interval", help='such as "1 minute"; without it, stop once caught up')
    add_arg(
        "--years",
        default=reporting_years(),
        help="years that the checks accept",
        **years_kwargs,
    )
    add_arg(
        "--tolerance",
        type=float,
        default=0.1,
        help="relative change that raises an alert",
    )
    add_arg(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="for the figures of alerts and shares",
    )

    add_arg = add_command("query", _query)
    add_arg("name", choices=all_queries(), metavar="name")
    add_arg("tables")
    add_arg(
        "--output", help="write Parquet to this new folder instead of showing some rows"
    )
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command in an existing Spark session."""
    args = _build_parser().parse_args(argv)
    args.run(spark, args)


def main() -> None:
    """Parse ``sys.argv`` and run the command in a new Spark session."""
    args = _build_parser().parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    with build_session("panelbook") as spark:
        try:
            args.run(spark, args)
        except (AbortedPullsError, FileExistsError, FileNotFoundError) as error:
            raise SystemExit(str(error)) from error
