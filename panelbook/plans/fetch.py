"""Fetch pulls from the paginated service and write all responses, including failures, to a landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import files, schemas
from panelbook.indicators import FETCHED_INDICATORS
from panelbook.operators.joins import lookup
from panelbook.operators.ordering import number_rows
from panelbook.scratch import stage
from panelbook.sources.pages import (
    CATALOG_ENDPOINT,
    INDICATOR_ENDPOINT,
    PAGE_KEY,
    LandedPages,
    failure_reason,
    parse_response_metadata,
    record_count,
)
from panelbook.sources.service import Service
from panelbook.sources.tables import read_parquet_or_empty, create_small_table

# Each batch requests this many pages per pull, or the number already fetched if that is larger.
# Long pulls need few batches, and a pull that fails or reports a bogus page count wastes few requests.
PAGES_PER_BATCH = 250

_PULL_COLUMNS = ("pull_id", "source_id", "endpoint")


def build_pulls(
    spark: SparkSession,
    indicators: Sequence[str] = FETCHED_INDICATORS,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Build one pull for the country catalog and one per indicator, numbered in that order.

    If the service has several instances, ``sources`` lists them by ``source_id``, and each
    endpoint is pulled from all of them in ascending order.
    """
    endpoints = [CATALOG_ENDPOINT, *(INDICATOR_ENDPOINT + code for code in indicators)]
    if sources is None:
        sources = create_small_table(spark, [(1,)], "source_id bigint")
    exploded_endpoints = F.posexplode(F.lit(endpoints)).alias("place", "endpoint")
    pulls = (
        sources.select("source_id").distinct().select("source_id", exploded_endpoints)
    )
    return number_rows(pulls, ["place", "source_id"], "pull_id").select(*_PULL_COLUMNS)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all responses written to the landing folder so far."""
    return read_parquet_or_empty(spark, landing_path, schemas.LANDING)


def fetch_pulls(
    pulls: DataFrame,
    service: Service,
    landing_path: str,
    pages_per_wave: int = PAGES_PER_BATCH,
) -> None:
    """Fetch all pages of ``pulls`` (see :func:`build_pulls`) into the new folder ``landing_path``.

    The first batch requests page 1 of every pull, which reports the page count. Later batches fetch
    the remaining pages in parallel, both across and within pulls.
    """
    if files.has_data(pulls.sparkSession, landing_path):
        raise FileExistsError(
            f"{landing_path} holds another fetch. Resume that, or land elsewhere."
        )
    first_pages = pulls.withColumns({"resume_page": F.lit(1), "pages_needed": F.lit(1)})
    _fetch_in_batches(first_pages, service, landing_path, pages_per_wave, resumed=False)


def resume_aborted_pulls(
    spark: SparkSession,
    service: Service,
    landing_path: str,
    pages_per_wave: int = PAGES_PER_BATCH,
) -> None:
    """Resume each aborted pull in ``landing_path`` from its first missing or failed page."""
    responses = read_landing(spark, landing_path)
    sources = responses.select("pull_id", "source_id").distinct()
    aborted_pulls = LandedPages(responses).aborted().join(sources, "pull_id")
    _fetch_in_batches(
        aborted_pulls, service, landing_path, pages_per_wave, resumed=True
    )


def build_fetch_report(spark: SparkSession, landing_path: str) -> DataFrame:
    """Report the latest response for each required page, up to and including its pull's first failure.

    ``run_no`` is 1 for the original fetch and 2 for a resumed one. ``outcome`` is ``ok``,
    ``no_answer`` (including timeouts), ``error_status`` or ``invalid_json``. ``records`` is null
    for a failed page. Also logs aborted pulls.
    """
    responses = read_landing(spark, landing_path)
    landed_pages = LandedPages(responses)
    landed_pages.report_aborted()
    latest_ids = responses.groupBy(*PAGE_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    # Compute the size metrics and drop the bodies before joining, to keep the shuffles small.
    size_columns = {
        "body_bytes": F.octet_length("body").cast("bigint"),
        "records": record_count(),
    }
    response_metrics = stage(responses.withColumns(size_columns).drop("body"), "sizes")
    pages = response_metrics.join(
        latest_ids.select("response_id"), "response_id", "left_semi"
    )
    page_limits = landed_pages.audit().select("pull_id", "resume_page", "pages_needed")
    is_failed = F.col("page_no").eqNullSafe(F.col("resume_page"))
    return (
        lookup(pages, page_limits, ["pull_id"])
        .filter(F.col("page_no") <= F.coalesce("resume_page", "pages_needed"))
        .select(
            "source_id",
            "endpoint",
            "page_no",
            F.when(F.col("resumed"), 2).otherwise(1).alias("run_no"),
            "http_status",
            F.when(is_failed, failure_reason()).otherwise("ok").alias("outcome"),
            "body_bytes",
            F.when(~is_failed, F.col("records")).alias("records"),
        )
    )


def _fetch_in_batches(
    pulls: DataFrame,
    service: Service,
    landing_path: str,
    pages_per_wave: int,
    resumed: bool,
) -> None:
    pages_fetched = F.col("resume_page").cast("bigint") - 1
    last_page = F.least(
        "pages_needed", pages_fetched + F.greatest(pages_fetched, F.lit(pages_per_wave))
    )
    page_numbers = F.sequence(F.col("resume_page").cast("int"), last_page.cast("int"))
    pending = stage(
        pulls.select(*_PULL_COLUMNS, "resume_page", "pages_needed"), "pulls"
    )
    while not pending.isEmpty():
        requests = pending.select(
            *_PULL_COLUMNS, F.explode(page_numbers).alias("page_no")
        )
        batch = _append_to_landing(
            service(requests).withColumn("resumed", F.lit(resumed)), landing_path
        )
        pending = stage(_get_pending_pulls(pending, batch), "pulls")


def _append_to_landing(responses: DataFrame, landing_path: str) -> DataFrame:
    """Append responses with IDs above the current maximum, and read the new rows back."""
    spark = responses.sparkSession
    last_id = (
        read_landing(spark, landing_path).agg(F.max("response_id")).first()[0] or 0
    )
    response_id = F.monotonically_increasing_id() + (last_id + 1)
    responses.select(response_id.alias("response_id"), "*").write.mode(
        "append"
    ).parquet(landing_path)
    return read_landing(spark, landing_path).filter(F.col("response_id") > last_id)


def _get_pending_pulls(pulls: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the pulls that had no failures in this batch and still have pages to fetch."""
    progress = (
        parse_response_metadata(batch)
        .groupBy("pull_id")
        .agg(
            F.bool_and("ok").alias("ok"),
            F.max("declared_pages").alias("declared_pages"),
            (F.max("page_no") + 1).alias("resume_page"),
        )
    )
    return (
        pulls.drop("resume_page")
        .join(progress, "pull_id")
        .withColumn("pages_needed", F.coalesce("declared_pages", "pages_needed"))
        .filter(F.col("ok") & (F.col("resume_page") <= F.col("pages_needed")))
        .select(*pulls.columns)
    )
