"""Parse landed responses from the paginated API into records.

A *pull* is one paginated read of one endpoint. Its first page declares the total page count, and
each page is the JSON array ``[meta, records]``. If a page landed more than once, the latest
response is used. A pull with a missing or failed page is *aborted* and yields no records, because
a partial fetch would be indistinguishable from countries having no data.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import parse_whole
from panelbook.operators.joins import lookup
from panelbook.operators.ordering import number_rows
from panelbook.scratch import stage

log = logging.getLogger(__name__)

CATALOG_ENDPOINT = "/country"
INDICATOR_ENDPOINT = "/country/all/indicator/"

PAGE_KEY = ("pull_id", "page_no")
RECORD_KEY = (*PAGE_KEY, "record_no")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = f"end_{uuid4().hex}"
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLAT_METADATA_PATTERN = (
    rf'(?s)\A\s*\[\s*\{{(?:[^{{}}"]++|{_JSON_STRING_PATTERN})*+\}}\s*,\s*(?=\[)'
)
# A JSON array has fewer than 2**31 elements, so the page and record numbers fit into one bigint.
_RECORD_NO_BITS = 31


class AbortedPullsError(RuntimeError):
    """Raised when one or more pulls have missing or failed pages."""


def is_catalog_page() -> Column:
    """Return whether a response is from the country catalog endpoint."""
    return F.col("endpoint") == CATALOG_ENDPOINT


def is_indicator_page() -> Column:
    """Return whether a response is from an indicator endpoint, which serves observations."""
    return F.col("endpoint").startswith(INDICATOR_ENDPOINT)


def is_success() -> Column:
    """Return whether a response has HTTP status 200 and a valid JSON body. Never null."""
    # Spark's JSON parsers stop after the first value and return null on errors. Append a random
    # marker field that cannot occur in the body; it is only reached if the entire body parses.
    body = F.col("body")
    wrapped_body = F.concat(F.lit('{"body":'), body, F.lit(f',"{_END_MARKER}":true}}'))
    is_parsed = F.from_json(
        wrapped_body, f"{_END_MARKER} boolean", _STRICT_JSON_OPTIONS
    )[_END_MARKER]
    # That check misses trailing fields, so reparse only the bodies that might contain them.
    may_have_trailing_fields = ~body.rlike(r"\A\s*\[") | body.rlike(r'\]\s*,\s*"')
    is_single_value = ~may_have_trailing_fields | (
        F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    )
    return F.coalesce(
        (F.col("http_status") == 200) & is_parsed & is_single_value, F.lit(False)
    )


def failure_reason() -> Column:
    """Return the failure reason for an unsuccessful response."""
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "error_status")
        .otherwise("invalid_json")
    )


def _has_records() -> Column:
    """Return whether the second element of a valid body is a non-empty array."""
    matches_fast_path = F.col("body").rlike(rf"{_FLAT_METADATA_PATTERN}\[\s*+[^\]]")
    return matches_fast_path | F.get_json_object("body", "$[1][0]").isNotNull()


def _extract_records_json() -> Column:
    """Return a string starting with a valid body's records array, or null if it has none."""
    # Metadata and records have different types, so no schema fits the whole body. Stripping a flat
    # metadata object by regex saves a parse; other bodies fall back to the JSON parser.
    after_metadata = F.get(F.split("body", _FLAT_METADATA_PATTERN, 2), 1)
    return F.coalesce(
        after_metadata, F.when(_has_records(), F.get_json_object("body", "$[1]"))
    )


def record_count() -> Column:
    """Return the number of records in a valid body."""
    return F.coalesce(F.json_array_length(_extract_records_json()), F.lit(0)).cast(
        "bigint"
    )


def parse_response_metadata(responses: DataFrame) -> DataFrame:
    """Replace each body with its pagination metadata, parsing a typical body only once.

    ``declared_pages`` is null unless the response is a successful first page with a valid count.
    """
    ok = F.col("ok")
    metadata_prefix = F.regexp_extract("body", _FLAT_METADATA_PATTERN, 0)
    metadata_json = F.when(
        metadata_prefix != "", F.concat(metadata_prefix, F.lit("[]]"))
    ).otherwise(F.col("body"))
    is_valid_first_page = (
        ok & (F.col("page_no") == 1) & (F.json_array_length(metadata_json) >= 2)
    )
    page_count = parse_whole(F.get_json_object(metadata_json, "$[0].pages"))
    return responses.withColumn("ok", is_success()).select(
        "response_id",
        *PAGE_KEY,
        "endpoint",
        ok,
        F.when(is_valid_first_page, page_count).alias("declared_pages"),
        (ok & _has_records()).alias("has_records"),
    )


def filter_pulls_with_pages(responses: DataFrame, pages: Column) -> DataFrame:
    """Return all responses of pulls with a page matching ``pages``, without reading any bodies.

    A pull normally uses a single endpoint. When the metadata columns confirm this, ``pages`` alone
    selects the same rows as the semi join, and predicate pushdown avoids reading the other bodies.
    """
    matching_responses = responses.filter(pages)
    pull_responses = responses.join(
        matching_responses.select("pull_id"), "pull_id", "left_semi"
    )
    return (
        matching_responses
        if pull_responses.filter(~pages.eqNullSafe(True)).isEmpty()
        else pull_responses
    )


def explode_records(
    responses: DataFrame, selected_ids: DataFrame, record_schema: str
) -> DataFrame:
    """Explode the successful responses listed in ``selected_ids`` into records numbered per page.

    As long as the ids are small enough to broadcast, bodies are parsed without a shuffle. JSON
    compresses well, so a low ``spark.sql.files.maxPartitionBytes`` gives the best parallelism.
    """
    pages_df = responses.join(selected_ids, "response_id")
    records_json = _extract_records_json()
    parsed_array = F.from_json(records_json, f"array<struct<{record_schema}>>")
    # A single non-object element fails the whole array, so fall back to parsing each record.
    parsed_per_record = F.transform(
        F.from_json(records_json, "array<string>"),
        lambda record: F.from_json(record, record_schema),
    )
    passthrough_cols = [name for name in pages_df.columns if name != "body"]
    records = F.posexplode(F.coalesce(parsed_array, parsed_per_record)).alias(
        "index", "record"
    )
    record_no = F.col("index").cast("bigint") + 1
    return pages_df.select(*passthrough_cols, records).select(
        *passthrough_cols, record_no.alias("record_no"), "record.*"
    )


def _build_page_slots(responses: DataFrame) -> DataFrame:
    """Return one row per landed page, plus a placeholder row wherever a gap could start.

    This finds the first missing page without enumerating a potentially huge declared page count.
    """
    next_page = F.col("page_no").cast("bigint") + 1
    gap_candidates = responses.select(
        "pull_id", F.explode(F.array(F.lit(1), next_page)).alias("page_no")
    )
    metadata_cols = ("ok", "declared_pages", "has_records")
    return (
        parse_response_metadata(responses)
        .unionByName(gap_candidates, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("response_id").alias("responses"),
            F.min("response_id").alias("first_response_id"),
            F.min_by("endpoint", "response_id").alias("endpoint"),
            F.max("response_id").alias("response_id"),
            *[F.max_by(name, "response_id").alias(name) for name in metadata_cols],
        )
    )


def _audit_page_slots(slots: DataFrame) -> DataFrame:
    page_counts = slots.filter(F.col("page_no") == 1).select(
        "pull_id", F.greatest("declared_pages", F.lit(1)).alias("pages_needed")
    )
    is_required = F.col("page_no").between(1, F.col("pages_needed"))
    is_landed = F.col("responses") > 0
    is_ok = F.col("ok").eqNullSafe(True)
    resume_page = F.min(F.when(is_required & ~is_ok, F.col("page_no")))
    status = (
        F.when(resume_page.isNotNull(), "aborted")
        .when(F.count_if(is_required & F.col("has_records")) == 0, "empty")
        .otherwise("complete")
    )
    slots_by_pull = lookup(slots, page_counts, ["pull_id"]).groupBy("pull_id")
    return slots_by_pull.agg(
        F.min_by("endpoint", "first_response_id").alias("endpoint"),
        F.sum("responses").alias("responses"),
        F.max("pages_needed").alias("pages_needed"),
        (F.max("pages_needed") - F.count_if(is_required & is_landed)).alias(
            "pages_missing"
        ),
        F.count_if(is_required & is_landed & ~is_ok).alias("pages_failed"),
        F.count_if(~is_required & is_landed).alias("pages_ignored"),
        resume_page.alias("resume_page"),
        status.alias("status"),
    )


class LandedPages:
    """Audits and parses the pulls in a table of API responses.

    Bodies are validated once, without being shuffled. All further checks use a small staged table
    of per-page metadata, and only the bodies of accepted pages are parsed into records.
    """

    def __init__(self, responses: DataFrame):
        self._responses = responses
        self._slots = stage(_build_page_slots(responses), "pages")
        self._pulls = stage(_audit_page_slots(self._slots), "pulls")

    def audit(self) -> DataFrame:
        """Return one row per pull with missing, failed and ignored page counts and resume page."""
        return self._pulls

    def aborted(self) -> DataFrame:
        """Return the audit rows of pulls that yield no records due to a missing or failed page."""
        return self._pulls.filter(F.col("status") == "aborted")

    def report_aborted(self) -> int:
        """Return the number of aborted pulls, logging a warning with the first id if any exist."""
        aborted_count, first_pull_id = (
            self.aborted().agg(F.count("*"), F.min("pull_id")).first()
        )
        if aborted_count:
            log.warning(
                "%d aborted pulls give no records; the first is pull %d",
                aborted_count,
                first_pull_id,
            )
        return aborted_count

    def require_whole(self) -> "LandedPages":
        """Return ``self``, or raise :class:`AbortedPullsError` if any pull was aborted."""
        if aborted_count := self.report_aborted():
            raise AbortedPullsError(
                f"{aborted_count} pulls were aborted. Resume the fetch first."
            )
        return self

    def records(self, record_schema: str, pages: Column | None = None) -> DataFrame:
        """Return the records of complete pulls, optionally filtering responses by ``pages``."""
        return self._decode(self._accepted(), record_schema, pages)

    def ordered_records(
        self, record_schema: str, pages: Column | None = None
    ) -> DataFrame:
        """Like :meth:`records`, but add a ``row_no`` ordered by pull, page and record."""
        ranked_pages = number_rows(self._accepted(), PAGE_KEY, "page_rank")
        row_no = F.shiftleft("page_rank", _RECORD_NO_BITS) + F.col("record_no")
        records_df = self._decode(ranked_pages, record_schema, pages)
        return records_df.withColumn("row_no", row_no).drop("page_rank")

    def _accepted(self) -> DataFrame:
        complete_pulls = self._pulls.filter(F.col("status") == "complete").select(
            "pull_id", "pages_needed"
        )
        return (
            lookup(self._slots.filter("has_records"), complete_pulls, ["pull_id"])
            .filter(F.col("page_no").between(1, F.col("pages_needed")))
            .select("response_id", *PAGE_KEY)
        )

    def _decode(
        self, accepted_pages: DataFrame, record_schema: str, pages: Column | None
    ) -> DataFrame:
        matching_responses = (
            self._responses if pages is None else self._responses.filter(pages)
        )
        bodies = matching_responses.select("response_id", *PAGE_KEY, "endpoint", "body")
        return explode_records(
            bodies, stage(accepted_pages.drop(*PAGE_KEY), "accepted"), record_schema
        )
