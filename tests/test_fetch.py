"""Tests for fetching from the paginated API, using a fake HTTP transport."""

import io
import json
import time
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pytest

from panelbook import schemas
from panelbook.indicators import GDP, POPULATION, YearRange
from panelbook.plans.dashboard import Dashboard
from panelbook.plans.edition import Edition
from panelbook.plans.fetch import (
    build_pulls,
    fetch_pulls,
    build_fetch_report,
    read_landing,
    resume_aborted_pulls,
)
from panelbook.queries import ingest
from panelbook.queries.inputs import build_replay_service
from panelbook.sources.pages import CATALOG_ENDPOINT, AbortedPullsError, LandedPages
from panelbook.sources.service import HttpService
from tests import odd_tables, worked_example
from tests.builders import answer, body, observation, response
from tests.compare import get_physical_plan, collect_rows

BASE_URL = "https://statistics.invalid/v2"


def make_fake_service(
    log_dir: Path, pages: int, failures: dict[int, int | None], **service_options
) -> HttpService:
    """Return a fake service with ``pages`` pages per indicator that logs requests to ``log_dir``.

    ``failures`` maps page numbers to an HTTP error status, or to ``None`` for a timeout.
    """
    log_dir.mkdir()

    def open_url(url, timeout):
        url_parts = urlsplit(url)
        query = dict(parse_qsl(url_parts.query))
        entry = {"path": url_parts.path, "timeout": timeout, "at": time.time(), **query}
        (log_dir / uuid4().hex).write_text(json.dumps(entry))
        page_no = int(query["page"])
        if page_no in failures:
            status = failures[page_no]
            raise (
                HTTPError(url, status, "Refused", {}, None)
                if status
                else TimeoutError()
            )
        page_count = pages if "indicator" in url_parts.path else 1
        http_response = io.BytesIO(
            json.dumps([{"pages": page_count}, [{"date": page_no}]]).encode()
        )
        http_response.status = 200
        return http_response

    return HttpService(BASE_URL, open_url=open_url, **{"pause": 0, **service_options})


def read_request_log(log_dir: Path) -> list[dict]:
    return sorted(
        (json.loads(file.read_text()) for file in log_dir.iterdir()),
        key=lambda r: r["at"],
    )


def collect_pull_statuses(spark, landing_dir):
    audit_df = LandedPages(read_landing(spark, landing_dir)).audit()
    return [
        row[1:]
        for row in sorted(collect_rows(audit_df, "pull_id", "status", "resume_page"))
    ]


def test_requests_each_page_once_with_configured_options(spark, tmp_path):
    log_dir = tmp_path / "log"
    landing_dir = str(tmp_path / "landing")
    options = {
        "years": YearRange(2001, 2003),
        "page_size": 50,
        "timeout": 7,
        "pause": 0.05,
    }
    service = make_fake_service(log_dir, 3, {}, connections=1, **options)
    fetch_pulls(build_pulls(spark, [POPULATION, GDP]), service, landing_dir)

    requests = read_request_log(log_dir)
    assert len({(r["path"], r["page"]) for r in requests}) == len(requests) == 7
    assert {(r["format"], r["per_page"], r["timeout"]) for r in requests} == {
        ("json", "50", 7)
    }
    assert {(r["path"], r.get("date")) for r in requests} == {
        ("/v2/country", None),
        (f"/v2/country/all/indicator/{POPULATION}", "2001:2003"),
        (f"/v2/country/all/indicator/{GDP}", "2001:2003"),
    }
    assert all(
        b["at"] - a["at"] >= 0.05 for a, b in zip(requests, requests[1:], strict=False)
    )
    assert collect_pull_statuses(spark, landing_dir) == [("complete", None)] * 3

    with pytest.raises(FileExistsError):
        fetch_pulls(build_pulls(spark), service, landing_dir)


def test_failed_requests_are_retried_persisted_and_resumed(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    failing_service = make_fake_service(
        tmp_path / "first", 9, {3: 503, 4: 404, 5: None}, attempts=2
    )
    fetch_pulls(
        build_pulls(spark, [GDP]), failing_service, landing_dir, pages_per_wave=4
    )

    requested_pages = sorted(
        int(r["page"]) for r in read_request_log(tmp_path / "first") if "date" in r
    )
    assert requested_pages == [1, 2, 3, 3, 4, 5, 5]
    assert collect_pull_statuses(spark, landing_dir) == [
        ("complete", None),
        ("aborted", 3),
    ]

    resume_aborted_pulls(
        spark,
        make_fake_service(tmp_path / "second", 9, {}),
        landing_dir,
        pages_per_wave=4,
    )
    assert sorted(
        int(r["page"]) for r in read_request_log(tmp_path / "second")
    ) == list(range(3, 10))
    assert collect_pull_statuses(spark, landing_dir) == [("complete", None)] * 2
    responses_df = read_landing(spark, landing_dir)
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 13
    )
    assert LandedPages(responses_df).records(schemas.OBSERVATION_RECORD).count() == 10


def test_batches_grow_and_stop_on_failure_despite_huge_page_count(spark, tmp_path):
    service = make_fake_service(
        tmp_path / "log", 10**15, dict.fromkeys(range(21, 99), 404)
    )
    pulls_df = build_pulls(spark, [GDP]).filter("pull_id = 2")
    landing_dir = str(tmp_path / "landing")
    fetch_pulls(pulls_df, service, landing_dir, pages_per_wave=7)
    assert read_landing(spark, landing_dir).count() == 1 + 7 + 8 + 16
    assert collect_pull_statuses(spark, landing_dir) == [("aborted", 21)]


def recording(folder: Path, *responses: dict) -> str:
    rows_with_ids = [{**row, "answer_id": index} for index, row in enumerate(responses)]
    return odd_tables.write(folder, {"service_answers": rows_with_ids})


def test_replayed_fetch_applies_year_range_page_size_timeout_and_pause(spark, tmp_path):
    def make_page(page_no: int, record_count: int, **fields: object) -> dict:
        return answer(
            7, response(0, page_no, body([{}] * record_count, pages=4)), **fields
        )

    mismatched_requests = [
        {"date_range": None},
        {"date_range": "2000:2020"},
        {"per_page": None},
    ]
    folder = recording(
        tmp_path,
        *[
            make_page(1, 9, **request)
            for request in [*mismatched_requests, {"per_page": 50}]
        ],
        *[
            make_page(1, 1),
            make_page(2, 2, delay_ms=30_000),
            make_page(3, 3, delay_ms=30_001),
            make_page(4, 4),
        ],
    )
    outcomes_df = ingest.live_service_fetch(spark, folder).filter(
        f"endpoint LIKE '%{POPULATION}'"
    )
    actual = sorted(collect_rows(outcomes_df, "page_no", "outcome", "records"))
    assert actual == [(1, "ok", 1), (2, "ok", 2), (3, "no_answer", None)]
    assert build_replay_service(spark, folder)[1].pause > 0


def test_resume_starts_at_failed_page_and_is_repeatable(spark, tmp_path):
    def make_page(page_no: int, record_count: int, status: int = 200) -> dict:
        return answer(
            7, response(0, page_no, body([{}] * record_count, pages=5), status)
        )

    initial_pages = [
        make_page(1, 1),
        make_page(2, 1, status=503),
        make_page(3, 1),
        make_page(4, 1),
    ]
    retry_pages = [
        make_page(1, 2),
        make_page(2, 2),
        make_page(3, 2),
        make_page(4, 2, status=429),
    ]
    pulls_df, service = build_replay_service(
        spark, recording(tmp_path, *initial_pages, *retry_pages)
    )
    landing_dir = str(tmp_path / "landing")
    fetch_pulls(pulls_df.filter("pull_id = 2"), service, landing_dir)
    service = replace(service, open_url=replace(service.open_url, latest=True))
    for _ in range(2):
        resume_aborted_pulls(spark, service, landing_dir)
        actual = collect_rows(
            build_fetch_report(spark, landing_dir),
            "page_no",
            "run_no",
            "http_status",
            "records",
        )
        assert sorted(actual) == [
            (1, 1, 200, 1),
            (2, 2, 200, 2),
            (3, 2, 200, 2),
            (4, 2, 429, None),
        ]


def test_dashboard_refetches_and_lists_countries_in_fetch_order(spark, tmp_path):
    def fetch(dashboard: Dashboard, codes: list[str], **options: object) -> None:
        catalog_page = response(
            0, 1, body(worked_example.COUNTRIES), endpoint=CATALOG_ENDPOINT
        )
        observation_page = response(
            0, 1, body([observation(code, POPULATION, 2020, 1) for code in codes])
        )
        folder = recording(
            tmp_path / uuid4().hex, answer(1, catalog_page), answer(1, observation_page)
        )
        dashboard.fetch_and_refresh(*build_replay_service(spark, folder), **options)

    def list_country_codes(dashboard: Dashboard) -> list[str]:
        facets_df = dashboard.view("filter_facets").filter("facet = 'country'")
        return [
            code for _, code in sorted(collect_rows(facets_df, "position", "value"))
        ]

    with Dashboard(Edition(spark, str(tmp_path / "edition"))) as dashboard:
        for codes in (["NA", "AT", "JG", "DE"], ["JG", "DE", "AT"]):
            fetch(dashboard, codes, stop_after="processed_snapshot")
            assert list_country_codes(dashboard) == codes
        with pytest.raises(AbortedPullsError):
            fetch(dashboard, ["DE"], strict=True)
        dashboard.discard()
        assert list_country_codes(dashboard) == ["JG", "DE", "AT"]


def test_fetch_report_does_not_join_response_bodies(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    fetch_pulls(
        build_pulls(spark, []), make_fake_service(tmp_path / "log", 1, {}), landing_dir
    )
    report_df = build_fetch_report(spark, landing_dir)
    assert "body#" not in get_physical_plan(report_df)
    assert collect_rows(report_df, "outcome", "body_bytes", "records") == [
        ("ok", 29, 1)
    ]
