"""Tests for looking up recorded responses. All responses are synthetic."""

from dataclasses import replace

from panelbook import schemas
from panelbook.sources import recording
from panelbook.sources.pages import CATALOG_ENDPOINT
from panelbook.sources.service import HttpService
from tests.builders import answer, make_df, response


def test_adjacent_pages_open_each_bucket_once(spark, monkeypatch):
    pages = range(1, 601)
    responses = [
        answer(
            7,
            response(0, page, f"{version} {page}", endpoint=CATALOG_ENDPOINT),
            answer_id=id_offset + page,
        )
        for version, id_offset in (("new", 1000), ("old", 0))
        for page in pages
    ]
    earliest_replay = recording.build_recording(
        make_df(spark, responses, schemas.RECORDED_RESPONSES)
    )
    opened_paths = []
    storage_at = recording.storage_at
    monkeypatch.setattr(
        recording,
        "storage_at",
        lambda path: opened_paths.append(path) or storage_at(path),
    )
    urls = [
        HttpService(recording.BASE_URL).url(7, CATALOG_ENDPOINT, page) for page in pages
    ]
    for version, replay in (
        ("old", earliest_replay),
        ("new", replace(earliest_replay, latest=True)),
    ):
        assert [replay(url, 30).read().decode() for url in urls] == [
            f"{version} {page}" for page in pages
        ]
    assert len(opened_paths) <= earliest_replay.buckets
