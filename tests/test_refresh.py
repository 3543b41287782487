"""End-to-end tests for the refresh from landed pages to all outputs, including crash recovery."""

import math
from pathlib import Path

import pytest

from panelbook import schemas
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.plans import maintenance, refresh
from panelbook.plans.edition import STEPS, Edition
from panelbook.sources.pages import AbortedPullsError
from panelbook.sources.snapshots import read_csv
from tests import worked_example
from tests.builders import body, observation, panel, response
from tests.compare import collect_rows

REPORTS = (
    "top_population",
    "top_gdp_per_capita",
    "population_change_top",
    "population_change_bottom",
)
TABLES = (
    *("catalog", "aborted_pulls", "checks", "star_violations"),
    *("star/countries", "star/indicators", "star/facts"),
    *(f"reports/{name}" for name in REPORTS),
)
SNAPSHOT_SCHEMAS = {
    "raw_snapshot": schemas.RAW_SNAPSHOT,
    "processed_snapshot": schemas.PROCESSED_SNAPSHOT,
}


def collect_outputs(edition: Edition) -> dict[str, list[tuple]]:
    spark = edition.spark
    outputs = {name: spark.read.parquet(edition.path(name)) for name in TABLES}
    outputs |= {
        name: read_csv(spark, edition.path(name), ddl)
        for name, ddl in SNAPSHOT_SCHEMAS.items()
    }
    return {name: sorted(collect_rows(df), key=repr) for name, df in outputs.items()}


def list_part_files(path: str) -> set[str]:
    return {file.name for file in Path(path).rglob("part-*")}


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    return worked_example.land(tmp_path_factory.mktemp("landing"))


@pytest.fixture(scope="module")
def published(spark, pages, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("edition"))
    edition = refresh.run_refresh(spark, pages, output_dir, strict=True)
    assert edition.pending_steps() == []
    return collect_outputs(edition)


def test_catalog_keeps_latest_record_per_territory(published):
    sovereign_by_code = {row[0]: row[-1] for row in published["catalog"]}
    assert sovereign_by_code == {"DE": True, "AT": True, "NA": True, "JG": False}


def test_snapshots_contain_all_source_and_derived_rows(published):
    assert len(published["raw_snapshot"]) == 18
    assert len(published["processed_snapshot"]) == 25
    derived = {
        (country, year): value
        for country, *_, indicator, _, year, value in published["processed_snapshot"]
        if indicator == GDP_PER_CAPITA
    }
    assert len(derived) == 11
    non_null = {key: value for key, value in derived.items() if value is not None}
    assert non_null == {
        ("DE", 2022): 50_000,
        ("AT", 2022): 60_000,
        ("JG", 2021): math.inf,
    }


def test_failed_quality_check_is_reported_without_stopping_run(published):
    assert published["checks"] == [
        ("no_duplicates", 0, True, "featured"),
        ("no_duplicates", 2, False, "raw"),
        ("no_missing_country", 0, True, "featured"),
        ("no_missing_country", 0, True, "raw"),
        ("values_non_negative", 2, False, "raw"),
        ("values_non_negative", 8, False, "featured"),
        ("year_in_range", 0, True, "featured"),
        ("year_in_range", 1, False, "raw"),
    ]


def test_star_schema_assigns_surrogate_keys_by_first_appearance(published):
    assert [row[:4] for row in published["star/countries"]] == [
        (1, "DE", "DEX", "Deutschland"),
        (2, "AT", "ATX", "Österreich"),
        (3, "NA", "NAX", "Namibia"),
        (4, "JG", "JGX", "JG name"),
    ]
    codes = [row[1] for row in published["star/indicators"]]
    assert codes == [POPULATION, GDP, UNEMPLOYMENT, GDP_PER_CAPITA]
    assert len(published["star/facts"]) == 25


def test_reports_are_in_ascending_order(published):
    actual = {
        name: [(r[1], r[-1]) for r in published[f"reports/{name}"]] for name in REPORTS
    }
    assert actual == {
        "top_population": [("JG", 125e3), ("NA", 3e6), ("AT", 9e6), ("DE", 84e6)],
        "top_gdp_per_capita": [("DE", 50e3), ("AT", 60e3), ("JG", None), ("NA", None)],
        "population_change_top": [("AT", -10), ("DE", 5), ("NA", 50)],
        "population_change_bottom": [("AT", -10), ("DE", 5), ("NA", 50)],
    }


def test_restart_recovers_from_crash_during_star_load(
    spark, pages, published, tmp_path, monkeypatch
):
    def crash_after_one_table(store, star):
        star.countries.write.mode("overwrite").parquet(f"{store.path}/countries")
        raise OSError("storage went away")

    edition = refresh.publish_panel(
        panel(spark, [("ZZ", "OLD", 2001, 1.0)]), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(type(edition.star), "write", crash_after_one_table)
        refresh.run_refresh(spark, pages, edition.root)
    assert edition.pending_steps() == ["star"]

    snapshot_files = list_part_files(edition.processed_snapshot)
    refresh.run_refresh(spark, pages, edition.root)
    assert list_part_files(edition.processed_snapshot) == snapshot_files
    assert collect_outputs(edition) == published

    refresh.run_refresh(spark, pages, edition.root)
    assert collect_outputs(edition) == published


def test_stopped_run_is_not_resumed_when_input_pages_change(spark, published, tmp_path):
    output_dir = str(tmp_path / "edition")
    pages = worked_example.land(tmp_path, [("DE", POPULATION, "2001", 1)])
    edition = refresh.run_refresh(spark, pages, output_dir, stop_after="ingest")
    assert edition.pending_steps() == list(STEPS[1:])
    assert collect_rows(edition.panel.read(), "indicator_code") == [(POPULATION,)]

    assert (
        collect_outputs(
            refresh.run_refresh(spark, worked_example.land(tmp_path), output_dir)
        )
        == published
    )


def test_strict_run_writes_nothing_if_a_pull_was_aborted(spark, tmp_path):
    pages = worked_example.land(
        tmp_path, extra_responses=[response(3, 1, None, status=503)]
    )
    with pytest.raises(AbortedPullsError):
        refresh.run_refresh(spark, pages, str(tmp_path / "edition"), strict=True)
    assert not (tmp_path / "edition").exists()


def test_update_requires_complete_panel(spark, tmp_path):
    update_context = refresh.updating(Edition(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="Run a refresh first"), update_context:
        pass


def test_crash_during_update_does_not_publish_partial_panel(
    spark, pages, tmp_path, monkeypatch
):
    def run_backfill(indicator):
        with refresh.updating(edition) as table:
            maintenance.backfill_indicator(table, panel(spark, []), indicator)

    def raise_storage_error(*_):
        raise OSError("storage went away")

    edition = refresh.run_refresh(
        spark, pages, str(tmp_path), stop_after="processed_snapshot"
    )
    snapshot_files = list_part_files(edition.processed_snapshot)
    with pytest.raises(ValueError, match="is derived"):
        run_backfill(GDP_PER_CAPITA)
    assert edition.pending_steps() == ["star", "reports"]

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(type(edition.panel), "_write", raise_storage_error)
        run_backfill(UNEMPLOYMENT)
    with pytest.raises(FileNotFoundError, match="Run a refresh first"):
        run_backfill(UNEMPLOYMENT)
    assert list_part_files(edition.processed_snapshot) == snapshot_files


def test_rejected_star_load_keeps_existing_tables_and_writes_other_outputs(
    spark, tmp_path
):
    conflicting_record = observation("DE", GDP, "2020", 1) | {
        "indicator": {"id": GDP, "value": "Other"}
    }
    pages = worked_example.land(
        tmp_path, extra_responses=[response(3, 1, body([conflicting_record]))]
    )
    edition = refresh.publish_panel(
        panel(spark, [("ZZ", "OLD", 2001, 1.0)]), str(tmp_path / "out")
    )
    outputs = collect_outputs(refresh.run_refresh(spark, pages, edition.root))
    assert outputs["star_violations"] == [
        ("duplicate_indicator", GDP, None, None, None, 2)
    ]
    assert outputs["star/facts"] == [(1, 1, 2001, 1.0)]
    assert len(outputs["processed_snapshot"]) == 26
