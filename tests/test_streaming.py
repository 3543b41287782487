"""Tests for the streaming jobs with out-of-order data, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelbook import schemas
from panelbook.indicators import POPULATION
from panelbook.queries import streams_sql
from panelbook.queries.inputs import VALID_YEARS, current_catalog, stored_panel
from panelbook.sources.tables import TABLE_SCHEMAS, stream_parquet, table_path
from panelbook.streaming.buckets import BucketedTable
from panelbook.streaming.figures import GdpPerCapita, LatestValues, RegionShares
from panelbook.streaming.pages import PageIngest
from panelbook.streaming.records import (
    DailyQuality,
    ObservationCleaning,
    RevisionAlerts,
)
from panelbook.streaming.seen import RecordTable, deduplicate_across_batches
from panelbook.streaming.tables import AppendTable, UpsertTable
from tests.builders import (
    body,
    make_df,
    assign_response_ids,
    observation,
    panel,
    observation_feed_record,
    response,
    write_parquet,
)
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows

# (job class, optional factory that builds its extra argument from the data directory,
# reference SQL for its final result)
JOBS = [
    (PageIngest, None, streams_sql.STREAM_PAGE_INGEST),
    (ObservationCleaning, current_catalog, streams_sql.STREAM_CLEAN_OBSERVATIONS),
    (LatestValues, None, streams_sql.STREAM_LATEST_VALUES),
    (GdpPerCapita, None, streams_sql.STREAM_GDP_PER_CAPITA),
    (DailyQuality, lambda *_: VALID_YEARS, streams_sql.STREAM_QUALITY_DAILY),
    (RevisionAlerts, stored_panel, streams_sql.STREAM_REVISION_ALERTS),
    (RegionShares, current_catalog, streams_sql.STREAM_REGION_SHARES),
]


def split_into_batches(path: str, num_batches: int):
    table = pq.read_table(path)
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[i::num_batches]) for i in range(num_batches)]


def process_batch(job, spark, records, batch_id):
    job.write_batch(
        job.transform(make_df(spark, records, schemas.OBSERVATION_FEED)), batch_id
    )


@pytest.mark.parametrize(
    ("kind", "argument", "statement"), JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_result_matches_reference_sql_after_crash_and_restart(
    spark, odd_folder, tmp_path, kind, argument, statement
):
    class CrashAfterWriteJob(kind):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("lost before the commit")

    table_name = "api_pages" if kind is PageIngest else "observation_feed"
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    stream_df = stream_parquet(
        spark, str(source_dir), TABLE_SCHEMAS[table_name], files_per_batch=1
    )
    job_args = [
        spark,
        str(tmp_path / "out"),
        *([argument(spark, odd_folder)] if argument else []),
    ]
    first, second, third = split_into_batches(table_path(odd_folder, table_name), 3)

    pq.write_table(first, source_dir / "1.parquet")
    pq.write_table(second, source_dir / "2.parquet")
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        CrashAfterWriteJob(*job_args).catch_up(stream_df)
    pq.write_table(third, source_dir / "3.parquet")
    assert_matches_sql(kind(*job_args).catch_up(stream_df), statement, odd_folder)


def test_running_stream_processes_new_files(spark, tmp_path):
    def ingest_and_read(record_id, fetched_on, value):
        records = [
            observation_feed_record(
                record_id, fetched_on, "AA", POPULATION, "2020", value
            )
        ]
        staged_path = write_parquet(
            tmp_path / "next.parquet", records, schemas.OBSERVATION_FEED
        )
        Path(staged_path).rename(source_dir / f"{record_id}.parquet")
        # The first call may return after a trigger that listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_rows(LatestValues(spark, output_dir).read(), "value")

    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    stream_df = stream_parquet(spark, str(source_dir), schemas.OBSERVATION_FEED)
    query = LatestValues(spark, output_dir).start(
        stream_df, interval="100 milliseconds"
    )
    try:
        assert ingest_and_read(1, fetched_on=5, value="n/a") == []
        assert ingest_and_read(2, fetched_on=5, value="10") == [(10.0,)]
        assert ingest_and_read(3, fetched_on=1, value="99") == [(10.0,)]
        assert ingest_and_read(4, fetched_on=9, value="11") == [(11.0,)]
    finally:
        query.stop()


def test_empty_page_replaces_rows_but_failed_or_stale_page_does_not(spark, tmp_path):
    def ingest_responses(responses, first_id, batch_id):
        job.write_batch(
            make_df(spark, assign_response_ids(responses, first_id), schemas.RESPONSES),
            batch_id,
        )

    def make_page(pull_id, *values):
        return response(
            pull_id, 1, body([observation("AA", "X", 2020, v) for v in values])
        )

    job = PageIngest(spark, str(tmp_path))
    ingest_responses(
        [make_page(1, 1, 2), make_page(2, 3), make_page(3, 4)], first_id=10, batch_id=0
    )
    ingest_responses([make_page(1), response(2, 1, "[1,")], first_id=20, batch_id=1)
    ingest_responses([make_page(3, 99)], first_id=1, batch_id=2)
    assert sorted(collect_rows(job.read(), "pull_id", "value")) == [(2, 3.0), (3, 4.0)]
    assert collect_rows(job.failed.read(), "response_id", "reason") == [
        (21, "invalid_json")
    ]


def test_quarantine_preserves_rejection_reason_and_raw_text(spark, tmp_path):
    catalog_df = make_df(spark, [("AA", None, None, "", "", False)], schemas.CATALOG)
    job = ObservationCleaning(spark, str(tmp_path), catalog_df)
    records = [
        observation_feed_record(1, 0, "AA", "X", "2020", "1"),
        observation_feed_record(2, 0, "AA", "X", "2020Q1", "n/a"),
    ]
    process_batch(job, spark, records, 0)
    assert collect_rows(job.accepted.read(), "record_id") == [(1,)]
    quarantined = collect_rows(
        job.quarantine.read(), "status", "year_text", "value_text"
    )
    assert quarantined == [("bad_year", "2020Q1", "n/a")]


def test_region_shares_reflect_downward_revisions_and_catalog_updates(spark, tmp_path):
    def make_job(cc_region):
        regions = {"AA": "North", "BB": "North", "CC": cc_region}
        catalog_rows = [
            {"iso2": code, "region": region} for code, region in regions.items()
        ]
        return RegionShares(
            spark, str(tmp_path), make_df(spark, catalog_rows, schemas.CATALOG)
        )

    populations = {"AA": "50", "BB": "30", "CC": "20"}
    records = [
        observation_feed_record(n, 0, c, POPULATION, "2020", populations[c])
        for n, c in enumerate(populations)
    ]
    process_batch(make_job("South"), spark, records, 0)
    assert sorted(collect_rows(make_job("South").read())) == [
        (2020, "North", 2, 80.0, 80.0, "AA"),
        (2020, "South", 1, 20.0, 20.0, "CC"),
    ]
    process_batch(
        make_job("North"),
        spark,
        [observation_feed_record(9, 1, "AA", POPULATION, "2020", "5")],
        1,
    )
    assert collect_rows(make_job("North").read()) == [
        (2020, "North", 3, 55.0, 100.0, "BB")
    ]


def test_compaction_preserves_all_keys_and_reads_skip_superseded_batches(
    spark, tmp_path
):
    schema = "key int, value int"
    table = UpsertTable(
        spark, str(tmp_path / "table"), schema, ["key"], consolidate_every=2
    )
    expected = {}
    for batch_id in range(4):
        assert dict(collect_rows(table.read(before=batch_id))) == expected
        updates = {batch_id: batch_id, -1: batch_id}
        table.write(make_df(spark, updates.items(), schema), batch_id)
        expected |= updates
        assert dict(collect_rows(table.read())) == expected

    for superseded_file in Path(table.path).glob("batch=[01]/part-*"):
        superseded_file.write_bytes(b"made unreadable for the test")
    assert dict(collect_rows(table.read())) == expected


def test_cleanup_deletes_only_superseded_batches_from_current_run(spark, tmp_path):
    def write_batches(batch_ids):
        schema = "key int, value int"
        table = UpsertTable(spark, str(tmp_path), schema, ["key"], consolidate_every=2)
        for batch_id in batch_ids:
            table.write(make_df(spark, [(batch_id, 1)], schema), batch_id)
        return table

    write_batches([0])
    assert write_batches(range(1, 7)).read().count() == 7
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"batch={n}" for n in (0, 4, 5, 6)
    ]


@pytest.fixture
def rows_read(monkeypatch):
    """Record the row count of each ``BucketedTable.read`` call."""
    row_counts, original_read = [], BucketedTable.read

    def counting_read(table, buckets, state):
        df = original_read(table, buckets, state)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(BucketedTable, "read", counting_read)
    return row_counts


def test_single_key_batch_reads_small_subset_of_published_panel(
    spark, tmp_path, rows_read
):
    published_df = panel(spark, [(f"C{i}", POPULATION, 2020, 1.0) for i in range(3200)])
    revised_records = [observation_feed_record(1, 0, "C7", POPULATION, "2020", "2")]
    process_batch(
        RevisionAlerts(spark, str(tmp_path), published_df, buckets=64), spark, [], 0
    )
    unreadable_df = published_df.filter("raise_error('read again') IS NULL")
    restarted_job = RevisionAlerts(spark, str(tmp_path), unreadable_df, buckets=64)
    process_batch(restarted_job, spark, revised_records, 1)
    assert collect_rows(restarted_job.read(), "country_code", "revision_pct") == [
        ("C7", 100.0)
    ]
    assert 0 < sum(rows_read) < 100


def test_single_key_batch_reaggregates_only_one_bucket(spark, tmp_path, rows_read):
    job = RegionShares(
        spark,
        str(tmp_path),
        make_df(
            spark,
            [{"iso2": f"C{n}", "region": "North"} for n in range(3200)],
            schemas.CATALOG,
        ),
        buckets=64,
    )
    records = [
        observation_feed_record(n, 0, f"C{n}", POPULATION, "2020", "1")
        for n in range(3200)
    ]
    process_batch(job, spark, records, 0)
    rows_read.clear()
    for batch_id in (1, 2, 3):
        revised_record = observation_feed_record(
            batch_id, batch_id, "C7", POPULATION, "2020", str(1 + batch_id)
        )
        process_batch(job, spark, [revised_record], batch_id)
    assert collect_rows(job.read()) == [(2020, "North", 3200, 3203.0, 100.0, "C7")]
    assert 0 < max(rows_read) < 100
    state_names = sorted(
        path.name for path in (tmp_path / "population").glob("state-*")
    )
    assert state_names == ["state-0", "state-2", "state-3"]


def test_late_duplicate_does_not_widen_deduplication_scan_range(spark, tmp_path):
    record_table = RecordTable(spark, str(tmp_path), "record_id bigint")
    record_table.write(make_df(spark, [(5,), (70,), (9000,)], "record_id bigint"), 0)
    batch_df = make_df(spark, [(5,), (9000,), (9001,), (9001,)], "record_id bigint")
    deduplicated_df = deduplicate_across_batches(batch_df, 1, record_table)
    assert collect_rows(deduplicated_df) == [(9001,)]
    assert (
        "And(GreaterThanOrEqual(record_id,5),LessThanOrEqual(record_id,5))"
        in get_physical_plan(deduplicated_df)
    )


def test_id_lookup_prunes_batches_by_id_range(spark, tmp_path):
    schema = "record_id bigint"
    record_table = RecordTable(spark, str(tmp_path), schema)
    batches = [[0, 9], [10, 19], [], [20, 29], [30, 39], [15, 40], [50, 59]]
    for batch_id, ids in enumerate(batches):
        record_table.write(
            make_df(spark, [(record_id,) for record_id in ids], schema), batch_id
        )

    def get_scanned_batches(*ranges, before=len(batches)):
        paths = record_table.ids_within(ranges, before).inputFiles()
        return {int(path.split("batch=")[-1].split("/")[0]) for path in paths}

    assert get_scanned_batches((3, 3), (55, 70)) == {0, 6}
    assert get_scanned_batches((15, 15)) == {1, 5} and get_scanned_batches(
        (15, 15), before=5
    ) == {1}
    assert get_scanned_batches((60, 70)) == get_scanned_batches() == set()
    batch_df = make_df(spark, [(record_id,) for record_id in range(-1, 62)], schema)
    new_ids = {
        record_id
        for (record_id,) in collect_rows(
            deduplicate_across_batches(batch_df, len(batches), record_table)
        )
    }
    assert new_ids == set(range(-1, 62)).difference(*batches)


def test_batch_without_id_range_metadata_is_still_scanned(spark, tmp_path):
    schema = "record_id bigint"
    AppendTable(spark, str(tmp_path), schema).write(make_df(spark, [(1,)], schema), 0)
    record_table = RecordTable(spark, str(tmp_path), schema)
    record_table.write(make_df(spark, [(20,)], schema), 1)
    assert collect_rows(
        deduplicate_across_batches(
            make_df(spark, [(1,), (2,)], schema), 2, record_table
        )
    ) == [(2,)]
