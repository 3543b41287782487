"""Tests for writing and reading CSV snapshots. The malformed lines are synthetic."""

import csv
import math

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.plans.refresh import write_processed_snapshot
from panelbook.sources import snapshots
from panelbook.sources.tables import table_path
from tests.builders import figure, make_df, panel, settings
from tests.compare import assert_same_rows, collect_rows

EDGE_CASE_TEXT = st.text(alphabet='a ,"\\\n\r\t#ä𝒳', max_size=6)
NUMBERS = st.floats(allow_nan=False) | st.none()
SCHEMA = "first string, place int, value double, last string"


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(cells=st.lists(st.tuples(EDGE_CASE_TEXT, NUMBERS), min_size=40, max_size=80))
@example(
    cells=[("NA", math.inf), ("null", -math.inf), ("a\r\nb", 5e-324), ('""', None)]
)
def test_snapshot_round_trips_with_spark_and_stdlib_readers(
    spark, tmp_path_factory, cells
):
    snapshot_dir = tmp_path_factory.mktemp("csv") / "snapshot"
    rows = [(text, index, value, text) for index, (text, value) in enumerate(cells)]
    snapshots.write_csv(make_df(spark, rows, SCHEMA), str(snapshot_dir))

    spark_rows = collect_rows(snapshots.read_csv(spark, str(snapshot_dir), SCHEMA))
    assert set(spark_rows) == {
        tuple(None if cell == "" else cell for cell in row) for row in rows
    }
    stdlib_rows = set()
    for path in snapshot_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            for row in csv.DictReader(file):
                value = float(row["value"]) if row["value"] else None
                stdlib_rows.add((row["first"], int(row["place"]), value, row["last"]))
    assert stdlib_rows == set(rows)


def test_write_overwrites_existing_snapshot(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    snapshots.write_csv(spark.range(50), path)
    snapshots.write_csv(spark.range(1), path)
    assert collect_rows(snapshots.read_csv(spark, path, "id bigint")) == [(0,)]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        snapshots.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_parses_only_well_formed_lines_with_key_and_value(spark):
    lines = [
        ",".join(schemas.PANEL_COLUMNS),
        'NA," A, ""B""",c\\,,,X,,2020.0,inf',
        "NA,a,b,c,d,X,e,2020,1,surplus",
        "NA,a,b,c,d,X,e,2020",
        'NA,a"b,b,c,d,X,e,2020,1',
        "NA,a,b,c,d,X,e,2020,NaN",
        '"",a,b,c,d,X,e,2020,1',
        "",
    ]
    lines_df = make_df(
        spark, [(n, "f", line) for n, line in enumerate(lines)], schemas.SNAPSHOT_LINES
    )
    parsed_rows = collect_rows(snapshots.parse_snapshot_lines(lines_df))
    assert parsed_rows == [
        (1, "NA", ' A, "B"', "c\\", None, None, "X", None, 2020, math.inf)
    ]


def test_loads_single_file_with_crlf_line_endings(spark, tmp_path):
    lines = [
        ",".join(schemas.PANEL_COLUMNS),
        "NA,a,b,c,d,X,e,2020,1.5",
        "NA,a,b,c,d,X,e,2021,",
        "",
    ]
    (tmp_path / "panel.csv").write_bytes("\r\n".join(lines).encode())
    loaded_df = snapshots.load_snapshot(spark, str(tmp_path / "panel.csv"))
    assert collect_rows(loaded_df, "country_code", "year", "value") == [
        ("NA", 2020, 1.5)
    ]


def test_csv_part_files_load_same_rows_as_parquet_archive(
    spark, small_folder, tmp_path
):
    archive_path = table_path(small_folder, "snapshot_lines")
    lines = sorted(collect_rows(spark.read.parquet(archive_path), "line_no", "line"))
    # The files differ in size, and their part numbers are not in lexicographic order.
    for name, part in (("9", lines[:10]), ("10", lines[10:-500]), ("11", lines[-500:])):
        (tmp_path / f"part-{name}.csv").write_text(
            "".join(f"{line}\n" for _, line in part)
        )
    positions = {line_no: position for position, (line_no, _) in enumerate(lines, 1)}
    expected = [
        (positions[line_no], *row)
        for line_no, *row in collect_rows(snapshots.load_snapshot(spark, archive_path))
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        loaded_df = snapshots.load_snapshot(spark, str(tmp_path))
    assert_same_rows(collect_rows(loaded_df), expected)
    assert sum("/snapshot-" in file for file in loaded_df.inputFiles()) > 5


def test_unclosed_quote_or_extra_field_drops_only_that_line(spark, tmp_path):
    valid_lines = [f"C{i},a,b,c,d,X,e,2020,1" for i in range(1000)]
    lines = [
        valid_lines[0],
        'NA,"a,b,c,d,X,e,2020,1',
        "NA,a,b,c,d,X,e,2020,1,234.5",
        *valid_lines[1:],
    ]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    loaded_rows = collect_rows(
        snapshots.load_snapshot(spark, str(tmp_path)), "country_code"
    )
    assert sorted(loaded_rows) == sorted((f"C{i}",) for i in range(1000))


def test_multiline_parsing_is_opt_in_for_external_csv(spark, tmp_path):
    text = 'AA,"two\nlines",b,c,d,X,e,2020,1\nBB,a,b,c,d,X,e,2020,1,234.5\nCC,a,b,c,d,X,e,2020,1\n'
    (tmp_path / "panel.csv").write_text(text)
    for multiline, expected in ((False, [("a",)]), (True, [("a",), ("two\nlines",)])):
        loaded_df = snapshots.load_snapshot(spark, str(tmp_path), multiline)
        assert sorted(collect_rows(loaded_df, "country_name")) == expected


@pytest.mark.parametrize(
    ("name", "partitions"), [("one line", 1), ("one line", 7), ("a\r\nb", 3)]
)
def test_processed_snapshot_preserves_row_order_and_field_values(
    spark, tmp_path, name, partitions
):
    codes = [f"C{i * 37 % 101}" for i in range(101)]
    panel_df = panel(
        spark, [figure(code, "X", 2020, 1.0, country_name=name) for code in codes]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        write_processed_snapshot(panel_df.repartition(5), str(tmp_path))
        loaded_df = snapshots.load_snapshot(spark, str(tmp_path))
    actual = sorted(collect_rows(loaded_df, "line_no", "country_code", "country_name"))
    assert [row[1:] for row in actual] == [(code, name) for code in codes]


@pytest.mark.parametrize(
    ("name", "is_split"), [("one line", True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, name, is_split
):
    input_rows = [(i, name) for i in range(1000)]
    snapshots.write_csv(
        make_df(spark, input_rows, "id int, name string").coalesce(1), str(tmp_path)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded_df = snapshots.read_csv(spark, str(tmp_path), "id int, name string")
        rows = collect_rows(loaded_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == input_rows
    assert (len({row[2] for row in rows}) > 1) == is_split


@pytest.mark.parametrize("name", ["absent", "absent.parquet", "being_written"])
def test_missing_snapshot_raises_descriptive_error(spark, tmp_path, name):
    (tmp_path / "being_written" / "_temporary").mkdir(parents=True)
    with pytest.raises(snapshots.MissingSnapshotError, match="Run a refresh first"):
        snapshots.load_snapshot(spark, str(tmp_path / name))
