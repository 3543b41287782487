"""Tests for the sort order and partitioning of the processed snapshot."""

import csv
from functools import partial

from panelbook.indicators import GDP
from panelbook.operators.grouping import sort_rows
from panelbook.plans.refresh import write_processed_snapshot
from panelbook.sources import snapshots
from tests.builders import figure, panel, settings


def test_snapshot_is_sorted_and_partition_count_scales_with_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        snapshots, "sort_rows", partial(sort_rows, task_rows=50), raising=False
    )
    df = panel(
        spark, [figure("AA", GDP, year, 1.0, row_no=-year) for year in range(1000)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_processed_snapshot(df, str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(tmp_path.glob("part-*"))
    ]
    years = [
        int(row["year"]) for lines in lines_per_file for row in csv.DictReader(lines)
    ]
    assert years == list(range(999, -1, -1))
    assert max(map(len, lines_per_file)) <= 100
