"""Tests for how the stored panel is partitioned during an update."""

from pyspark.sql import functions as F

from panelbook.operators.updates import apply_changes, compute_changes
from panelbook.scratch import stage
from tests.builders import panel, settings


def test_series_stays_in_one_partition_when_changes_are_too_large_to_broadcast(spark):
    stored_df = panel(spark, [("AA", "X", year, 1.0) for year in range(2000, 2024)])
    incoming_df = panel(spark, [("AA", "X", 2010, 2.0), ("AA", "X", 2011, 1.0)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = stage(compute_changes(stored_df, incoming_df), "changes")
        merged_df = apply_changes(stored_df, changes_df, incoming_df).withColumn(
            "task", F.spark_partition_id()
        )
        series_rows = [row for row in merged_df.collect() if row.indicator_code == "X"]
    expected = [(year, 2.0 if year == 2010 else 1.0) for year in range(2000, 2024)]
    assert sorted((row.year, row.value) for row in series_rows) == expected
    assert len({row.task for row in series_rows}) == 1
