"""Tests for the shuffle behavior of the data quality checks."""

from pyspark.sql import DataFrame

from panelbook import schemas
from panelbook.indicators import GDP, YearRange
from panelbook.operators import quality
from tests.builders import panel
from tests.compare import inspect_first_shuffle, collect_rows

YEARS = YearRange(2000, 2024)


def assert_repartitions_by_series_first(checks_df: DataFrame) -> None:
    pre_shuffle_plan, partition_keys = inspect_first_shuffle(checks_df)
    assert partition_keys == list(schemas.SERIES_KEY)
    assert "Aggregate" not in pre_shuffle_plan


def test_check_panel_repartitions_by_series_key(spark):
    checks_df = quality.check_panel(
        panel(spark, [("AA", GDP, 2020, 1.0)] * 3, schemas.PANEL), YEARS
    )
    assert_repartitions_by_series_first(checks_df)
    assert collect_rows(checks_df.filter("NOT passed"), "check_name", "violations") == [
        ("no_duplicates", 2)
    ]


def test_check_raw_and_processed_does_not_aggregate_before_shuffle(spark):
    raw_df = panel(
        spark, [("AA", GDP, "2020", "1"), ("AA", GDP, "2020.0", "2")], schemas.RAW_PANEL
    )
    checks_df = quality.check_raw_and_processed(raw_df, YEARS)
    assert_repartitions_by_series_first(checks_df)
    assert collect_rows(checks_df.filter("NOT passed")) == [
        ("raw", "no_duplicates", 1, False)
    ]
