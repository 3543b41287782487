"""Tests for grouping and sorting panels with bounded partition sizes."""

from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.indicators import GDP
from panelbook.operators.cleaning import clean
from panelbook.operators.grouping import aggregate_per_series, sort_rows
from tests.builders import panel
from tests.compare import assert_same_rows, inspect_first_shuffle, collect_rows


def test_clean_partitions_by_series_key_without_map_side_sort(spark):
    rows = [
        ("AA", GDP, "2020", "n/a"),
        ("AA", GDP, "2020.0", "1"),
        ("AA", GDP, "2020", "2"),
    ]
    cleaned_df = clean(panel(spark, rows, schemas.RAW_PANEL))
    pre_shuffle_plan, partition_keys = inspect_first_shuffle(cleaned_df)
    assert partition_keys == list(schemas.SERIES_KEY)
    assert "Sort" not in pre_shuffle_plan
    assert collect_rows(cleaned_df, "row_no", "year", "value") == [(2, 2020, 1.0)]


def test_partitions_stay_small_when_one_key_holds_half_the_rows(spark):
    df = spark.range(8000, numPartitions=20).selectExpr(
        "if(id % 2 = 0, NULL, string(id div 20)) AS country_code",
        "'X' AS indicator_code",
        "if(id % 2 = 0, 0, id % 20) AS year",
    )
    counts_df = aggregate_per_series(
        df, lambda part: part.groupBy(*schemas.OBSERVATION_KEY).count(), task_rows=100
    )
    assert_same_rows(
        collect_rows(counts_df),
        collect_rows(df.groupBy(*schemas.OBSERVATION_KEY).count()),
    )
    partition_sizes_df = aggregate_per_series(
        df, lambda part: part.groupBy(F.spark_partition_id()).count(), 100
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 300


def test_sort_partition_count_scales_with_row_count(spark):
    df = spark.range(4000).select((F.col("id") * 7 % 4000).alias("id"))
    sorted_df = sort_rows(df, ["id"], task_rows=100)
    assert collect_rows(sorted_df) == [(number,) for number in range(4000)]
    assert (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )
