"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelbook import files, scratch
from panelbook.indicators import GDP, POPULATION
from panelbook.operators import ordering
from panelbook.operators.joins import lookup
from panelbook.queries import all_queries
from panelbook.session import run_concurrently
from panelbook.sources.panel_table import PanelTable
from tests.builders import panel, settings
from tests.compare import get_physical_plan


def test_hot_key_is_split_when_lookup_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 120_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999).alias("key"), "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = lookup(skewed_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        task_stats_df = joined_df.groupBy("key", "task").agg(
            F.count("*"), F.sum("id"), F.max("first")
        )
        hot_key_counts = [row[2] for row in task_stats_df.collect() if row.key == 0]
    assert sum(hot_key_counts) == 40_000
    assert max(hot_key_counts) <= 10_000


def test_single_group_of_equal_values_is_distributed_across_slices(spark):
    df = spark.range(40_000).withColumns({"group": F.lit("hot"), "value": F.lit(1.0)})
    _, slice_stats_df = ordering._sort_into_slices(df, ["group"], ["value", "id"])
    assert slice_stats_df.agg(F.max("_rows")).first()[0] < 15_000


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(20_000).withColumn("value", F.col("id") % 7)
    numbered_df = ordering.number_rows(df, ["value", "id"], "nr")
    rows_before = sorted(numbered_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == rows_before
    assert sorted(row.nr for row in rows_before) == list(range(1, 20_001))


@pytest.mark.parametrize(
    "name", ["latest_ranking", "population_change", "yoy_top_movers"]
)
def test_indicator_filter_is_pushed_down(spark, small_folder, name):
    plan = get_physical_plan(all_queries()[name](spark, small_folder))
    assert re.search(rf"PushedFilters: .*EqualTo\(indicator_code,{POPULATION}\)", plan)


def test_cleaning_prunes_unused_columns_and_parses_once(spark, small_folder):
    plan = get_physical_plan(all_queries()["pivot_indicators"](spark, small_folder))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "name" not in read_schema
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_top_n_avoids_global_sort(spark, small_folder):
    plan = get_physical_plan(all_queries()["latest_ranking"](spark, small_folder))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_reading_one_indicator_prunes_other_partitions(spark, tmp_path):
    table = PanelTable(spark, str(tmp_path))
    table.publish(panel(spark, [("AA", GDP, 2020, 1.0), ("AA", POPULATION, 2020, 1.0)]))
    assert re.search(rf"PartitionFilters: .*{GDP}", get_physical_plan(table.read(GDP)))


def test_staged_tables_are_written_to_shared_dir(spark):
    staged_df = scratch.stage(spark.range(3), "test")
    assert all(scratch.get_shared_dir(spark) in file for file in staged_df.inputFiles())


def test_job_cleans_up_only_its_own_staged_tables(spark):
    existing_df = scratch.stage(spark.range(3), "earlier")
    with scratch.job_scratch(spark):
        (job_files,) = run_concurrently(
            spark, lambda: scratch.stage(spark.range(3), "own").inputFiles()
        )
    assert not any(files.exists(spark, file) for file in job_files)
    assert existing_df.count() == 3


def test_cluster_requires_configured_shared_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(sparkContext=fake_sc, conf={})
    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_CONFIG_KEY):
        scratch.get_shared_dir(fake_spark)
    fake_spark.conf[scratch.SHARED_DIR_CONFIG_KEY] = "hdfs:///shared"
    assert scratch.get_shared_dir(fake_spark) == "hdfs:///shared"
