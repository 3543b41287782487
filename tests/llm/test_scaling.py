"""Tests for skew handling, native query plans and recovery from lost shuffle output."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.llm import simhash
from panelbook.llm.mixing import MixtureConfig, mix_sources
from panelbook.llm.seeded_order import seeded_uniform, with_prefix_sum
from panelbook.llm.sharding import assign_shards
from tests.compare import get_physical_plan
from tests.llm.corpus import documents, generate_text


def max_group_size(df: DataFrame, key) -> int:
    return df.groupBy(key).count().agg(F.max("count")).first()[0]


def test_prefix_sum_of_hot_key_is_exact_and_spread_across_partitions(spark):
    columns = {
        "source": F.lit("hot"),
        "place": seeded_uniform(0, "id"),
        "group_rows": F.lit(40_000),
    }
    prefix_sum_df = with_prefix_sum(
        spark.range(40_000).withColumns(columns),
        "before",
        F.col("id") % 9,
        ["source"],
        ["id"],
    )
    assert (
        max_group_size(prefix_sum_df.filter("before >= 0"), F.spark_partition_id())
        < 15_000
    )
    running_total = 0
    for row in prefix_sum_df.orderBy("place").collect():
        assert row.before == running_total
        running_total += row.id % 9


def test_oversized_buckets_are_split_to_size_limit(spark):
    skewed_df = spark.range(5000).selectExpr(
        "1L AS bucket", "xxhash64(id) AS fingerprint"
    )
    assert (
        max_group_size(simhash._split_oversized_buckets(skewed_df, 3, 64), "bucket")
        <= 64
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: mix_sources(docs, MixtureConfig()),
        lambda docs: assign_shards(docs, 5),
    ],
    ids=["mixing", "sharding"],
)
def test_plans_are_native_and_recover_from_lost_shuffle_output(
    spark, monkeypatch, operator
):
    docs = documents(spark, [generate_text(i % 40, 20) for i in range(100)])
    plans, original_write = [], type(docs).write.fget

    def record_plan_on_write(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(type(docs), "write", property(record_plan_on_write))
    result_df = operator(docs.union(docs))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result_df)]),
    )

    rows_before = sorted(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == rows_before and len(rows_before) == 200
