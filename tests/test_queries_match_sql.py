"""Compare each query with its DuckDB reference SQL, if any, on typical, edge-case and empty tables."""

import re
from functools import partial
from importlib import import_module

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.queries import Query, all_queries, ingest, ingest_sql
from panelbook.scratch import stage
from panelbook.session import run_concurrently
from tests.compare import assert_matches_sql, get_physical_plan


def _raw_snapshot_ignoring_number_format(spark: SparkSession, folder: str) -> DataFrame:
    unparsed_value = F.when(F.col("value_number").isNull(), F.col("value"))
    return ingest.ingest_raw_snapshot(spark, folder).withColumn("value", unparsed_value)


def _discover_queries_with_sql() -> dict[str, tuple[Query, str]]:
    queries_with_sql = {
        "ingest_raw_snapshot": (
            _raw_snapshot_ignoring_number_format,
            ingest_sql.LANDED_OBSERVATIONS,
        )
    }
    for name, query in all_queries().items():
        if reference_sql := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            queries_with_sql[name] = (query, reference_sql)
    return queries_with_sql


QUERIES_WITH_SQL = _discover_queries_with_sql()


def assert_scalable_plan(df: DataFrame) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.fixture(autouse=True)
def written_plans_are_checked(spark, monkeypatch):
    """Apply the plan scalability check to every DataFrame that a query stages or publishes."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def get_checked_writer(df: DataFrame):
        assert_scalable_plan(df)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(get_checked_writer))


def test_plan_check_covers_staged_dataframes(spark):
    with pytest.raises(AssertionError):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, name, small_folder, odd_folder, empty_folder
):
    query, reference_sql = QUERIES_WITH_SQL[name]

    def check_query(folder: str) -> None:
        result_df = query(spark, folder)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, reference_sql, folder)

    folders = (small_folder, odd_folder, empty_folder)
    run_concurrently(spark, *[partial(check_query, folder) for folder in folders])


@pytest.mark.parametrize("name", sorted(all_queries().keys() - QUERIES_WITH_SQL.keys()))
def test_query_without_sql_returns_no_rows_on_empty_tables(spark, name, empty_folder):
    assert all_queries()[name](spark, empty_folder).collect() == []
