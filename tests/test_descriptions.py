"""Tests for attaching country and indicator attributes to rows added to a stored panel."""

from pyspark.sql import functions as F

from panelbook.indicators import GDP
from panelbook.operators.descriptions import attach_attributes
from panelbook.scratch import stage
from tests.builders import panel, settings
from tests.compare import collect_rows


def test_attach_attributes_avoids_partition_skew_for_single_indicator(spark):
    stored_df = panel(spark, [("AA", f"LOCAL.{i}", 2020, 1.0) for i in range(5000)])
    fetched_df = panel(spark, [(f"C{i}", GDP, 2020, 1.0) for i in range(2000)])
    incoming_df = stage(fetched_df.repartition(4), "arrivals")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        enriched_df = attach_attributes(
            incoming_df.select("country_code", "indicator_code"), stored_df, incoming_df
        )
        partition_counts = collect_rows(
            enriched_df.groupBy(
                "indicator_name", "region", F.spark_partition_id()
            ).count()
        )
    assert {row[:2] for row in partition_counts} == {(f"{GDP} name", "North")}
    assert sum(row[-1] for row in partition_counts) == 2000
    assert max(row[-1] for row in partition_counts) <= 1000
