"""Tests for HTTP client concurrency, using a slow stub service instead of the network."""

import io
import json
import time
from itertools import accumulate

from pyspark.sql import functions as F

from panelbook.sources.service import HttpService


def test_concurrency_can_exceed_core_count_but_not_connection_limit(spark):
    def open_url(url, timeout):
        start = time.time()
        time.sleep(0.3)
        response = io.BytesIO(json.dumps([url, start, time.time()]).encode())
        response.status = 200
        return response

    def peak_concurrency(rows: list) -> int:
        events = [
            event for row in rows for event in zip(json.loads(row.body)[1:], (1, -1))
        ]
        return max(accumulate(delta for _, delta in sorted(events)))

    connections = 3 * spark.sparkContext.defaultParallelism
    service = HttpService(
        "https://slow.invalid", pause=0, connections=connections, open_url=open_url
    )
    requests_df = spark.range(4 * connections).selectExpr(
        "1L AS pull_id",
        "1L AS source_id",
        "'/country' AS endpoint",
        "int(id) AS page_no",
    )
    rows = service(requests_df).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.page_no for row in rows) == list(range(4 * connections))
    assert all(json.loads(row.body)[0].endswith(f"&page={row.page_no}") for row in rows)
    assert peak_concurrency(rows) <= connections
    tasks = {row.task for row in rows}
    assert (
        max(
            peak_concurrency([row for row in rows if row.task == task])
            for task in tasks
        )
        == 3
    )
