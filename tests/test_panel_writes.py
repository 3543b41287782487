"""Tests for task memory usage when writing a panel table."""

from uuid import uuid4

from panelbook.indicators import FETCHED_INDICATORS, GDP_PER_CAPITA
from panelbook.scratch import stage
from panelbook.sources.panel_table import PanelTable
from tests.builders import panel
from tests.compare import collect_rows


def test_publishing_all_partitions_from_one_task_does_not_buffer_rows(spark, tmp_path):
    codes = [*FETCHED_INDICATORS, GDP_PER_CAPITA, "OTHER"]
    rows = [("AA", code, year, 1.0) for year in (2020, 2021) for code in codes]
    df = stage(panel(spark, rows).coalesce(1), "mixed")
    table = PanelTable(spark, str(tmp_path))
    sc = spark.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        table.publish(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_attempts = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert {attempt.peakExecutionMemory() for attempt in stage_attempts} == {0}
    assert sorted(collect_rows(table.read())) == sorted(collect_rows(df))
