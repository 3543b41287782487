"""Aggregate and sort a full panel with bounded partition sizes.

Panel keys are nearly unique, so map-side aggregation does not reduce the shuffle but makes each
task hold its whole input split. Hash partitioning on the full key also scatters the rows of a
series, whose repeated names compress well only when adjacent.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.operators.joins import lookup
from panelbook.schemas import SERIES_KEY
from panelbook.scratch import stage

ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 64


def _task_count(rows: DataFrame, row_count: float, task_rows: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / task_rows),
    )


def aggregate_per_series(
    rows: DataFrame,
    agg_func: Callable[[DataFrame], DataFrame],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``agg_func(rows)`` for an aggregation whose groups never span multiple series.

    Rows are first repartitioned by series into partitions of about ``task_rows``. Only series above
    that size, which implies many duplicate keys, use map-side aggregation instead. Sizes are
    estimated from a sample, which affects where a series is computed but not its result.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    sample_counts_df = (
        rows.select(*SERIES_KEY)
        .sample(sample_fraction, seed=0)
        .groupBy(*SERIES_KEY)
        .count()
    )
    is_skewed = F.col("count") > sample_fraction * task_rows
    sample_size, has_skew = sample_counts_df.agg(
        F.sum("count"), F.bool_or(is_skewed)
    ).first()
    num_partitions = _task_count(rows, (sample_size or 0) / sample_fraction, task_rows)
    if not has_skew:
        return agg_func(rows.repartition(num_partitions, *SERIES_KEY))
    skewed_keys_df = stage(
        sample_counts_df.filter(is_skewed).select(*SERIES_KEY), "long_series"
    )
    regular_df, skewed_df = (
        lookup(rows, skewed_keys_df, SERIES_KEY, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    return agg_func(regular_df.repartition(num_partitions, *SERIES_KEY)).unionByName(
        agg_func(skewed_df)
    )


def sort_rows(
    rows: DataFrame, order: Sequence[str], task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Sort like ``orderBy``, in partitions of about ``task_rows`` regardless of compressed size."""
    num_partitions = _task_count(rows, rows.count(), task_rows)
    return rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
