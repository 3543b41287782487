"""Exact, skew-tolerant window computations over groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned by the sort order
into *slices*, so a large group is spread across many tasks. Each slice is processed independently
and then adjusted using a summary of the preceding slices. Slice boundaries come from sampling, so
the sliced rows are staged: the summary and the final pass must see the same boundaries.

A *group slice* is the part of one group that falls in one slice. A window over group slices costs a
second shuffle, so ranking and forward fill only slice groups that are too large for one task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.operators.joins import lookup
from panelbook.scratch import stage

ROWS_PER_TASK = 50_000

# Enough samples per task to almost certainly detect a group three times the target task size.
_SAMPLES_PER_TASK = 32
_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_ALL_ROWS_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _sliced(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )


def _apply_skew_aware_window(
    df: DataFrame,
    within: Sequence[str],
    task_rows: int,
    window_columns: Mapping[str, Column],
    skew_handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``window_columns``, computing them with ``skew_handler`` for groups over ``task_rows``.

    Sizes are estimated from a sample, which affects where a group is computed but not its result.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    keyed_df = df.withColumn("_group", F.xxhash64(F.struct(*within)))
    sample_counts_df = (
        keyed_df.select("_group")
        .sample(sample_fraction, seed=0)
        .groupBy("_group")
        .count()
    )
    skewed_keys_df = stage(
        sample_counts_df.filter(F.col("count") > sample_fraction * task_rows).select(
            "_group"
        ),
        "large_groups",
    )
    if skewed_keys_df.isEmpty():
        return df.withColumns(window_columns)
    regular_df, skewed_df = (
        lookup(keyed_df, skewed_keys_df, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return regular_df.withColumns(window_columns).unionByName(skew_handler(skewed_df))


def _summarize_group_slices(
    sliced_df: DataFrame, within: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per group slice, with its group's preceding and total row counts."""
    group_window = Window.partitionBy(*within)
    slice_stats_df = sliced_df.groupBy(*within, _SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), *agg_exprs
    )
    return slice_stats_df.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy(_SLICE_COLUMN))
            - F.col("_rows"),
            "_group_rows": F.sum("_rows").over(group_window),
        }
    )


def _sort_into_slices(
    df: DataFrame, within: Sequence[str], order: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted rows, with a consecutive ``_serial`` per slice, and the group slice stats.

    A row's position in its group is its ``_serial`` plus the ``_offset`` of its group slice.
    """
    sort_keys = [*within, *order]
    sorted_df = _sliced(df, sort_keys).sortWithinPartitions(*sort_keys)
    sliced_df = stage(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), "sorted"
    )
    slice_stats_df = _summarize_group_slices(
        sliced_df, within, F.min("_serial").alias("_first")
    )
    return sliced_df, slice_stats_df.withColumn(
        "_offset", F.col("_before") + 1 - F.col("_first")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    output_column: str,
    within: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or ``within`` groups.

    ``order`` should be unique within each group. If ``group_size`` is given, a column of that name
    holds the group's row count.
    """
    sliced_df, slice_stats_df = _sort_into_slices(df, within, order)
    size_columns = [F.col("_group_rows").alias(group_size)] if group_size else []
    offsets_df = slice_stats_df.select(*within, _SLICE_COLUMN, "_offset", *size_columns)
    # Without groups there is at most one offset per shuffle partition, so broadcasting is safe.
    offsets_df = stage(offsets_df, "offsets") if within else F.broadcast(offsets_df)
    return (
        lookup(sliced_df, offsets_df, [*within, _SLICE_COLUMN], nulls_match=True)
        .withColumn(output_column, F.col("_serial") + F.col("_offset"))
        .drop(_SLICE_COLUMN, "_serial", "_offset")
    )


def with_median(
    df: DataFrame,
    measure: str,
    output_column: str,
    within: Sequence[str],
    member: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add the exact group median of a non-null ``measure``, dropping groups below ``min_rows``.

    ``member`` is a tiebreaker, unique within each group, that spreads equal values across slices.
    """
    sliced_df, slice_stats_df = _sort_into_slices(df, within, [measure, member])
    group_size = F.col("_group_rows")
    first_serial = F.col("_first")
    middle_serials = F.array(
        *[F.shiftright(group_size + step, 1) - F.col("_offset") for step in (1, 2)]
    )
    middle_serials_df = (
        slice_stats_df.filter(group_size >= min_rows)
        .withColumn("_serial", F.explode(middle_serials))
        .filter(
            F.col("_serial").between(first_serial, first_serial + F.col("_rows") - 1)
        )
    )
    medians_df = (
        sliced_df.join(
            stage(middle_serials_df.select("_serial"), "middles"),
            "_serial",
            "left_semi",
        )
        .groupBy(*within)
        .agg(F.avg(measure).alias(output_column))
    )
    return lookup(
        sliced_df.select(*df.columns),
        stage(medians_df, "medians"),
        within,
        nulls_match=True,
    )


def rank_descending(
    df: DataFrame,
    measure: str,
    within: Sequence[str],
    member: str,
    ranks: Mapping[str, Sequence[str]],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Rank rows by a non-null ``measure``, highest first. Ties share a rank and leave a gap.

    ``ranks`` maps each rank column to its partition columns in addition to ``within``; all ranks
    share the same slices. For each rank, ``<rank>_of`` holds the number of rows ranked.
    ``member`` is a tiebreaker, unique within each group, that spreads equal values across slices.
    """
    group_keys_by_rank = {
        name: [*within, *subgroup] for name, subgroup in ranks.items()
    }

    def build_rank_columns(*extra_keys: str) -> dict[str, Column]:
        columns = {}
        for name, group_keys in group_keys_by_rank.items():
            window = Window.partitionBy(*extra_keys, *group_keys).orderBy(
                F.desc(measure)
            )
            columns[name] = F.rank().over(window).cast("bigint")
            columns[f"{name}_of"] = F.count("*").over(
                window.rowsBetween(*_ALL_ROWS_FRAME)
            )
        return columns

    def rank_skewed_groups(skewed_df: DataFrame) -> DataFrame:
        sliced_df = _sliced(skewed_df, [*within, F.desc(measure), member])
        local_ranks_df = stage(
            sliced_df.withColumns(build_rank_columns(_SLICE_COLUMN)), "ranked"
        )
        return _merge_slice_ranks(local_ranks_df, measure, group_keys_by_rank)

    return _apply_skew_aware_window(
        df, within, task_rows, build_rank_columns(), rank_skewed_groups
    )


def _merge_slice_ranks(
    sliced_df: DataFrame, measure: str, group_keys_by_rank: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert slice-local ranks to ranks over the whole group."""
    ranked_df = sliced_df
    for name, group_keys in group_keys_by_rank.items():
        offsets_df = stage(
            _compute_rank_offsets(sliced_df, measure, group_keys, name), "offsets"
        )
        offset = F.when(F.col(name) == 1, F.col("_above_highest")).otherwise(
            F.col("_before")
        )
        adjusted_columns = {
            name: F.col(name) + F.coalesce(offset, F.lit(0)),
            f"{name}_of": F.coalesce("_group_rows", f"{name}_of"),
        }
        ranked_df = (
            lookup(
                ranked_df,
                offsets_df,
                [*group_keys, _SLICE_COLUMN],
                "left",
                nulls_match=True,
            )
            .withColumns(adjusted_columns)
            .select(*sliced_df.columns)
        )
    return ranked_df.drop(_SLICE_COLUMN)


def _compute_rank_offsets(
    sliced_df: DataFrame, measure: str, group_keys: Sequence[str], rank_column: str
) -> DataFrame:
    """For each slice of a split group, count the preceding rows and the rows above its maximum.

    The two counts differ when a tie starts in an earlier slice.
    """
    slice_stats_df = _summarize_group_slices(
        sliced_df,
        group_keys,
        F.max(measure).alias("_highest"),
        F.min(measure).alias("_lowest"),
        F.max(rank_column).alias("_lowest_rank"),
    ).filter(F.col("_rows") < F.col("_group_rows"))
    same_min_window = Window.partitionBy(*group_keys, "_lowest")
    rows_above_min = F.min(F.col("_before") + F.col("_lowest_rank") - 1).over(
        same_min_window
    )
    slice_window = Window.partitionBy(*group_keys).orderBy(_SLICE_COLUMN)
    continues_tie = F.lag("_lowest").over(slice_window) == F.col("_highest")
    rows_above_tie = F.when(continues_tie, F.lag("_above_lowest").over(slice_window))
    return slice_stats_df.withColumn("_above_lowest", rows_above_min).select(
        *group_keys,
        _SLICE_COLUMN,
        "_before",
        "_group_rows",
        F.coalesce(rows_above_tie, F.col("_before")).alias("_above_highest"),
    )


def with_previous_non_null(
    df: DataFrame,
    column: str,
    output_column: str,
    within: Sequence[str],
    order: Sequence[str],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the last non-null value of ``column`` from the preceding rows of each row's group.

    This is equivalent to ``lag`` for a column without nulls. ``order`` is ascending and must be
    unique within each group.
    """

    def previous_non_null(*extra_keys: str) -> Column:
        window = (
            Window.partitionBy(*extra_keys, *within)
            .orderBy(*order)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        return F.last(column, ignorenulls=True).over(window)

    def fill_skewed_groups(skewed_df: DataFrame) -> DataFrame:
        sliced_df = _sliced(skewed_df, [*within, *order]).withColumn(
            output_column, previous_non_null(_SLICE_COLUMN)
        )
        return _forward_fill_across_slices(
            stage(sliced_df, "carrying"), column, output_column, within, order
        )

    return _apply_skew_aware_window(
        df, within, task_rows, {output_column: previous_non_null()}, fill_skewed_groups
    )


def _forward_fill_across_slices(
    sliced_df: DataFrame,
    column: str,
    output_column: str,
    within: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``output_column`` with the group's last non-null value from earlier slices."""
    group_key = F.struct(*within)
    fill_candidate = F.struct(
        group_key.alias("group"), *order, F.col(column).alias("carried")
    )
    last_values_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
        F.max(F.when(F.col(column).isNotNull(), fill_candidate)).alias("_tail")
    )
    # One row per slice, so the number of shuffle partitions bounds this window and the broadcast.
    preceding_window = Window.orderBy(_SLICE_COLUMN).rowsBetween(*_PRECEDING_ROWS_FRAME)
    fill_values_df = last_values_df.withColumn(
        "_tail", F.last("_tail", ignorenulls=True).over(preceding_window)
    )
    fill_value = F.when(F.col("_tail.group") == group_key, F.col("_tail.carried"))
    return (
        sliced_df.join(F.broadcast(fill_values_df), _SLICE_COLUMN)
        .withColumn(output_column, F.coalesce(F.col(output_column), fill_value))
        .drop(_SLICE_COLUMN, "_tail")
    )
