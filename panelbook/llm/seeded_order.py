"""Deterministic shuffling, with prefix sums in shuffled order for groups of any size.

The ``place`` column is a sort key in [0, 1) that depends only on the row and the seed, so the
order is reproducible across runs, partitionings and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.llm.columns import sanitize_text
from panelbook.operators.joins import lookup, with_group_aggregates
from panelbook.scratch import stage

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """Hash the seed and ``cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *cols), 11) / 2.0**53
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each group.

    ``df`` must have a uniformly distributed ``place`` column and a ``group_rows`` column holding
    the group size n. Rows are ordered by ``place``, then by ``tiebreak_cols``. Each group is split
    into sqrt(n) slices by ``place``. One window runs within each slice and another over the slice
    totals, so no window partition has much more than sqrt(n) rows. ``df`` is read twice.
    """
    slice_index = F.floor(F.col("place") * F.ceil(F.sqrt("group_rows"))).alias(
        "_number"
    )
    sliced = df.withColumn("_slice", F.struct(*group_cols, slice_index))
    group_window = Window.partitionBy(
        *[F.col("_slice")[column] for column in group_cols]
    )
    running_total = F.sum("_amount").over(
        group_window.orderBy("_slice._number").rowsBetween(*_CUMULATIVE_FRAME)
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.sum(amount).alias("_amount"))
        .select("_slice", (running_total - F.col("_amount")).alias("_offset"))
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy("place", *tiebreak_cols)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        sliced.join(offsets, "_slice")
        .withColumn(
            output_col, F.col("_offset") + F.sum(amount).over(slice_window) - amount
        )
        .drop("_slice", "_offset")
    )


def with_sampling_key(
    docs: DataFrame, *extra_cols: str | Column, seed: int = 0
) -> DataFrame:
    """Return non-empty texts with ``extra_cols``, sampling key ``place`` and size in ``bytes``.

    Join labels after this step, so that the join only sees the texts that :func:`sample_examples`
    selects.
    """
    texts = docs.select(*extra_cols, sanitize_text().alias("text")).filter(
        F.col("text") != ""
    )
    return texts.withColumns(
        {"place": seeded_uniform(seed, "text"), "bytes": F.octet_length("text")}
    )


def sample_examples(examples: DataFrame, max_bytes: int, per_label: bool) -> DataFrame:
    """Sample distinct ``label`` and ``text`` pairs for training a classifier.

    ``examples`` is the output of :func:`with_sampling_key` plus a ``label`` column. Rows with a
    null label are dropped. Whole texts are selected in ``place`` order until the ``max_bytes``
    budget is reached. With ``per_label``, the budget is split equally between the labels.
    """
    pooled = examples.dropna(subset=["label"]).withColumn(
        "pool", F.col("label") if per_label else F.lit("all")
    )
    sizes = stage(
        pooled.select("pool", "label", "place", "bytes").distinct(), "examples"
    )
    bytes_per_pool = max_bytes / max(sizes.select("pool").distinct().count(), 1)
    sizes = with_group_aggregates(sizes, ["pool"], group_rows=F.count("*"))
    cutoffs = (
        with_prefix_sum(
            sizes, "bytes_before", F.col("bytes"), ["pool"], ["bytes", "label"]
        )
        .filter(F.col("bytes_before") < bytes_per_pool)
        .groupBy("pool")
        .agg(F.max("place").alias("last_place"))
    )
    cutoffs = stage(cutoffs, "sample")
    sampling_key = F.col("place")
    # Collect the highest cutoff as a literal, so the filter is pushed down below any join.
    max_cutoff = cutoffs.agg(F.max("last_place")).first()[0]
    sampled = pooled.filter(sampling_key <= F.lit(max_cutoff))
    if per_label:
        sampled = lookup(sampled, cutoffs, ["pool"]).filter(
            sampling_key <= F.col("last_place")
        )
    return sampled.select("label", "text").distinct()
