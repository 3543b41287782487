"""Pairwise correlations between indicators across countries.

A self-join of the panel would produce a row for every pair of a country's observations, and one
country may have very many. Instead, each year's countries are hash-partitioned into blocks, each
block is pre-aggregated to a few moments per indicator pair, and Spark merges the moments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelbook.functions.numeric import clamp
from panelbook.operators.cross_sections import CROSS_SECTION_KEY
from panelbook.operators.joins import lookup
from panelbook.schemas import OBSERVATION_KEY
from panelbook.scratch import stage

_PAIR_KEY = ("year", "indicator_a", "indicator_b")
_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = pa.schema(
    [
        ("year", pa.int64()),
        ("indicator_a", pa.string()),
        ("indicator_b", pa.string()),
        ("countries", pa.int64()),
        ("products", pa.float64()),
        *[(f"{name}_{side}", pa.float64()) for side in "ab" for name in _SIDE_MOMENTS],
    ]
)


def _compute_run_moments(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each value's deviation from the mean of its contiguous run, and each run's moments."""
    mean = np.add.reduceat(values, starts) / counts
    deviations = values - np.repeat(mean, counts)
    sum_squares = np.add.reduceat(deviations**2, starts)
    min_values = np.minimum.reduceat(values, starts)
    max_values = np.maximum.reduceat(values, starts)
    return deviations, [mean, sum_squares, min_values, max_values]


def _compute_block_moments(block: pa.Table) -> pa.Table:
    """Compute the moments of each indicator pair over the block's countries that report both."""
    block = block.sort_by("indicator_code")
    encoded = block["indicator_code"].combine_chunks().dictionary_encode()
    codes = encoded.dictionary
    indicator_ids = encoded.indices.to_numpy()
    country_ids = (
        block["country_code"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    values = block["value"].to_numpy()
    boundaries = np.searchsorted(indicator_ids, np.arange(len(codes) + 1))

    tables = [_MOMENTS_SCHEMA.empty_table()]
    for id_a, (start, end) in enumerate(
        zip(boundaries[:-1], boundaries[1:], strict=True)
    ):
        values_a = np.full(country_ids.max() + 1, np.nan)
        values_a[country_ids[start:end]] = values[start:end]
        matched_rows = end + np.flatnonzero(~np.isnan(values_a[country_ids[end:]]))
        ids_b, starts, counts = np.unique(
            indicator_ids[matched_rows], return_index=True, return_counts=True
        )
        deviations_a, moments_a = _compute_run_moments(
            values_a[country_ids[matched_rows]], starts, counts
        )
        deviations_b, moments_b = _compute_run_moments(
            values[matched_rows], starts, counts
        )
        key_columns = [
            block["year"][: len(ids_b)],
            codes.take(np.full(len(ids_b), id_a)),
            codes.take(ids_b),
        ]
        products = np.add.reduceat(deviations_a * deviations_b, starts)
        tables.append(
            pa.table(
                [*key_columns, counts, products, *moments_a, *moments_b],
                schema=_MOMENTS_SCHEMA,
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge each pair's block moments into a correlation, using centred sums for numerical stability."""
    pair_window = Window.partitionBy(*_PAIR_KEY)
    n = F.col("countries")

    def mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def pooled_sum(block_sum_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(block_sum_col)
            + n * F.col(f"offset_{left}") * F.col(f"offset_{right}")
        )

    denominator = F.sqrt(pooled_sum("squares_a", "a", "a")) * F.sqrt(
        pooled_sum("squares_b", "b", "b")
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = F.when(
        both_vary, F.try_divide(pooled_sum("products", "a", "b"), denominator)
    )
    return (
        moments_df.withColumns({f"offset_{side}": mean_offset(side) for side in "ab"})
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(n).alias("countries"), correlation.alias("correlation"))
    )


def compute_indicator_correlations(
    df: DataFrame, min_countries: int = 10, rows_per_block: int = 200_000
) -> DataFrame:
    """Compute each indicator pair's Pearson correlation per year, over countries that report both.

    ``df`` must have finite values. Pairs with too few countries or a constant indicator are dropped.
    """
    # An indicator with too few countries cannot be in any valid pair, so filter it out early.
    counts_df = df.groupBy(*CROSS_SECTION_KEY).count()
    eligible_df = stage(counts_df.where(F.col("count") >= min_countries), "eligible")
    yearly_counts_df = eligible_df.groupBy("year").agg(F.sum("count").alias("rows"))
    num_blocks = yearly_counts_df.agg(F.ceil(F.max("rows") / rows_per_block)).scalar()
    block_id = F.pmod(F.xxhash64("country_code"), num_blocks)
    moments_df = (
        lookup(df, eligible_df, CROSS_SECTION_KEY, "left_semi")
        .select(*OBSERVATION_KEY, "value", block_id.alias("block"))
        .groupBy("year", "block")
        .applyInArrow(_compute_block_moments, from_arrow_schema(_MOMENTS_SCHEMA))
    )
    return (
        _merge_moments(moments_df)
        .where((F.col("countries") >= min_countries) & F.col("correlation").isNotNull())
        .withColumn("correlation", clamp(F.col("correlation"), -1.0, 1.0))
    )
