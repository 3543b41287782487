"""Deduplication and top-k selection. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKING_SIZE = 10


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregating strings forces a sort aggregate, so pack them in one struct, separate from numbers.
    # If no downstream step reads them, Spark prunes the struct and can use a hash aggregate.
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    non_key_dtypes = {name: dtype for name, dtype in df.dtypes if name not in key}
    string_columns = [
        name for name, dtype in non_key_dtypes.items() if dtype == "string"
    ]
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in non_key_dtypes
        if name not in string_columns
    ]
    if string_columns:
        agg_exprs.append(agg_func(F.struct(*string_columns), sort_key).alias("_texts"))
    output_columns = [
        f"_texts.{name}" if name in string_columns else name for name in df.columns
    ]
    return df.groupBy(*key).agg(*agg_exprs).select(*output_columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def descending_order(measure: str) -> list[Column]:
    """Return a descending sort order with nulls last and ties broken by country code."""
    return [F.desc_nulls_last(measure), F.asc("country_code")]


def ascending_order(measure: str) -> list[Column]:
    """Return an ascending sort order with nulls last and ties broken by country code."""
    return [F.asc_nulls_last(measure), F.asc("country_code")]


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or per group, with 1-based ``position``."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        top_df = df.withColumn("position", position).filter(F.col("position") <= k)
    else:
        top_df = df.orderBy(*order).limit(k).withColumn("position", position)
    return top_df.withColumn("position", F.col("position").cast("bigint"))


def top_and_bottom_k(
    df: DataFrame, measure: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top and bottom ``k`` countries, labelled by ``side``. The two sets may overlap."""
    top_df = top_k(df, descending_order(measure), k, by).withColumn(
        "side", F.lit("top")
    )
    bottom_df = top_k(df, ascending_order(measure), k, by).withColumn(
        "side", F.lit("bottom")
    )
    return top_df.unionByName(bottom_df)
