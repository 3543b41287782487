"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.schemas import OBSERVATION_KEY, SERIES_KEY
from panelbook.scratch import stage


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the large ``rows`` DataFrame to a lookup ``table`` that has few rows per key.

    Spark broadcasts the table if its measured size is below the threshold. Otherwise both sides are
    shuffled, and adaptive query execution splits skewed partitions across tasks. It only does so if
    neither the table's own aggregation nor a downstream step reuses the join's partitioning. The
    null-safe comparison guarantees this, because Spark hashes it differently from the plain key.

    Stage a small table that is derived from a large one. Otherwise Spark overestimates its size and
    shuffles ``rows`` before runtime statistics are available.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    lookup_df = table if nulls_match else table.dropna(subset=list(on))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_on_panel_key(rows: DataFrame, values_df: DataFrame) -> DataFrame:
    """Left-join ``values_df`` on country, indicator and year, partitioning by series key only.

    This co-locates the rows of a series, so their repeated names compress well in the shuffle and
    in the output files. The comparisons per series are bounded by the number of calendar years.
    """
    key_aliases = {name: f"_figure_{name}" for name in OBSERVATION_KEY}
    series_conditions = [F.col(name) == F.col(key_aliases[name]) for name in SERIES_KEY]
    # An equality condition would make Spark hash-partition on the year too.
    year_condition = F.col("year").between(
        F.col(key_aliases["year"]), F.col(key_aliases["year"])
    )
    joined_df = rows.join(
        values_df.withColumnsRenamed(key_aliases),
        [*series_conditions, year_condition],
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``by`` is empty.

    Unlike a window, this pre-aggregates and never moves a whole group into one task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if by:
        return lookup(
            rows,
            stage(rows.groupBy(*by).agg(*agg_exprs), "groups"),
            by,
            nulls_match=True,
        )
    global_aggregates = rows.agg(F.struct(*agg_exprs)).scalar()
    return rows.withColumns({name: global_aggregates[name] for name in aggregates})
