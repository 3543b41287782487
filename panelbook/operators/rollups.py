"""Totals and distinct counts by region and income group, with subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_of, ratio
from panelbook.functions.panel import is_indicator, indicator_value
from panelbook.functions.text import null_to_empty
from panelbook.indicators import GDP, POPULATION
from panelbook.operators.cleaning import filter_finite_values
from panelbook.operators.joins import lookup
from panelbook.operators.star import COUNTRY_DIMENSION, INDICATOR_DIMENSION, StarSchema
from panelbook.schemas import SERIES_KEY

GROUP = ("region", "income_level")
ROLLUP_WILDCARD = "*"
# The order must match Spark's grouping_id() values.
_ROLLUP_LEVELS = {
    "region_income": GROUP,
    "region": GROUP[:1],
    "income": GROUP[1:],
    "all": (),
}

_DISTINCT_COUNT_KEYS = {
    "countries": ["country_code"],
    "indicators": ["indicator_code"],
    "series": SERIES_KEY,
}
# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def _group_columns() -> list[Column]:
    return [null_to_empty(F.col(name)).alias(name) for name in GROUP]


def _aggregate_all_levels(
    groups_df: DataFrame, extra_keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Aggregate rows keyed by region and income group to all four rollup levels."""
    grouping_sets = [[*extra_keys, *columns] for columns in _ROLLUP_LEVELS.values()]
    level = F.lit(list(_ROLLUP_LEVELS))[F.grouping_id()]
    rollup_df = groups_df.groupingSets(grouping_sets, *extra_keys, *GROUP).agg(
        level.alias("level"), *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    group_labels = [
        F.coalesce(name, F.lit(ROLLUP_WILDCARD)).alias(name) for name in GROUP
    ]
    return rollup_df.select(*extra_keys, "level", *group_labels, *agg_exprs)


def build_economy_rollup(star: StarSchema) -> DataFrame:
    """Compute yearly population, GDP and GDP per capita at every rollup level.

    Only countries with both values are included, so the numerator and denominator cover the same
    countries. Duplicate facts resolve to the maximum value.
    """
    indicators_df = INDICATOR_DIMENSION.as_panel_columns(star.indicators).filter(
        is_indicator(GDP, POPULATION)
    )
    economies_df = (
        lookup(
            filter_finite_values(star.facts).dropna(subset=["year"]),
            indicators_df,
            ["indicator_id"],
        )
        .groupBy("country_id", "year")
        .agg(
            indicator_value(POPULATION).alias("population"),
            indicator_value(GDP).alias("gdp"),
        )
        .filter((F.col("population") > 0) & F.col("gdp").isNotNull())
    )
    sum_exprs = {name: F.sum(name) for name in ("countries", "population", "gdp")}
    groups_df = (
        lookup(
            economies_df,
            COUNTRY_DIMENSION.as_panel_columns(star.countries),
            ["country_id"],
        )
        .withColumn("countries", F.lit(1))
        .groupBy("year", *_group_columns())
        .agg(*[expr.alias(name) for name, expr in sum_exprs.items()])
    )
    gdp = F.col("gdp")
    world_gdp = F.max(F.when(F.col("level") == "all", gdp)).over(
        Window.partitionBy("year")
    )
    return _aggregate_all_levels(groups_df, ["year"], **sum_exprs).withColumns(
        {
            "gdp_per_capita": ratio(gdp, F.col("population")),
            "gdp_share_pct": percent_of(gdp, world_gdp),
        }
    )


def build_group_sketches(df: DataFrame) -> DataFrame:
    """Compute a row count and three HyperLogLog sketches per region and income group.

    The results can be merged across groups, or across batches of the same group.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    return df.groupBy(*_group_columns()).agg(F.count("*").alias("row_count"), *sketches)


def _merged_count_columns() -> dict[str, Column]:
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in _DISTINCT_COUNT_KEYS
    }
    return {"row_count": F.coalesce(F.sum("row_count"), F.lit(0)), **estimates}


def estimate_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge any subset of the rows from :func:`build_group_sketches` into one row of counts."""
    return sketches_df.agg(
        *[count.alias(name) for name, count in _merged_count_columns().items()]
    )


def estimate_counts_by_level(sketches_df: DataFrame) -> DataFrame:
    """Estimate counts per group, per region, per income group and overall, using only the sketches."""
    return _aggregate_all_levels(sketches_df, [], **_merged_count_columns())
