"""Country feature vectors built from size, wealth and unemployment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.panel import is_indicator, latest_year, indicator_value
from panelbook.indicators import GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.operators.cleaning import filter_finite_values
from panelbook.operators.joins import with_group_aggregates
from panelbook.schemas import COUNTRY_YEAR_KEY
from panelbook.scratch import stage

FEATURE_COLUMNS = ("size", "wealth", "unemployment")


def _build_yearly_profiles(panel_df: DataFrame) -> DataFrame:
    """Return nullable log population, log GDP per capita and unemployment per country and year."""
    indicators_df = filter_finite_values(panel_df).filter(
        is_indicator(POPULATION, GDP_PER_CAPITA, UNEMPLOYMENT)
    )
    return indicators_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.ln(indicator_value(POPULATION)).alias("size"),
        F.ln(indicator_value(GDP_PER_CAPITA)).alias("wealth"),
        indicator_value(UNEMPLOYMENT).alias("unemployment"),
    )


def standardize(df: DataFrame, *columns: str) -> DataFrame:
    """Rescale columns to mean 0 and standard deviation 1. Nulls and constant columns become 0."""

    def column_stats(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("spread"))

    def z_score(name: str) -> Column:
        centred = F.col(name) - F.col(f"_{name}.mean")
        return F.coalesce(F.try_divide(centred, F.col(f"_{name}.spread")), F.lit(0.0))

    with_stats_df = with_group_aggregates(
        df, (), **{f"_{name}": column_stats(name) for name in columns}
    )
    return with_stats_df.withColumns({name: z_score(name) for name in columns}).select(
        *df.columns
    )


def build_country_features(panel_df: DataFrame) -> DataFrame:
    """Return standardized features for the latest year with at least one complete profile."""
    complete_df = _build_yearly_profiles(panel_df).dropna()
    latest_df = stage(
        complete_df.filter(F.col("year") == latest_year(complete_df)).drop("year"),
        "profiles",
    )
    return standardize(latest_df, *FEATURE_COLUMNS)
