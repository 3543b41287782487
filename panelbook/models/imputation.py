"""Impute missing percentage rates, such as unemployment, from neighbouring observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.functions.numeric import clamp
from panelbook.models.linear import fit_linear, deterministic_mean
from panelbook.operators.series import series_window
from panelbook.schemas import COUNTRY_YEAR_KEY
from panelbook.scratch import stage

_FEATURES = ("between", "fading_between", "one_sided", "fading_one_sided")
# Log-rate deviations are clamped to this bound so a unit error cannot distort nearby estimates.
_MAX_DEVIATION = 1.0


def _build_country_year_grid(observed_df: DataFrame, hidden: Column) -> DataFrame:
    """Return one row per country and year, with its ``visible`` or held-out ``actual`` value."""
    observation = F.struct(
        F.when(~hidden, F.col("value")).alias("visible"),
        F.when(hidden, F.col("value")).alias("actual"),
    )
    countries_df = observed_df.groupBy("country_code").agg(
        F.map_from_entries(F.collect_list(F.struct("year", observation))).alias(
            "figures"
        )
    )
    all_years = observed_df.agg(F.collect_set("year")).scalar()
    return (
        countries_df.withColumn("calendar", all_years)
        .withColumn("year", F.explode("calendar"))
        .withColumn("figure", F.try_element_at("figures", F.col("year")))
        .select(*COUNTRY_YEAR_KEY, "figure.*")
    )


def _with_baseline(grid_df: DataFrame) -> DataFrame:
    """Add the ``baseline`` log rate (country level plus year shock) and the ``deviation`` from it."""
    log_rate = F.when(F.col("visible") <= 100, F.ln("visible"))
    country_median = F.median(log_rate).over(Window.partitionBy("country_code"))
    rates_df = stage(
        grid_df.withColumns({"log_rate": log_rate, "level": country_median}), "rates"
    )

    centred_log_rate = clamp(
        F.col("log_rate") - F.col("level"), -_MAX_DEVIATION, _MAX_DEVIATION
    )
    shocks_df = (
        rates_df.groupBy("year")
        .agg(deterministic_mean(centred_log_rate).alias("shock"))
        .fillna(0.0)
    )
    global_mean = rates_df.agg(deterministic_mean("log_rate")).scalar()
    # The shocks table has one row per year, so it is safe to broadcast.
    return rates_df.join(F.broadcast(shocks_df), "year").withColumns(
        {
            "baseline": F.coalesce("level", global_mean) + F.col("shock"),
            "deviation": centred_log_rate - F.col("shock"),
        }
    )


def _with_neighbour_features(grid_df: DataFrame) -> DataFrame:
    """Add features from the nearest visible deviations before and after each row, excluding its own."""
    forward_window = series_window(["country_code"])
    observation = F.when(F.col("deviation").isNotNull(), F.struct("year", "deviation"))
    backward_window = Window.partitionBy("country_code").orderBy(F.desc("year"))
    neighbours_df = grid_df.withColumns(
        {
            side: F.last(observation, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for side, window in (("before", forward_window), ("after", backward_window))
        }
    )
    prev_deviation = F.col("before.deviation")
    next_deviation = F.col("after.deviation")
    prev_gap = F.col("year") - F.col("before.year")
    next_gap = F.col("after.year") - F.col("year")
    interpolated = (prev_deviation * next_gap + next_deviation * prev_gap) / (
        prev_gap + next_gap
    )
    one_sided = F.when(
        interpolated.isNull(), F.coalesce(prev_deviation, next_deviation)
    )
    min_gap = F.least(prev_gap, next_gap)
    features = (interpolated, interpolated / min_gap, one_sided, one_sided / min_gap)
    return neighbours_df.withColumns(
        dict(zip(_FEATURES, features, strict=True))
    ).fillna(0.0, _FEATURES)


def impute_missing_rates(
    observed_df: DataFrame, hidden: Column | None = None
) -> DataFrame:
    """Impute a rate for every country and year without a visible value.

    ``observed_df`` must contain the finite values of a single indicator, in percent. Rows matching
    ``hidden`` are held out and returned as ``actual`` for evaluation. Each estimate combines the
    country's level, the year's common shock and the deviations in neighbouring years, which are
    weighted by a linear model fitted across all countries.
    """
    grid_df = _build_country_year_grid(
        observed_df, F.lit(False) if hidden is None else hidden
    )
    columns = (
        *COUNTRY_YEAR_KEY,
        "visible",
        "actual",
        "baseline",
        "deviation",
        *_FEATURES,
    )
    features_df = stage(
        _with_neighbour_features(_with_baseline(grid_df)).select(*columns), "imputation"
    )
    rate = F.exp(F.col("baseline") + fit_linear(features_df, _FEATURES, "deviation"))
    estimate = F.coalesce(clamp(rate, 0.0, 100.0), F.lit(0.0))
    missing_df = features_df.filter(F.col("visible").isNull())
    return missing_df.select(*COUNTRY_YEAR_KEY, "actual", estimate.alias("estimate"))
