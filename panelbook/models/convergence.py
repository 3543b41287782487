"""Beta and club convergence: test whether poorer countries catch up with richer ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import nan_to_null
from panelbook.functions.panel import value_where
from panelbook.functions.text import null_to_empty
from panelbook.indicators import YearRange
from panelbook.models.clubs import find_clubs
from panelbook.models.log_t import MIN_YEARS
from panelbook.models.trends import (
    collect_values_by_year,
    log_values_for_years,
    hp_trend,
)
from panelbook.operators.joins import with_group_aggregates
from panelbook.scratch import stage


def regress_growth_on_initial_level(df: DataFrame, min_countries: int = 3) -> DataFrame:
    """Regress mean annual growth on the log of the initial level, per region.

    ``df`` must contain the positive values of a single indicator. A negative slope means that
    countries with a lower initial level grew faster.
    """
    year_bounds_df = with_group_aggregates(
        df, (), start_year=F.min("year"), end_year=F.max("year")
    )
    is_start = F.col("year") == F.col("start_year")
    is_end = F.col("year") == F.col("end_year")
    start_value = value_where(is_start)
    end_value = value_where(is_end)
    growth_df = (
        year_bounds_df.filter(is_start != is_end)
        .groupBy("country_code")
        .agg(
            null_to_empty(F.max_by("region", "year")).alias("region"),
            F.ln(start_value).alias("level"),
            F.try_divide(
                F.ln(end_value / start_value), F.max("year") - F.min("year")
            ).alias("growth"),
        )
        .dropna(subset=["growth"])
    )
    can_fit = (F.count("*") >= min_countries) & (F.min("level") < F.max("level"))
    growth_varies = F.min("growth") < F.max("growth")
    return growth_df.groupBy("region").agg(
        F.count("*").alias("countries"),
        F.when(can_fit, F.regr_slope("growth", "level")).alias("slope"),
        F.when(can_fit, F.regr_intercept("growth", "level")).alias("intercept"),
        F.when(can_fit & growth_varies, F.regr_r2("growth", "level")).alias(
            "r_squared"
        ),
    )


def _get_well_covered_years(series_df: DataFrame) -> YearRange:
    """Return the range of years with at least half as many observations as the best-covered year."""
    counts = dict(
        series_df.select(F.explode(F.map_keys("figures")))
        .groupBy("col")
        .count()
        .collect()
    )
    covered_years = [
        year for year, count in counts.items() if 2 * count >= max(counts.values())
    ] or [0]
    return YearRange(
        min(*covered_years, max(covered_years) - MIN_YEARS + 1), max(covered_years)
    )


def assign_convergence_clubs(df: DataFrame) -> DataFrame:
    """Assign countries to convergence clubs, numbered from richest to poorest.

    ``df`` must contain the positive values of a single indicator. Every country with at least six
    observations is tested. Its path is the Hodrick-Prescott trend of its full log series, trimmed
    to the well-covered years so that an outlying year in one series does not affect the others.

    ``status`` is ``member``, ``divergent`` or ``too_few_years``. Member rows include the club's
    size, convergence ``speed`` and ``t_statistic``.
    """
    series_df = stage(collect_values_by_year(df), "series")
    has_enough_years = F.size("figures") >= MIN_YEARS
    observed_years = F.map_keys("figures")
    first_year, last_year = _get_well_covered_years(series_df.filter(has_enough_years))
    trend_start = F.least(F.array_min(observed_years), F.lit(first_year))
    trend = hp_trend(
        log_values_for_years(
            F.sequence(
                trend_start, F.greatest(F.array_max(observed_years), F.lit(last_year))
            )
        )
    )
    path = F.slice(
        trend, (first_year - trend_start + 1).cast("int"), last_year - first_year + 1
    ).alias("path")
    members_df = find_clubs(
        stage(series_df.filter(has_enough_years).select("country_code", path), "paths")
    )
    status = (
        F.when(~has_enough_years, "too_few_years")
        .when(F.col("club_id").isNull(), "divergent")
        .otherwise("member")
    )
    return series_df.join(members_df, "country_code", "left").select(
        "country_code",
        status.alias("status"),
        "club_id",
        "club_size",
        nan_to_null(F.col("speed")).alias("speed"),
        "t_statistic",
    )
