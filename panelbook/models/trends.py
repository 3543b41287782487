"""Per-series trend models: linear regression and the Hodrick-Prescott filter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.schemas import SERIES_KEY

# Conventional Hodrick-Prescott smoothing parameter (lambda) for annual data.
YEARLY_SMOOTHING = 100.0


def linear_forecast(
    df: DataFrame, horizon: int = 3, min_observations: int = 5
) -> DataFrame:
    """Extrapolate each series past its last year by least squares. Values must be finite."""
    is_constant = F.min("value") == F.max("value")
    fits_df = (
        df.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.max("year").alias("last_year"),
            F.regr_slope("value", "year").alias("slope"),
            F.avg("year").alias("mean_year"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        )
        .filter(F.col("observations") >= min_observations)
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    )
    year = F.col("last_year") + F.col("horizon")
    forecast = F.col("mean") + F.col("slope") * (year - F.col("mean_year"))
    return fits_df.select(
        *SERIES_KEY,
        year.alias("year"),
        "horizon",
        forecast.alias("forecast"),
        "observations"
    )


def _solve_hp_filter(series: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the trends of equal-length series, one per row, with NaN marking missing values.

    The system is symmetric and pentadiagonal, so Gaussian elimination takes time and memory linear
    in the number of years. Extended precision keeps it accurate across very long gaps.
    """
    num_years = series.shape[1]
    # Two padding rows avoid boundary checks in the loops.
    diagonal, off_diag1, off_diag2, trend = np.zeros(
        (4, num_years + 2, len(series)), np.longdouble
    )
    diagonal[:num_years], trend[:num_years] = ~np.isnan(series.T), np.nan_to_num(
        series.T
    )
    # Each interior year adds a penalty on the squared second difference (1, -2, 1).
    for band, weights in (
        (diagonal, (1, 4, 1)),
        (off_diag1, (-2, -2)),
        (off_diag2, (1,)),
    ):
        for shift, weight in enumerate(weights):
            band[shift : shift + num_years - 2] += smoothing * weight
    for i in range(num_years):
        factor1 = off_diag1[i] / diagonal[i]
        factor2 = off_diag2[i] / diagonal[i]
        diagonal[i + 1] -= factor1 * off_diag1[i]
        off_diag1[i + 1] -= factor1 * off_diag2[i]
        diagonal[i + 2] -= factor2 * off_diag2[i]
        trend[i + 1 : i + 3] -= [factor1 * trend[i], factor2 * trend[i]]
    for i in reversed(range(num_years)):
        trend[i] -= off_diag1[i] * trend[i + 1] + off_diag2[i] * trend[i + 2]
        trend[i] /= diagonal[i]
    return trend[:num_years].T


def hp_trend(series: Column, smoothing: float = YEARLY_SMOOTHING) -> Column:
    """Return the Hodrick-Prescott trend of an array of annual values (at least two non-null)."""

    def smooth_batch(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy(zero_copy_only=False)
        lengths = batch.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        trends = np.empty_like(values)
        for length in np.unique(lengths).tolist():
            indices = offsets[:-1][lengths == length, None] + np.arange(length)
            trends[indices] = _solve_hp_filter(values[indices], smoothing)
        return pa.ListArray.from_arrays(offsets, trends)

    return F.arrow_udf(smooth_batch, "array<double>")(series)


def collect_values_by_year(df: DataFrame) -> DataFrame:
    """Collect a single indicator into one row per country, with a year-to-value ``figures`` map."""
    values_by_year = F.map_from_entries(F.collect_list(F.struct("year", "value")))
    return df.groupBy("country_code").agg(values_by_year.alias("figures"))


def log_values_for_years(years: Column) -> Column:
    """Return the natural log of the ``figures`` entry for each of ``years``, or null if missing."""
    return F.transform(years, lambda year: F.ln(F.try_element_at("figures", year)))


def decompose_trend_cycle(
    df: DataFrame, smoothing: float = YEARLY_SMOOTHING
) -> DataFrame:
    """Decompose one indicator's positive values into a smooth trend and a value-to-trend ratio.

    The trend also covers missing years. Countries with fewer than three values are excluded.
    """
    observed_years = F.map_keys("figures")
    years = F.sequence(F.array_min(observed_years), F.array_max(observed_years))
    values = F.transform(years, lambda year: F.try_element_at("figures", year))
    fitted_df = (
        collect_values_by_year(df)
        .filter(F.size("figures") >= 3)
        .select(
            "country_code",
            years.alias("year"),
            values.alias("value"),
            hp_trend(log_values_for_years(years), smoothing).alias("log_trend"),
        )
    )
    trend = F.exp("log_trend")
    return (
        fitted_df.select(
            "country_code", F.inline(F.arrays_zip("year", "value", "log_trend"))
        )
        .withColumns({"trend": trend, "ratio": F.try_divide(F.col("value"), trend)})
        .drop("log_trend")
    )
