"""The log-t convergence test of Phillips and Sul (2007), computed from aggregated paths.

*Moments* are arrays whose last two axes are the year and (count, sum, sum of squares) over a set
of countries. They are additive, so any union of disjoint sets can be tested without country-level
data.
"""

import numpy as np

MIN_YEARS = 6
# Convergence is rejected at the 5% level below this t statistic.
CRITICAL_T = -1.65
# Fraction of initial years excluded from the regression.
_TRIM_FRACTION = 0.3
_DISPERSION_EPSILON = 1e-14


def compute_moments(paths: np.ndarray) -> np.ndarray:
    """Compute per-country moments from an array with one path per row."""
    return np.stack([np.ones_like(paths), paths, paths**2], axis=-1)


def fit_regression(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-t regression slope and its t statistic, using Newey-West standard errors.

    Identical paths have already converged: their slope is NaN and their t statistic is infinite.
    """
    count, total, sum_squares = np.moveaxis(moments, -1, 0)
    dispersion = np.maximum(count * sum_squares / total**2 - 1, _DISPERSION_EPSILON)
    num_trimmed = round(_TRIM_FRACTION * dispersion.shape[-1])
    time = np.arange(num_trimmed, dispersion.shape[-1]) + 1
    y = np.log(dispersion[..., :1] / dispersion[..., num_trimmed:]) - 2 * np.log(
        np.log(time + 1)
    )
    x = np.log(time) - np.log(time).mean()
    slope = y @ x / (x @ x)

    scores = (y - y.mean(axis=-1, keepdims=True) - slope[..., None] * x) * x
    bandwidth = int(4 * (len(time) / 100) ** (2 / 9)) + 1
    bartlett_weights = np.maximum(
        1 - np.abs(np.subtract.outer(time, time)) / bandwidth, 0
    )
    std_error = np.sqrt((scores @ bartlett_weights * scores).sum(axis=-1)) / (x @ x)

    is_identical = (dispersion == _DISPERSION_EPSILON).all(axis=-1)
    return np.where(is_identical, np.nan, slope), np.where(
        is_identical, np.inf, slope / std_error
    )


def compute_t_statistic(moments: np.ndarray) -> np.ndarray:
    """Return the t statistic, mapping NaN to -inf so that an undefined test rejects convergence."""
    return np.fmax(fit_regression(moments)[1], -np.inf)
