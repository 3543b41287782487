"""Compare convergence clubs with a naive reference that recomputes each log-t test from country paths."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from panelbook.indicators import GDP, GDP_PER_CAPITA
from panelbook.models import convergence
from panelbook.queries import analysis
from panelbook.sources.tables import table_path
from tests.builders import panel
from tests.compare import collect_rows


def smoothed_paths(observations: pd.DataFrame) -> pd.DataFrame:
    log_levels = np.log(
        observations.pivot(index="country_code", columns="year", values="value")
    )
    log_levels = log_levels[log_levels.count(axis=1) >= 6]
    identity = np.eye(log_levels.shape[1])
    penalty = 10 * np.diff(identity, 2, axis=0)

    def fit_trend(series: np.ndarray) -> np.ndarray:
        observed = ~np.isnan(series)
        targets = np.concatenate([series[observed], np.zeros(len(penalty))])
        return np.linalg.lstsq(np.vstack([identity[observed], penalty]), targets)[0]

    return log_levels.apply(fit_trend, axis=1, raw=True)


def log_t_test(paths: np.ndarray) -> tuple[float, float]:
    """Return the convergence speed and its t-statistic using the textbook log-t regression."""
    dispersion = ((paths / paths.mean(axis=0) - 1) ** 2).mean(axis=0)
    time = np.arange(round(0.3 * paths.shape[1]), paths.shape[1]) + 1
    y = np.log(dispersion[0] / dispersion[time - 1]) - 2 * np.log(np.log(time + 1))
    design = np.column_stack([np.ones(len(time)), np.log(time)])
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ y
    scores = design * (y - design @ coefficients)[:, None]
    max_lag = int(4 * (len(time) / 100) ** (2 / 9))
    long_run_cov = scores.T @ scores
    for lag in range(1, max_lag + 1):
        covariance = scores[lag:].T @ scores[:-lag]
        long_run_cov += (1 - lag / (max_lag + 1)) * (covariance + covariance.T)
    return coefficients[1] / 2, coefficients[1] / np.sqrt(
        (xtx_inv @ long_run_cov @ xtx_inv)[1, 1]
    )


def reference_clubs(paths: np.ndarray) -> list[list[int]]:
    def t_stat(members: list[int]) -> float:
        return log_t_test(paths[members])[1]

    clubs, remaining = [], sorted(range(len(paths)), key=lambda i: -paths[i, -1])
    while len(remaining) > 1:
        core = remaining
        if t_stat(remaining) <= -1.65:
            candidate_cores = []
            while t_stat(prefix := remaining[: len(candidate_cores) + 2]) > -1.65:
                candidate_cores.append(prefix)
            if not candidate_cores:
                pair_starts = (
                    i
                    for i, pair in enumerate(pairwise(remaining))
                    if t_stat([*pair]) > -1.65
                )
                remaining = remaining[next(pair_starts, len(remaining)) :]
                continue
            core = max(candidate_cores, key=t_stat)
        t_stats = {
            candidate: t_stat([*core, candidate])
            for candidate in remaining[len(core) :]
        }
        club = core + sorted(
            (i for i in t_stats if t_stats[i] > 0), key=lambda i: -t_stats[i]
        )
        while t_stat(club) <= -1.65:
            club.pop()
        remaining = [i for i in remaining if i not in set(club)]
        while clubs and t_stat(clubs[-1] + club) > -1.65:
            club = clubs.pop() + club
        clubs.append(club)
    return clubs


def test_memberships_and_statistics_match_reference(spark, large_folder):
    stored = pd.read_parquet(table_path(large_folder, "stored_panel"))
    is_valid = np.isfinite(stored.value) & (stored.value > 0)
    gdp_per_capita = stored[is_valid & (stored.indicator_code == GDP_PER_CAPITA)]
    paths = smoothed_paths(gdp_per_capita)
    expected_clubs = reference_clubs(paths.values)

    result = analysis.convergence_clubs(spark, large_folder).toArrow().to_pandas()
    assert sorted(result.country_code) == sorted(gdp_per_capita.country_code.unique())
    assert set(result.country_code[result.status != "too_few_years"]) == set(
        paths.index
    )
    assert result.club_id.max() == len(expected_clubs) > 1
    for club_id, club in enumerate(expected_clubs, start=1):
        members = result[result.club_id == club_id]
        assert set(members.country_code) == set(paths.index[club])
        [summary] = (
            members[["club_size", "speed", "t_statistic"]].drop_duplicates().values
        )
        assert tuple(summary) == pytest.approx(
            (len(club), *log_t_test(paths.values[club]))
        )


def test_recovers_synthetic_clubs_despite_divergent_country_and_outlier_year(spark):
    rng = np.random.default_rng(0)
    time = np.arange(24)
    paths = {"runaway": 11.5 + 0.2 * time}
    for club, level in (("rich", 10.5), ("middle", 8.5), ("poor", 6.5)):
        for member in range(25):
            deviation = rng.normal(0, 0.4) * 0.85**time
            paths[f"{club} {member}"] = level + 0.002 * level * time + deviation
    rows = [
        (c, GDP, 2000 + t, np.exp(x))
        for c, path in paths.items()
        for t, x in enumerate(path)
    ]
    rows += [("newcomer", GDP, 2023, 900.0), ("runaway", GDP, 1980, np.exp(7.5))]
    result_df = convergence.assign_convergence_clubs(panel(spark, rows))
    assignments = collect_rows(
        result_df, "country_code", "status", "club_id", "club_size"
    )
    assert {(code.split()[0], *rest) for code, *rest in assignments} == {
        ("runaway", "divergent", None, None),
        ("rich", "member", 1, 25),
        ("middle", "member", 2, 25),
        ("poor", "member", 3, 25),
        ("newcomer", "too_few_years", None, None),
    }
