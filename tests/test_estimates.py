"""Compare approximate queries and fitted models with brute-force NumPy and pandas references."""

import numpy as np
import pandas as pd
import pytest

from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.models import clusters, correlations, effects, peers, trends
from panelbook.operators import rollups
from panelbook.operators.cleaning import filter_finite_values, filter_present_values
from panelbook.queries import analysis, analysis_sql
from panelbook.queries.inputs import stored_panel
from panelbook.sources.tables import table_path
from tests.builders import make_df, panel
from tests.compare import assert_matches_sql, collect_rows

POINTS_SCHEMA = "country_code string, size double, wealth double, unemployment double"


@pytest.fixture(params=["large_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def figures(folder: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, "stored_panel")).dropna(subset=["value"])


def finite(folder: str) -> pd.DataFrame:
    return figures(folder).loc[lambda rows: np.isfinite(rows.value)]


def read_positive_values(folder: str, indicator: str) -> pd.DataFrame:
    rows = finite(folder)
    return rows[(rows.indicator_code == indicator) & (rows.value > 0)]


def reference_points(folder: str) -> pd.DataFrame:
    rows = finite(folder)
    feature_rows = rows[
        rows.indicator_code.isin([POPULATION, GDP_PER_CAPITA, UNEMPLOYMENT])
    ]
    wide = feature_rows.pivot(
        index=["year", "country_code"], columns="indicator_code", values="value"
    )
    wide = wide[(wide[POPULATION] > 0) & (wide[GDP_PER_CAPITA] > 0)].dropna()
    points = wide.loc[wide.index.get_level_values("year").max()].copy()
    points[[POPULATION, GDP_PER_CAPITA]] = np.log(points[[POPULATION, GDP_PER_CAPITA]])
    return (points - points.mean()) / points.std(ddof=0)


def make_points(spark, coordinates) -> tuple:
    points = pd.DataFrame(coordinates, dtype=float).rename(index="C{}".format)
    return points, make_df(spark, points.itertuples(), POINTS_SCHEMA)


def assert_approx_nearest_neighbors(result: pd.DataFrame, points: pd.DataFrame) -> None:
    distances = np.linalg.norm(points.values[:, None] - points.values[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    country_idx, peer_idx = (
        points.index.get_indexer(result[c]) for c in ("country_code", "peer_code")
    )
    assert len(result) == len(points) * min(5, len(points) - 1)
    assert not result.duplicated(["country_code", "peer_code"]).any()
    assert not result.duplicated(["country_code", "position"]).any()
    np.testing.assert_allclose(
        result.distance, distances[country_idx, peer_idx], atol=1e-9
    )
    exact_distances = np.sort(distances, axis=1)[country_idx, result.position - 1]
    assert (result.distance > 1.1 * exact_distances + 1e-9).sum() <= 0.02 * len(result)


def assert_clusters_converged(result: pd.DataFrame, points: pd.DataFrame) -> None:
    result = result.set_index("country_code").loc[points.index]
    centroids = points.groupby(result.cluster_id).mean()
    assert list(centroids.index) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    distances = np.linalg.norm(points.values[:, None] - centroids.values[None], axis=2)
    assigned_distances = distances[np.arange(len(points)), result.cluster_id - 1]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99


def test_peers_approximate_exact_nearest_neighbors(spark, folder):
    assert_approx_nearest_neighbors(
        local(analysis.approx_nearest_peers(spark, folder)), reference_points(folder)
    )


@pytest.mark.parametrize("count", [1, 4, 3000])
def test_nearest_peers_handle_duplicate_points(spark, count):
    coordinates = np.random.default_rng(0).standard_t(4, size=(count, 3))
    coordinates[::3] = 0.25
    points, points_df = make_points(spark, coordinates)
    assert_approx_nearest_neighbors(local(peers.find_nearest_peers(points_df)), points)


def test_clusters_converge_with_low_inertia(spark, folder):
    result = local(analysis.country_clusters(spark, folder))
    points = reference_points(folder)
    assert_clusters_converged(result, points)
    assert (result.distance**2).sum() <= 0.55 * (points.values**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_clustering_handles_few_distinct_points(spark, distinct):
    points, points_df = make_points(
        spark, [[0, 0, 0]] * 200 + [[n, 0, 0] for n in range(distinct)]
    )
    assert_clusters_converged(local(clusters.cluster_countries(points_df)), points)


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_fitted_centres", lambda *_: [[0, 0, 0], [99, 99, 99]]
    )
    points, points_df = make_points(
        spark, [[10 * (n % 5), n / 100, 0] for n in range(30)]
    )
    assert_clusters_converged(local(clusters.cluster_countries(points_df)), points)


def test_approx_counts_are_within_tolerance_at_every_rollup_level(spark, folder):
    rows = figures(folder).fillna({"region": "", "income_level": ""})
    rows["series"] = rows.groupby(["country_code", "indicator_code"]).ngroup()
    wildcards_by_level = {
        "region_income": {},
        "region": {"income_level": "*"},
        "income": {"region": "*"},
        "all": {"region": "*", "income_level": "*"},
    }
    group_cols = ["level", "region", "income_level"]
    expanded = pd.concat(
        rows.assign(level=level, **wildcards)
        for level, wildcards in wildcards_by_level.items()
    )
    exact = expanded.groupby(group_cols).agg(
        row_count=("value", "size"),
        countries=("country_code", "nunique"),
        indicators=("indicator_code", "nunique"),
        series=("series", "nunique"),
    )
    result = (
        local(analysis.approx_overview_counts(spark, folder))
        .set_index(group_cols)
        .sort_index()
    )
    assert result.row_count.to_dict() == exact.row_count.to_dict()
    assert ((result - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_sketches_merge_across_arbitrary_groups(spark, odd_folder):
    sketches_df = rollups.build_group_sketches(
        filter_present_values(stored_panel(spark, odd_folder))
    )
    result = rollups.estimate_counts(
        sketches_df.where("region IN ('North', 'South')")
    ).first()
    rows = figures(odd_folder).query("region in ('North', 'South')")
    assert (result.row_count, result.countries) == (
        len(rows),
        rows.country_code.nunique(),
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    result = local(analysis.approx_value_quantiles(spark, folder))
    groups = (
        finite(folder).groupby(["indicator_code", "year"]).value.agg(sorted).to_dict()
    )
    assert len(result) == len(groups)
    for row in result.itertuples():
        values = groups[row.indicator_code, row.year]
        assert (row.row_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(r - quantile * len(values)) for r in ranks)
                <= 0.01 * len(values) + 1
            )


def test_correlations_are_independent_of_block_size(spark, odd_folder):
    finite_df = filter_finite_values(stored_panel(spark, odd_folder))
    result_df = correlations.compute_indicator_correlations(
        finite_df, rows_per_block=15
    )
    assert_matches_sql(result_df, analysis_sql.INDICATOR_CORRELATIONS, odd_folder)


def test_correlations_are_numerically_stable_with_large_offset(spark):
    rows = [(f"C{n}", "A", 2020, 1e12 + n) for n in range(20)]
    rows += [(f"C{n}", "B", 2020, -2.0 * n) for n in range(20)]
    rows += [
        (f"C{n}", "constant where shared", 2020, 0.1 if n < 20 else 5.0)
        for n in range(21)
    ]
    result_df = correlations.compute_indicator_correlations(
        panel(spark, rows), rows_per_block=20
    )
    assert collect_rows(result_df) == [
        (2020, "A", "B", 20, pytest.approx(-1.0, abs=1e-6))
    ]


def test_trends_match_penalized_least_squares_solution(spark, folder):
    results = dict(
        list(local(analysis.gdp_trend_cycle(spark, folder)).groupby("country_code"))
    )
    rows_by_country = {
        code: rows
        for code, rows in read_positive_values(folder, GDP).groupby("country_code")
    }
    assert set(results) == {
        code for code, rows in rows_by_country.items() if len(rows) >= 3
    }
    for code, result in results.items():
        rows, result = rows_by_country[code], result.sort_values("year")
        years = np.arange(rows.year.min(), rows.year.max() + 1)
        penalty = 10 * np.diff(np.eye(len(years)), 2, axis=0)
        design = np.vstack([rows.year.values[:, None] == years, penalty])
        targets = np.concatenate([np.log(rows.value), np.zeros(len(penalty))])
        assert list(result.year) == list(years)
        np.testing.assert_allclose(
            result.trend, np.exp(np.linalg.lstsq(design, targets)[0])
        )
        np.testing.assert_allclose(result.ratio, result.value / result.trend)


def test_trend_matches_constant_growth_including_missing_years(spark):
    rows = [("AA", GDP, 2000 + n, 100 * 1.5**n) for n in (0, 1, 4, 9)]
    result = sorted(
        collect_rows(trends.decompose_trend_cycle(panel(spark, rows)), "year", "trend")
    )
    assert [trend for _, trend in result] == pytest.approx(
        [100 * 1.5**n for n in range(10)]
    )


def test_trend_with_outlier_year_uses_linear_memory(spark):
    rows = [
        ("AA", GDP, year, np.exp(year / 10_000)) for year in (2018, 2019, 2020, 20_200)
    ]
    result = local(trends.decompose_trend_cycle(panel(spark, rows)))
    assert len(result) == 20_200 - 2017
    np.testing.assert_allclose(result.trend, np.exp(result.year / 10_000), rtol=1e-3)


def test_linear_forecast_of_constant_series_is_constant(spark):
    rows = [
        ("AA", GDP, year, 0.1) for year in (2000, 2001, 2005, 2006, 2010, 2011, 2012)
    ]
    result = collect_rows(
        trends.linear_forecast(panel(spark, rows)), "year", "forecast"
    )
    assert sorted(result) == [(2013, 0.1), (2014, 0.1), (2015, 0.1)]


def test_fixed_effects_residuals_sum_to_zero_per_country_and_year(spark, folder):
    result = local(analysis.country_year_effects(spark, folder))
    assert len(result) == len(read_positive_values(folder, GDP_PER_CAPITA))
    for group_col in ("country_code", "year"):
        assert np.log(result.ratio).groupby(result[group_col]).sum().abs().max() < 1e-8


def test_fixed_effects_match_dummy_regression_on_disconnected_panel(spark):
    years = {
        "AA": [1, 2, 3],
        "BB": [1, 3],
        "CC": [2, 3],
        "DD": [7, 8],
        "EE": [7, 8],
        "FF": [9],
    }
    values = iter(np.random.default_rng(0).lognormal(size=20).tolist())
    rows = [(code, GDP, year, next(values)) for code in years for year in years[code]]
    result = local(effects.fit_country_year_effects(panel(spark, rows)))
    dummies = pd.get_dummies(
        result[["country_code", "year"]].astype(str), dtype=float
    ).values
    fitted = dummies @ np.linalg.lstsq(dummies, np.log(result.value))[0]
    np.testing.assert_allclose(result.expected, np.exp(fitted))
