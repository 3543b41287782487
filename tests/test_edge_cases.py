"""End-to-end query edge cases with hand-computed expected results. All data is synthetic."""

import math
from datetime import date

import pytest

from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION
from panelbook.queries import analysis, dashboard, ingest, refresh, star, streams
from tests import odd_tables
from tests.builders import day, figure, observation_feed_record
from tests.compare import assert_same_rows, collect_rows

INF = math.inf


def make_panel_rows(*observations: tuple | dict) -> list[dict]:
    rows = [row if isinstance(row, dict) else figure(*row) for row in observations]
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]


@pytest.fixture
def gives(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables: list) -> None:
        assert_same_rows(
            collect_rows(query(spark, odd_tables.write(tmp_path, tables))), expected
        )

    return assert_query_result


def test_refresh_diff_ignores_number_formatting_and_derived_indicators(gives):
    old = {2000: 10.0, 2001: 0.0, 2002: math.nan, 2003: 4.0, 2004: -2.0}
    new = {"2000.0": " 1e1", "2001": "-3", "2002": "7", "2003": "n/a", "2004": "-1"}
    stored = [("AA", "X", *entry) for entry in old.items()] + [
        ("AA", GDP_PER_CAPITA, 2000, 1.0)
    ]
    expected = [
        ("AA", "X", 2001, "revised", 0.0, -3.0, -INF),
        ("AA", "X", 2002, "added", None, 7.0, None),
        ("AA", "X", 2003, "removed", 4.0, None, None),
        ("AA", "X", 2004, "revised", -2.0, -1.0, -50.0),
    ]
    raw = make_panel_rows(*[("AA", "X", *entry) for entry in new.items()])
    gives(
        refresh.refresh_diff,
        expected,
        stored_panel=make_panel_rows(*stored),
        raw_panel=raw,
    )


def test_rollup_deduplicates_facts_and_requires_positive_population(gives):
    country_groups = {1: ("North", "High"), 2: (None, "High"), 3: ("North", "Low")}
    facts = [(1, 1, 30.0), (1, 1, 20.0), (1, 2, 2.0), (2, 1, 10.0), (2, 2, 8.0)]
    facts += [(3, 1, 99.0), (3, 2, 0.0), (4, 1, 5.0), (4, 2, 5.0)]
    gives(
        star.region_income_rollup,
        [
            (2020, "region_income", "North", "High", 1, 2.0, 30.0, 15.0, 75.0),
            (2020, "region_income", "", "High", 1, 8.0, 10.0, 1.25, 25.0),
            (2020, "region", "North", "*", 1, 2.0, 30.0, 15.0, 75.0),
            (2020, "region", "", "*", 1, 8.0, 10.0, 1.25, 25.0),
            (2020, "income", "*", "High", 2, 10.0, 40.0, 4.0, 100.0),
            (2020, "all", "*", "*", 2, 10.0, 40.0, 4.0, 100.0),
        ],
        star_countries=[
            (id_, f"C{id_}", None, None, *groups)
            for id_, groups in country_groups.items()
        ],
        star_indicators=[(1, GDP, None), (2, POPULATION, None)],
        star_facts=[
            (country, indicator, 2020, value) for country, indicator, value in facts
        ],
    )


def test_null_and_empty_conflict_but_names_with_same_german_translation_do_not(gives):
    raw = make_panel_rows(
        figure("AA", "X", "2000", "1", region=None),
        figure("AA", "X", "2001", "1", region=""),
        figure("AA", "X", "2002", "1", region=None),
        figure("AA", "X", "2002", "1", region="only in a repeat"),
        figure("BB", "X", "2000", "1", country_name="One"),
        figure("BB", "X", "2001", "1", country_name="Other"),
    )
    expected = [
        ("country", "AA", 1, "AA name", None, "High income", 2, 2),
        ("country", "AA", 2, "AA name", "", "High income", 1, 2),
    ]
    gives(
        star.dimension_conflicts,
        expected,
        raw_panel=raw,
        territory_names=[("BB", "Bland")],
    )


def test_series_changes_skip_gaps_but_five_year_change_requires_exact_lag(gives):
    values = {2000: -4.0, 2001: math.nan, 2002: 0.0, 2005: 2.0, 2006: 2.0}
    expected = [
        ("AA", "X", 2000, -4.0, None, None, None, None, None),
        ("AA", "X", 2002, 0.0, 2000, -4.0, 4.0, -100.0, None),
        ("AA", "X", 2005, 2.0, 2002, 0.0, 2.0, INF, -150.0),
        ("AA", "X", 2006, 2.0, 2005, 2.0, 0.0, 0.0, None),
    ]
    stored = make_panel_rows(*[("AA", "X", *entry) for entry in values.items()])
    gives(analysis.series_changes, expected, stored_panel=stored)


def test_coverage_counts_runs_of_missing_years(gives):
    values = {
        "2000": "1",
        "2002": "2",
        "2004": "..",
        "2006": "3",
        "2006.0": "9",
        "2030": None,
    }
    raw = make_panel_rows(
        *[("AA", "X", *entry) for entry in values.items()], ("BB", "Y", "2010", "5")
    )
    expected = [
        ("AA", "X", 2000, 2006, 3.0, 4, 3, 2, 3),
        ("BB", "Y", 2010, 2010, 5.0, 0, 1, 0, 0),
    ]
    gives(analysis.series_coverage, expected, raw_panel=raw)


def test_revision_history_orders_by_fetch_time_and_ignores_number_formatting(gives):
    versions = [
        (4, 1, "0"),
        (1, 2, "5"),
        (1, 2, "5"),
        (2, 2, "6"),
        (3, 3, "6.0"),
        (5, 4, "n/a"),
    ]
    feed = [
        observation_feed_record(seq, fetch_day, "AA", "X", "2020", value)
        for seq, fetch_day, value in versions
    ]
    expected = [("AA", "X", 2020, 4, 2, 0.0, 6.0, day(2), INF)]
    gives(ingest.revision_history, expected, observation_feed=feed)


def test_indicator_profile_takes_name_from_first_valid_row_and_checks_unscaled_values(
    gives,
):
    stored = make_panel_rows(
        figure("AA", "X", 2030, None, indicator_name="unused"),
        figure("AA", "X", 2001, 0.0, indicator_name="first"),
        figure("AA", "X", 2000, INF, indicator_name="second"),
        ("AA", POPULATION, 2002, 1.0),
        ("BB", POPULATION, 2002, 125_000.0),
    )
    expected = [
        ("X", "first", "Wert", 1.0, 2, 1, 2, 2000, 2001, 0.0, INF, False, False),
        (
            POPULATION,
            "Leute",
            "Millionen",
            1e6,
            2,
            2,
            1,
            2002,
            2002,
            0.0,
            0.12,
            True,
            True,
        ),
    ]
    labels = [(POPULATION, "indicator", "Leute"), ("X", "region", "no indicator")]
    gives(
        dashboard.indicator_profile,
        expected,
        stored_panel=stored,
        display_labels=labels,
    )


def test_growth_regression_groups_by_latest_region_and_requires_three_countries(gives):
    def make_country_rows(
        code: str, log_start: float, log_end: float, region: str | None
    ) -> list[dict]:
        return [
            figure(code, GDP_PER_CAPITA, 2000, math.exp(log_start), region="earlier"),
            figure(code, GDP_PER_CAPITA, 2010, math.exp(log_end), region=region),
        ]

    specs = [
        ("AA", 0, 3, "North"),
        ("BB", 1, 3, "North"),
        ("CC", 2, 3, "North"),
        ("DD", 1, 2, None),
    ]
    stored = make_panel_rows(
        *[row for spec in specs for row in make_country_rows(*spec)],
        make_country_rows("EE", 1, 1, "")[1],
    )
    expected = [("North", 3, -0.1, 0.3, 1.0), ("", 1, None, None, None)]
    gives(analysis.growth_convergence_fit, expected, stored_panel=stored)


def test_growth_extremes_keep_infinity_drop_undefined_and_tie_after_rounding(gives):
    endpoints = {
        "AA": (1e6, 1_100_000.0),
        "BB": (1e6, 1_100_010.0),
        "CC": (0.0, 1.0),
        "DD": (0.0, 0.0),
    }
    stored = [
        figure(code, POPULATION, year, value, region=None)
        for code, values in endpoints.items()
        for year, value in zip((2000, 2005), values, strict=True)
    ]
    rankings = {"top": ["CC", "AA", "BB"], "bottom": ["AA", "BB", "CC"]}
    expected = [
        (
            side,
            position,
            code,
            f"{code} Name",
            *endpoints[code],
            INF if code == "CC" else 10.0,
        )
        for side, codes in rankings.items()
        for position, code in enumerate(codes, 1)
    ]
    end_year_only_row = ("EE", POPULATION, 2005, 1.0)
    gives(
        dashboard.population_growth_extremes,
        expected,
        stored_panel=make_panel_rows(*stored, end_year_only_row),
    )


INPUT_TABLES = {
    "stored_panel": make_panel_rows(
        ("AA", POPULATION, 2020, 1e6),
        ("AA", POPULATION, 2021, 2e6),
        ("AA", POPULATION, 2022, 3e6),
        figure("BB", POPULATION, 2020, 0.0, region="South"),
        figure("BB", POPULATION, 2022, 1e6, region="South"),
        figure("CC", POPULATION, 2022, 9e6, region=""),
        figure("DD", GDP, 2022, 1.0, region="West"),
    ),
    "display_labels": [("North", "region", "Norden")],
    "saved_selections": [
        (1, POPULATION, 2020, 2022, None, None, []),
        (
            2,
            POPULATION,
            2021,
            2022,
            ["Norden", "Norden", "South", None],
            None,
            ["AA", "AA"],
        ),
        (3, POPULATION, 2020, 2020, ["North", "South"], None, None),
        (4, POPULATION, 2020, 2022, None, [], None),
    ],
}
EXPECTED_RANKING = [("top", 1, "AA", 3e6, 3.0), ("top", 2, "BB", 1e6, 1.0)]
EXPECTED_RANKING += [("bottom", 1, "BB", 1e6, 1.0), ("bottom", 2, "AA", 3e6, 3.0)]
EXPECTED_VIEWS = {
    dashboard.selection_overview: [
        (1, 5, False, 3, 2, 3),
        (2, 2, True, 1, 2, 3),
        (3, 1, False, 1, 2, 3),
        (4, 0, True, 0, 2, 3),
    ],
    dashboard.selection_rankings: [
        (selection_id, *row) for selection_id in (1, 2) for row in EXPECTED_RANKING
    ],
    dashboard.selection_top_movers: [
        (1, "AA", 2021, 100.0),
        (1, "AA", 2022, 50.0),
        (1, "BB", 2022, INF),
        (2, "AA", 2022, 50.0),
    ],
    dashboard.selection_start_end: [
        (1, 1, "AA", 2020, 2022, 1e6, 3e6, 2e6),
        (1, 2, "BB", 2020, 2022, 0.0, 1e6, 1e6),
        (2, 1, "AA", 2021, 2022, 2e6, 3e6, 1e6),
        (3, 1, "BB", 2020, 2020, 0.0, 0.0, 0.0),
    ],
    dashboard.selection_region_shares: [
        (1, "Norden", 3.0, 75.0),
        (1, "South", 1.0, 25.0),
        (1, "West", None, None),
        (2, "Norden", 3.0, 100.0),
        (2, "South", None, None),
    ],
}


@pytest.mark.parametrize("view", EXPECTED_VIEWS)
def test_saved_selections_handle_labels_empty_lists_and_duplicates(gives, view):
    gives(view, EXPECTED_VIEWS[view], **INPUT_TABLES)


def test_default_selection_per_file_uses_population_or_first_named_indicator(gives):
    files = {
        "with": [f"BB,,,N,H,{POPULATION},Z,2020,1", "AA,,,N,H,X,A,2021,1"],
        "without": ["AA,,,N,H,A,,2019,1", "CC,,,N,H,X,M,2020,5", "BB,,,N,H,X,M,2020,5"],
        "unusable": ["AA,,,N,H,X,M,2020,n/a"],
    }
    files["without"] += ["CC,,,N,H,X,M,2020,6", "DD,,,,H,X,M,2020,9"]
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    expected = [
        ("with", POPULATION, "Z", 2020, 2021, 1, None),
        ("without", "X", "M", 2019, 2020, 2, "BB"),
    ]
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines)]
    gives(dashboard.default_selection, expected, snapshot_lines=numbered_lines)


def test_stream_gdp_per_capita_uses_latest_valid_inputs(gives):
    feed = [
        observation_feed_record(1, 5, "AA", GDP, "2020", "-8"),
        observation_feed_record(2, 1, "AA", GDP, "2020", "6"),
        observation_feed_record(3, 1, "AA", POPULATION, "2020.0", "0"),
        observation_feed_record(4, 9, "AA", POPULATION, "2020", "n/a"),
        observation_feed_record(5, 1, "BB", GDP, "2020", "1"),
        observation_feed_record(6, 1, "CC", "X", "2020", "1"),
    ]
    expected = [("AA", 2020, -8.0, 0.0, -INF), ("BB", 2020, 1.0, None, None)]
    gives(streams.stream_gdp_per_capita, expected, observation_feed=feed)


def test_daily_quality_counts_each_record_once_per_failed_check(gives):
    feed = [observation_feed_record(1, 0.99, None, "X", "1999", "-1")] * 3
    feed += [
        observation_feed_record(2, 0, "AA", None, "2020Q1", "NaN"),
        observation_feed_record(3, 1, "AA", "X", "2024", "0"),
    ]
    expected = [
        (date(2025, 1, 1), 2, 2, 1, 2, 1, 1),
        (date(2025, 1, 2), 1, 0, 0, 0, 0, 0),
    ]
    gives(streams.stream_quality_daily, expected, observation_feed=feed)
