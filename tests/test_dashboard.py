"""Tests for dashboard view filtering and serving views across a refresh. All data is synthetic."""

import math

import pytest

from panelbook.dashboard import options, saved, views
from panelbook.dashboard.labels import build_dashboard_rows, create_standard_labels
from panelbook.dashboard.selection import Selection
from panelbook.indicators import GDP, POPULATION, UNEMPLOYMENT, YearRange
from panelbook.plans.dashboard import Dashboard
from panelbook.plans.edition import Edition
from panelbook.plans.refresh import publish_panel
from panelbook.queries.inputs import load_labelled_rows
from panelbook.sources.snapshots import MissingSnapshotError
from panelbook.sources.tables import read_table
from tests import worked_example
from tests.builders import figure, panel
from tests.compare import assert_same_rows, collect_rows

EUROPE = "Europa & Zentralasien"
AFRICA = "Subsahara-Afrika"
ATTRIBUTES_BY_COUNTRY = {
    "DE": {"country_name_de": "Deutschland", "region": worked_example.EUROPE},
    "AT": {"country_name_de": "Österreich", "region": worked_example.EUROPE},
    "JG": {"country_name_de": "Kanalinseln", "region": worked_example.EUROPE},
    "NA": {
        "country_name_de": "Namibia",
        "region": worked_example.AFRICA,
        "income_level": "Other",
    },
    "XX": {"country_name_de": "Nirgends", "region": ""},
}
OBSERVATIONS = [
    ("DE", POPULATION, 2020, 80e6),
    ("DE", POPULATION, 2021, 82e6),
    ("DE", POPULATION, 2022, 84e6),
    ("AT", POPULATION, 2020, 10e6),
    ("AT", POPULATION, 2022, 9e6),
    ("NA", POPULATION, 2020, 2e6),
    ("NA", POPULATION, 2021, 2.5e6),
    ("NA", POPULATION, 2022, 3e6),
    ("JG", POPULATION, 2021, 0.0),
    ("JG", POPULATION, 2022, 125e3),
    ("XX", POPULATION, 2022, 1e9),
    ("DE", GDP, 2022, 4.2e12),
    ("AT", GDP, 2023, math.nan),
    ("AT", UNEMPLOYMENT, 2021, 6.0),
]


@pytest.fixture(scope="module")
def rows(spark):
    records = [figure(*row, **ATTRIBUTES_BY_COUNTRY[row[0]]) for row in OBSERVATIONS]
    return build_dashboard_rows(panel(spark, records), create_standard_labels(spark))


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), (4, 3, 3, 10, False)),
        (Selection(GDP), (4, 3, 3, 1, True)),
        (Selection(GDP, countries=["DE", "NA", "DE"]), (1, 3, 3, 1, True)),
        (Selection(years=YearRange(2022, 2022)), (4, 3, 3, 4, True)),
        (Selection(regions=[AFRICA]), (1, 3, 3, 3, True)),
        (Selection(regions=[worked_example.AFRICA, ""]), (0, 3, 3, 0, True)),
        (Selection(incomes=["Hohes Einkommen"]), (3, 3, 3, 7, False)),
        (Selection(incomes=[]), (0, 3, 3, 0, True)),
    ],
)
def test_overview(rows, selection, expected):
    assert collect_rows(views.overview(rows, selection)) == [expected]


def test_ranking_ignores_country_filter(rows):
    ranking_df = views.latest_ranking(rows, Selection(countries=["NA"]), k=2)
    assert sorted(
        collect_rows(ranking_df, "side", "position", "country_code", "value_scaled")
    ) == [
        ("bottom", 1, "JG", 0.12),
        ("bottom", 2, "NA", 3.0),
        ("top", 1, "DE", 84.0),
        ("top", 2, "AT", 9.0),
    ]


@pytest.mark.parametrize(
    "selection", [Selection(UNEMPLOYMENT), Selection(years=YearRange(2000, 2021))]
)
def test_latest_year_views_are_empty_when_selection_ends_earlier(rows, selection):
    assert views.latest_ranking(rows, selection).isEmpty()
    assert views.region_share(rows, selection).isEmpty()


def test_top_movers_skip_missing_years_within_selected_range(rows):
    def collect_changes(selection, k=10):
        return collect_rows(
            views.top_movers(rows, selection, k), "country_code", "year", "delta_pct"
        )

    assert collect_changes(Selection(countries=["AT"])) == [("AT", 2022, -10.0)]
    assert collect_changes(Selection(years=YearRange(2022, 2022))) == []
    expected = [("JG", 2022, math.inf), ("NA", 2021, 25.0), ("NA", 2022, 20.0)]
    assert sorted(collect_changes(Selection(), k=2)) == expected


def test_start_and_end_years_are_per_selection_not_per_country(rows):
    def collect_deltas(selection):
        result_df = views.start_end_comparison(rows, selection)
        return [
            row[1:]
            for row in sorted(
                collect_rows(result_df, "position", "country_code", "delta")
            )
        ]

    assert collect_deltas(Selection()) == [("DE", 4e6), ("NA", 1e6), ("AT", -1e6)]
    assert collect_deltas(Selection(countries=["JG"])) == [("JG", 125e3)]
    assert collect_deltas(Selection(years=YearRange(2020, 2020))) == [
        ("AT", 0),
        ("DE", 0),
        ("NA", 0),
    ]


def test_region_share_sums_scaled_values_and_includes_regions_without_data(rows):
    def collect_shares(selection):
        result_df = views.region_share(rows, selection)
        return sorted(
            collect_rows(
                result_df, "position", "region_de", "value_scaled", "anzeige", "leader"
            )
        )

    assert collect_shares(Selection()) == [
        (1, EUROPE, 93.12, "96.88%", "Deutschland"),
        (2, AFRICA, 3.0, "3.12%", "Namibia"),
    ]
    assert collect_shares(
        Selection(regions=[AFRICA, EUROPE, AFRICA, "Atlantis"], countries=["AT"])
    ) == [
        (1, EUROPE, 9.0, "100.00%", "Deutschland"),
        (2, "Atlantis", None, views.NO_DATA_TEXT, None),
        (3, AFRICA, None, views.NO_DATA_TEXT, "Namibia"),
    ]


def test_display_table_sorts_names_by_code_point(rows):
    display_df = views.display_table(rows, Selection(years=YearRange(2020, 2020)))
    assert sorted(collect_rows(display_df)) == [
        (
            1,
            "Deutschland",
            "Bevoelkerung",
            2020,
            80.0,
            "Millionen",
            EUROPE,
            "Hohes Einkommen",
        ),
        (2, "Namibia", "Bevoelkerung", 2020, 2.0, "Millionen", AFRICA, "Other"),
        (
            3,
            "Österreich",
            "Bevoelkerung",
            2020,
            10.0,
            "Millionen",
            EUROPE,
            "Hohes Einkommen",
        ),
    ]


def test_facets_default_to_first_indicator_without_population(rows):
    facets_df = options.filter_facets(rows.filter(f"indicator_code != '{POPULATION}'"))
    indicators = collect_rows(
        facets_df.filter("facet = 'indicator'"), "position", "value", "is_default"
    )
    assert sorted(indicators) == [(1, GDP, True), (2, UNEMPLOYMENT, False)]


def test_saved_and_single_selections_have_the_same_scope(spark, odd_folder):
    labelled_df = load_labelled_rows(spark, odd_folder)
    selections_df = read_table(spark, odd_folder, "saved_selections")
    predicates = {
        str(selection_id): Selection(
            code, YearRange(first_year, last_year), *filters
        ).in_scope()
        for selection_id, code, first_year, last_year, *filters in selections_df.collect()
    }
    matched_df = (
        labelled_df.withColumns(predicates)
        .unpivot("row_no", list(predicates), "id", "passes")
        .filter("passes")
    )
    expected = [
        (int(id_), row_no) for id_, row_no in collect_rows(matched_df, "id", "row_no")
    ]
    assert expected
    assert_same_rows(
        collect_rows(
            saved.scopes(labelled_df, selections_df), "selection_id", "row_no"
        ),
        expected,
    )


def test_dashboard_serves_loaded_snapshot_until_refresh(spark, tmp_path):
    def collect_top_ranked(dashboard):
        top_df = dashboard.view("latest_ranking").filter(
            "side = 'top' AND position = 1"
        )
        return collect_rows(top_df, "country_code", "year")

    edition = Edition(spark, str(tmp_path / "edition"))
    with Dashboard(edition) as dashboard:
        with pytest.raises(MissingSnapshotError):
            collect_top_ranked(dashboard)
        initial_df = panel(spark, [("ZZ", POPULATION, 2030, 1.0)])
        publish_panel(initial_df, edition.root, steps=["processed_snapshot"])
        assert collect_top_ranked(dashboard) == [("ZZ", 2030)]
        publish_panel(initial_df.limit(0), edition.root, steps=["processed_snapshot"])
        assert collect_top_ranked(dashboard) == [("ZZ", 2030)]
        dashboard.refresh(worked_example.land(tmp_path))
        assert collect_top_ranked(dashboard) == [("DE", 2022)]
