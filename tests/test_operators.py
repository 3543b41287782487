"""Edge-case tests for individual operators, using small synthetic inputs verifiable by hand."""

import math
from datetime import date

import pytest

from panelbook import schemas
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.operators import (
    catalog,
    cleaning,
    cross_sections,
    features,
    reports,
    revisions,
    series,
    weighted,
)
from tests.builders import (
    country,
    day,
    figure,
    make_df,
    country_feed_record,
    panel,
    observation_feed_record,
)
from tests.compare import assert_same_rows, collect_rows

OBSERVATION_COLUMNS = (*schemas.OBSERVATION_KEY, "value")


def feed(spark, *releases):
    return make_df(
        spark,
        [observation_feed_record(*fields) for fields in releases],
        schemas.OBSERVATION_FEED,
    )


@pytest.fixture(scope="module")
def reclassified(spark):
    records = [
        country_feed_record(4, 1, country("AA", income="Low")),
        country_feed_record(1, 2, country("AA", income="Low")),
        country_feed_record(2, 3, country("AA", income="Outdated")),
        country_feed_record(3, 3, country("AA", income="High")),
        country_feed_record(5, 4, country("AA", region="Aggregates")),
        country_feed_record(6, 5, country("AA", income="Low")),
    ]
    return make_df(spark, records, schemas.COUNTRY_FEED)


def test_clean_and_audit_account_for_each_row_once(spark):
    raw_values = [
        ("2020", "n/a"),
        ("2020.0", " 5 "),
        ("2020", "5e0"),
        ("+2020", "6"),
        ("2020.5", "7"),
    ]
    raw_df = panel(spark, [("AA", GDP, *row) for row in raw_values], schemas.RAW_PANEL)
    cleaned_df = cleaning.clean(raw_df)
    assert collect_rows(cleaned_df, "row_no", "year", "value") == [(2, 2020, 5.0)]
    assert collect_rows(cleaning.clean(cleaned_df)) == collect_rows(cleaned_df)
    audit = collect_rows(
        cleaning.audit_dropped_rows(raw_df),
        "row_no",
        "reason",
        "kept_row_no",
        "value_differs",
    )
    assert sorted(audit) == [
        (1, "bad_value", None, None),
        (3, "duplicate", 2, False),
        (4, "duplicate", 2, True),
        (5, "bad_year", None, None),
    ]


def test_source_gdp_per_capita_is_replaced_only_if_both_inputs_exist(spark):
    rows = [("AA", GDP_PER_CAPITA, 2020, 99.0), ("AA", GDP, 2020, 8.0)]
    assert_same_rows(
        collect_rows(
            features.add_gdp_per_capita(panel(spark, rows)), *OBSERVATION_COLUMNS
        ),
        rows,
    )

    processed_df = features.add_gdp_per_capita(
        panel(spark, [*rows, ("BB", POPULATION, 2001, 2.0)])
    )
    derived_rows = [
        row
        for row in collect_rows(processed_df, *OBSERVATION_COLUMNS)
        if row[1] == GDP_PER_CAPITA
    ]
    assert {(row[0], *row[2:]) for row in derived_rows} == {
        ("AA", 2020, None),
        ("BB", 2001, None),
    }


def test_any_indicator_can_be_pivoted_or_used_as_denominator(spark):
    df = panel(spark, [("AA", GDP, 2020, 8.0), ("AA", "EXPORTS", 2020, 2.0)])
    wide_df = features.pivot_indicators(df, {"EXPORTS": "exports", POPULATION: "heads"})
    assert collect_rows(wide_df, "exports", "heads", "indicator_count") == [
        (2.0, None, 2)
    ]
    assert collect_rows(features.per_capita(df, denominator=GDP), "per_capita") == [
        (0.25,)
    ]


def test_reports_fall_back_to_source_name_but_not_to_older_year(spark):
    rows = [("AA", POPULATION, 2020, 5.0)]
    unlocalized_df = panel(spark, rows).drop("country_name_de")
    assert collect_rows(reports.top_population(unlocalized_df), "label") == [
        ("AA name",)
    ]
    assert reports.top_population(
        panel(spark, [*rows, ("AA", GDP, 2021, 1.0)])
    ).isEmpty()


def test_reverted_classification_starts_new_validity_period(reclassified):
    history_df = catalog.build_classification_history(reclassified)
    assert sorted(
        collect_rows(history_df, "version", "income_level", "valid_from", "valid_to")
    ) == [
        (1, "Low", day(1), day(3)),
        (2, "High", day(3), day(5)),
        (3, "Low", day(5), None),
    ]


def test_as_of_join_uses_classification_valid_at_fetch_time(spark, reclassified):
    feed_df = feed(spark, *[(n, n, "AA", GDP, "2020", "1") for n in (0, 2, 3, 3, 4)])
    observations_df = catalog.flatten_observations(feed_df, revisions.RELEASE_ORDER)
    actual = collect_rows(
        catalog.classify_as_of(observations_df, reclassified),
        "record_id",
        "income_level",
    )
    assert sorted(actual) == [(0, None), (2, "Low"), (3, "High"), (4, "High")]


def test_vintage_is_forward_filled_until_quarter_of_next_release(spark):
    releases = {10: "1", 20: "2", 200: "3"}
    feed_df = feed(
        spark, *[(n, n, "AA", GDP, "2020", value) for n, value in releases.items()]
    )
    vintages_df = revisions.build_quarterly_vintages(
        revisions.get_valid_observations(feed_df)
    )
    expected = {date(2025, 1, 1): 2.0, date(2025, 4, 1): 2.0, date(2025, 7, 1): 3.0}
    assert dict(collect_rows(vintages_df, "quarter", "value")) == expected


def test_interpolate_gaps_is_idempotent(spark):
    filled_df = series.interpolate_gaps(
        panel(spark, [("AA", GDP, 2000, 1.0), ("AA", GDP, 2004, 9.0)])
    )
    expected = {2000: 1.0, 2001: 3.0, 2002: 5.0, 2003: 7.0, 2004: 9.0}
    assert dict(collect_rows(filled_df, "year", "value")) == expected
    assert (
        dict(collect_rows(series.interpolate_gaps(filled_df), "year", "value"))
        == expected
    )


def test_only_unit_scale_error_is_flagged_as_outlier(spark):
    rows = [(f"C{n}", GDP, 2019, 100.0) for n in range(11)]
    rows += [(f"C{n}", GDP, 2020, 100.0 + n if n else 100_000.0) for n in range(11)]
    outliers_df = cross_sections.detect_change_outliers(panel(spark, rows))
    assert collect_rows(outliers_df, "country_code", "median_pct") == [
        ("C0", pytest.approx(6.0))
    ]


def test_regional_rates_and_theil_index_are_population_weighted(spark):
    countries = {
        "AA": ("North", 30.0, 60.0),
        "BB": ("North", 10.0, 20.0),
        "CC": ("South", 40.0, 20.0),
    }
    rows = [figure("AA", UNEMPLOYMENT, 2020, 4.0)]
    for code, (region, population, gdp) in countries.items():
        rows += [
            figure(code, POPULATION, 2020, population, region=region),
            (code, GDP, 2020, gdp),
        ]
    assert sorted(
        collect_rows(weighted.compute_regional_rates(panel(spark, rows)))
    ) == [
        (2020, "North", 1, 4.0, 75.0),
        (2020, "South", 0, None, 0.0),
    ]
    theil = 0.8 * math.log(0.8 / 0.5) + 0.2 * math.log(0.2 / 0.5)
    actual = collect_rows(weighted.compute_theil_index(panel(spark, rows)))
    assert_same_rows(actual, [(2020, 3, theil, theil, 0.0)])
