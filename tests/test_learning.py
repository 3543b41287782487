"""Tests for model accuracy on held-out data and for leakage of that data into training."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelbook.indicators import GDP, GDP_PER_CAPITA, UNEMPLOYMENT
from panelbook.models import imputation, income, nowcast
from panelbook.operators.cleaning import filter_finite_values
from panelbook.queries import analysis
from panelbook.queries.inputs import stored_panel
from tests.builders import figure, panel
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["small_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def unemployment(spark, folder):
    return filter_finite_values(stored_panel(spark, folder)).where(
        f"indicator_code = '{UNEMPLOYMENT}'"
    )


def test_nowcast_beats_previous_year_baseline(spark, folder):
    result_pdf = local(analysis.gdp_nowcast(spark, folder)).dropna()
    errors = (
        np.log(result_pdf[["predicted", "previous"]].div(result_pdf.actual, axis=0))
        .abs()
        .mean()
    )
    assert errors.predicted <= 0.6 * errors.previous


def test_target_year_does_not_leak_into_nowcast(spark, small_folder):
    panel_df = stored_panel(spark, small_folder)
    perturbed_df = panel_df.withColumn(
        "value", F.expr("IF(year >= 2020, value * 3 + row_no, value)")
    )
    shuffled_df = perturbed_df.repartition(7, "value")
    before_df, after_df = (
        nowcast.nowcast_gdp(df, year=2020) for df in (panel_df, shuffled_df)
    )
    columns = ("country_code", "predicted")
    assert sorted(collect_rows(after_df, *columns)) == sorted(
        collect_rows(before_df, *columns)
    )


def test_nowcast_is_robust_to_unit_scale_error(spark):
    rows = [
        (code, GDP, 2000 + n, 100 * 1.1**n) for code in ("AA", "BB") for n in range(6)
    ]
    rows[5] = ("AA", GDP, 2005, 1000 * rows[5][3])
    actual = collect_rows(
        nowcast.nowcast_gdp(panel(spark, rows), year=2006), "actual", "predicted"
    )
    assert actual == [(None, pytest.approx(100 * 1.1**6))] * 2


def test_nowcast_falls_back_to_previous_year_without_history(spark):
    result_df = nowcast.nowcast_gdp(
        panel(spark, [("AA", GDP, 2000, 5.0), ("AA", GDP, 2001, 6.0)])
    )
    assert collect_rows(result_df) == [("AA", 2001, 5.0, 6.0, 5.0)]


def test_imputed_rates_beat_country_mean_baseline(spark, folder):
    observed_pdf = local(unemployment(spark, folder))
    train_pdf = observed_pdf[observed_pdf.row_no % 7 != 0]
    result_pdf = local(analysis.learned_gap_fill(spark, folder))
    assert len(
        result_pdf
    ) == observed_pdf.country_code.nunique() * observed_pdf.year.nunique() - len(
        train_pdf
    )
    holdout_pdf = result_pdf.dropna()
    assert len(holdout_pdf) == len(observed_pdf) - len(train_pdf)
    baseline = holdout_pdf.country_code.map(
        train_pdf.groupby("country_code").value.mean()
    )
    error, baseline_error = (
        (pred - holdout_pdf.actual).abs().median()
        for pred in (holdout_pdf.estimate, baseline)
    )
    assert error <= 0.6 * baseline_error


def test_held_out_rates_do_not_leak_into_imputation(spark, small_folder):
    observed_df = unemployment(spark, small_folder)
    is_holdout = F.col("row_no") % 7 == 0
    perturbed_df = observed_df.withColumn(
        "value", F.when(is_holdout, 55.0).otherwise(F.col("value"))
    )
    before_df, after_df = (
        imputation.impute_missing_rates(df, is_holdout)
        for df in (observed_df, perturbed_df)
    )
    assert sorted(collect_rows(after_df.drop("actual"))) == sorted(
        collect_rows(before_df.drop("actual"))
    )


def test_income_classifier_beats_majority_class_baseline(spark, folder):
    result_pdf = local(analysis.income_level_classifier(spark, folder))
    test_pdf = result_pdf[result_pdf.role == "test"]
    accuracy = (test_pdf.predicted == test_pdf.income_level).mean()
    assert accuracy >= test_pdf.income_level.value_counts(normalize=True).max() + 0.35


def test_held_out_labels_do_not_leak_into_classifier(spark, small_folder):
    panel_df = stored_panel(spark, small_folder)
    before_pdf = local(income.classify_income(panel_df))
    is_test = F.col("country_code").isin(
        list(before_pdf.country_code[before_pdf.role == "test"])
    )
    perturbed_label = F.when(is_test, "Low income").otherwise(F.col("income_level"))
    after_df = income.classify_income(
        panel_df.withColumn("income_level", perturbed_label)
    )
    assert_same_rows(
        collect_rows(after_df, "country_code", "predicted"),
        before_pdf.values[:, [0, 3]],
    )


def test_classifier_uses_rarely_reported_indicator(spark):
    labels = ["Low income", "High income"]
    rows = [
        figure(f"C{i}", "RARE", 2020, 10.0 ** (i % 2), income_level=labels[i % 2])
        for i in range(40)
    ]
    rows += [
        figure(f"C{i}", f"I{code}", 2020, 1.0) for i in range(41) for code in range(20)
    ]
    test_pdf = local(income.classify_income(panel(spark, rows))).query("role == 'test'")
    assert len(test_pdf) >= 8 and (test_pdf.predicted == test_pdf.income_level).all()


@pytest.mark.parametrize(
    ("label", "expected"), [("Low income", "Low income"), ("Other", None)]
)
def test_classifier_handles_one_or_no_training_labels(spark, label, expected):
    rows = [
        figure("AA", GDP_PER_CAPITA, 2020, 1.0, income_level=label),
        figure("BB", "LOCAL", 2020, None, income_level=None),
    ]
    assert (
        collect_rows(income.classify_income(panel(spark, rows)), "predicted")
        == [(expected,)] * 2
    )


def test_predictions_stay_in_range_on_edge_case_data(spark, odd_folder):
    predicted_gdp = local(analysis.gdp_nowcast(spark, odd_folder)).predicted
    assert (
        len(predicted_gdp) and (np.isfinite(predicted_gdp) & (predicted_gdp > 0)).all()
    )
    assert (
        local(analysis.learned_gap_fill(spark, odd_folder))
        .estimate.between(0, 100)
        .all()
    )
    predicted_groups = local(
        analysis.income_level_classifier(spark, odd_folder)
    ).predicted
    assert predicted_groups.isin(income.INCOME_GROUPS).all()
