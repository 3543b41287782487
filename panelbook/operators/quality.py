"""Data quality checks for a typed panel. Checks count violations and never fail the job."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import is_present, ratio
from panelbook.functions.panel import is_indicator, value_where
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, YearRange
from panelbook.operators.cleaning import cast_numeric_columns
from panelbook.operators.grouping import aggregate_per_series
from panelbook.schemas import COUNTRY_YEAR_KEY, OBSERVATION_KEY

CHECKS = ("no_missing_country", "year_in_range", "values_non_negative", "no_duplicates")


def is_year_out_of_range(years: YearRange) -> Column:
    """Return a condition that is true when the year is null or outside the range."""
    return F.col("year").isNull() | ~F.col("year").between(*years)


def _is_invalid_value(value: Column) -> Column:
    return ~is_present(value) | (value < 0)


def tally_keys(typed: DataFrame) -> DataFrame:
    """Aggregate a typed panel by key once, for both validation and deduplication.

    Each key, including keys with null fields, gets its row count (``copies``), its invalid value
    count (``implausible``) and the remaining columns of its first row with a non-null value.
    Dropping incomplete rows from the result therefore gives the clean panel.
    """
    sort_key = F.when(F.col("value").isNotNull(), F.col("row_no"))
    other_columns = [
        name for name in typed.columns if name not in (*OBSERVATION_KEY, "value")
    ]
    key_counts_df = typed.groupBy(*OBSERVATION_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(_is_invalid_value(F.col("value"))).alias("implausible"),
        F.min_by("value", sort_key).alias("value"),
        F.min_by(F.struct(*other_columns), sort_key).alias("first"),
    )
    return key_counts_df.select(
        *OBSERVATION_KEY, "copies", "implausible", "value", "first.*"
    )


def count_raw_keys(raw_df: DataFrame) -> DataFrame:
    """Cast a raw panel's numeric columns and apply :func:`tally_keys`, in tasks of bounded size."""
    return aggregate_per_series(raw_df, lambda df: tally_keys(cast_numeric_columns(df)))


def _violation_counts(
    row_count: Column, invalid_count: Column, years: YearRange
) -> dict[str, Column]:
    """Map each check to an expression for the number of rows of one key that fail it."""
    counts = (
        F.when(F.col("country_code").isNull(), row_count),
        F.when(is_year_out_of_range(years), row_count),
        invalid_count.cast("bigint"),
        row_count - 1,
    )
    return dict(zip(CHECKS, counts, strict=True))


def _sum_or_zero(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def _build_check_results(
    violations: Mapping[str, Column], *labels: Column
) -> list[Column]:
    return [
        F.struct(
            *labels,
            F.lit(check).alias("check_name"),
            count.alias("violations"),
            (count == 0).alias("passed"),
        )
        for check, count in violations.items()
    ]


def check_key_counts(key_counts_df: DataFrame, years: YearRange) -> DataFrame:
    """Return ``check_name``, ``violations`` and ``passed`` per check from :func:`tally_keys` output."""
    violations = _violation_counts(F.col("copies"), F.col("implausible"), years)
    results = _build_check_results(
        {check: _sum_or_zero(count) for check, count in violations.items()}
    )
    return key_counts_df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def check_panel(panel: DataFrame, years: YearRange) -> DataFrame:
    """Run the four checks in one pass. Missing years and values fail; an empty panel passes."""
    return check_key_counts(aggregate_per_series(panel, tally_keys), years)


def check_raw_and_processed(raw_df: DataFrame, years: YearRange) -> DataFrame:
    """Check a raw panel (``stage`` is ``raw``) and its processed form (``featured``) in one scan.

    Processing keeps one row per complete key. If both GDP and population are present, it derives a
    GDP per capita row for each country and year, replacing any input rows with that indicator code.
    """
    value, one = F.col("value"), F.lit(1)
    is_clean = reduce(and_, map(F.isnotnull, [*OBSERVATION_KEY, "value"]))
    gdp, population = (
        value_where(is_clean & is_indicator(code)) for code in (GDP, POPULATION)
    )
    raw_violations = _violation_counts(F.col("copies"), F.col("implausible"), years)
    clean_violations = _violation_counts(one, _is_invalid_value(value), years)
    derived_violations = _violation_counts(
        one, _is_invalid_value(ratio(gdp, population)), years
    )
    can_derive = (F.count("gdp") > 0) & (F.count("population") > 0)

    agg_exprs = {"gdp": gdp, "population": population}
    raw_totals = {}
    processed_totals = {}
    for check in CHECKS:
        clean_count = F.when(is_clean, clean_violations[check])
        replaced_count = _sum_or_zero(F.when(is_indicator(GDP_PER_CAPITA), clean_count))
        added_count = F.coalesce(
            F.when(F.bool_or(is_clean), derived_violations[check]), F.lit(0)
        )
        agg_exprs[f"raw_{check}"] = F.sum(raw_violations[check])
        agg_exprs[f"clean_{check}"] = F.sum(clean_count)
        agg_exprs[f"derived_{check}"] = added_count - replaced_count
        raw_totals[check] = _sum_or_zero(f"raw_{check}")
        processed_totals[check] = _sum_or_zero(f"clean_{check}") + can_derive.cast(
            "int"
        ) * _sum_or_zero(f"derived_{check}")
    results = [
        *_build_check_results(raw_totals, F.lit("raw").alias("stage")),
        *_build_check_results(processed_totals, F.lit("featured").alias("stage")),
    ]
    return (
        count_raw_keys(raw_df.select("row_no", *OBSERVATION_KEY, "value"))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )
