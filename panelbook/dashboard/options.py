"""Filter options, default selections and indicator profiles for the dashboard."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.dashboard.selection import DEFAULT_SELECTION, Selection
from panelbook.functions.panel import is_indicator
from panelbook.functions.units import scaled, unit_divisor, unit_label
from panelbook.operators.joins import lookup
from panelbook.operators.ordering import number_rows
from panelbook.scratch import stage


def _default_indicator() -> Column:
    """Return an aggregate that picks population, or else the first indicator by untranslated name."""
    name = F.col("indicator_name")
    code = F.col("indicator_code")
    sort_keys = [~is_indicator(DEFAULT_SELECTION.indicator), name.isNull(), name, code]
    return F.min(F.struct(*sort_keys, "indicator_name_de"))


def apply_selection_defaults(rows: DataFrame, selection: Selection) -> Selection:
    """Return the selection, filling in the default indicator if none is set."""
    if selection.indicator is not None:
        return selection
    default_code = rows.agg(_default_indicator()["indicator_code"]).first()[0]
    return replace(selection, indicator=default_code or DEFAULT_SELECTION.indicator)


def get_default_selections(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the default selection for each snapshot, identified by the ``by`` columns.

    Each row contains the indicator and its label, the year range, the selected row count, and the
    country with the highest selected value in the latest year.
    """
    default_indicator = _default_indicator()
    value = F.col("value")
    defaults_df = rows.groupBy(*by).agg(
        default_indicator["indicator_code"].alias("chosen"),
        default_indicator["indicator_name_de"].alias("label"),
        F.min("year").alias("year_from"),
        F.max("year").alias("year_to"),
    )
    is_selected = (
        F.col("indicator_code") == F.col("chosen")
    ) & DEFAULT_SELECTION.in_groups()
    is_latest_year = F.col("year") == F.col("year_to")
    rank_key = F.when(is_selected & is_latest_year, F.struct(-value, "country_code"))
    return (
        lookup(rows, stage(defaults_df, "settings"), by)
        .groupBy(*defaults_df.columns)
        .agg(
            F.count_if(is_selected).alias("selected_rows"),
            F.min_by("country_code", rank_key).alias("leader_code"),
        )
        .withColumnRenamed("chosen", "indicator_code")
    )


def _get_facet_values(rows: DataFrame) -> DataFrame:
    """Return the distinct values of every filter and their sort keys, using a single scan."""
    country_cols = ["country_code", "country_name_de"]
    indicator_cols = ["indicator_code", "indicator_name_de", "indicator_name"]
    facet_cols = {"country": country_cols, "indicator": indicator_cols}
    facet_cols |= {"region": ["region_de"], "income": ["income_level_de"]}
    group_cols = [name for cols in facet_cols.values() for name in cols]

    def build_entry(facet: Column, value: Column, label: Column) -> Column:
        return F.struct(
            facet.alias("facet"), value.alias("value"), label.alias("label")
        )

    facet = F.coalesce(
        *[F.when(F.grouping(cols[0]) == 0, name) for name, cols in facet_cols.items()]
    )
    value = F.coalesce("country_code", "indicator_code", "region_de", "income_level_de")
    label = F.coalesce(
        "country_name_de", "indicator_name_de", "region_de", "income_level_de"
    )
    min_year = F.min("year").cast("string")
    max_year = F.max("year").cast("string")
    year_entries = F.array(
        build_entry(F.lit("year_min"), min_year, min_year),
        build_entry(F.lit("year_max"), max_year, max_year),
    )
    grouped_df = rows.groupingSets([*facet_cols.values(), []], *group_cols).agg(
        F.when(facet.isNull(), year_entries)
        .otherwise(F.array(build_entry(facet, value, label)))
        .alias("found"),
        F.when(facet == "country", F.min("row_no")).alias("first_row_no"),
    )
    entries_df = grouped_df.select(F.inline("found"), "first_row_no", "indicator_name")
    return entries_df.dropna(subset=["value"])


def filter_facets(rows: DataFrame) -> DataFrame:
    """Return the available values for each filter, with label, position and default flag.

    Indicators are sorted by untranslated name and countries by first appearance.
    """
    sort_keys = ["first_row_no", F.asc_nulls_last("indicator_name"), "value"]
    facets_df = number_rows(
        _get_facet_values(rows), sort_keys, "position", within=["facet"]
    )

    is_indicator_facet = F.col("facet") == "indicator"
    is_preferred = is_indicator_facet & (F.col("value") == DEFAULT_SELECTION.indicator)
    has_preferred = facets_df.agg(F.count_if(is_preferred) > 0).scalar()
    is_default_indicator = F.when(has_preferred, is_preferred).otherwise(
        F.col("position") == 1
    )
    is_default = F.when(is_indicator_facet, is_default_indicator).otherwise(
        F.col("facet") != "country"
    )
    return facets_df.select(
        "facet", "position", "value", "label", is_default.alias("is_default")
    )


def profile_indicators(rows: DataFrame) -> DataFrame:
    """Return each indicator's label, unit, coverage, value range and log-scale compatibility."""
    code = F.col("indicator_code")
    label = F.col("indicator_name_de")
    # Grouping sets give each indicator's per-year statistics and distinct countries in one scan.
    grouping_sets = [[code, label, "year"], [code, "country_code"]]
    partial_aggs_df = rows.groupingSets(
        grouping_sets, code, label, "year", "country_code"
    ).agg(
        F.when(F.grouping("year") == 0, F.count("*")).alias("rows"),
        F.when(F.grouping("year") == 0, F.min("row_no")).alias("first_row_no"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    profiles_df = partial_aggs_df.groupBy(code).agg(
        F.min_by(label, "first_row_no").alias("label"),
        unit_label(code).alias("unit"),
        unit_divisor(code).alias("divisor"),
        F.sum("rows").alias("row_count"),
        F.count("country_code").alias("countries"),
        F.count_distinct("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        scaled(F.min("low"), code).alias("min_scaled"),
        scaled(F.max("high"), code).alias("max_scaled"),
        (F.min("low") > 0).alias("log_scale_ok"),
    )
    profiles_df = stage(profiles_df, "profiles")
    max_year = profiles_df.agg(F.max("last_year")).scalar()
    return profiles_df.withColumn("is_current", F.col("last_year") == max_year)
