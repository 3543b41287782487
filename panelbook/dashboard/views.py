"""Dashboard views for a single selection.

All views take the output of :func:`panelbook.dashboard.labels.build_dashboard_rows`, but differ in
which filters they apply. The latest year is computed over the whole panel, so a lagging indicator
produces empty latest-year views rather than stale values labeled as current.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbook.dashboard import measures
from panelbook.dashboard.selection import DEFAULT_SELECTION, Selection
from panelbook.functions.panel import is_indicator, latest_year
from panelbook.functions.text import percent_text
from panelbook.functions.units import scaled, unit_label
from panelbook.indicators import POPULATION
from panelbook.operators.ordering import number_rows
from panelbook.operators.picking import RANKING_SIZE, top_and_bottom_k, top_k
from panelbook.operators.reports import population_change
from panelbook.schemas import PANEL_COLUMNS
from panelbook.sources.tables import create_small_table

NO_DATA_TEXT = "Keine Daten verfuegbar"


def filter_latest_year(rows: DataFrame) -> DataFrame:
    """Return the rows for the panel's latest year."""
    return rows.filter(F.col("year") == latest_year(rows))


def overview(rows: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return summary counts and whether the selected values can be plotted on a log scale.

    Indicators and years are counted over the whole panel. The country count uses only the region
    and income group filters, unless a country filter is set, in which case all filters apply.
    """
    is_selected = selection.in_scope()
    include_country = is_selected if selection.countries else selection.in_groups()
    return rows.agg(
        F.count_distinct(F.when(include_country, F.col("country_code"))).alias(
            "countries"
        ),
        F.count_distinct("indicator_code").alias("indicators"),
        F.count_distinct("year").alias("years"),
        F.count_if(is_selected).alias("selected_rows"),
        (F.count_if(is_selected & (F.col("value") <= 0)) == 0).alias("log_scale_ok"),
    )


def latest_ranking(
    rows: DataFrame, selection: Selection = DEFAULT_SELECTION, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the top and bottom ``k`` countries in the latest year, ignoring the country filter."""
    scope_df = filter_latest_year(rows).filter(selection.for_all_countries().in_scope())
    return measures.get_scaled_extremes(scope_df, k).select(
        "side",
        "position",
        "country_code",
        "country_name_de",
        "year",
        "value",
        "value_scaled",
        unit_label(F.col("indicator_code")).alias("unit"),
    )


def top_movers(
    rows: DataFrame, selection: Selection = DEFAULT_SELECTION, k: int = RANKING_SIZE
) -> DataFrame:
    """Return heat map data: the yearly percent changes of the last year's top ``k`` movers."""
    return measures.get_top_movers(rows.filter(selection.in_scope()), k).select(
        "country_code", "country_name_de", "year", "value", "prev_value", "delta_pct"
    )


def start_end_comparison(
    rows: DataFrame, selection: Selection = DEFAULT_SELECTION, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the ``k`` countries with the largest absolute increase over the selected years."""
    value_cols = ("v_start", "v_end")
    return measures.get_largest_increases(rows.filter(selection.in_scope()), k).select(
        "position",
        "country_code",
        "country_name_de",
        "start_year",
        "end_year",
        *value_cols,
        "delta",
        *[
            scaled(F.col(name), F.lit(selection.indicator)).alias(f"{name}_scaled")
            for name in value_cols
        ],
    )


def population_growth_extremes(rows: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top and bottom ``k`` countries by population growth, ignoring all filters."""
    growth_df = population_change(rows).dropna(subset=["rel_change_pct"])
    return top_and_bottom_k(growth_df, "rel_change_pct", k).select(
        "side",
        "position",
        "country_code",
        "country_name_de",
        "v_start",
        "v_end",
        "rel_change_pct",
    )


def get_distinct_regions(rows: DataFrame) -> DataFrame:
    """Return the panel's distinct non-null region labels."""
    return rows.select("region_de").dropna().distinct()


def get_most_populous_by_region(rows: DataFrame) -> DataFrame:
    """Return each region's most populous country in the latest year, ignoring all filters.

    Countries without a display name are excluded.
    """
    candidates_df = filter_latest_year(rows).dropna(
        subset=["region_de", "country_name_de"]
    )
    sort_keys = [F.desc("value"), F.asc("row_no"), F.asc("country_code")]
    most_populous_df = top_k(
        candidates_df.filter(is_indicator(POPULATION)), sort_keys, 1, by=["region_de"]
    )
    return most_populous_df.select(
        "region_de", F.col("country_name_de").alias("leader")
    )


def region_share(
    rows: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each selected region's share of the latest year's total, even if it has no data."""
    if selection.regions is None:
        regions_df = rows
    else:
        region_records = [(region,) for region in selection.regions]
        regions_df = create_small_table(
            rows.sparkSession, region_records, "region_de string"
        )
    scope_df = filter_latest_year(rows).filter(selection.in_scope())
    shares_df = measures.region_shares(scope_df, get_distinct_regions(regions_df))
    share = F.col("anteil_pct")
    bar_value = F.coalesce(share, F.lit(0.0))
    position = F.row_number().over(Window.orderBy(bar_value.desc(), "region_de"))
    return shares_df.join(
        get_most_populous_by_region(rows), "region_de", "left"
    ).select(
        position.cast("bigint").alias("position"),
        "region_de",
        "value_scaled",
        share,
        F.coalesce(percent_text(share), F.lit(NO_DATA_TEXT)).alias("anzeige"),
        bar_value.alias("wert_bar"),
        share.isNotNull().alias("hat_daten"),
        "leader",
    )


def display_table(
    rows: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the data table with German headers and scaled values, numbered by year and country."""
    display_cols = {
        "land": F.col("country_name_de"),
        "indikator": F.col("indicator_name_de"),
        "jahr": F.col("year"),
        "wert": scaled(F.col("value"), F.col("indicator_code")),
        "einheit": unit_label(F.col("indicator_code")),
        "region": F.col("region_de"),
        "einkommensgruppe": F.col("income_level_de"),
    }
    table_df = rows.filter(selection.in_scope()).select(
        "country_code", *[column.alias(name) for name, column in display_cols.items()]
    )
    sort_keys = ["jahr", F.asc_nulls_last("land"), "country_code"]
    return number_rows(table_df, sort_keys, "nr").select("nr", *display_cols)


def export_rows(rows: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return the selected rows for download, unscaled and with region and income group labels."""
    return rows.filter(selection.in_scope()).select(
        *PANEL_COLUMNS, "region_de", "income_level_de"
    )
