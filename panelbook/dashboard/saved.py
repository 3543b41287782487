"""Dashboard views computed in batch for a table of saved selections.

Selections are joined to the panel rather than looped over, so the number of panel scans does not
depend on the number of selections. Their filter lists have the same semantics as in
:class:`panelbook.dashboard.selection.Selection`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.dashboard import measures
from panelbook.dashboard.views import filter_latest_year, get_distinct_regions
from panelbook.operators.joins import lookup
from panelbook.operators.picking import RANKING_SIZE
from panelbook.scratch import stage

_SELECTION_ID = "selection_id"


def _matches_filter(column: str, filter_col: str) -> Column:
    is_allowed = F.col(filter_col).isNull() | F.array_contains(
        filter_col, F.col(column)
    )
    return F.col(column).isNotNull() & is_allowed


def _has_country_filter() -> Column:
    return F.col("countries").isNotNull() & (F.size("countries") > 0)


def _join_selections(
    rows: DataFrame, selections_df: DataFrame, all_countries: bool = False
) -> DataFrame:
    condition = (
        F.col("year").between(F.col("year_from"), F.col("year_to"))
        & _matches_filter("region_de", "regions")
        & _matches_filter("income_level_de", "incomes")
    )
    if not all_countries:
        condition &= ~_has_country_filter() | _matches_filter(
            "country_code", "countries"
        )
    return lookup(rows, selections_df, ["indicator_code"]).filter(condition)


def scopes(
    rows: DataFrame, selections_df: DataFrame, all_countries: bool = False
) -> DataFrame:
    """Return each dashboard row once for every selection whose filters it matches."""
    return _join_selections(rows, selections_df, all_countries).select(
        _SELECTION_ID, *rows.columns
    )


def _join_on_selected_regions(rows: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Join each row with a non-null region to every selection that allows that region.

    To keep this an equi-join, a null join key acts as a wildcard: each row is exploded into its
    own region and null, and selections without a region list match on null.
    """
    wildcard = F.array(F.lit(None).cast("string"))
    selection_keys = F.coalesce(F.array_distinct(F.array_compact("regions")), wildcard)
    row_keys = F.array_append(wildcard, F.col("region_de"))
    return lookup(
        rows.dropna(subset=["region_de"]).withColumn("region_key", F.explode(row_keys)),
        selections_df.withColumn("region_key", F.explode(selection_keys)),
        ["region_key"],
        nulls_match=True,
    )


def compute_overviews(rows: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return summary counts and the log-scale flag for every selection, including empty ones."""
    # Two scans: one aggregates per selection (and per country if it has a country filter), and the
    # other finds the distinct values across the whole panel.
    selected_country = F.when(_has_country_filter(), F.col("country_code")).alias(
        "country_code"
    )
    grouped = _join_selections(rows, selections_df).groupBy(
        _SELECTION_ID, selected_country
    )
    partial_aggs_df = stage(
        grouped.agg(F.count("*").alias("rows"), F.min("value").alias("low")), "scopes"
    )
    country_cols = ["country_code", "region_de", "income_level_de"]
    indicator_year_cols = ["indicator_code", "year"]
    distinct_df = rows.groupingSets(
        [country_cols, indicator_year_cols], *country_cols, *indicator_year_cols
    ).count()
    distinct_df = stage(distinct_df, "members")

    selection_stats_df = partial_aggs_df.groupBy(_SELECTION_ID).agg(
        F.sum("rows").alias("selected_rows"), (F.min("low") > 0).alias("log_scale_ok")
    )
    region_matches_df = _join_on_selected_regions(
        distinct_df.select(*country_cols), selections_df.filter(~_has_country_filter())
    )
    country_counts_df = (
        region_matches_df.filter(_matches_filter("income_level_de", "incomes"))
        .select(_SELECTION_ID, "country_code")
        .union(partial_aggs_df.select(_SELECTION_ID, "country_code"))
        .groupBy(_SELECTION_ID)
        .agg(F.count_distinct("country_code").alias("countries"))
    )
    panel_counts_expr = F.struct(
        F.count_distinct("indicator_code").alias("indicators"),
        F.count_distinct("year").alias("years"),
    )
    panel_counts = distinct_df.agg(panel_counts_expr).scalar()
    return (
        selections_df.select(_SELECTION_ID)
        .join(selection_stats_df, _SELECTION_ID, "left")
        .join(country_counts_df, _SELECTION_ID, "left")
        .fillna({"selected_rows": 0, "log_scale_ok": True, "countries": 0})
        .withColumns({name: panel_counts[name] for name in ("indicators", "years")})
    )


def compute_rankings(
    rows: DataFrame, selections_df: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the top and bottom ``k`` countries in the latest year for each selection."""
    scope_df = scopes(filter_latest_year(rows), selections_df, all_countries=True)
    return measures.get_scaled_extremes(scope_df, k, [_SELECTION_ID]).select(
        _SELECTION_ID, "side", "position", "country_code", "value", "value_scaled"
    )


def top_movers(
    rows: DataFrame, selections_df: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the yearly percent changes of each selection's top ``k`` movers in its last year."""
    movers_df = measures.get_top_movers(scopes(rows, selections_df), k, [_SELECTION_ID])
    return movers_df.select(_SELECTION_ID, "country_code", "year", "delta_pct")


def largest_rises(
    rows: DataFrame, selections_df: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return each selection's ``k`` largest increases between its first and last year."""
    return measures.get_largest_increases(
        scopes(rows, selections_df), k, [_SELECTION_ID]
    ).select(
        _SELECTION_ID,
        "position",
        "country_code",
        "start_year",
        "end_year",
        "v_start",
        "v_end",
        "delta",
    )


def region_shares(rows: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return latest-year region shares per selection, including selected regions with no data."""
    explicit_regions_df = (
        selections_df.select(_SELECTION_ID, F.explode("regions").alias("region_de"))
        .dropna()
        .distinct()
    )
    no_region_filter_df = selections_df.filter(F.col("regions").isNull())
    implicit_regions_df = _join_on_selected_regions(
        get_distinct_regions(rows), no_region_filter_df
    ).select(_SELECTION_ID, "region_de")
    scope_df = scopes(filter_latest_year(rows), selections_df)
    return measures.region_shares(
        scope_df, explicit_regions_df.unionByName(implicit_regions_df), [_SELECTION_ID]
    )
