"""Calculations shared by the single-selection and saved-selection views.

Each function takes ``scope_df``, the dashboard rows that passed a selection's filters. Set ``by``
to the selection id column to process all selections in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbook.functions.numeric import change, nan_to_null, to_hundredths, percent_of
from panelbook.functions.panel import value_where
from panelbook.functions.units import scaled, unit_divisor
from panelbook.operators.joins import with_group_aggregates
from panelbook.operators.picking import top_and_bottom_k, descending_order, top_k
from panelbook.operators.series import with_previous_observation
from panelbook.scratch import stage


def get_scaled_extremes(
    scope_df: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top and bottom ``k`` rows by raw value, adding the value in its display unit."""
    scaled_value = scaled(F.col("value"), F.col("indicator_code"))
    return top_and_bottom_k(scope_df, "value", k, by).withColumn(
        "value_scaled", scaled_value
    )


def get_top_movers(scope_df: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the full percent-change history of the top ``k`` countries.

    Countries are ranked by percent change in the latest year for which any change is available.
    """
    series_keys = [*by, "country_code"]

    def compute_changes(df: DataFrame) -> DataFrame:
        return with_previous_observation(df, series_keys).dropna(subset=["delta_pct"])

    # Sorting by year first finds the latest year and its top countries in one pass.
    candidates_df = top_k(
        compute_changes(scope_df),
        [F.desc("year"), *descending_order("delta_pct")],
        k,
        by,
    )
    top_countries_df = (
        candidates_df.withColumn(
            "last_year", F.max("year").over(Window.partitionBy(*by))
        )
        .filter(F.col("year") == F.col("last_year"))
        .select(*series_keys)
    )
    # A single selection yields at most k rows, so broadcast them. For multiple selections,
    # materialize the result to give Spark size statistics.
    top_countries_df = (
        stage(top_countries_df, "leaders") if by else F.broadcast(top_countries_df)
    )
    return compute_changes(scope_df.join(top_countries_df, series_keys, "left_semi"))


def get_largest_increases(
    scope_df: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` countries with the largest increase from the first to last year in scope.

    A country must have a value in both years, under the same display name.
    """
    with_bounds_df = with_group_aggregates(
        scope_df, by, start_year=F.min("year"), end_year=F.max("year")
    )
    is_start = F.col("year") == F.col("start_year")
    is_end = F.col("year") == F.col("end_year")
    deltas_df = (
        with_bounds_df.filter(is_start | is_end)
        .groupBy(*by, "country_code", "country_name_de")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            value_where(is_start).alias("v_start"),
            value_where(is_end).alias("v_end"),
        )
        .dropna(subset=["v_start", "v_end"])
        .withColumn("delta", change(F.col("v_start"), F.col("v_end")))
    )
    return top_k(deltas_df, descending_order("delta"), k, by)


def region_shares(
    scope_df: DataFrame, regions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the sum of scaled values and the share of the total for each listed region.

    A selection yields no rows unless its total is positive. Values are rounded before summing so
    that the sums match the data table.
    """
    value_hundredths = to_hundredths(
        F.col("value") / unit_divisor(F.col("indicator_code"))
    )
    region_sums_df = scope_df.groupBy(*by, "region_de").agg(
        F.sum(value_hundredths).alias("sum")
    )
    total = nan_to_null(F.sum("sum").over(Window.partitionBy(*by))) / 100
    return (
        regions_df.join(region_sums_df, [*by, "region_de"], "left")
        .withColumns({"value_scaled": F.col("sum") / 100, "total": total})
        .filter(F.col("total") > 0)
        .withColumn("anteil_pct", percent_of(F.col("value_scaled"), F.col("total")))
        .drop("sum", "total")
    )
