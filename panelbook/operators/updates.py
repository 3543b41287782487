"""Change detection and upserts for a stored panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import nan_to_null, percent_change, ratio
from panelbook.functions.panel import is_indicator, indicator_value, value_where
from panelbook.indicators import GDP, GDP_PER_CAPITA, GDP_PER_CAPITA_NAME, POPULATION
from panelbook.operators.cleaning import filter_present_values
from panelbook.operators.descriptions import attach_attributes
from panelbook.operators.joins import join_on_panel_key
from panelbook.schemas import (
    APPENDED_ROW_NO,
    COUNTRY_YEAR_KEY,
    OBSERVATION_KEY,
    PANEL_COLUMNS,
)


def diff_panels(stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return the observations a new fetch adds, removes or revises, excluding derived values."""

    def select_values(panel: DataFrame, alias: str) -> DataFrame:
        reported_df = filter_present_values(panel).filter(~is_indicator(GDP_PER_CAPITA))
        return reported_df.select(*OBSERVATION_KEY, F.col("value").alias(alias))

    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    joined_df = select_values(stored_df, "old_value").join(
        select_values(fetched_df, "new_value"), list(OBSERVATION_KEY), "full"
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *OBSERVATION_KEY,
        change_type.alias("change"),
        old,
        new,
        percent_change(old, new).alias("revision_pct")
    )


def build_rows_to_append(
    values_df: DataFrame, panel: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Enrich keys and values into full rows that sort after those of ``panel`` and reuse its attributes."""
    derived_name = F.when(is_indicator(GDP_PER_CAPITA), GDP_PER_CAPITA_NAME)
    enriched_df = attach_attributes(
        values_df.select(*OBSERVATION_KEY, "value"), panel, incoming_df
    ).withColumns(
        {
            "row_no": F.lit(APPENDED_ROW_NO),
            "indicator_name": F.coalesce("indicator_name", derived_name),
        }
    )
    return enriched_df.select("row_no", *PANEL_COLUMNS)


def _recompute_affected_ratios(panel: DataFrame, values_df: DataFrame) -> DataFrame:
    """Compute post-merge GDP per capita for each country and year with an incoming value."""

    def get_merged_value(indicator: str) -> Column:
        incoming_value = value_where(is_indicator(indicator) & F.col("is_new"))
        return F.coalesce(incoming_value, indicator_value(indicator))

    stored_df = panel.filter(is_indicator(GDP, POPULATION)).select(
        *OBSERVATION_KEY, "value"
    )
    return (
        stored_df.withColumn("is_new", F.lit(False))
        .unionByName(values_df.withColumn("is_new", F.lit(True)))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            ratio(get_merged_value(GDP), get_merged_value(POPULATION)).alias("value"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(
            *COUNTRY_YEAR_KEY, F.lit(GDP_PER_CAPITA).alias("indicator_code"), "value"
        )
    )


def compute_changes(panel: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the inserts and updates caused by ``incoming_df``, including derived values.

    ``incoming_df`` must have one row per key. The ``action`` column is ``inserted`` or ``updated``.
    Incoming rows that match the stored value are omitted.
    """
    values_df = incoming_df.select(*OBSERVATION_KEY, "value")
    reported_df = values_df.filter(~is_indicator(GDP_PER_CAPITA))
    stored_df = panel.select(
        *OBSERVATION_KEY,
        F.struct(nan_to_null(F.col("value")).alias("value")).alias("stored")
    )
    action = F.when(F.col("stored").isNull(), "inserted").when(
        ~F.col("value").eqNullSafe(F.col("stored.value")), "updated"
    )
    return (
        join_on_panel_key(
            reported_df.unionByName(_recompute_affected_ratios(panel, values_df)),
            stored_df,
        )
        .select(*OBSERVATION_KEY, "value", action.alias("action"))
        .dropna(subset=["action"])
    )


def apply_changes(
    panel: DataFrame, changes_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Upsert the output of :func:`compute_changes`. Updated rows keep their ``row_no`` and attributes."""
    updates_df = changes_df.filter(F.col("action") == "updated").select(
        *OBSERVATION_KEY, F.struct("value").alias("update")
    )
    value = F.when(F.col("update").isNull(), F.col("value")).otherwise(
        F.col("update.value")
    )
    updated_df = (
        join_on_panel_key(panel, updates_df).withColumn("value", value).drop("update")
    )
    inserted_df = build_rows_to_append(
        changes_df.filter(F.col("action") == "inserted"), panel, incoming_df
    )
    return inserted_df.unionByName(updated_df)
