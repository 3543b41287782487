"""Idempotent incremental updates to stored tables between full refreshes.

Countries added by an update get their German name from ``territory_names``, as in a full refresh.
Countries without an entry there keep their source name.
"""

from pyspark.sql import DataFrame

from panelbook import files
from panelbook.functions.panel import is_indicator
from panelbook.indicators import GDP_PER_CAPITA
from panelbook.operators.catalog import attach_catalog
from panelbook.operators.cleaning import localize_names, with_display_name
from panelbook.operators.features import build_gdp_per_capita_rows
from panelbook.operators.revisions import (
    get_latest_observations,
    get_valid_observations,
)
from panelbook.operators.star import StarSchema, merge_into_star
from panelbook.operators.updates import (
    apply_changes,
    build_rows_to_append,
    compute_changes,
)
from panelbook.scratch import stage
from panelbook.sources.panel_table import PanelTable
from panelbook.sources.star_store import StarStore


def _add_display_names(df: DataFrame, territory_names: DataFrame | None) -> DataFrame:
    return (
        with_display_name(df)
        if territory_names is None
        else localize_names(df, territory_names)
    )


def merge_feed(
    panel: DataFrame,
    feed: DataFrame,
    catalog: DataFrame,
    territory_names: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge the feed's latest valid observations for countries in the catalog into a panel.

    GDP per capita is recomputed wherever the feed supplies a value. Returns the merged panel, and
    the keys that were ``inserted`` or ``updated`` with their new values.
    """
    latest = attach_catalog(
        get_latest_observations(get_valid_observations(feed)), catalog
    )
    incoming = stage(
        _add_display_names(latest, territory_names).withColumnRenamed(
            "record_id", "row_no"
        ),
        "feed",
    )
    changes = stage(compute_changes(panel, incoming), "changes")
    return apply_changes(panel, changes, incoming), changes


def upsert_feed(
    table: PanelTable,
    feed: DataFrame,
    catalog: DataFrame,
    territory_names: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`merge_feed` to a stored panel in place, and return the changes."""
    merged, changes = merge_feed(table.read(), feed, catalog, territory_names)
    table.rewrite(merged, changes)
    return changes


def backfill_indicator(
    table: PanelTable,
    clean_panel: DataFrame,
    indicator: str,
    territory_names: DataFrame | None = None,
) -> None:
    """Replace one indicator with its rows from ``clean_panel``, and recompute GDP per capita."""
    if indicator == GDP_PER_CAPITA:
        raise ValueError(
            f"{GDP_PER_CAPITA} is derived. Backfill one of its inputs instead."
        )
    replaced_indicators = (indicator, GDP_PER_CAPITA)
    retained_rows = table.read().filter(~is_indicator(*replaced_indicators))
    incoming = stage(
        _add_display_names(
            clean_panel.filter(is_indicator(indicator)), territory_names
        ),
        "fetched",
    )
    backfill_rows = stage(
        build_rows_to_append(incoming, retained_rows, incoming), "backfill"
    )
    gdp_per_capita = build_gdp_per_capita_rows(retained_rows.unionByName(backfill_rows))
    table.replace_indicators(
        replaced_indicators, backfill_rows.unionByName(gdp_per_capita)
    )


def upsert_star(
    star: StarSchema,
    clean_panel: DataFrame,
    target: StarStore,
    territory_names: DataFrame | None = None,
) -> StarSchema:
    """Merge ``clean_panel`` into ``star`` and write the result to a different store.

    Historical facts cannot be fetched again, so they are never overwritten in place. Returns the
    merged star schema, whose fact table records each row's merge outcome in ``action``.
    """
    if any(files.reads_from_path(table, target.path) for table in star):
        raise ValueError(
            f"The star is read from {target.path}. Write the result elsewhere."
        )
    merged = merge_into_star(
        star, stage(_add_display_names(clean_panel, territory_names), "fetched")
    )
    facts = stage(merged.facts, "facts")
    target.write(merged._replace(facts=facts))
    return target.read()._replace(facts=facts)
