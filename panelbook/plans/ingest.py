"""Parse landed pages into the country catalog and the untyped raw panel."""

from pyspark.sql import DataFrame

from panelbook import schemas
from panelbook.operators.catalog import build_catalog, flatten_observations
from panelbook.sources.pages import (
    RECORD_KEY,
    LandedPages,
    is_catalog_page,
    is_indicator_page,
)
from panelbook.sources.snapshots import write_csv


def read_catalog(landed_pages: LandedPages) -> DataFrame:
    """Read the country catalog, keeping the last record for each country code."""
    return build_catalog(
        landed_pages.records(schemas.COUNTRY_RECORD, is_catalog_page()), RECORD_KEY
    )


def read_observations(landed_pages: LandedPages) -> DataFrame:
    """Read and flatten all raw observations, keeping each record's position in the pages."""
    records = landed_pages.ordered_records(
        schemas.OBSERVATION_RECORD, is_indicator_page()
    )
    return flatten_observations(records, ["row_no", *RECORD_KEY])


def write_raw_snapshot(raw_panel: DataFrame, path: str) -> None:
    """Overwrite the CSV snapshot of the raw panel."""
    write_csv(raw_panel.select(*schemas.RAW_COLUMNS), path)
