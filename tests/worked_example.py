"""Synthetic data for four territories, small enough to verify the results by hand."""

from pathlib import Path

from panelbook import schemas
from panelbook.indicators import GDP, POPULATION, UNEMPLOYMENT
from panelbook.sources.pages import CATALOG_ENDPOINT
from tests.builders import (
    body,
    country,
    assign_response_ids,
    observation,
    response,
    write_parquet,
)

EUROPE = "Europe & Central Asia"
AFRICA = "Sub-Saharan Africa"

COUNTRIES = [
    country("DE", EUROPE),
    country("AT", EUROPE, "Not classified"),
    country("AT", EUROPE),
    country("NA", AFRICA, "Upper middle income"),
    country("JG", EUROPE, capitalCity="\t"),
    country("1W", "Aggregates"),
    country(""),
]

OBSERVATIONS = [
    ("DE", POPULATION, "2022", None),
    ("DE", POPULATION, "2022", 84e6),
    ("DE", POPULATION, "2022", 99),
    ("DE", POPULATION, "2021", 82e6),
    ("DE", POPULATION, "2020.0", 80e6),
    ("AT", POPULATION, "2022", 9e6),
    ("AT", POPULATION, "2020", 10e6),
    ("NA", POPULATION, "2022", 3e6),
    ("NA", POPULATION, "2021", 2.5e6),
    ("NA", POPULATION, "2020", 2e6),
    ("JG", POPULATION, "2022", 125_000),
    ("JG", POPULATION, "2021", 0),
    ("1W", POPULATION, "2022", 8e9),
    ("DE", GDP, "2022", 4.2e12),
    ("AT", GDP, "2022", 540e9),
    ("JG", GDP, "2021", 1e9),
    ("NA", GDP, "2022Q1", 10e9),
    ("NA", GDP, "2021", "n/a"),
    ("AT", UNEMPLOYMENT, "2021", 6.0),
]


def land(landing_dir: Path, observations=OBSERVATIONS, extra_responses=()) -> str:
    """Write the catalog and observations to Parquet as raw API pages and return the file path."""
    records = [observation(*row) for row in observations]
    responses = [
        response(1, 1, body(COUNTRIES), endpoint=CATALOG_ENDPOINT),
        response(2, 2, body(records[2:], pages=2)),
        response(2, 1, body(records[:2], pages=2)),
        *extra_responses,
    ]
    return write_parquet(
        landing_dir / "pages.parquet", assign_response_ids(responses), schemas.RESPONSES
    )
