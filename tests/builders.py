"""Builders for small test inputs. All places and values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelbook import schemas
from panelbook.indicators import POPULATION
from panelbook.sources.pages import INDICATOR_ENDPOINT

Rows = Iterable[Mapping | Sequence]


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=offset)


def _to_arrow_table(rows: Rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, rows: Rows, schema: str) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def figure(
    country: str, indicator: str, year: object, value: object, **fields: object
) -> dict:
    """Build a panel row with default names and groups, which ``fields`` can override."""
    return {
        "country_code": country,
        "country_name": f"{country} name",
        "country_name_de": f"{country} Name",
        "region": "North",
        "income_level": "High income",
        "indicator_code": indicator,
        "indicator_name": f"{indicator} name",
        "year": year,
        "value": value,
        **fields,
    }


def panel(spark: SparkSession, records: Rows, schema: str = schemas.PANEL) -> DataFrame:
    """Build a panel from :func:`figure` rows or their argument tuples, numbered in input order."""
    rows = [row if isinstance(row, Mapping) else figure(*row) for row in records]
    return make_df(
        spark, [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def observation(
    country: str | None, indicator: str | None, year: object, value: object
) -> dict:
    """Build an observation record in the API response format."""
    return {
        "country": {"id": country, "value": f"{country} name"},
        "indicator": {"id": indicator, "value": f"{indicator} name"},
        "date": year,
        "value": value,
    }


def observation_feed_record(
    record_id: int, fetch_day: float, *observation_args: object
) -> dict:
    """Build a feed record for an :func:`observation`."""
    return {
        "record_id": record_id,
        "fetched_at": day(fetch_day),
        **observation(*observation_args),
    }


def country(
    code: str | None, region: str = "North", income: str = "High income", **fields
) -> dict:
    """Build a country record in the API response format."""
    return {
        "id": f"{code}X",
        "iso2Code": code,
        "name": f"{code} name",
        "region": {"value": region},
        "incomeLevel": {"value": income},
        "capitalCity": "Town",
        "latitude": "1",
        "longitude": "2",
        **fields,
    }


def country_feed_record(record_id: int, fetch_day: float, record: Mapping) -> dict:
    """Convert a :func:`country` record to a row of the decoded records table."""
    fields = {name.lower(): value for name, value in record.items()}
    return {"record_id": record_id, "fetched_at": day(fetch_day), **fields}


def body(records: object, pages: object = 1) -> str:
    """Build the JSON response body for one page."""
    return json.dumps([{"pages": pages}, records])


def response(
    pull_id: int,
    page_no: int,
    body_text: str | None,
    status: int | None = 200,
    endpoint: str = INDICATOR_ENDPOINT + POPULATION,
) -> dict:
    """Build a landed API response without a response ID."""
    return {
        "pull_id": pull_id,
        "endpoint": endpoint,
        "page_no": page_no,
        "fetched_at": day(0),
        "http_status": status,
        "body": body_text,
    }


def answer(source_id: int, page: Mapping, **fields: object) -> dict:
    """Build a recorded :func:`response` with default request parameters and no ID."""
    date_range = (
        "2000:2024" if page["endpoint"].startswith(INDICATOR_ENDPOINT) else None
    )
    request = {"source_id": source_id, "date_range": date_range, "per_page": 20_000}
    return {**page, **request, "delay_ms": 5, **fields}


def assign_response_ids(responses: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Assign sequential IDs to responses in input order."""
    return [
        {"response_id": response_id, **row}
        for response_id, row in enumerate(responses, first_id)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
