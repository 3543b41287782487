"""Batch and streaming access to Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelbook import files, schemas

TABLE_SCHEMAS = {
    "api_pages": schemas.RESPONSES,
    "service_answers": schemas.RECORDED_RESPONSES,
    "country_records": schemas.COUNTRY_FEED,
    "observation_feed": schemas.OBSERVATION_FEED,
    "raw_panel": schemas.RAW_PANEL,
    "stored_panel": schemas.PANEL,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "territory_names": schemas.TERRITORY_NAMES,
    "star_countries": schemas.STAR_COUNTRIES,
    "star_indicators": schemas.STAR_INDICATORS,
    "star_facts": schemas.STAR_FACTS,
    "display_labels": schemas.LABELS,
    "saved_selections": schemas.SELECTIONS,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from ``folder``."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source treats a plain path as a directory. A glob also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table listed in ``TABLE_SCHEMAS`` from ``folder``."""
    return stream_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_table(spark, [], schema)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return read_parquet(spark, path, schema)
