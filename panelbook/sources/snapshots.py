"""Read and write CSV snapshots: UTF-8, a header row, doubled quotes, ``inf`` for infinity.

CSV cannot distinguish an empty field from a missing one, so both are read as null. No other value
is treated as null: in particular, ``NA`` is a country code.

By default each line is one record, so files are splittable and a malformed line does not affect
others. Multiline fields are opt-in and require each file to be read by a single task. Snapshots
written by this module include a marker file if they need multiline parsing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbook import files, schemas
from panelbook.functions.numeric import nan_to_null, parse_decimal, parse_whole
from panelbook.operators.cleaning import drop_incomplete, with_columns_evaluated_once
from panelbook.operators.grouping import sort_rows
from panelbook.operators.joins import lookup
from panelbook.scratch import stage
from panelbook.session import run_concurrently
from panelbook.sources.tables import read_parquet

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_INFINITIES = {"inf": math.inf, "-inf": -math.inf}
_MULTILINE_MARKER = "_FIELDS_SPAN_LINES"
# Cap the file size so reads stay parallel even when files are not splittable.
_ROWS_PER_FILE = 1_000_000
_SPLIT = ("_file", "_split_start")

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_PANEL_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{len(schemas.PANEL_COLUMNS) - 1}}}\z"
_PANEL_AS_TEXT = ", ".join(f"{name} string" for name in schemas.PANEL_COLUMNS)


class MissingSnapshotError(FileNotFoundError):
    """Raised when no snapshot exists at the given path."""


def _require_snapshot(spark: SparkSession, path: str) -> None:
    if not files.has_data(spark, path):
        raise MissingSnapshotError(
            f"There is no snapshot at {path}. Run a refresh first."
        )


def _format_number(number: Column) -> Column:
    infinity_cases = [
        F.when(number == value, text) for text, value in _INFINITIES.items()
    ]
    return F.coalesce(*infinity_cases, nan_to_null(number).cast("string"))


def _parse_number(text: Column) -> Column:
    infinity_cases = [
        F.when(text == literal, value) for literal, value in _INFINITIES.items()
    ]
    return F.coalesce(parse_decimal(text), *infinity_cases)


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str] = ("*",), order: Sequence[str] = ()
) -> None:
    """Overwrite the CSV files at ``path``. Each has a header, and file names follow row order.

    If ``order`` is given, rows are sorted first. The sort keys need not be among ``columns``.
    """
    spark = df.sparkSession
    files.require_safe_to_overwrite(spark, path)
    output_df = (sort_rows(df, order) if order else df).select(*columns)
    df = df.select(*columns)
    formatted_doubles = {
        name: _format_number(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    writer = output_df.withColumns(formatted_doubles).write.options(
        **_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    row_text = F.concat_ws(
        "", F.lit(""), *[name for name, dtype in df.dtypes if dtype == "string"]
    )
    _, multiline_count = run_concurrently(
        spark,
        lambda: writer.csv(path, mode="overwrite", header=True, emptyValue=""),
        df.filter(row_text.contains("\n") | row_text.contains("\r")).count,
    )
    if multiline_count:
        files.write_text(spark, f"{path}/{_MULTILINE_MARKER}", "")


def _is_marked_multiline(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_MULTILINE_MARKER}")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    _require_snapshot(spark, path)
    positive_inf, negative_inf = _INFINITIES
    return spark.read.options(**_DIALECT).csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=_is_marked_multiline(spark, path),
        positiveInf=positive_inf,
        negativeInf=negative_inf,
    )


def _parse_numeric_columns(raw_df: DataFrame) -> DataFrame:
    year = parse_whole(F.col("year"))
    value = _parse_number(F.col("value"))
    return with_columns_evaluated_once(raw_df, year=year, value=value)


def _parsed(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns, all null unless it has exactly nine well-formed fields.

    Without this check, Spark's CSV parser would pad or truncate the line and produce wrong values.
    """
    fields = F.when(
        F.col("line").rlike(_PANEL_LINE), F.from_csv("line", _PANEL_AS_TEXT, _DIALECT)
    )
    other_columns = lines_df.drop("line").columns
    return _parse_numeric_columns(
        lines_df.select(*other_columns, fields.alias("fields")).select(
            *other_columns, "fields.*"
        )
    )


def parse_snapshot_lines(lines_df: DataFrame, *kept: str) -> DataFrame:
    """Parse a processed snapshot's numbered CSV lines, passing through the ``kept`` columns.

    Lines without exactly nine well-formed fields are dropped, as are incomplete rows. This also
    removes headers, which have no valid year.
    """
    return drop_incomplete(_parsed(lines_df.select("line_no", *kept, "line")))


def _with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's input split and a ``_serial`` that increases within the split."""
    return scan_df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_serial"),
        "*",
    )


def _assign_line_numbers(df: DataFrame) -> DataFrame:
    """Assign a 1-based ``line_no``, ordered by file name (natural sort) and position in file."""
    staged_df = stage(df, "snapshot", compression="zstd")
    padded_path = F.regexp_replace("_file", r"\d+", f"{'0' * 12}$0")
    split_window = Window.orderBy(
        F.regexp_replace(padded_path, r"0*(\d{12,})", "$1"), *_SPLIT
    )
    splits_df = staged_df.groupBy(*_SPLIT).agg(
        F.count("*").alias("n"), F.max("_serial").alias("last")
    )
    offset = (F.sum("n").over(split_window) - F.col("last")).alias("_offset")
    joined_df = lookup(
        staged_df, stage(splits_df.select(*_SPLIT, offset), "splits"), _SPLIT
    )
    line_no = (F.col("_serial") + F.col("_offset")).alias("line_no")
    return joined_df.select(line_no, *schemas.PANEL_COLUMNS)


def load_snapshot(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load a processed snapshot's rows that have a complete key and a value, with ``line_no``.

    ``path`` is a CSV file or a folder of them. Lines are parsed eagerly into a staged copy and
    numbered in file name order. A path ending in ``.parquet`` is read as an archive of numbered
    lines. With ``multiline``, quoted fields may span lines and ``line_no`` counts records.
    """
    _require_snapshot(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return parse_snapshot_lines(read_parquet(spark, path, schemas.SNAPSHOT_LINES))
    if multiline or _is_marked_multiline(spark, path):
        reader = spark.read.options(**_DIALECT, multiLine=True, mode="DROPMALFORMED")
        parsed_df = _parse_numeric_columns(
            _with_split_metadata(reader.csv(path, _PANEL_AS_TEXT))
        )
    else:
        parsed_df = _parsed(
            _with_split_metadata(spark.read.text(path)).withColumnRenamed(
                "value", "line"
            )
        )
    return drop_incomplete(_assign_line_numbers(parsed_df))
