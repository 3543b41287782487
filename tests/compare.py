"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from panelbook.sources.tables import TABLE_SCHEMAS, table_path

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, in no particular order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the schema and rows DuckDB computes from the same tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        cursor = connection.execute(query)
        expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        expected_rows = cursor.fetchall()
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes]
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_same_rows(collect_rows(result_df), expected_rows)


def inspect_first_shuffle(df: DataFrame) -> tuple[str, list[str]]:
    """Return the plan before the first shuffle and that shuffle's hash partitioning columns."""
    pre_shuffle, _, rest = (
        get_physical_plan(df).partition("\n\n\n")[2].partition("Exchange")
    )
    return pre_shuffle, re.findall(
        r"(\w+)#", re.search(r"hashpartitioning\((.*?)\)", rest)[1]
    )
