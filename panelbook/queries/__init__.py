"""Predefined queries that run the library on a folder of Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that publish output write
to a new scratch folder. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as an independent reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = ("ingest", "refresh", "star", "dashboard", "analysis", "streams", "steps")


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions defined in ``MODULES``), keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
