"""Staging of intermediate tables on shared storage, so they survive executor loss.

Each application creates its own directory under ``spark.checkpoint.dir`` and never deletes anything
outside it. The directory is deleted on application exit; a job can clean up its own data earlier.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelbook import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_job_dir: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()


@cache
def _get_application_dir(spark: SparkSession) -> str:
    return files.create_temp_folder(spark, get_shared_dir(spark))


def temporary_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory on shared storage that is deleted when the context exits."""
    return files.temporary_folder(spark, _get_application_dir(spark))


@contextmanager
def staging_in(staging_dir: str) -> Iterator[None]:
    """Write all data staged within this context to ``staging_dir``."""
    token = _job_dir.set(staging_dir)
    try:
        yield
    finally:
        _job_dir.reset(token)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context when it exits, rather than on application exit."""
    with temporary_dir(spark) as staging_dir, staging_in(staging_dir):
        yield


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, scoped to the current job or application."""
    return f"{_job_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame, prefix: str, **write_options: str) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
