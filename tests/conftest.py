"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelbook.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Disable AQE partition coalescing so that even tiny inputs span several shuffle partitions.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
