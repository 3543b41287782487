"""Storage for the processed panel as a partitioned Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import files, schemas
from panelbook.functions.numeric import nan_to_null
from panelbook.functions.panel import is_indicator
from panelbook.indicators import FETCHED_INDICATORS, GDP_PER_CAPITA
from panelbook.scratch import stage
from panelbook.sources.tables import empty_table, read_parquet, write_table

# The main indicators get a partition each. All others share one, because their number is unbounded
# and most are tiny.
_DEDICATED_PARTITIONS = (*FETCHED_INDICATORS, GDP_PER_CAPITA)
_SHARED_PARTITION = "other"
_PARTITION_COLUMN = "indicator_group"
_CONCURRENT_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow one open file per partition in each task, unless the session already sets a limit.

    Otherwise Spark sorts a task's rows by partition before writing. It falls back to that sort
    once the limit is reached, so the limit is set above the number of partitions.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_CONFIG_KEY, None) is None:
        spark.conf.set(
            _CONCURRENT_WRITERS_CONFIG_KEY,
            len([*_DEDICATED_PARTITIONS, _SHARED_PARTITION]) + 1,
        )


def _partition_expr() -> Column:
    dedicated_partition = F.when(
        is_indicator(*_DEDICATED_PARTITIONS), F.col("indicator_code")
    )
    return dedicated_partition.otherwise(_SHARED_PARTITION)


def _get_indicator_partitions(indicators: Sequence[str]) -> set[str]:
    return {
        code if code in _DEDICATED_PARTITIONS else _SHARED_PARTITION
        for code in indicators
    }


def _collect_partitions(df: DataFrame) -> set[str]:
    return set(df.agg(F.collect_set(_partition_expr())).first()[0])


class PanelTable:
    """A panel table that supports reading and replacing individual indicators.

    An update stages its new partitions, calls ``before_swap``, and then overwrites the target
    partitions. A crash can leave the table incomplete only during that final overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before_swap: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self._before_swap = before_swap

    def read(self, *indicators: str) -> DataFrame:
        """Read the whole panel, or only the given indicators using partition pruning."""
        if not indicators:
            return self._partitioned().drop(_PARTITION_COLUMN)
        return self._read_partitions(_get_indicator_partitions(indicators)).filter(
            is_indicator(*indicators)
        )

    def publish(self, panel_df: DataFrame) -> None:
        """Overwrite the whole table. NaN is stored as null."""
        files.require_safe_to_overwrite(self.spark, self.path)
        self._write(panel_df, "static")

    def rewrite(self, panel_df: DataFrame, changes_df: DataFrame) -> None:
        """Overwrite the partitions affected by ``changes_df`` from the full ``panel_df``."""
        changed_partitions = _collect_partitions(changes_df)
        if changed_partitions:
            self._swap_in(panel_df.filter(_partition_expr().isin(changed_partitions)))

    def replace_indicators(self, indicators: Sequence[str], df: DataFrame) -> None:
        """Replace all rows of the given indicators with ``df``."""
        partitions = _get_indicator_partitions(indicators)
        retained_df = self._read_partitions(partitions).filter(
            ~is_indicator(*indicators)
        )
        written_partitions = _collect_partitions(
            self._swap_in(retained_df.unionByName(df))
        )
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        for partition in partitions - written_partitions:
            empty_df = empty_table(self.spark, schemas.PANEL)
            write_table(empty_df, f"{self.path}/{_PARTITION_COLUMN}={partition}")

    def _swap_in(self, df: DataFrame) -> DataFrame:
        staged_df = stage(df, "partitions")
        self._before_swap()
        self._write(staged_df, "dynamic")
        return staged_df

    def _partitioned(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path, f"{schemas.PANEL}, {_PARTITION_COLUMN} string"
        )

    def _read_partitions(self, partitions: set[str]) -> DataFrame:
        return (
            self._partitioned()
            .filter(F.col(_PARTITION_COLUMN).isin(partitions))
            .drop(_PARTITION_COLUMN)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        _enable_concurrent_writers(df.sparkSession)
        output_df = df.select("row_no", *schemas.PANEL_COLUMNS).withColumns(
            {"value": nan_to_null(F.col("value")), _PARTITION_COLUMN: _partition_expr()}
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(self.path)
