"""Parquet tables for streaming output, with one partition per micro-batch.

Spark replays a failed batch with the same ID and input. A batch overwrites only its own partition
and reads only earlier ones, so replays are idempotent: no rows are lost or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbook import files
from panelbook.operators.picking import last_per_key
from panelbook.sources.tables import empty_table, read_parquet_or_empty, write_table

BATCH_COLUMN = "batch"


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, {BATCH_COLUMN} bigint"
        self.columns = StructType.fromDDL(schema).names

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the written rows."""
        return write_table(df.select(*self.columns), self._partition(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the whole table, or only the rows written prior to batch ``before``."""
        df = read_parquet_or_empty(self.spark, self.path, self._schema)
        return (df if before is None else df.filter(F.col(BATCH_COLUMN) < before)).drop(
            BATCH_COLUMN
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class UpsertTable(AppendTable):
    """A merge-on-read table with the latest row per key by ``order`` (default: last write wins).

    A batch writes only its own rows, so its cost does not grow with the table. Every
    ``consolidate_every``-th batch compacts the table into a full snapshot that readers start from.
    That batch also deletes the partitions this run wrote before the previous compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (BATCH_COLUMN,),
        consolidate_every: int = 100,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._order = order
        self._period = consolidate_every
        self._own = files.TempFolderRegistry(spark)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the rows of a batch, which must be unique by key."""
        if batch_id > 0 and batch_id % self._period == 0:
            updates_df = df.select(*self.columns, F.lit(batch_id).alias(BATCH_COLUMN))
            df = self._winners(self._live_batches(batch_id).unionByName(updates_df))
            self._own.keep_only(
                map(self._partition, range(batch_id - self._period, batch_id + 1))
            )
        self._own.claim(self._partition(batch_id))
        return super().write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only batches prior to ``before``."""
        return self._winners(self._live_batches(before))

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self._key, self._order).drop(BATCH_COLUMN)

    def _live_batches(self, before: int | None) -> DataFrame:
        num_batches = self._batch_count() if before is None else before
        if num_batches == 0:
            return empty_table(self.spark, self._schema)
        # For readers outside the stream, the latest partition may be only partially written.
        num_complete = num_batches - 1 if before is None else num_batches
        snapshot_batch_id = max(num_complete - 1, 0) // self._period * self._period
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(
            *map(self._partition, range(snapshot_batch_id, num_batches))
        )

    def _batch_count(self) -> int:
        prefix = f"{BATCH_COLUMN}="
        names = files.list_child_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        return max(batch_ids, default=-1) + 1
