"""Hash-bucketed tables in which a micro-batch touches only the buckets containing its keys."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbook import files
from panelbook.sources.tables import empty_table

BUCKET_COLUMN = "bucket"
NUM_BUCKETS = 16


class BucketedTable:
    """A versioned table in which each write replaces whole buckets.

    Each write stores its buckets in a new folder, then commits a manifest that maps every bucket
    to its current folder. Writes are idempotent, and a crash leaves the previous version intact.
    Choose ``buckets`` so that a bucket is at most a few hundred megabytes; the count is fixed by
    the first write. Folders created by this run are deleted once neither of the last two versions
    references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._buckets = buckets
        self._schema = StructType.fromDDL(schema)
        self._own = files.TempFolderRegistry(spark)

    def bucket(self) -> Column:
        """Return an expression that hashes a row's key to its bucket ID."""
        return (
            F.pmod(F.xxhash64(*self._key), F.lit(self._buckets))
            .cast("int")
            .alias(BUCKET_COLUMN)
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct bucket IDs of the rows in ``df``."""
        return set(df.agg(F.collect_set(self.bucket())).first()[0])

    def has_state(self, version: int) -> bool:
        """Return whether ``version`` has been committed. Versions start at 0."""
        path = self._manifest_path(version)
        return files.exists(self._spark, path) and files.read_text(
            self._spark, path
        ).endswith("]")

    def read(self, buckets: Iterable[int], version: int) -> DataFrame:
        """Read the given buckets as of ``version``. A negative version returns no rows."""
        manifest = self._manifest(version)
        paths = [
            f"{self._folder(manifest[bucket])}/{BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            if manifest[bucket] is not None
        ]
        if not paths:
            return empty_table(self._spark, self._schema.toDDL())
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, version: int) -> None:
        """Commit ``version`` on top of the previous one, fully replacing each bucket in ``df``."""
        manifest = self._manifest(version - 1)
        folder = self._folder(version)
        self._own.keep_only(map(self._folder, {*manifest, version}))
        self._own.claim(folder)
        files.require_safe_to_overwrite(self._spark, folder)
        bucketed_df = df.select(*self._schema.names, self.bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        bucketed_df.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(folder)
        for name in files.list_child_names(self._spark, folder):
            if name.startswith(f"{BUCKET_COLUMN}="):
                manifest[int(name.removeprefix(f"{BUCKET_COLUMN}="))] = version
        files.write_text(
            self._spark, self._manifest_path(version), json.dumps(manifest)
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/state-{version}"

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifests/{version}.json"

    def _manifest(self, version: int) -> list[int | None]:
        if version < 0:
            return [None] * self._buckets
        manifest = json.loads(
            files.read_text(self._spark, self._manifest_path(version))
        )
        if len(manifest) != self._buckets:
            raise ValueError(
                f"{self._path} has {len(manifest)} buckets, not {self._buckets}."
            )
        return manifest
