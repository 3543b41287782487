"""File system utilities for any storage that Spark supports (local, HDFS, object stores)."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

# Matches data files, marker files, hidden files and partition directories.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def storage_at(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark directory URI to a PyArrow file system and path, for use in Python tasks."""
    if (parsed_uri := urlsplit(uri)).scheme in ("", "file"):
        return LocalFileSystem(), parsed_uri.path
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with more than marker and hidden files."""
    fs, data_glob = _resolve_path(spark, f"{path}/[^_.]*")
    return exists(spark, path) and (
        is_file(spark, path) or len(fs.globStatus(data_glob)) > 0
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and contains anything other than Spark output.

    An overwrite clears the whole target, so a mistyped path could otherwise delete unrelated files.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, output_glob = _resolve_path(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
    if len(fs.globStatus(output_glob)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds other files than a table's, so it is not replaced."
        )


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` has an input file under ``path``, comparing fully qualified paths."""
    fs, hadoop_path = _resolve_path(df.sparkSession, path)
    dir_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        file_uri.netloc == dir_uri.netloc
        and file_uri.path.startswith(f"{dir_uri.path}/")
        for file_uri in map(urlsplit, df.inputFiles())
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TempFolderRegistry:
    """Tracks the directories created by this run so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, path: str) -> None:
        """Register a directory that is about to be written, unless it already exists."""
        if not exists(self._spark, path):
            self._created.add(path)

    def keep_only(self, paths_to_keep: Iterable[str]) -> None:
        """Delete all registered directories except ``paths_to_keep``."""
        for path in self._created - set(paths_to_keep):
            fs, hadoop_path = _resolve_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_path(spark, f"{parent}/panelbook-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    fs, temp_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(temp_path)
    return temp_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` that is deleted when the context exits."""
    fs, temp_path = _create_unique_folder(spark, parent)
    try:
        yield temp_path.toString()
    finally:
        fs.delete(temp_path, True)
