"""Replay recorded API responses to run a fetch offline."""

import io
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit
from urllib.response import addinfourl

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.files import storage_at
from panelbook.scratch import new_scratch_path

BASE_URL = "recording://{source_id}"

_ANSWERS_PER_BUCKET = 512
# Consecutive pages of a source share a bucket because they are requested sequentially.
_PAGES_PER_RUN = 256
_OPEN_BUCKETS = 32
_ANSWER = ["delay_ms", "http_status", "body"]
# Each lookup reads a whole row group, so keep row groups small in both rows and bytes.
_FILE_LAYOUT = {
    "parquet.block.row.count.limit": 32,
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}


def _read_bucket_index(
    filesystem: FileSystem, bucket_path: str
) -> dict[str, list[tuple]]:
    """Map each request key to its responses' (path, footer, row group, row), oldest first."""
    index = {}
    file_infos = filesystem.get_file_info(
        FileSelector(bucket_path, allow_not_found=True)
    )
    for path in sorted(
        file.path for file in file_infos if file.base_name.startswith("part-")
    ):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            footer = file.metadata
            request_keys = iter(
                file.read(["request"], use_threads=False)["request"].to_pylist()
            )
        for row_group in range(footer.num_row_groups):
            for row in range(footer.row_group(row_group).num_rows):
                index.setdefault(next(request_keys), []).append(
                    (path, footer, row_group, row)
                )
    return index


class _BucketIndexCache:
    """A thread-safe LRU cache of bucket indexes, shared by a task's connections."""

    def __init__(self) -> None:
        self._lock = Lock()
        self._read = lru_cache(_OPEN_BUCKETS)(self._open)

    def __reduce__(self) -> tuple:
        return type(self), ()

    @staticmethod
    def _open(bucket_uri: str) -> tuple[FileSystem, dict[str, list[tuple]]]:
        filesystem, path = storage_at(bucket_uri)
        return filesystem, _read_bucket_index(filesystem, path)

    def __getitem__(self, bucket_uri: str) -> tuple[FileSystem, dict[str, list[tuple]]]:
        with self._lock:
            return self._read(bucket_uri)


@dataclass(frozen=True)
class Recording:
    """An ``open_url`` for :class:`~panelbook.sources.service.HttpService` at ``BASE_URL``.

    Executors look up each request in a hash-bucketed table on shared storage, matching on source,
    endpoint, year range, page size and page. The first match is returned, or the last if ``latest``
    is set. If its recorded delay exceeds the timeout, ``TimeoutError`` is raised without waiting.
    """

    folder: str
    buckets: int
    latest: bool = False
    _recent: _BucketIndexCache = field(
        default_factory=_BucketIndexCache, compare=False, repr=False
    )

    def __call__(self, url: str, timeout: float) -> addinfourl:
        response = self._answer_to(url)
        if response is None or response["http_status"] is None:
            raise ConnectionError(f"No answer to {url}")
        if (response["delay_ms"] or 0) > 1000 * timeout:
            raise TimeoutError(url)
        status = response["http_status"]
        body = io.BytesIO((response["body"] or "").encode())
        if status >= 400:
            raise HTTPError(url, status, "Recorded error", {}, body)
        return addinfourl(body, {}, url, status)

    def _answer_to(self, url: str) -> dict | None:
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        query_values = [
            query.get(name, "null") for name in ("date", "per_page", "page")
        ]
        request_key = " ".join(
            [parsed_url.netloc, unquote(parsed_url.path), *query_values]
        )
        bucket_key = f"{parsed_url.netloc} {int(query['page']) // _PAGES_PER_RUN}"
        bucket = zlib.crc32(bucket_key.encode()) % self.buckets
        filesystem, index = self._recent[f"{self.folder}/bucket={bucket}"]
        if request_key not in index:
            return None
        path, footer, row_group, row = index[request_key][-1 if self.latest else 0]
        with pq.ParquetFile(path, metadata=footer, filesystem=filesystem) as file:
            responses = file.read_row_group(row_group, _ANSWER, use_threads=False)
        return responses.slice(row, 1).to_pylist()[0]


def build_recording(responses_df: DataFrame) -> Recording:
    """Write ``schemas.RECORDED_RESPONSES`` rows to a hash-bucketed table for point lookups."""
    folder = new_scratch_path(responses_df.sparkSession, "recording")
    num_buckets = responses_df.count() // _ANSWERS_PER_BUCKET + 1
    key_columns = ("source_id", "endpoint", "date_range", "per_page", "page_no")
    request_key = F.format_string("%s %s %s %s %s", *key_columns)
    bucket_key = F.format_string(
        "%s %s", "source_id", F.floor(F.col("page_no") / _PAGES_PER_RUN)
    )
    keyed_df = responses_df.select(
        (F.crc32(bucket_key) % num_buckets).alias("bucket"),
        request_key.alias("request"),
        "answer_id",
        *_ANSWER,
    )
    sorted_df = keyed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "request", "answer_id"
    )
    sorted_df.write.options(**_FILE_LAYOUT).partitionBy("bucket").parquet(folder)
    return Recording(folder, num_buckets)
