"""Read and write WARC 1.1 files with one gzip member per record, plus a byte-range index.

Executors access the files directly on any filesystem that Arrow supports: a shared mount, HDFS or
an object store. Records are streamed one at a time.
"""

import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelbook.files import storage_at
from panelbook.llm.columns import sanitize_text
from panelbook.scratch import stage

INDEX_SCHEMA = (
    "file string, ordinal long, start long, end long, sha256 string, "
    "record_id string, page_id long, url string"
)
TARGET_FILE_BYTES = 1 << 30

_SUFFIX = ".warc.gz"
_READ_BUFFER_BYTES = 1 << 16
_RECORDS_PER_READ = 256
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts, yielding ``schema`` rows in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _RECORDS_PER_READ)
            for row in batch.slice(offset, _RECORDS_PER_READ).to_pylist()
        )
        for output_rows in batched(func(input_rows), _RECORDS_PER_READ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _record(page: dict, warc_date: str, record_key: str) -> bytes:
    body = page["html"].encode()
    digest = hashlib.sha256(body).hexdigest()
    url = "about:blank" if page["url"] is None else quote(page["url"], _URL_SAFE_CHARS)
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{url} {warc_date} {digest} {record_key}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, payload = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    return headers, payload[: int(headers.get("content-length", 0))]


def _build_index_entry(
    ordinal: int, start: int, end: int, sha256: str, record: bytes
) -> dict:
    headers, _ = _parse_record(record)
    return {
        "ordinal": ordinal,
        "start": start,
        "end": end,
        "sha256": sha256,
        "record_id": headers.get("warc-record-id"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
    }


def _write_files(
    archive_dir: str, warc_date: str, target_file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    fs, path = storage_at(archive_dir)
    for file_number, first_page in enumerate(pages):
        stem = f"part-{TaskContext.get().partitionId():05d}-{file_number:03d}"
        temp_path, entries, file_hash = f"{path}/.{uuid4().hex}", [], hashlib.sha256()
        fs.create_dir(path)
        with fs.open_output_stream(temp_path, None, _READ_BUFFER_BYTES) as file:
            for ordinal, page in enumerate(chain([first_page], pages)):
                record = _record(page, warc_date, f"{stem}-{ordinal}")
                member, start = gzip.compress(record, 6, mtime=0), file.tell()
                file.write(member)
                file_hash.update(digest := hashlib.sha256(member).digest())
                entries.append(
                    _build_index_entry(
                        ordinal, start, file.tell(), digest.hex(), record
                    )
                )
                if file.tell() >= target_file_bytes:
                    break
        file_name = f"{stem}-{file_hash.hexdigest()[:16]}{_SUFFIX}"
        fs.move(temp_path, f"{path}/{file_name}")
        yield from ({"file": file_name, **entry} for entry in entries)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a WARC record and return the index.

    The index follows ``INDEX_SCHEMA``. There is no shuffle: each task writes its own files and
    rolls over to a new one at ``target_file_bytes``. A file is moved into place only once complete,
    and its name includes its content hash, so a task retry can never change an indexed file.

    Null ``html`` is stored as an empty string and a null ``url`` as ``about:blank``; other URLs are
    percent-encoded as needed. Duplicate rows become separate records, and other columns are
    ignored. Empty input produces no files.
    """
    sanitized_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("html"),
    )
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_files, archive_dir, warc_date, target_file_bytes)
    return stage(map_rows(sanitized_df, write_partition, INDEX_SCHEMA), "index")


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[dict]:
    end, buffer = 0, b""
    for ordinal in count():
        if not (buffer := buffer or file.read(_READ_BUFFER_BYTES)):
            return
        decompressor = zlib.decompressobj(31)
        start = end
        member_hash = hashlib.sha256()
        record_prefix = b""
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BUFFER_BYTES)):
                raise EOFError(f"The record at byte {start} breaks off.")
            record_prefix = (record_prefix + decompressor.decompress(buffer))[
                :_READ_BUFFER_BYTES
            ]
            bytes_consumed = len(buffer) - len(decompressor.unused_data)
            member_hash.update(buffer[:bytes_consumed])
            end = end + bytes_consumed
            buffer = decompressor.unused_data
        yield _build_index_entry(
            ordinal, start, end, member_hash.hexdigest(), record_prefix
        )


def _index_files(archive_dir: str, file_rows: Iterable[dict]) -> Iterator[dict]:
    fs, path = storage_at(archive_dir)
    for file_row in file_rows:
        with fs.open_input_file(f"{path}/{file_row['file']}") as file:
            yield from ({**file_row, **entry} for entry in _iter_gzip_members(file))


def index_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Index a directory's ``.warc.gz`` files as ``INDEX_SCHEMA`` rows. Fails on invalid gzip data."""
    files_df = spark.read.load(archive_dir, "binaryFile", pathGlobFilter=f"*{_SUFFIX}")
    file_names_df = files_df.select(F.substring_index("path", "/", -1).alias("file"))
    return stage(
        map_rows(file_names_df, partial(_index_files, archive_dir), INDEX_SCHEMA),
        "index",
    )


def partition_for_reading(index_df: DataFrame) -> DataFrame:
    """Repartition index rows in small contiguous chunks, so large files are read in parallel."""
    chunk_id = F.floor(F.col("ordinal") / _RECORDS_PER_READ)
    # Index rows are tiny but point to large records, so fix the count to prevent AQE coalescing.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index_df.repartition(num_partitions, "file", chunk_id).sortWithinPartitions(
        "file", "ordinal"
    )


def iter_rows_with_file(
    archive_dir: str, index_rows: Iterable[dict]
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each index row with its open file. Expects rows sorted by file; missing files are empty."""
    fs, path = storage_at(archive_dir)
    for file_name, rows in groupby(index_rows, itemgetter("file")):
        try:
            file = fs.open_input_file(f"{path}/{file_name}")
        except FileNotFoundError:
            file = pa.BufferReader(b"")
        with file:
            yield from ((row, file) for row in rows)


def _read_pages(archive_dir: str, index_rows: Iterable[dict]) -> Iterator[dict]:
    for row, file in iter_rows_with_file(archive_dir, index_rows):
        _, body = _parse_record(
            gzip.decompress(file.read_at(row["end"] - row["start"], row["start"]))
        )
        yield {**row, "html": body.decode(errors="replace")}


def read_pages(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the records in a full or filtered index."""
    schema = "page_id long, url string, html string"
    return map_rows(
        partition_for_reading(index_df), partial(_read_pages, archive_dir), schema
    )
