"""Client for the paginated statistics API, as a transformation from requests to responses.

A request has ``pull_id``, ``source_id``, ``endpoint`` and ``page_no``. Its response adds
``fetched_at``, ``http_status`` and ``body``; status and body are null if no response was received.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException, HTTPResponse
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelbook.indicators import YearRange, reporting_years
from panelbook.sources.pages import INDICATOR_ENDPOINT, PAGE_KEY

Service = Callable[[DataFrame], DataFrame]

REQUEST_COLUMNS = ("pull_id", "source_id", "endpoint", "page_no")
_RESPONSE_SCHEMA = """
    pull_id bigint, source_id bigint, endpoint string, page_no int, fetched_at timestamp_ntz,
    http_status int, body string"""
_TOO_MANY_REQUESTS = 429
# Bodies can be several megabytes, so flush buffered responses when either limit is reached.
_BATCH_ROWS = 1000
_BATCH_CHARS = 1 << 20


@dataclass(frozen=True)
class HttpService:
    """HTTP client that calls the API from executors over at most ``connections`` connections.

    Requests are I/O-bound, so each task runs several connections if they outnumber the cluster's
    cores. If countries are sharded across instances, ``base_url`` contains ``{source_id}``.
    Each connection sleeps ``pause`` seconds after every request. Timeouts, throttling and server
    errors are tried up to ``attempts`` times with exponential backoff. The last result is returned
    rather than raised, so one failed page does not discard the others.
    """

    base_url: str
    years: YearRange = field(default_factory=reporting_years)
    page_size: int = 20_000
    timeout: float = 30.0
    pause: float = 0.1
    attempts: int = 3
    connections: int = 4
    open_url: Callable = urlopen

    def url(self, source_id: int, endpoint: str, page_no: int) -> str:
        """Build the URL for one page. Observations are filtered by year on the server."""
        query = {"format": "json", "per_page": self.page_size, "page": page_no}
        if endpoint.startswith(INDICATOR_ENDPOINT):
            query["date"] = f"{self.years.first}:{self.years.last}"
        base_url = self.base_url.replace("{source_id}", str(source_id)).rstrip("/")
        return f"{base_url}{quote(endpoint)}?{urlencode(query)}"

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        num_tasks = min(
            self.connections, requests_df.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        partitioned_df = requests_df.select(*REQUEST_COLUMNS).repartition(
            num_tasks, *PAGE_KEY
        )
        sorted_df = partitioned_df.sortWithinPartitions("source_id", *PAGE_KEY)
        return sorted_df.mapInArrow(
            partial(self._answer, num_tasks, to_arrow_schema(schema)), schema
        )

    def _answer(
        self, num_tasks: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_connections = len(
            range(
                TaskContext.get().partitionId() % num_tasks, self.connections, num_tasks
            )
        )
        requests = (request for batch in batches for request in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for response in self._responses(requests, num_connections):
            buffer.append(response)
            buffered_chars += len(response["body"] or "")
            if len(buffer) >= _BATCH_ROWS or buffered_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    def _responses(
        self, requests: Iterator[dict], num_connections: int
    ) -> Iterator[dict]:
        """Yield responses in request order, prefetching at most one per connection."""
        with ThreadPoolExecutor(num_connections) as pool:
            futures = deque()
            for request in requests:
                futures.append(pool.submit(self._respond, request))
                if len(futures) > num_connections:
                    yield futures.popleft().result()
            yield from (future.result() for future in futures)

    def _respond(self, request: dict) -> dict:
        url = self.url(request["source_id"], request["endpoint"], request["page_no"])
        status, body = self._get(url)
        now = datetime.now(UTC).replace(tzinfo=None)
        return {**request, "fetched_at": now, "http_status": status, "body": body}

    def _get(self, url: str) -> tuple[int | None, str | None]:
        status = body = None
        for attempt in range(self.attempts):
            status, body = self._get_once(url)
            time.sleep(self.pause * 2**attempt)
            if status is not None and status != _TOO_MANY_REQUESTS and status < 500:
                break
        return status, body

    def _get_once(self, url: str) -> tuple[int | None, str | None]:
        try:
            with self._open(url) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None

    def _open(self, url: str) -> HTTPResponse | HTTPError:
        try:
            return self.open_url(url, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response
