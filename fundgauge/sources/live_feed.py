"""Call remote services from executors with throttling and retries, recording every response."""

from __future__ import annotations

import itertools
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fundgauge.sources.paging import HISTORY_BLOCK, MAX_ATTEMPTS, PAGE_SIZE

# Returns the response body for a request and page offset, or raises OSError.
PageReader = Callable[[Mapping[str, Any], int], str]

# Maximum number of responses a task emits per batch, regardless of the length of a history.
RESPONSES_PER_BATCH = 256

_RESPONSE_SCHEMA = (
    "request_key string, page_start int, attempt int, error string, body string"
)


@dataclass(frozen=True)
class Pace:
    """Rate limiting settings: concurrent connections, delays in seconds and requests per task."""

    connections: int = 8
    page_pause: float = 0.2
    retry_pause: float = 5.0
    requests_per_task: int = 500


def make_url_reader(
    url_template: str,
    payload_template: str | None = None,
    headers: Mapping[str, str] | None = None,
    timeout: float = 30.0,
) -> PageReader:
    """Create a page reader for a URL template, using POST if there is a payload.

    Both templates accept ``{ticker}``, the dates ``{first}`` and ``{last}``, and ``{start}``.
    """

    def read_page(request: Mapping[str, Any], offset: int) -> str:
        params = {
            "ticker": urllib.parse.quote(request["fund_ticker"], safe=""),
            "first": request["from_date"],
            "last": request["till_date"],
            "start": offset,
        }
        payload = (
            payload_template.format(**params).encode("utf-8")
            if payload_template
            else None
        )
        http_request = urllib.request.Request(
            url_template.format(**params), payload, dict(headers or {})
        )
        try:
            with urllib.request.urlopen(http_request, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except (HTTPException, UnicodeDecodeError) as exc:
            raise OSError(f"broken response: {exc!r}") from exc

    return read_page


def fetch_responses(
    requests_df: DataFrame, read_page: PageReader, throttle: Pace, is_json: bool = True
) -> DataFrame:
    """Fetch each request, keyed by ``fund_ticker``, and return one row per page attempt.

    The page reader receives the full request row, and each partition uses one connection.
    Pagination continues only after a JSON response with a full history block. A page that exhausts
    its retries ends only its own request. Every evaluation calls the service again, so the result
    should be written once and read back.
    """
    page_delay = throttle.page_pause
    retry_delay = throttle.retry_pause

    # Nested so they are pickled by value and executors do not need this package installed.
    def count_records(body: str) -> int:
        payload = json.loads(body) if is_json else []
        for item in payload if isinstance(payload, list) else [payload]:
            if isinstance(item, dict) and HISTORY_BLOCK in item:
                return (
                    len(item[HISTORY_BLOCK])
                    if isinstance(item[HISTORY_BLOCK], list)
                    else 0
                )
        return 0

    def paginate(request: Mapping[str, Any]) -> Iterator[tuple]:
        previous_body = None
        for offset in itertools.count(0, PAGE_SIZE):
            for attempt in range(1, MAX_ATTEMPTS + 1):
                time.sleep(retry_delay if attempt > 1 else page_delay if offset else 0)
                body, error, record_count = None, None, 0
                try:
                    body = read_page(request, offset)
                    if body == previous_body:
                        raise ValueError("the service ignores the offset")
                    record_count = count_records(body)
                except (OSError, ValueError) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                yield request["fund_ticker"], offset, attempt, error, body
                if error is None:
                    break
            if record_count < PAGE_SIZE:
                return
            previous_body = body

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        requests = (
            request for batch in batches for request in batch.to_dict("records")
        )
        responses = itertools.chain.from_iterable(map(paginate, requests))
        while response_batch := list(itertools.islice(responses, RESPONSES_PER_BATCH)):
            yield pd.DataFrame(response_batch)

    # Hash the ticker; otherwise Spark might reuse an earlier join's partitions and coalesce them.
    partitioned_df = requests_df.repartition(
        throttle.connections, xxhash64("fund_ticker")
    )
    return partitioned_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
