"""Transports that add ``http_status``, ``fetched_at`` and ``body`` to a DataFrame of requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, isnull, when
from pyspark.sql.types import StructType

from seriesmart.operators.merge import get_last_per_key
from seriesmart.operators.responses import join_requests
from seriesmart.schemas import TIMESTAMP, INT, STRING, optional
from seriesmart.session import register_pickle_by_value

Transport = Callable[[DataFrame], DataFrame]
HttpResponse = tuple[int | None, str | None]

HTTP_NOT_FOUND = 404

# Response bodies are large, so each task yields a batch after this many requests per connection.
_REQUESTS_PER_BATCH = 16


def http_get(
    url: str, timeout: float = 30.0, open_url: Callable = urlopen
) -> HttpResponse:
    """Send a GET request and return its status and body, or ``(None, None)`` on no response.

    URLs come from the catalog, so schemes other than HTTP(S) are rejected without being opened.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        try:
            response = open_url(
                Request(url, headers={"Accept": "application/json"}), timeout=timeout
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            charset = response.headers.get_content_charset() or "utf-8"
            return response.status, response.read().decode(charset, errors="replace")
    except (OSError, HTTPException, ValueError, LookupError):
        return None, None


def http_transport(
    get: Callable[[str], HttpResponse] = http_get,
    tasks: int | None = None,
    connections: int = 4,
) -> Transport:
    """Build a transport that fetches each request's ``url`` once, on the executors.

    Concurrency is capped at ``tasks`` times ``connections``; ``tasks`` defaults to the cluster's
    core count. Failed requests are returned like any other response and are not retried.
    """

    def fetch_url(url: str) -> tuple[int | None, str | None, datetime]:
        return *get(url), datetime.now(UTC)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = connections * _REQUESTS_PER_BATCH
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    statuses, bodies, timestamps = zip(
                        *pool.map(fetch_url, chunk["url"].to_pylist())
                    )
                    yield (
                        chunk.append_column(
                            "http_status", pa.array(statuses, pa.int32())
                        )
                        .append_column("body", pa.array(bodies, pa.string()))
                        .append_column(
                            "fetched_at",
                            pa.array(timestamps, pa.timestamp("us", "UTC")),
                        )
                    )

    def transport(requests_df: DataFrame) -> DataFrame:
        register_pickle_by_value()
        response_fields = map(
            optional, ("http_status", "body", "fetched_at"), (INT, STRING, TIMESTAMP)
        )
        num_partitions = (
            tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType([*requests_df.schema, *response_fields])
        return requests_df.repartition(num_partitions, "series_id", "url").mapInArrow(
            fetch_batches, schema
        )

    return transport


def recorded_transport(
    past_requests_df: DataFrame, past_responses_df: DataFrame
) -> Transport:
    """Build an offline transport that replays each series' latest response, or 404 if it has none.

    The latest response is selected using only IDs and timestamps; its body is joined afterwards.
    """
    metadata_df = join_requests(past_responses_df, past_requests_df).select(
        "series_id", "fetched_at", "response_id"
    )
    latest_df = get_last_per_key(
        metadata_df, ["series_id"], ["fetched_at", "response_id"]
    )
    payloads_df = past_responses_df.select("response_id", "http_status", "body")
    recorded_df = latest_df.join(payloads_df, "response_id").drop("response_id")

    def transport(requests_df: DataFrame) -> DataFrame:
        is_unmatched = isnull("fetched_at")
        return requests_df.join(recorded_df, "series_id", "left").withColumns(
            {
                "http_status": when(is_unmatched, HTTP_NOT_FOUND).otherwise(
                    col("http_status")
                ),
                "fetched_at": coalesce("fetched_at", current_timestamp()),
            }
        )

    return transport
