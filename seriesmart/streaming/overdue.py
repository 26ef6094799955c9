"""Streaming job that matches requests to responses and flags those with no timely success."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, struct

from seriesmart.functions.dates import utc_day
from seriesmart.operators.responses import overdue_requests
from seriesmart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    TIMESTAMP,
    INT,
    REQUESTS,
    RESPONSES,
    TableSpec,
    optional,
    required,
)
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream
from seriesmart.streaming.ledger import build_ledger_spec, record_batch

RESPONSE_TIMEOUT = timedelta(minutes=10)

# Every request ever flagged as overdue. A timely response processed late clears ``is_overdue``.
OVERDUE = TableSpec(
    "etl",
    "overdue_requests",
    (
        required("request_id", BIGINT),
        required("series_id", BIGINT),
        required("requested_at", TIMESTAMP),
        required("failed_attempts", BIGINT),
        required("day", DATE),
        required("is_overdue", BOOLEAN),
    ),
    key=("day", "request_id"),
    dated_by="day",
)

# Union of requests and responses; each row populates only the columns for its own type.
TRAFFIC_LEDGER = build_ledger_spec(
    "seen_traffic",
    required("request_id", BIGINT),
    optional("series_id", BIGINT),
    optional("requested_at", TIMESTAMP),
    optional("http_status", INT),
    optional("fetched_at", TIMESTAMP),
)


def watch_requests(
    warehouse: Warehouse,
    request_folder: str,
    response_folder: str,
    files_per_batch: int | None = None,
    deadline: timedelta = RESPONSE_TIMEOUT,
) -> None:
    """Maintain the table of requests with no successful response within ``deadline``.

    Only event time is used. A request stays flagged until a qualifying response is processed,
    however late that happens, which a watermarked stream-stream join could not support.
    """
    spark = warehouse.spark
    requests_df = read_landing_stream(
        spark, request_folder, REQUESTS, files_per_batch
    ).select(
        utc_day("requested_at").alias("day"), "request_id", "series_id", "requested_at"
    )
    responses_df = read_landing_stream(
        spark, response_folder, RESPONSES, files_per_batch
    ).select(
        utc_day("fetched_at").alias("day"), "request_id", "http_status", "fetched_at"
    )
    traffic_df = requests_df.unionByName(responses_df, allowMissingColumns=True).dropna(
        subset="request_id"
    )
    ledger = warehouse.table(TRAFFIC_LEDGER)
    overdue_table = warehouse.table(OVERDUE)
    # A response can match a request from an earlier day, as far back as the deadline can span.
    day_offsets = [timedelta(days=num_days) for num_days in range(deadline.days + 2)]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = {
            day - offset
            for day in record_batch(ledger, batch_df, batch_id)
            for offset in day_offsets
        }
        history_df = ledger.read_days(
            {day + offset for day in affected_days for offset in day_offsets}
        )
        affected_requests_df = history_df.filter(
            utc_day("requested_at").isin(*affected_days)
        )
        recomputed_df = overdue_requests(
            affected_requests_df.select("request_id", "series_id", "requested_at"),
            history_df.dropna(subset="fetched_at").select(
                "request_id", "http_status", "fetched_at"
            ),
            deadline,
        )
        overdue_table.upsert(
            _compute_changes(
                _filter_overdue(overdue_table.read_days(affected_days)), recomputed_df
            )
        )

    drain(warehouse, "overdue", traffic_df, process_batch)


def get_overdue_requests(warehouse: Warehouse) -> DataFrame:
    """Return the requests that are overdue based on the data processed so far."""
    return _filter_overdue(warehouse.read(OVERDUE))


def _filter_overdue(rows: DataFrame) -> DataFrame:
    return rows.filter("is_overdue").drop("day", "is_overdue")


def _compute_changes(listed: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and soft deletes that turn ``listed`` into ``recomputed_df``."""
    old_df = listed.select("request_id", struct("*").alias("old"))
    new_df = recomputed_df.select("request_id", struct("*").alias("new"))
    diff_df = old_df.join(new_df, "request_id", "full_outer").filter(
        "old IS DISTINCT FROM new"
    )
    is_overdue = isnotnull("new").alias("is_overdue")
    changes_df = diff_df.select(coalesce("new", "old").alias("row"), is_overdue)
    return changes_df.select(
        "row.*", "is_overdue", utc_day("row.requested_at").alias("day")
    )
