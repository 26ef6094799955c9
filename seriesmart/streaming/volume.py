"""Streaming job that tracks hourly volume metrics for the observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff

from seriesmart.functions.dates import utc_day, utc_hour
from seriesmart.operators.feed import is_complete
from seriesmart.schemas import (
    BIGINT,
    BOOLEAN,
    FEED,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)
from seriesmart.settings import SHORT_LOOKBACK_DAYS
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream
from seriesmart.streaming.ledger import build_ledger_spec, record_batch

FEED_HOURS = TableSpec(
    "etl",
    "feed_hours",
    (
        required("hour_start", TIMESTAMP),
        required("arrivals", BIGINT),
        required("copies", BIGINT),
        required("incomplete", BIGINT),
        required("old_dates", BIGINT),
    ),
    key=("hour_start",),
    is_small=True,
)

ARRIVALS_LEDGER = build_ledger_spec(
    "seen_arrivals",
    required("hour_start", TIMESTAMP),
    required("arrival_id", BIGINT),
    required("is_incomplete", BOOLEAN),
    optional("is_old", BOOLEAN),
)


def watch_volume(
    warehouse: Warehouse,
    folder: str,
    files_per_batch: int | None = None,
    lookback_days: int = SHORT_LOOKBACK_DAYS,
) -> None:
    """Count arrivals, duplicates, incomplete rows and late-arriving rows per UTC hour received.

    A redelivered row has the same timestamp as the original, so re-aggregating the days a batch
    affects detects duplicates across batches.
    """
    arrivals_df = read_landing_stream(
        warehouse.spark, folder, FEED, files_per_batch
    ).select(
        utc_day("received_at").alias("day"),
        utc_hour("received_at").alias("hour_start"),
        "arrival_id",
        (~is_complete()).alias("is_incomplete"),
        (datediff(utc_day("received_at"), "ref_date") > lookback_days).alias("is_old"),
    )
    ledger = warehouse.table(ARRIVALS_LEDGER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = record_batch(ledger, batch_df, batch_id)
        warehouse.table(FEED_HOURS).upsert(
            _count_by_hour(ledger.read_days(affected_days))
        )

    drain(warehouse, "volume", arrivals_df, process_batch)


def _count_by_hour(seen: DataFrame) -> DataFrame:
    return (
        seen.groupBy("hour_start", "arrival_id", "is_incomplete", "is_old")
        .agg((count("*") - 1).alias("copies"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("arrivals"),
            F.sum("copies").alias("copies"),
            count_if("is_incomplete").alias("incomplete"),
            count_if("is_old").alias("old_dates"),
        )
    )
