"""Queries that run the streaming jobs on data replayed from a snapshot.

The data is landed in several batches. After each batch, the job resumes from its checkpoint,
processes the new data and stops, just as it does on a scheduled run.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from seriesmart.operators.merge import join_observations
from seriesmart.plans.ingest import ingest
from seriesmart.queries.shared import (
    RUN_TIME,
    read_landed_responses,
    read_mart_with_totals,
    sandbox,
)
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    FEED,
    REQUESTS,
    RESPONSES,
    SILVER,
    TableSpec,
)
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.alerts import LIVE_EVENTS, alert_on_loads
from seriesmart.streaming.bronze import upsert_from_feed
from seriesmart.streaming.cards import CARDS, update_cards
from seriesmart.streaming.landing import replay_in_batches
from seriesmart.streaming.overdue import get_overdue_requests, watch_requests
from seriesmart.streaming.refresh import refresh_layers
from seriesmart.streaming.volume import FEED_HOURS, watch_volume

DEFAULT_NUM_BATCHES = 3
STREAM_PAUSED_AT = datetime(2025, 5, 1, tzinfo=UTC)


def stream_refresh(
    spark: SparkSession,
    folder: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Stream responses into empty layers and return mart measures and silver totals per date."""
    warehouse = sandbox(spark, folder, CATALOG)
    requests_df = read_snapshot(spark, folder, REQUESTS)
    for landing_path in _replay_snapshot_table(
        warehouse, folder, RESPONSES, "fetched_at", num_batches
    ):
        refresh_layers(warehouse, landing_path, requests_df, now)
    return read_mart_with_totals(warehouse).drop("bronze_rows")


def stream_bronze_upsert(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return bronze after upserting the feed's duplicate, revised and out-of-order observations."""
    warehouse = sandbox(spark, folder)
    for landing_path in _replay_snapshot_table(
        warehouse, folder, FEED, "received_at", num_batches
    ):
        upsert_from_feed(warehouse, landing_path)
    return warehouse.read(BRONZE)


def mix_batch_and_stream(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    paused_at: datetime = STREAM_PAUSED_AT,
) -> DataFrame:
    """Return bronze after streaming the feed, pausing for a batch ingest, and resuming."""
    warehouse = sandbox(spark, folder, CATALOG, BRONZE)
    feed_df = read_snapshot(spark, folder, FEED)
    landing_path = warehouse.table(FEED).path
    is_before_pause = col("received_at") <= min(paused_at, now)
    feed_df.filter(is_before_pause).write.parquet(f"{landing_path}/before_pause")
    upsert_from_feed(warehouse, landing_path)
    ingest(warehouse, read_landed_responses(spark, folder), now)
    feed_df.filter(~is_before_pause).write.parquet(f"{landing_path}/after_pause")
    upsert_from_feed(warehouse, landing_path)
    initial_keys_df = read_snapshot(spark, folder, BRONZE).select(
        *BRONZE.key, lit(True).alias("is_old")
    )
    joined_df = join_observations(warehouse.read(BRONZE), initial_keys_df, "left")
    preserved_source = when(col("is_old"), col("source"))
    return joined_df.withColumn("kept_source", preserved_source).drop(
        "source", "is_old"
    )


def stream_alerts(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the spike and policy-change alerts raised as each load reaches silver."""
    warehouse = sandbox(spark, folder, CATALOG)
    for landing_path in _replay_snapshot_table(
        warehouse, folder, SILVER, "load_ts", num_batches
    ):
        alert_on_loads(warehouse, landing_path)
    return warehouse.read(LIVE_EVENTS).select(
        "series_id",
        "ref_date",
        "event_type",
        "event_value",
        "previous_value",
        "created_at",
    )


def stream_latest_values(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the feed and return the latest parseable value for each series."""
    warehouse = sandbox(spark, folder)
    for landing_path in _replay_snapshot_table(
        warehouse, folder, FEED, "received_at", num_batches
    ):
        update_cards(warehouse, landing_path)
    return warehouse.read(CARDS).drop("arrival_id")


def stream_feed_volume(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return hourly counts of feed arrivals, duplicates, incomplete rows and late data."""
    warehouse = sandbox(spark, folder)
    for landing_path in _replay_snapshot_table(
        warehouse, folder, FEED, "received_at", num_batches
    ):
        watch_volume(warehouse, landing_path)
    return warehouse.read(FEED_HOURS)


def stream_overdue_requests(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the requests with no successful response within ten minutes."""
    warehouse = sandbox(spark, folder)
    request_batches = _replay_snapshot_table(
        warehouse, folder, REQUESTS, "requested_at", num_batches
    )
    response_batches = _replay_snapshot_table(
        warehouse, folder, RESPONSES, "fetched_at", num_batches
    )
    for requests_path, responses_path in zip(request_batches, response_batches):
        watch_requests(warehouse, requests_path, responses_path)
    return get_overdue_requests(warehouse)


def _replay_snapshot_table(
    warehouse: Warehouse,
    folder: str,
    spec: TableSpec,
    time_column: str,
    num_batches: int,
) -> Iterator[str]:
    """Replay a snapshot table, yielding its landing path after each batch."""
    landing_path = warehouse.table(spec).path
    for _ in replay_in_batches(
        read_snapshot(warehouse.spark, folder, spec),
        time_column,
        landing_path,
        num_batches,
    ):
        yield landing_path
