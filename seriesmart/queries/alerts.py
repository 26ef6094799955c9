"""Queries that detect and record events across all series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seriesmart.operators.events import (
    EVENT_COLUMNS,
    detect_crossovers,
    level_changes,
    spikes,
)
from seriesmart.operators.timeseries import with_previous
from seriesmart.plans.gold import alert_on_catalog, recover_events
from seriesmart.queries.shared import RUN_TIME, get_added_events, read_points, sandbox
from seriesmart.schemas import CATALOG, EVENTS, SILVER
from seriesmart.settings import YEARLY_RATE_UNIT


def detect_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all changes of 2.5 percent or more over the full history of each series."""
    return spikes(with_previous(read_points(spark, folder))).select(*EVENT_COLUMNS)


def detect_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all level changes over the full history of the yearly rate series."""
    lagged_df = with_previous(read_points(spark, folder, YEARLY_RATE_UNIT))
    return level_changes(lagged_df).select(*EVENT_COLUMNS, "previous_value")


def detect_ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crossovers of each series' 5-point and 20-point moving averages."""
    return detect_crossovers(read_points(spark, folder)).select(
        *EVENT_COLUMNS, "direction"
    )


def raise_alerts_all_series(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Check the latest observation of each active series for alerts, and return the new events."""
    warehouse = sandbox(spark, folder, CATALOG, SILVER, EVENTS)
    existing_events_df = warehouse.read(EVENTS)
    alert_on_catalog(warehouse, now)
    return get_added_events(warehouse, existing_events_df, now)


def backfill_events(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the alerts of missed runs from silver, and return the updated event table."""
    warehouse = sandbox(spark, folder, CATALOG, SILVER, EVENTS)
    recover_events(warehouse, now)
    return warehouse.read(EVENTS)
