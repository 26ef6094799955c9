"""Run the mart and alert stages, and sync the gold layer to a database."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmart.operators import events
from seriesmart.operators.constraints import validate_batch
from seriesmart.operators.mart import (
    forward_fill,
    compute_mart_changes,
    pivot_with_rolling_sums,
    pivot,
)
from seriesmart.operators.merge import apply_defaults, assign_surrogate_ids
from seriesmart.operators.timeseries import latest_with_previous, select_points
from seriesmart.plans.run_log import StageCounts
from seriesmart.schemas import CATALOG, EVENTS, MART, SILVER, TableSpec
from seriesmart.session import cached, run_concurrently
from seriesmart.settings import SPIKE_THRESHOLD
from seriesmart.sources.database import Database
from seriesmart.sources.table import Table
from seriesmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def rebuild_mart(warehouse: Warehouse, now: datetime) -> StageCounts:
    """Recompute and upsert mart rows for all silver dates. Dates missing from silver are kept."""
    pivoted = pivot_with_rolling_sums(warehouse.read(SILVER), warehouse.mart_layout())
    with cached(apply_defaults(pivoted, MART, now).coalesce(1)) as rows:
        summary = validate_batch(rows, MART, read=col("series_count"))
        warehouse.table(MART).upsert(rows, checked=summary)
    return StageCounts(summary.tallies["read"], summary.rows)


def refresh_mart(
    warehouse: Warehouse, silver: DataFrame, increment: DataFrame, now: datetime
) -> int:
    """Upsert and count the dates added or changed by ``increment``, the new rows in ``silver``."""
    mart = warehouse.table(MART)
    changes = compute_mart_changes(
        silver, increment, mart.read(), warehouse.mart_layout()
    )
    return mart.upsert(apply_defaults(changes, MART, now))


def alert_on_mart(
    warehouse: Warehouse, now: datetime, threshold: Decimal | float = SPIKE_THRESHOLD
) -> StageCounts:
    """Record alerts on the mart's latest exchange and policy rates, then log the latest events."""
    mart = warehouse.read(MART)
    detected = events.detect_mart_alerts(mart, threshold=threshold)
    counts = run_concurrently(
        warehouse.spark, mart.count, lambda: record_events(warehouse, detected, now)
    )
    for event in events.get_latest_events(warehouse.read(EVENTS)).collect():
        logger.info("newest events, %d: %s, series %d, %s at %s", *event[:5])
    return StageCounts(*counts)


def alert_on_catalog(
    warehouse: Warehouse, now: datetime, threshold: Decimal | float = SPIKE_THRESHOLD
) -> int:
    """Record alerts on each active series' latest observation. Return the number of new events."""
    latest = latest_with_previous(select_points(warehouse.read(SILVER)))
    detected = events.detect_catalog_alerts(latest, warehouse.read(CATALOG), threshold)
    return record_events(warehouse, detected, now)


def recover_events(warehouse: Warehouse, now: datetime) -> int:
    """Scan all history for events missed by skipped runs or backfills. Return the number added."""
    detected = events.detect_historical_events(
        warehouse.read(SILVER), warehouse.read(CATALOG)
    )
    return record_events(warehouse, detected, now)


def record_events(warehouse: Warehouse, detected: DataFrame, now: datetime) -> int:
    """Add detected events to the event table with creation time ``now``; see ``append_events``."""
    return append_events(warehouse.table(EVENTS), apply_defaults(detected, EVENTS, now))


def append_events(table: Table, detected: DataFrame) -> int:
    """Append events with a new (series, date, type) key, assigning each a surrogate id."""
    existing = table.read()
    new_events = detected.join(
        existing.select(*EVENTS.key).distinct(), list(EVENTS.key), "left_anti"
    )
    return table.append(
        assign_surrogate_ids(new_events, existing, "event_id", EVENTS.key)
    )


def sync_gold_tables(warehouse: Warehouse, database: Database) -> None:
    """Sync the mart and event tables to the database and verify that the copies match."""
    for spec in (warehouse.table(MART).spec, EVENTS):
        rows = warehouse.read(spec)
        database.deliver(rows, spec)
        database.verify(rows, spec)


def sync_views(warehouse: Warehouse, database: Database) -> list[TableSpec]:
    """Sync the three views to database tables and return their table specs."""
    layout = warehouse.mart_layout()
    mart = warehouse.read(MART)
    views = {
        "v_macro_daily": mart,
        "v_macro_daily_ffill": forward_fill(mart.drop("load_ts"), layout),
        "v_series_pivot": pivot(warehouse.read(SILVER), layout).drop("series_count"),
    }
    specs = [
        replace(MART, name=name, fields=tuple(view.schema))
        for name, view in views.items()
    ]
    for spec in specs:
        with cached(views[spec.name]) as rows:
            database.deliver(rows, spec, prune=True)
            database.verify(rows, spec)
    return specs
