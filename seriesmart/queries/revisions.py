"""Queries for duplicate, late-arriving and revised observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmart.functions.dates import DateRange
from seriesmart.functions.numbers import read_comma_number, read_dot_number
from seriesmart.operators.merge import join_observations
from seriesmart.operators.revisions import get_snapshots_as_of, versions
from seriesmart.plans.gold import rebuild_mart, refresh_mart
from seriesmart.plans.ingest import ingest_feed
from seriesmart.plans.refine import (
    process_late_arrivals,
    repair_dot_decimal_series,
    revise,
)
from seriesmart.queries.shared import RUN_TIME, sandbox
from seriesmart.schemas import BRONZE, CATALOG, FEED, MART, OBSERVATION_KEY, SILVER
from seriesmart.settings import LOOKBACK_DAYS
from seriesmart.sources.files import new_scratch_path
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.warehouse import Warehouse

MART_BUILT_AT = datetime(2025, 4, 1, tzinfo=UTC)
MONTH_STARTS = tuple(date(2025, month, 1) for month in range(2, 8))


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw feed value as an exact decimal, using both comma and dot separators."""
    value_raw = col("value_raw")
    arrivals = (
        read_snapshot(spark, folder, FEED).select("arrival_id", "value_raw").distinct()
    )
    return arrivals.withColumns(
        {
            "comma_value": read_comma_number(value_raw),
            "dot_value": read_dot_number(value_raw),
        }
    )


def upsert_bronze_feed(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the latest feed record for each key into bronze and return the updated table."""
    warehouse = sandbox(spark, folder, BRONZE)
    ingest_feed(warehouse, read_snapshot(spark, folder, FEED), now)
    return warehouse.read(BRONZE)


def absorb_late_data(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Process late arrivals and return each observation's outcome and bronze and silver values."""
    warehouse = sandbox(spark, folder, CATALOG, BRONZE, SILVER)
    feed = read_snapshot(spark, folder, FEED)
    outcomes = process_late_arrivals(
        warehouse, feed, now, DateRange.lookback(now, LOOKBACK_DAYS)
    )
    bronze = warehouse.read(BRONZE).selectExpr(
        *OBSERVATION_KEY, "value_raw AS bronze_text"
    )
    silver = warehouse.read(SILVER).selectExpr(
        *OBSERVATION_KEY, "value_num AS silver_value"
    )
    return join_observations(
        join_observations(outcomes, bronze, "left"), silver, "left"
    )


def apply_revisions(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all of bronze into silver and return the inserted or updated rows."""
    return revise(sandbox(spark, folder, CATALOG, BRONZE, SILVER), now)


def repair_decimal_dots(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Flag series that use a dot as the decimal separator and return the corrected silver rows."""
    return repair_dot_decimal_series(
        sandbox(spark, folder, CATALOG, BRONZE, SILVER), now
    )


def refresh_mart_incrementally(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    built_at: datetime = MART_BUILT_AT,
) -> DataFrame:
    """Build the mart as of ``built_at``, refresh it from later loads and return changed rows."""
    silver = read_snapshot(spark, folder, SILVER)
    is_old = col("load_ts") < built_at
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "sandbox"), {SILVER: silver.filter(is_old)}
    )
    rebuild_mart(warehouse, built_at)
    existing_dates = warehouse.read(MART).select(
        "ref_date", lit("update").alias("change_kind")
    )
    refresh_mart(warehouse, silver, silver.filter(~is_old), now)
    changed_rows = warehouse.read(MART).filter(col("load_ts") == now).drop("load_ts")
    return changed_rows.join(existing_dates, "ref_date", "left").fillna(
        {"change_kind": "insert"}
    )


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every published version of each observation with its validity interval."""
    return versions(read_snapshot(spark, folder, FEED))


def values_as_known(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Return point-in-time snapshots per series and cutoff, to avoid look-ahead in backtests."""
    return get_snapshots_as_of(read_snapshot(spark, folder, FEED), cutoffs)
