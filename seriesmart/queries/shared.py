"""Shared query helpers: default run time, input readers, sandbox setup and result summaries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seriesmart.operators.catalog import filter_by_unit
from seriesmart.operators.responses import join_requests
from seriesmart.operators.timeseries import select_points
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    EVENTS,
    MART,
    REQUESTS,
    RESPONSES,
    SILVER,
    TOTAL_DECIMAL,
    TableSpec,
)
from seriesmart.settings import MEASURES
from seriesmart.sources.files import new_scratch_path
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.warehouse import Warehouse

# Default run time (07:30 local time), fixed so that query results are reproducible.
RUN_TIME = datetime(2025, 7, 1, 10, 30, tzinfo=UTC)


def sandbox(spark: SparkSession, folder: str, *specs: TableSpec) -> Warehouse:
    """Create a scratch warehouse, seeding ``specs`` from the snapshot. Other tables start empty."""
    return Warehouse.from_snapshot(
        spark, new_scratch_path(spark, "sandbox"), folder, specs
    )


def sql_prefix(warehouse: Warehouse) -> str:
    """Return a prefix that makes a sandbox's SQL namespaces unique."""
    return warehouse.root.rpartition("/")[2] + "_"


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's responses and join each to its request."""
    requests_df = read_snapshot(spark, folder, REQUESTS)
    return join_requests(read_snapshot(spark, folder, RESPONSES), requests_df)


def read_points(spark: SparkSession, folder: str, unit: str | None = None) -> DataFrame:
    """Read the snapshot's silver data points, optionally filtered by catalog unit."""
    points_df = select_points(read_snapshot(spark, folder, SILVER))
    return (
        points_df
        if unit is None
        else filter_by_unit(points_df, read_snapshot(spark, folder, CATALOG), unit)
    )


def read_mart_with_totals(warehouse: Warehouse) -> DataFrame:
    """Read the mart's measures with per-date row counts and the silver sum across all series."""
    bronze_counts_df = (
        warehouse.read(BRONZE).groupBy("ref_date").agg(count("*").alias("bronze_rows"))
    )
    silver_totals_df = (
        warehouse.read(SILVER).groupBy("ref_date").agg(*silver_total_aggregates())
    )
    return (
        warehouse.read(MART)
        .select("ref_date", *MEASURES)
        .join(bronze_counts_df, "ref_date", "left")
        .join(silver_totals_df, "ref_date", "left")
        .fillna(0, ["bronze_rows", "silver_rows"])
    )


def get_added_events(
    warehouse: Warehouse, existing_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the events created by the run at ``now`` that are not in ``existing_df``."""
    is_created_now = col("created_at") == now
    run_events_df = warehouse.read(EVENTS).filter(is_created_now)
    return run_events_df.join(
        existing_df.filter(is_created_now), "event_id", "left_anti"
    )


def silver_total_aggregates() -> list[Column]:
    return [
        count("*").alias("silver_rows"),
        F.sum("value_num").cast(TOTAL_DECIMAL).alias("silver_sum"),
    ]
