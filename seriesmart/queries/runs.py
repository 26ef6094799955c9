"""Queries for end-to-end pipeline runs, the run log and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from seriesmart.functions.dates import local_today
from seriesmart.operators.catalog import get_requested_changes
from seriesmart.operators.mart import concat_event_types
from seriesmart.operators.summaries import summarize_runs_by_day
from seriesmart.plans.catalog import update_catalog_series, register
from seriesmart.plans.checkpoints import (
    SILVER_FLOW,
    advance_watermarks,
    extract,
    read_watermark,
)
from seriesmart.plans.drill import InjectedWriteError, FaultInjectingWarehouse
from seriesmart.plans.ingest import ingest
from seriesmart.plans.refine import refine
from seriesmart.plans.run_log import read_run_log, run_stage
from seriesmart.plans.runs import run_backfill, run_daily, run_onboarding
from seriesmart.queries.shared import (
    RUN_TIME,
    get_added_events,
    read_landed_responses,
    read_mart_with_totals,
    sandbox,
    silver_total_aggregates,
)
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    CHECKPOINTS,
    EVENTS,
    EXPORTS,
    MART,
    RUN_LOG,
    SILVER,
)
from seriesmart.settings import HISTORY_START, LOOKBACK_DAYS
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.warehouse import Warehouse

_PERSISTED_TABLES = (CATALOG, BRONZE, SILVER, MART, EVENTS)

# Two daily runs, a five-day outage, then two more runs.
RUN_TIMES = tuple(RUN_TIME - timedelta(days=days) for days in (8, 7, 1, 0))


def daily_run(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily job and return the measures, layer totals and new events per mart date."""
    warehouse = sandbox(spark, folder, *_PERSISTED_TABLES)
    return _run_and_report(
        warehouse, read_landed_responses(spark, folder), now, lookback_days
    )


def run_successive_days(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    update_catalog_after: int = 2,
) -> DataFrame:
    """Run the daily job on one warehouse at each of ``run_times``, reporting the mart after each.

    Each run processes the responses landed since the previous run. After ``update_catalog_after``
    runs, the catalog exports are applied to register new series and update existing ones.
    """
    warehouse = sandbox(spark, folder, *_PERSISTED_TABLES)
    responses = read_landed_responses(spark, folder)
    reports = []
    for completed_runs, now in enumerate(run_times):
        if completed_runs == update_catalog_after:
            exports = read_snapshot(spark, folder, EXPORTS)
            register(warehouse, exports, RUN_TIME)
            update_catalog_series(warehouse, get_requested_changes(exports), RUN_TIME)
        has_landed = col("fetched_at") < now
        report = _run_and_report(
            warehouse, responses.filter(has_landed), now, LOOKBACK_DAYS
        )
        reports.append(report.select(lit(local_today(now)).alias("run_day"), "*"))
        responses = responses.filter(~has_landed)
    return reduce(DataFrame.unionByName, reports)


def backfill_run(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    start: date = HISTORY_START,
) -> DataFrame:
    """Backfill empty layers and return the measures and layer totals per mart date."""
    warehouse = sandbox(spark, folder, CATALOG)
    run_backfill(warehouse, read_landed_responses(spark, folder), now, start)
    return read_mart_with_totals(warehouse)


def resume_daily_run(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Fail the daily job during its silver write, rerun it and return final totals per series."""
    warehouse = sandbox(spark, folder, *_PERSISTED_TABLES)
    responses = read_landed_responses(spark, folder)
    with suppress(InjectedWriteError):
        run_daily(FaultInjectingWarehouse(warehouse, stop_at=SILVER), responses, now)
    run_daily(warehouse, responses, now)

    bronze = (
        warehouse.read(BRONZE)
        .groupBy("series_id")
        .agg(
            count("*").alias("bronze_rows"),
            count_if(col("ingested_at") == now).alias("ingested_rows"),
        )
    )
    silver = (
        warehouse.read(SILVER)
        .groupBy("series_id")
        .agg(
            count_if(col("load_ts") == now).alias("loaded_rows"),
            F.max("ref_date").alias("last_date"),
            *silver_total_aggregates(),
        )
    )
    events = (
        warehouse.read(EVENTS).groupBy("series_id").agg(count("*").alias("event_rows"))
    )
    count_cols = [
        "bronze_rows",
        "silver_rows",
        "event_rows",
        "ingested_rows",
        "loaded_rows",
    ]
    return (
        bronze.join(silver, "series_id", "full_outer")
        .join(events, "series_id", "full_outer")
        .select("series_id", *count_cols, "last_date", "silver_sum")
        .fillna(0, count_cols)
    )


def onboard_series(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Backfill active series that are missing from bronze and return load totals for each."""
    warehouse = sandbox(spark, folder, CATALOG, BRONZE, SILVER, MART)
    series = run_onboarding(warehouse, read_landed_responses(spark, folder), now)
    bronze = (
        warehouse.read(BRONZE).groupBy("series_id").agg(count("*").alias("bronze_rows"))
    )
    silver = (
        warehouse.read(SILVER)
        .groupBy("series_id")
        .agg(
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
            *silver_total_aggregates(),
        )
    )
    count_cols = ["bronze_rows", "silver_rows"]
    return (
        series.join(bronze, "series_id", "left")
        .join(silver, "series_id", "left")
        .select("series_id", *count_cols, "first_date", "last_date", "silver_sum")
        .fillna(0, count_cols)
    )


def log_stage_runs(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the refine stage twice and return each log entry with the log's row count at the time."""
    warehouse = sandbox(spark, folder, CATALOG, BRONZE, SILVER, RUN_LOG)

    def run_attempt(attempt: int) -> DataFrame:
        run_name = f"refine_{uuid4().hex}"
        run_stage(warehouse, "refine", lambda: refine(warehouse, now), run_name)
        return read_run_log(warehouse, run_name).select(
            lit(attempt).alias("attempt"),
            *("run_id", "workflow_name", "status", "rows_read", "rows_written"),
            warehouse.read(RUN_LOG).agg(count("*")).scalar().alias("log_rows"),
        )

    return run_attempt(1).unionByName(run_attempt(2))


def checkpointed_extract(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME, flow: str = SILVER_FLOW
) -> DataFrame:
    """Return the bronze rows ingested after a flow's watermark, along with the new watermark."""
    warehouse = sandbox(spark, folder, BRONZE, CHECKPOINTS)
    rows = extract(warehouse, now, flow).select(
        "series_id", "ref_date", "value_raw", "ingested_at"
    )
    return rows.withColumn(
        "new_mark", lit(read_watermark(warehouse, flow)).cast("string")
    )


def advance_ingest_marks(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Ingest responses, advance each active series' watermark and return the checkpoints."""
    warehouse = sandbox(spark, folder, CATALOG, BRONZE, CHECKPOINTS)
    responses = read_landed_responses(spark, folder)
    ingest(warehouse, responses, now)
    advance_watermarks(warehouse, responses, now)
    return warehouse.read(CHECKPOINTS)


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize run statuses, row counts and median duration by stage and local date."""
    return summarize_runs_by_day(read_snapshot(spark, folder, RUN_LOG))


def _run_and_report(
    warehouse: Warehouse, responses: DataFrame, now: datetime, lookback_days: int
) -> DataFrame:
    existing_events = warehouse.read(EVENTS)
    run_daily(warehouse, responses, now, lookback_days)
    new_events = (
        get_added_events(warehouse, existing_events, now)
        .groupBy("ref_date")
        .agg(concat_event_types().alias("new_events"))
    )
    return (
        read_mart_with_totals(warehouse)
        .join(new_events, "ref_date", "left")
        .fillna({"new_events": ""})
    )
