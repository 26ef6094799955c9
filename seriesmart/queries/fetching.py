"""Queries that plan API requests, fetch series data and parse the responses."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmart.functions.dates import DateRange
from seriesmart.operators.audits import gaps
from seriesmart.operators.catalog import get_fetchable_series
from seriesmart.operators.requests import (
    build_catchup_windows,
    build_gap_windows,
    single_window,
    with_url,
    yearly_windows,
)
from seriesmart.operators.responses import parse_elements, get_request_outcomes
from seriesmart.operators.screening import filter_accepted, filter_rejected
from seriesmart.plans.runs import PipelineRun
from seriesmart.queries.shared import RUN_TIME, read_landed_responses, sandbox
from seriesmart.schemas import (
    CATALOG,
    CHECKPOINTS,
    REJECTED_ELEMENTS,
    REQUESTS,
    RESPONSES,
    SILVER,
)
from seriesmart.settings import HISTORY_START, LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.transports import Transport, recorded_transport

# The evening before the default run: already 1 July in UTC, but still 30 June in local time.
PLANNING_TIME = datetime(2025, 7, 1, 1, 0, tzinfo=UTC)


def plan_daily_requests(
    spark: SparkSession,
    folder: str,
    now: datetime = PLANNING_TIME,
    lookback_days: int = SHORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Build a request URL and a lookback window ending on the local date per fetchable series."""
    series = get_fetchable_series(read_snapshot(spark, folder, CATALOG))
    requests = single_window(series, DateRange.lookback(now, lookback_days))
    return with_url(requests).drop("source_url")


def plan_backfill_requests(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    start: date = HISTORY_START,
) -> DataFrame:
    """Build one backfill request per fetchable series and calendar year since ``start``."""
    series = get_fetchable_series(read_snapshot(spark, folder, CATALOG))
    requests = with_url(yearly_windows(series, DateRange.since(start, now)))
    return requests.select("series_id", "window_start", "window_end", "url")


def plan_catchup_requests(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the date range to refetch for each series after an outage, based on its checkpoint."""
    series = get_fetchable_series(read_snapshot(spark, folder, CATALOG)).select(
        "series_id"
    )
    checkpoints = read_snapshot(spark, folder, CHECKPOINTS)
    return build_catchup_windows(
        series, checkpoints, DateRange.since(HISTORY_START, now)
    )


def plan_gap_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one refetch request per fetchable series and year that has gaps in silver."""
    catalog = read_snapshot(spark, folder, CATALOG)
    silver_gaps = gaps(read_snapshot(spark, folder, SILVER), catalog)
    return with_url(
        build_gap_windows(get_fetchable_series(catalog), silver_gaps)
    ).select("series_id", "window_start", "window_end", "missing_periods", "url")


def fetch_series(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch and land a year of data per active series, replaying recorded responses by default."""
    transport = transport or recorded_transport(
        read_snapshot(spark, folder, REQUESTS), read_snapshot(spark, folder, RESPONSES)
    )
    warehouse = sandbox(spark, folder, CATALOG)
    run = PipelineRun("fetch", warehouse, now, DateRange.lookback(now, LOOKBACK_DAYS))
    return run.answers(transport).select("series_id", "url", "http_status", "body")


def match_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Join each request to its response and classify the outcome.

    The outcome is ``ok``, ``failed``, ``malformed``, ``empty`` or ``unanswered``.
    """
    requests = read_snapshot(spark, folder, REQUESTS)
    return get_request_outcomes(requests, read_snapshot(spark, folder, RESPONSES))


def explode_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Explode landed responses into one bronze-style row per valid element, with lineage."""
    in_window = col("ref_date").between(col("window_start"), col("window_end"))
    return filter_accepted(parse_elements(read_landed_responses(spark, folder))).select(
        "response_id",
        "element_pos",
        "series_id",
        "ref_date",
        "value_raw",
        "payload_json",
        in_window.alias("in_window"),
    )


def quarantine_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid response bodies and elements and return them with the rejection reason."""
    quarantine = sandbox(spark, folder).table(REJECTED_ELEMENTS)
    quarantine.insert_missing(
        filter_rejected(parse_elements(read_snapshot(spark, folder, RESPONSES)))
    )
    return quarantine.read().drop("original_json")
