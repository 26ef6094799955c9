"""End-to-end pipeline runs: daily load, backfill, onboarding of new series, and catch-up.

A run is identified by its kind, run time and window. Restarting it with the same arguments
resumes from the first incomplete stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from seriesmart.functions.dates import DateRange
from seriesmart.functions.numbers import NumberParser, read_comma_number
from seriesmart.operators.catalog import (
    get_active_series,
    get_fetchable_series,
    filter_by_series,
)
from seriesmart.operators.merge import apply_defaults
from seriesmart.operators.requests import (
    build_catchup_windows,
    split_requests_by_year,
    ingest_checkpoint_key,
    single_window,
    yearly_windows,
)
from seriesmart.operators.responses import HTTP_OK, with_element_count
from seriesmart.plans.checkpoints import advance_watermarks
from seriesmart.plans.fetch import fetch
from seriesmart.plans.gold import alert_on_mart, rebuild_mart
from seriesmart.plans.ingest import ingest
from seriesmart.plans.refine import refine
from seriesmart.plans.run_log import Stage, StageCounts, run_stages
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    CHECKPOINTS,
    EVENTS,
    FAILED_REQUESTS,
    ONBOARDED_SERIES,
    SILVER,
    TOTAL_DECIMAL,
)
from seriesmart.settings import HISTORY_START, LOOKBACK_DAYS
from seriesmart.sources.transports import Transport
from seriesmart.sources.warehouse import Warehouse

# Either API responses that are already landed, or a transport to fetch them with.
ResponseSource = DataFrame | Transport


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run from the API to the mart, for all series or only for ``series``.

    Makes one request per series, or with ``by_year`` one per series and calendar year.
    """

    kind: str
    warehouse: Warehouse
    now: datetime
    window: DateRange
    read_number: NumberParser = read_comma_number
    by_year: bool = False
    series: DataFrame | None = None

    @property
    def name(self) -> str:
        """The name under which the run is logged and its responses are landed."""
        run_time = self.now.astimezone(UTC)
        return f"{self.kind}_{run_time:%Y%m%dT%H%M%SZ}_from_{self.window.start:%Y%m%d}"

    def answers(self, source: ResponseSource) -> DataFrame:
        """Return the run's responses, fetching and landing them if ``source`` is a transport."""
        if isinstance(source, DataFrame):
            return filter_by_series(source, self.series)
        series_df = get_fetchable_series(
            filter_by_series(self.warehouse.read(CATALOG), self.series)
        )
        requests_df = (yearly_windows if self.by_year else single_window)(
            series_df, self.window
        )
        return fetch(self.warehouse, requests_df, source, self.now, self.name)

    def stages(self, source: ResponseSource, alerts: bool = False) -> dict[str, Stage]:
        """Build the ingest, refine, mart and optional alert stages. Only ingest uses the window."""
        warehouse, now = self.warehouse, self.now
        load_stages = {
            "ingest": lambda: self._ingest(source),
            "refine": lambda: refine(warehouse, now, self.read_number, self.series),
            "mart": lambda: rebuild_mart(warehouse, now),
        }
        return (
            load_stages | {"alerts": lambda: alert_on_mart(warehouse, now)}
            if alerts
            else load_stages
        )

    def _ingest(self, source: ResponseSource) -> StageCounts:
        """Ingest, counting this run's failed requests as rejected rows so an outage logs WARN."""
        counts = ingest(self.warehouse, self.answers(source), self.now, self.window)
        failed_requests = self.warehouse.table(FAILED_REQUESTS)
        if not failed_requests.exists():
            return counts
        failed_count = (
            failed_requests.read().filter(col("requested_at") == self.now).count()
        )
        rows_read, rows_written, rows_rejected = counts
        return StageCounts(
            rows_read + failed_count, rows_written, rows_rejected + failed_count
        )


def run_daily(
    warehouse: Warehouse,
    source: ResponseSource,
    now: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    read_number: NumberParser = read_comma_number,
    by_year: bool = False,
) -> None:
    """Ingest the last ``lookback_days`` days, refine, rebuild the mart and raise alerts."""
    window = DateRange.lookback(now, lookback_days)
    run = PipelineRun("daily", warehouse, now, window, read_number, by_year)
    run_stages(warehouse, run.name, run.stages(source, alerts=True))


def run_backfill(
    warehouse: Warehouse,
    source: ResponseSource,
    now: datetime,
    start: date = HISTORY_START,
    read_number: NumberParser = read_comma_number,
) -> None:
    """Load all history since ``start`` and rebuild the mart, without raising alerts."""
    run = PipelineRun(
        "backfill",
        warehouse,
        now,
        DateRange.since(start, now),
        read_number,
        by_year=True,
    )
    warehouse.table(EVENTS).create()
    run_stages(warehouse, run.name, run.stages(source))


def run_onboarding(
    warehouse: Warehouse,
    source: ResponseSource,
    now: datetime,
    start: date = HISTORY_START,
    read_number: NumberParser = read_comma_number,
) -> DataFrame:
    """Backfill only the active series that have no bronze rows, and return their ids.

    The ids are persisted first, because a restart after ingestion could no longer identify them.
    """
    onboarded = warehouse.table(ONBOARDED_SERIES)
    loaded_ids_df = warehouse.read(BRONZE).select("series_id").distinct()
    new_series_df = get_active_series(warehouse.read(CATALOG)).join(
        loaded_ids_df, "series_id", "left_anti"
    )
    onboarded.insert_missing(apply_defaults(new_series_df, ONBOARDED_SERIES, now))
    series_df = onboarded.read().filter(col("onboarded_at") == now).select("series_id")

    window = DateRange.since(start, now)
    run = PipelineRun(
        "onboarding",
        warehouse,
        now,
        window,
        read_number,
        by_year=True,
        series=series_df,
    )
    run_stages(warehouse, run.name, run.stages(source))
    return series_df


def run_catchup(
    warehouse: Warehouse,
    transport: Transport,
    now: datetime,
    read_number: NumberParser = read_comma_number,
) -> DataFrame:
    """Load each series from its checkpoint after an outage, raise alerts and advance watermarks.

    Requests are split by calendar year. Returns the landed responses.
    """
    run = PipelineRun(
        "catchup", warehouse, now, DateRange.since(HISTORY_START, now), read_number
    )
    series_df = get_fetchable_series(warehouse.read(CATALOG))
    requests_df = split_requests_by_year(
        build_catchup_windows(series_df, warehouse.read(CHECKPOINTS), run.window)
    )
    responses_df = fetch(warehouse, requests_df, transport, now, run.name)
    run_stages(warehouse, run.name, run.stages(responses_df, alerts=True))
    advance_watermarks(warehouse, responses_df, now)
    return responses_df


def build_catchup_report(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Report request counts, row counts per layer and the watermark for each requested series."""
    report_df = (
        with_element_count(responses_df)
        .groupBy("series_id")
        .agg(
            count("*").alias("calls"),
            count_if(~col("http_status").eqNullSafe(HTTP_OK)).alias("failed_calls"),
            zeroifnull(F.sum("element_count")).alias("fetched_rows"),
        )
    )
    specs_by_count_column = {
        "bronze_rows": BRONZE,
        "silver_rows": SILVER,
        "event_rows": EVENTS,
    }
    output_columns = [*report_df.columns, *specs_by_count_column, "silver_sum", "mark"]
    for count_column, spec in specs_by_count_column.items():
        extra_aggs = (
            [F.sum("value_num").cast(TOTAL_DECIMAL).alias("silver_sum")]
            if spec is SILVER
            else []
        )
        totals_df = (
            warehouse.read(spec)
            .groupBy("series_id")
            .agg(count("*").alias(count_column), *extra_aggs)
        )
        report_df = report_df.join(totals_df, "series_id", "left").fillna(
            0, [count_column]
        )
    watermarks_df = warehouse.read(CHECKPOINTS).withColumnRenamed(
        "checkpoint_val", "mark"
    )
    joined_df = report_df.join(
        watermarks_df, col("checkpoint_key") == ingest_checkpoint_key(), "left"
    )
    return joined_df.select(*output_columns)
