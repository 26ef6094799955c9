"""The ingest stage: load landed API responses or the observation feed into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from seriesmart.functions.dates import DateRange
from seriesmart.operators.catalog import get_active_series, filter_by_series
from seriesmart.operators.constraints import BatchSummary, validate_batch
from seriesmart.operators.feed import (
    get_incomplete_arrivals,
    is_complete,
    deduplicate_arrivals,
)
from seriesmart.operators.merge import apply_defaults
from seriesmart.operators.responses import deduplicate_elements, parse_elements
from seriesmart.operators.screening import filter_accepted, keep_where, filter_rejected
from seriesmart.plans.run_log import StageCounts
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    REJECTED_ARRIVALS,
    REJECTED_ELEMENTS,
    RESPONSES,
)
from seriesmart.session import cached, run_concurrently
from seriesmart.sources.warehouse import Warehouse


def ingest(
    warehouse: Warehouse,
    answers: DataFrame,
    now: datetime,
    window: DateRange | None = None,
) -> StageCounts:
    """Parse the responses for active series and upsert the latest observation per series and date.

    Observations outside ``window`` are skipped, and invalid bodies and elements are quarantined.
    Parsed rows are cached so the JSON is parsed only once for both writes.
    """
    quarantine = warehouse.table(REJECTED_ELEMENTS)
    elements = parse_active_elements(warehouse, answers)
    if window is not None:
        elements = keep_where(elements, window.holds() | isnotnull("reason"))
    with cached(deduplicate_elements(elements)) as rows:
        metrics = {"read": col("elements"), "refused": isnotnull("reason")}
        summary = validate_batch(apply_defaults(rows, BRONZE, now), BRONZE, **metrics)
        run_concurrently(
            warehouse.spark,
            lambda: upsert_bronze(
                warehouse, filter_accepted(rows), now, checked=summary
            ),
            lambda: quarantine.insert_missing(filter_rejected(rows), cache=False),
        )
    return StageCounts(
        summary.tallies["read"], summary.rows, summary.tallies["refused"]
    )


def ingest_feed(warehouse: Warehouse, feed: DataFrame, now: datetime) -> StageCounts:
    """Upsert feed observations as if applied in arrival order, and quarantine incomplete ones."""
    (rows_read, rows_rejected), rows_written, _ = run_concurrently(
        warehouse.spark,
        feed.agg(count("*"), count_if(~is_complete())).first,
        lambda: upsert_bronze(warehouse, deduplicate_arrivals(feed), now),
        lambda: warehouse.table(REJECTED_ARRIVALS).insert_missing(
            get_incomplete_arrivals(feed)
        ),
    )
    return StageCounts(rows_read, rows_written, rows_rejected)


def upsert_bronze(
    warehouse: Warehouse,
    observations: DataFrame,
    now: datetime,
    cache: bool = True,
    checked: BatchSummary | None = None,
) -> int:
    """Upsert raw values by series and date, timestamped ``now``. Existing rows keep ``source``."""
    rows = apply_defaults(observations, BRONZE, now)
    return warehouse.table(BRONZE).upsert(rows, ["source"], cache, checked)


def parse_active_elements(warehouse: Warehouse, answers: DataFrame) -> DataFrame:
    """Parse the responses for active catalog series into elements."""
    active_responses = filter_by_series(
        answers, get_active_series(warehouse.read(CATALOG))
    )
    return parse_elements(active_responses.select("series_id", *RESPONSES.columns))
