"""Watermark-based incremental extraction and per-series watermark updates."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, lit

from seriesmart.functions.dates import DateRange, parse_iso_date, utc_day, utc_midnight
from seriesmart.operators.catalog import get_active_series, filter_by_series
from seriesmart.operators.merge import apply_defaults
from seriesmart.operators.requests import compute_advanced_watermarks
from seriesmart.operators.responses import with_element_count
from seriesmart.operators.screening import keep_where
from seriesmart.schemas import BRONZE, CATALOG, CHECKPOINTS, TableSpec
from seriesmart.settings import HISTORY_START
from seriesmart.sources.warehouse import Warehouse

SILVER_FLOW = "silver.upsert"


def build_extract_spec(flow: str) -> TableSpec:
    """Build the spec for a flow's extract table, keyed so refetched rows are extracted again."""
    return replace(
        BRONZE, layer="extracts", name=flow, key=(*BRONZE.key, "ingested_at")
    )


def read_watermark(warehouse: Warehouse, flow: str) -> str | None:
    """Return a flow's last processed UTC day as yyyy-MM-dd, or None if no valid date is stored."""
    watermark = col("checkpoint_val")
    is_valid_checkpoint = (col("checkpoint_key") == flow) & parse_iso_date(
        watermark
    ).isNotNull()
    row = (
        warehouse.read(CHECKPOINTS)
        .filter(is_valid_checkpoint)
        .select(watermark)
        .first()
    )
    return row[0] if row else None


def extract(warehouse: Warehouse, now: datetime, flow: str = SILVER_FLOW) -> DataFrame:
    """Write and return the bronze rows ingested after the flow's watermark, then advance it.

    Without a valid watermark, all rows are extracted. Retries are idempotent: rows written by an
    attempt that failed before advancing the watermark are not written again.
    """
    is_new = lit(True)
    if watermark := read_watermark(warehouse, flow):
        # Compare the raw timestamp, not its date, so the filter is pushed down to the Parquet scan.
        is_new = col("ingested_at") >= utc_midnight(
            date_add(lit(watermark).cast("date"), 1)
        )
    table = warehouse.table(build_extract_spec(flow))
    table.insert_missing(warehouse.read(BRONZE).filter(is_new), cache=False)

    extracted = table.read().filter(is_new)
    new_watermark = extracted.groupBy(lit(flow).alias("checkpoint_key")).agg(
        utc_day(F.max("ingested_at")).cast("string").alias("checkpoint_val")
    )
    warehouse.table(CHECKPOINTS).upsert(apply_defaults(new_watermark, CHECKPOINTS, now))
    return extracted


def advance_watermarks(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> int:
    """Advance each series' watermark over its successfully fetched windows.

    Call this after ingesting ``responses``. Ingest skips inactive and unregistered series, so their
    watermarks are left unchanged. Return the number of watermarks advanced.
    """
    ingested = filter_by_series(responses, get_active_series(warehouse.read(CATALOG)))
    valid_responses = keep_where(
        with_element_count(ingested), isnotnull("element_count")
    )
    watermarks = compute_advanced_watermarks(
        valid_responses,
        warehouse.read(CHECKPOINTS),
        DateRange.since(HISTORY_START, now),
    )
    return warehouse.table(CHECKPOINTS).upsert(
        apply_defaults(watermarks, CHECKPOINTS, now)
    )
