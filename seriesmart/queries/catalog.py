"""Queries that maintain the series catalog."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from seriesmart.functions.dates import DateRange
from seriesmart.operators.catalog import (
    get_active_series,
    get_fetchable_series,
    parse_entries,
    get_requested_changes,
)
from seriesmart.operators.requests import single_window, with_url
from seriesmart.operators.screening import filter_accepted
from seriesmart.plans.catalog import update_catalog_series, delete_series, register
from seriesmart.queries.fetching import PLANNING_TIME
from seriesmart.queries.shared import RUN_TIME, sandbox
from seriesmart.schemas import BRONZE, CATALOG, EVENTS, EXPORTS, SILVER
from seriesmart.settings import SHORT_LOOKBACK_DAYS
from seriesmart.sources.snapshot import read_snapshot


def list_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """List the series a run will request, sorted by id. Check this first if a series is missing."""
    return get_active_series(read_snapshot(spark, folder, CATALOG)).orderBy("series_id")


def normalize_catalog_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one normalized row per valid catalog export entry, regardless of JSON layout."""
    valid_df = filter_accepted(parse_entries(read_snapshot(spark, folder, EXPORTS)))
    return valid_df.select(
        "export_id", "entry_pos", "series_id", "series_name", "source_url", "frequency"
    )


def register_series(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Register the new series in the catalog exports, and return the updated catalog."""
    warehouse = sandbox(spark, folder, CATALOG)
    register(warehouse, read_snapshot(spark, folder, EXPORTS), now)
    return warehouse.read(CATALOG)


def update_series(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    planned_at: datetime = PLANNING_TIME,
) -> DataFrame:
    """Apply exported active flags and corrections; return the catalog with the next daily URLs."""
    warehouse = sandbox(spark, folder, CATALOG)
    update_catalog_series(
        warehouse, get_requested_changes(read_snapshot(spark, folder, EXPORTS)), now
    )
    window = DateRange.lookback(planned_at, SHORT_LOOKBACK_DAYS)
    requests_df = with_url(
        single_window(get_fetchable_series(warehouse.read(CATALOG)), window)
    )
    urls_df = requests_df.select("series_id", col("url").alias("next_url"))
    return warehouse.read(CATALOG).join(urls_df, "series_id", "left")


def delete_series_cascade(
    spark: SparkSession, folder: str, series_df: DataFrame | None = None
) -> DataFrame:
    """Delete the given series, by default the inactive ones, and count rows before and after."""
    specs = (CATALOG, BRONZE, SILVER, EVENTS)
    warehouse = sandbox(spark, folder, *specs)
    before_dfs = {spec: warehouse.read(spec) for spec in specs}
    warehouse.table(EVENTS).create()
    delete_series(
        warehouse,
        before_dfs[CATALOG].filter(~col("active")) if series_df is None else series_df,
    )

    tagged_dfs = (
        df.select(
            lit(spec.name).alias("table_name"), "series_id", lit(phase).alias("when")
        )
        for spec in specs
        for df, phase in ((before_dfs[spec], "before"), (warehouse.read(spec), "after"))
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "series_id")
        .agg(
            *(
                count_if(col("when") == phase).alias(f"rows_{phase}")
                for phase in ("before", "after")
            )
        )
    )
