"""Time-series queries over the full silver table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmart.layout import MartLayout
from seriesmart.operators import alignment, timeseries
from seriesmart.operators.mart import pivot
from seriesmart.queries.shared import read_points
from seriesmart.schemas import BRONZE, SILVER, TOTAL_DECIMAL
from seriesmart.settings import (
    MONEY_UNIT,
    MONTHLY_RATE_UNIT,
    SERIES_COLUMNS,
    YEARLY_RATE_UNIT,
)
from seriesmart.sources.snapshot import read_snapshot


def pivot_series(
    spark: SparkSession, folder: str, columns: Mapping[int, str] = SERIES_COLUMNS
) -> DataFrame:
    """Pivot silver to one row per observed date. ``columns`` maps series ids to column names."""
    layout = MartLayout({name: series_id for series_id, name in columns.items()})
    return pivot(read_points(spark, folder), layout)


def align_on_spine(
    spark: SparkSession, folder: str, columns: Mapping[int, str] = SERIES_COLUMNS
) -> DataFrame:
    """Align the mapped silver series on bronze's date spine to show how far silver lags."""
    spine = alignment.build_date_spine(read_snapshot(spark, folder, BRONZE))
    silver_df = read_points(spark, folder)
    series_dfs = (
        timeseries.select_series(silver_df, *id_and_name)
        for id_and_name in columns.items()
    )
    return alignment.align_on_spine(spine, series_dfs).orderBy("ref_date")


def rolling_sum_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 12-row rolling sum for each series."""
    return timeseries.with_rolling_sum(read_points(spark, folder))


def change_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation with its previous observation and the percent change."""
    return timeseries.with_pct_change(read_points(spark, folder))


def forward_fill_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill short gaps in each series on the shared date spine, in long format."""
    return alignment.forward_fill_on_spine(read_points(spark, folder))


def latest_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest observation with the previous one and their difference."""
    columns = ("series_id", "series_name", "unit", "ref_date", "value_num")
    latest_df = timeseries.latest_with_previous(
        read_snapshot(spark, folder, SILVER).select(*columns)
    )
    difference = col("value_num") - col("previous_value")
    return latest_df.withColumn("difference", difference.cast(TOTAL_DECIMAL))


def resample_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all series to a monthly grain and add the year-over-year change."""
    return timeseries.with_yoy_change(
        timeseries.aggregate_monthly_bars(read_points(spark, folder))
    )


def compound_12_months(spark: SparkSession, folder: str) -> DataFrame:
    """Compound each monthly rate series over 12 months, alongside the mart's simple sum."""
    rates_df = read_points(spark, folder, MONTHLY_RATE_UNIT)
    return timeseries.compound_monthly_rates(
        timeseries.aggregate_monthly_bars(rates_df)
    )


def convert_at_exchange_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all monetary series to foreign currency at the exchange rate as of each date."""
    amounts_df = read_points(spark, folder, MONEY_UNIT)
    return alignment.convert_currency(amounts_df, read_points(spark, folder))


def real_interest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Deflate each annual interest rate by the latest complete 12-month inflation figure."""
    rates_df = read_points(spark, folder, YEARLY_RATE_UNIT)
    return alignment.compute_real_rates(rates_df, read_points(spark, folder))
