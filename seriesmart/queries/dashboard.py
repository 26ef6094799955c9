"""Queries that supply the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from seriesmart.operators import mart
from seriesmart.operators.events import get_latest_events
from seriesmart.operators.summaries import summarize_events_by_month
from seriesmart.schemas import EVENTS, SILVER
from seriesmart.sources.snapshot import read_snapshot


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently created events."""
    return get_latest_events(read_snapshot(spark, folder, EVENTS))


def recent_mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest mart rows, computed from the current silver table."""
    return mart.rank_top_rows(
        mart.build_mart_rows(read_snapshot(spark, folder, SILVER)), desc("ref_date")
    )


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPI cards: latest policy rate, 12-month inflation and exchange rate, with dates."""
    return mart.cards(read_snapshot(spark, folder, SILVER))


def dashboard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart measure by date, forward-filled over short gaps, with event markers."""
    silver_df = read_snapshot(spark, folder, SILVER)
    return mart.build_chart_lines(silver_df, read_snapshot(spark, folder, EVENTS))


def monthly_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by month and type, with the largest absolute percent change in their details."""
    return summarize_events_by_month(read_snapshot(spark, folder, EVENTS))
