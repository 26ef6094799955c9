"""Detection of spikes, level changes and moving-average crossovers.

The first two detectors take lagged rows, which have ``value_num`` and ``previous_value``. Use
``with_previous`` to check the full history, or ``latest_with_previous`` for only the latest row.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lead,
    lit,
    row_number,
    signum,
    struct,
    to_json,
    when,
)

from seriesmart import settings
from seriesmart.functions.changes import (
    is_spike,
    rounded_percent_change,
    spike_direction,
)
from seriesmart.operators.catalog import filter_by_unit
from seriesmart.operators.mart import rank_top_rows, unpivot_series
from seriesmart.operators.timeseries import (
    series_window,
    latest_with_previous,
    select_points,
    with_previous,
    with_trailing_sums,
)
from seriesmart.schemas import VALUE_DECIMAL
from seriesmart.settings import PREVIEW_ROWS, SPIKE_THRESHOLD

EVENT_COLUMNS = (
    "ref_date",
    "series_id",
    "event_type",
    "event_value",
    "zscore",
    "details",
)


def detect_change_events(
    lagged_df: DataFrame,
    is_policy_rate: Column,
    threshold: Decimal | float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Return the rows that trigger an event, with the event columns added.

    Any change in a policy rate is a POLICY_CHANGE. For other series, a change of ``threshold``
    percent or more is a spike, and its ``zscore`` column holds the percent change.
    """
    current = col("value_num")
    previous = col("previous_value")
    has_spike = is_spike(current, previous, threshold)
    levels = struct(previous.alias("previous"), current.alias("current"))

    def when_policy_rate(policy_expr: Column, default_expr: Column) -> Column:
        return when(is_policy_rate, policy_expr).otherwise(default_expr)

    event_columns = {
        "event_type": when_policy_rate(
            lit("POLICY_CHANGE"), spike_direction(current, previous)
        ),
        "event_value": current,
        "zscore": when_policy_rate(
            lit(None), col("pct_change").try_cast(VALUE_DECIMAL)
        ),
        "details": when_policy_rate(to_json(levels), to_json(struct("pct_change"))),
    }
    return (
        lagged_df.filter(when_policy_rate(current != previous, has_spike))
        .withColumn("pct_change", rounded_percent_change(current, previous))
        .withColumns(event_columns)
        .drop("pct_change")
    )


def spikes(
    lagged_df: DataFrame, threshold: Decimal | float = SPIKE_THRESHOLD
) -> DataFrame:
    """Detect SPIKE_UP and SPIKE_DOWN events. A change from zero is never a spike."""
    return detect_change_events(lagged_df, lit(False), threshold)


def level_changes(lagged_df: DataFrame) -> DataFrame:
    """Return a POLICY_CHANGE event for each row whose value differs from the previous one."""
    return detect_change_events(lagged_df, lit(True))


def detect_crossovers(
    df: DataFrame, short: int = 5, long: int = 20, newest_only: bool = False
) -> DataFrame:
    """Return CROSS_MM events, with ``direction``, where the short moving average crosses the long.

    Only full windows count, and rows where the averages are equal are skipped. Averages are
    compared as cross-multiplied sums, which is exact. ``newest_only`` checks only the latest row
    of each series.
    """
    window = series_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    diff_sign = signum(col("short_sum") * long - col("long_sum") * short)
    crossovers_df = (
        with_trailing_sums(df, {"short_sum": short, "long_sum": long})
        .withColumn("side", when(row_number().over(window) >= long, diff_sign))
        .withColumn(
            "direction", when(col("side") > 0, "up").when(col("side") < 0, "down")
        )
        .withColumn(
            "former", last("direction", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "tested", lead("ref_date").over(window).isNull() | lit(not newest_only)
        )
        .filter(col("tested") & (col("direction") != col("former")))
    )
    event_columns = {
        "event_type": lit("CROSS_MM"),
        "event_value": col("value_num"),
        "zscore": lit(None).cast(VALUE_DECIMAL),
        "details": to_json(struct("direction")),
    }
    return crossovers_df.select(*df.columns, "direction").withColumns(event_columns)


def detect_mart_alerts(
    mart: DataFrame,
    lag_fn: Callable[[DataFrame], DataFrame] = latest_with_previous,
    threshold: Decimal | float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Detect exchange-rate spikes and policy-rate changes in the mart, skipping null values."""
    monitored_ids = (settings.EXCHANGE_RATE, settings.POLICY_RATE)
    long_df = unpivot_series(
        mart,
        {series_id: settings.SERIES_COLUMNS[series_id] for series_id in monitored_ids},
    )
    is_policy_rate = col("series_id") == settings.POLICY_RATE
    events_df = detect_change_events(lag_fn(long_df), is_policy_rate, threshold).select(
        *EVENT_COLUMNS
    )
    # This filter removes no rows, but Spark pushes it down to the other side of downstream joins.
    return events_df.filter(col("series_id").isin(*monitored_ids))


def detect_catalog_alerts(
    lagged_df: DataFrame,
    catalog: DataFrame,
    threshold: Decimal | float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Detect change events for active series, treating every yearly rate as a policy rate."""
    is_policy_rate = (
        col("unit").eqNullSafe(settings.YEARLY_RATE_UNIT).alias("is_policy_rate")
    )
    active_df = lagged_df.join(
        catalog.filter("active").select("series_id", is_policy_rate), "series_id"
    )
    return detect_change_events(active_df, col("is_policy_rate"), threshold).drop(
        "is_policy_rate"
    )


def detect_historical_events(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Detect all level changes in yearly rates, and all spikes and crossovers in quotes."""
    rates_df = filter_by_unit(select_points(silver), catalog, settings.YEARLY_RATE_UNIT)
    quotes_df = filter_by_unit(select_points(silver), catalog, settings.QUOTE_UNIT)
    return (
        level_changes(with_previous(rates_df))
        .select(*EVENT_COLUMNS)
        .unionByName(spikes(with_previous(quotes_df)).select(*EVENT_COLUMNS))
        .unionByName(detect_crossovers(quotes_df).select(*EVENT_COLUMNS))
    )


def get_latest_events(events: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the most recently created events.

    Events from the same run share a timestamp, so the event key breaks ties.
    """
    order_by = desc("created_at"), desc("ref_date"), asc("series_id"), asc("event_type")
    return rank_top_rows(
        events.select(*EVENT_COLUMNS, "created_at"), *order_by, count=count
    )
