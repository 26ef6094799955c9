"""Forecasting of monthly series, backtested on a holdout of their latest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    last,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from seriesmart.analytics.seasons import (
    decompose,
    with_model_scale,
    with_series_metadata,
)
from seriesmart.functions.robust import clamp
from seriesmart.operators.timeseries import series_window

# Window sizes, in rows, of the trailing moving averages used as candidate levels.
SMOOTHING_SPANS = (1, 3, 6, 12, 36)

# Each candidate's weight is (best MSE / candidate MSE) raised to this power.
ERROR_WEIGHT_EXPONENT = 4

# Clamp log-scale forecasts to roughly the range of stored values to prevent overflow.
_MAX_LOG_VALUE = 30.0


def backtest(
    silver: DataFrame, catalog: DataFrame, horizon: int = 6, min_rows: int = 48
) -> DataFrame:
    """Hold out and forecast the last ``horizon`` rows of monthly series with at least ``min_rows``.

    The forecast combines drift, seasonal and calendar effects, and level. The level's lookback is
    learned from each series' own history: a random walk favours a short window and a noisy series
    a long one. ``naive`` is the last value before the holdout, included as a baseline.
    """
    window = series_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = count("*").over(full_window)
    # Set holdout values to null before any modelling step to prevent data leakage.
    masked = (
        with_series_metadata(silver, catalog)
        .filter(col("frequency") == "monthly")
        .withColumns(
            {"length": length, "horizon": row_number().over(window) - length + horizon}
        )
        .filter(col("length") >= min_rows)
        .withColumnRenamed("value_num", "actual")
        .withColumn("value_num", when(col("horizon") < 1, col("actual")))
        .withColumn("naive", last("value_num", ignorenulls=True).over(full_window))
    )
    y_pred = col("level") + col("drift") + col("seasonal") + col("calendar")
    forecast = when(col("in_logs"), exp(clamp(y_pred, lit(_MAX_LOG_VALUE)))).otherwise(
        y_pred
    )
    return (
        _with_level(decompose(with_model_scale(masked)), horizon)
        .filter(col("horizon") >= 1)
        .select(
            "series_id",
            "ref_date",
            col("horizon").cast("int"),
            "actual",
            "naive",
            forecast.alias("forecast"),
        )
    )


def _with_level(components: DataFrame, horizon: int) -> DataFrame:
    """Add ``level``: the mean of the latest moving averages, weighted by past forecast accuracy."""
    window = series_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remainder = col("rest")
    rolling_cols = {"ahead": avg(remainder).over(window.rowsBetween(1, horizon))}
    summary_cols = {}
    for span in SMOOTHING_SPANS:
        moving_avg = avg(remainder).over(
            window.rowsBetween(1 - span, Window.currentRow)
        )
        rolling_cols[f"mean_{span}"] = when(remainder.isNotNull(), moving_avg)
        error = col(f"mean_{span}") - col("ahead")
        summary_cols[f"error_{span}"] = (
            zeroifnull(avg(error * error).over(full_window)) + 1e-18
        )
        summary_cols[f"last_{span}"] = last(f"mean_{span}", ignorenulls=True).over(
            full_window
        )

    min_mse = least(*(f"error_{span}" for span in SMOOTHING_SPANS))
    weights = {
        span: F.pow(min_mse / col(f"error_{span}"), ERROR_WEIGHT_EXPONENT)
        for span in SMOOTHING_SPANS
    }
    weighted_sum = sum(weight * col(f"last_{span}") for span, weight in weights.items())
    level = weighted_sum / sum(weights.values())
    return (
        components.withColumns(rolling_cols)
        .withColumns(summary_cols)
        .withColumn("level", level)
    )
