"""Outliers, correlations and approximate distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    date_format,
    datediff,
    explode,
    expr,
    get,
    lag,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from seriesmart.functions.changes import threshold_margin
from seriesmart.functions.dates import utc_day
from seriesmart.operators.alignment import join_by_date
from seriesmart.operators.catalog import with_frequency
from seriesmart.operators.feed import is_complete
from seriesmart.operators.screening import keep_where
from seriesmart.operators.timeseries import (
    series_window,
    select_points,
    with_pct_change,
    with_previous,
)
from seriesmart.schemas import OBSERVATION_KEY
from seriesmart.settings import EXCHANGE_RATE

MICROS_PER_UNIT = 1_000_000

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Theta sketches with 2^14 entries are exact up to that size, with about 0.8 percent error above it.
SKETCH_BITS = 14


def find_zscore_outliers(
    silver: DataFrame, baseline_rows: int = 20, limit: float = 3.0
) -> DataFrame:
    """Return rows whose absolute z-score against the preceding rows is at least ``limit``.

    Baseline statistics use exact integer offsets from the latest baseline value, so large values
    lose no precision and a constant baseline has a standard deviation of exactly zero.
    """
    window = series_window()
    lag_cols = {
        f"lag_{n}": lag("units", n).over(window) for n in range(1, baseline_rows + 1)
    }
    offset_exprs = [f"double({name} - lag_1)" for name in lag_cols]
    total = col("total")
    sum_of_squares = col("squares")
    mean = total / baseline_rows
    stddev = sqrt((sum_of_squares - total * mean) / (baseline_rows - 1))
    return (
        select_points(silver)
        .withColumn("units", (col("value_num") * MICROS_PER_UNIT).cast("long"))
        .withColumns(lag_cols)
        .withColumn("total", expr(" + ".join(offset_exprs)))
        .withColumn(
            "squares",
            expr(" + ".join(f"{offset} * {offset}" for offset in offset_exprs)),
        )
        .select(
            "series_id",
            "ref_date",
            "value_num",
            ((col("lag_1") + mean) / MICROS_PER_UNIT).alias("baseline_mean"),
            (stddev / MICROS_PER_UNIT).alias("baseline_sd"),
            try_divide(col("units") - col("lag_1") - mean, stddev).alias("zscore"),
        )
        .transform(keep_where, F.abs("zscore") >= limit)
    )


def compute_benchmark_correlations(
    silver: DataFrame,
    benchmark: int = EXCHANGE_RATE,
    min_pairs: int = 30,
    max_change: int = 50,
) -> DataFrame:
    """Compute the Pearson correlation and beta of each series' percent changes to ``benchmark``.

    Changes are paired only if they have the same start and end dates. Changes of more than
    ``max_change`` percent are treated as data errors and excluded.
    """
    current = col("value_num")
    previous = col("previous_value")
    # Divide as decimals so equal ratios give equal doubles and constant changes have zero variance.
    pct_change = try_divide((current - previous) * 100, previous).cast("double")
    changes = with_previous(select_points(silver)).filter(
        threshold_margin(current, previous, max_change) <= 0
    )
    is_benchmark = col("series_id") == benchmark
    benchmark_changes = changes.filter(is_benchmark).select(
        "ref_date", col("previous_date").alias("since"), pct_change.alias("x")
    )
    covariance = covar_pop("x", "y")
    x_variance = var_pop("x")
    y_variance = var_pop("y")
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covariance, sqrt(x_variance * y_variance))
    return (
        join_by_date(changes.filter(~is_benchmark), benchmark_changes, "inner")
        .filter(col("previous_date") == col("since"))
        .withColumn("y", pct_change)
        .groupBy("series_id")
        .agg(
            count("*").alias("pairs"),
            when(both_vary, correlation).alias("correlation"),
            when(both_vary, try_divide(covariance, x_variance)).alias("beta"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def compute_change_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the absolute percent change between rows, per unit."""
    abs_changes = with_pct_change(silver).select(
        "unit", F.abs("pct_change").alias("move_pct")
    )
    return _approx_percentiles_by_group(abs_changes, "unit", "move_pct", percentiles)


def compute_lag_percentiles(
    feed: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of observations' first-arrival lag in days, per frequency.

    Dates before the start of the feed are excluded because their first arrival was not recorded.
    """
    feed_start_date = feed.agg(utc_day(F.min("received_at"))).scalar()
    lags = (
        feed.filter(is_complete() & (col("ref_date") >= feed_start_date))
        .groupBy(*OBSERVATION_KEY)
        .agg(datediff(utc_day(F.min("received_at")), "ref_date").alias("lag_days"))
        .filter(col("lag_days") >= 0)
    )
    return _approx_percentiles_by_group(
        with_frequency(lags, catalog), "frequency", "lag_days", percentiles
    )


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observations per UTC day, month and overall.

    Theta sketches are built once per day and unioned for the monthly and overall estimates. The
    union depends only on the set of keys, not on their order or partitioning.
    """
    daily_sketches = (
        feed.dropna(subset=list(OBSERVATION_KEY))
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("series_id", SKETCH_BITS).alias("series"),
            theta_sketch_agg(xxhash64(*OBSERVATION_KEY), SKETCH_BITS).alias("keys"),
        )
    )
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS)).alias(
            output_col
        )
        for sketch_col, output_col in [
            ("series", "series_estimate"),
            ("keys", "observation_estimate"),
        ]
    ]
    exploded = daily_sketches.withColumn("period", explode(periods))
    return exploded.groupBy("period").agg(F.sum("rows").alias("row_count"), *estimates)


def _approx_percentiles_by_group(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and percentile, using a single quantile sketch per group."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(group_col)
        .agg(
            count(value_col).alias("n"),
            percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select(group_col, "n", posexplode("values").alias("position", value_col))
        .select(
            group_col,
            get(lit(list(percentiles)), "position").alias("percentile"),
            "n",
            value_col,
        )
    )
