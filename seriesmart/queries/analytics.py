"""Statistics and models over all series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmart.analytics import smoothing, statistics
from seriesmart.analytics.breaks import detect_structural_breaks
from seriesmart.analytics.forecast import backtest
from seriesmart.analytics.profiles import cluster_profiles, build_seasonal_profiles
from seriesmart.analytics.reissues import find_reissue_groups, splice
from seriesmart.analytics.seasons import seasonally_adjust
from seriesmart.analytics.spike_risk import spike_risk
from seriesmart.operators.catalog import with_frequency
from seriesmart.queries.shared import read_points
from seriesmart.schemas import CATALOG, FEED, SILVER
from seriesmart.settings import MONTHLY_RATE_UNIT, QUOTE_UNIT
from seriesmart.sources.snapshot import read_snapshot

TRAIN_BEFORE = date(2025, 1, 1)


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of absolute percent change per unit, to tune the spike threshold."""
    return statistics.compute_change_percentiles(read_snapshot(spark, folder, SILVER))


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag from reference date to first arrival, to tune lookback."""
    feed_df = read_snapshot(spark, folder, FEED)
    return statistics.compute_lag_percentiles(
        feed_df, read_snapshot(spark, folder, CATALOG)
    )


def approx_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the feed's distinct series and observation counts per day, per month and overall."""
    return statistics.estimate_distinct_counts(read_snapshot(spark, folder, FEED))


def detect_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return values at least 3 standard deviations from the mean of a series' previous 20 rows."""
    return statistics.find_zscore_outliers(read_points(spark, folder))


def correlate_with_exchange_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each series' percent changes with those of the exchange rate."""
    return statistics.compute_benchmark_correlations(read_points(spark, folder))


def smooth_exponentially(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing to the full history of each series."""
    return smoothing.with_exponential_smoothing(read_points(spark, folder))


def extract_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the long-run trend of each monthly series."""
    catalog_df = read_snapshot(spark, folder, CATALOG)
    return smoothing.with_trend(
        with_frequency(read_points(spark, folder), catalog_df, "monthly")
    )


def group_reissued_series(spark: SparkSession, folder: str) -> DataFrame:
    """Group series that are the same indicator under different ids, for merging or retirement."""
    return find_reissue_groups(read_points(spark, folder))


def splice_reissued_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build one continuous history for each indicator that was published under several ids."""
    return splice(read_points(spark, folder))


def forecast_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest forecasts for each monthly series, holding out its six latest observations."""
    return backtest(read_points(spark, folder), read_snapshot(spark, folder, CATALOG))


def predict_spike_risk(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on quotes before ``train_before`` and predict the spike probability of the rest."""
    return spike_risk(read_points(spark, folder, QUOTE_UNIT), train_before)


def cluster_seasonal_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the monthly percent series by the shape of their seasonal profile."""
    return cluster_profiles(
        build_seasonal_profiles(read_points(spark, folder, MONTHLY_RATE_UNIT))
    )


def find_structural_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find persistent shifts in each series' level or volatility, not spikes or seasonality."""
    return detect_structural_breaks(
        read_points(spark, folder), read_snapshot(spark, folder, CATALOG)
    )


def adjust_for_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Remove seasonal and working-day effects from monthly and quarterly series."""
    return seasonally_adjust(
        read_points(spark, folder), read_snapshot(spark, folder, CATALOG)
    )
