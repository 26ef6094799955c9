"""Test the error bounds of approximate queries and the numerical precision of exact statistics."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from seriesmart.analytics.smoothing import with_exponential_smoothing, with_trend
from seriesmart.analytics.statistics import (
    compute_benchmark_correlations,
    estimate_distinct_counts,
    find_zscore_outliers,
)
from seriesmart.queries import analytics, analytics_sql
from seriesmart.schemas import FEED
from seriesmart.sources.snapshot import read_snapshot
from tests.support import collect_column, connect_duckdb, collect_rows, series

parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["large", "awkward", "empty"]
)


@parametrize_snapshots
@pytest.mark.parametrize(
    ("query", "exact"),
    [
        pytest.param(
            analytics.approx_change_quantiles,
            analytics_sql.ABS_CHANGES_BY_UNIT,
            id="moves",
        ),
        pytest.param(
            analytics.approx_arrival_lag, analytics_sql.LAGS_BY_FREQUENCY, id="lags"
        ),
    ],
)
def test_approx_percentiles_are_within_rank_error_bound(
    spark, snapshots, snapshot, query, exact
):
    snapshot_dir = snapshots[snapshot]
    values_by_group = {
        group: sorted(values)
        for group, values in connect_duckdb(snapshot_dir).sql(exact).fetchall()
    }
    rows = collect_rows(query(spark, snapshot_dir))
    assert [row[:2] for row in rows[::3]] == [
        (group, 50) for group in sorted(values_by_group)
    ]
    for group, percentile, count, estimate in rows:
        values, quantile = values_by_group[group], percentile / 100
        assert count == len(values)
        assert (
            bisect_left(values, estimate * (1 - 1e-12))
            <= (quantile + 0.002) * count + 1
        )
        assert (
            bisect_right(values, estimate * (1 + 1e-12))
            >= (quantile - 0.002) * count - 1
        )


@parametrize_snapshots
def test_distinct_estimates_are_within_five_percent(spark, snapshots, snapshot):
    snapshot_dir = snapshots[snapshot]
    exact = sorted(
        connect_duckdb(snapshot_dir).sql(analytics_sql.DISTINCT_COUNTS).fetchall()
    )
    estimated = collect_rows(
        analytics.approx_distinct_observations(spark, snapshot_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, snapshots):
    feed_df = read_snapshot(spark, snapshots["large"], FEED)
    columns = "period series_estimate observation_estimate"
    duplicated_df = feed_df.unionByName(feed_df).repartition(5)
    expected_df = estimate_distinct_counts(feed_df)
    actual_df = estimate_distinct_counts(duplicated_df)
    assert collect_rows(actual_df, columns) == collect_rows(expected_df, columns)


def test_zscores_are_shift_invariant(spark):
    values = [Decimal(n % 3) / 10**6 for n in range(20)] + [Decimal("0.000009")]
    df = series(
        spark, {1: values, 2: [v + 999_999_999_999 for v in values], 3: [5] * 20 + [9]}
    )
    (_, zscore), (_, shifted_zscore) = collect_rows(
        find_zscore_outliers(df), "series_id zscore"
    )
    baseline = np.arange(20) % 3
    assert (
        zscore
        == shifted_zscore
        == pytest.approx((9 - baseline.mean()) / baseline.std(ddof=1))
    )


def test_correlation_is_null_for_constant_growth_rate(spark):
    df = series(
        spark, {1: [10, 11, 10, 12, 11], 2: [Decimal("1.1") ** n * 7 for n in range(5)]}
    )
    assert collect_rows(compute_benchmark_correlations(df, min_pairs=3)) == [
        (2, 4, None, None)
    ]


def reference_hp_trend(values: np.ndarray) -> np.ndarray:
    """Compute the Hodrick-Prescott trend by solving its normal equations directly."""
    second_differences = np.diff(np.eye(len(values)), 2, axis=0)
    return np.linalg.solve(
        np.eye(len(values)) + 14_400 * second_differences.T @ second_differences, values
    )


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
def test_trend_solves_normal_equations(spark, snapshots, snapshot):
    result_pdf = (
        analytics.extract_trend(spark, snapshots[snapshot]).toArrow().to_pandas()
    )
    monthly_sql = "series_daily JOIN series_catalog USING (series_id) WHERE frequency ILIKE 'monthly'"
    assert len(result_pdf) == len(
        connect_duckdb(snapshots[snapshot])
        .sql(f"SELECT 1 FROM {monthly_sql}")
        .fetchall()
    )
    for _, series_pdf in result_pdf.sort_values("ref_date").groupby("series_id"):
        values = series_pdf["value_num"].to_numpy(float)
        tolerance = abs(values).max() * 1e-9
        assert series_pdf["trend"].to_numpy() == pytest.approx(
            reference_hp_trend(values), abs=tolerance
        )


def test_trend_of_linear_series_equals_input(spark):
    values = [10**11 + 3 * n for n in range(200)]
    assert collect_column(with_trend(series(spark, {1: values})), "trend") == values


def test_smoothing_preserves_state_across_arrow_batches(spark):
    values_by_series = {
        series_id: [series_id * n % 17 for n in range(series_id)]
        for series_id in range(1, 30)
    }
    expected = []
    for values in values_by_series.values():
        for index, value in enumerate(values):
            expected.append(0.1 * value + 0.9 * expected[-1] if index else value)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 7)
    try:
        smoothed = collect_column(
            with_exponential_smoothing(series(spark, values_by_series)),
            "smoothed",
            "series_id ref_date",
        )
    finally:
        spark.conf.unset(conf_key)
    assert smoothed == pytest.approx(expected)
