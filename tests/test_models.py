"""Model tests on holdout data and on synthetic series with known ground truth."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from seriesmart.analytics.breaks import detect_structural_breaks
from seriesmart.analytics.forecast import backtest
from seriesmart.analytics.reissues import find_connected_components
from seriesmart.analytics.seasons import seasonally_adjust
from seriesmart.analytics.spike_risk import FEATURES, build_spike_features
from seriesmart.queries import analytics, analytics_sql
from seriesmart.schemas import CATALOG
from tests.support import (
    assert_matches_sql,
    day,
    connect_duckdb,
    month,
    collect_rows,
    series,
    table,
)

SEASONAL_PATTERN = np.array([4, -2, 1, 0, -3, 2, 5, -1, -4, 0, 1, -3], dtype=float)
MONTHS = np.arange(96)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def listed(spark, lines: dict, frequency: str, unit: str = "index"):
    return table(
        spark,
        CATALOG,
        "series_id frequency unit",
        *((k, frequency, unit) for k in lines)
    )


def inject_errors(values: np.ndarray) -> list:
    """Return the values with a misplaced decimal point, a blank parsed as zero and three nulls."""
    corrupted = list(values)
    corrupted[20], corrupted[len(values) - 9] = values[20] * 100, 0
    corrupted[10:13] = [None] * 3
    return corrupted


@pytest.mark.parametrize("snapshot", ["large", "awkward"])
def test_forecasts_beat_naive_baseline(spark, snapshots, snapshot):
    result = analytics.forecast_monthly_series(spark, snapshots[snapshot]).toArrow()
    holdout_df = spark.createDataFrame(result).drop("forecast")
    assert_matches_sql(holdout_df, analytics_sql.HOLDOUT_ROWS, snapshots[snapshot])
    rows = (
        result.to_pandas()
        .set_index("series_id")[["actual", "naive", "forecast"]]
        .astype(float)
    )
    assert np.isfinite(rows["forecast"]).all()
    mae = (
        rows.sub(rows["actual"], axis=0)
        .abs()
        .groupby("series_id")
        .mean()
        .query("naive > 0")
    )
    if snapshot == "large":
        assert (mae["forecast"] / mae["naive"]).median() < 0.55


def test_holdout_values_do_not_leak_into_forecasts(spark):
    history = list(100 + MONTHS + SEASONAL_PATTERN[MONTHS % 12])
    values_by_id = {
        1: history + [200] * 6,
        2: history + [-1e9, 0, 5, 1e9, 0, 0],
        3: [0] * 60,
    }
    result = to_pandas(
        backtest(
            series(spark, values_by_id, month), listed(spark, values_by_id, "monthly")
        )
    )
    first, second, zeros = (
        list(group) for _, group in result.groupby("series_id")["forecast"]
    )
    assert (
        first
        == second
        == pytest.approx(196 + MONTHS[:6] + SEASONAL_PATTERN[:6], rel=0.025)
    )
    assert zeros == [0] * 6


def test_spike_risk_beats_auc_and_brier_baselines(spark, snapshots):
    examples = (
        connect_duckdb(snapshots["large"]).sql(analytics_sql.SPIKE_LABELS).fetchall()
    )
    result = collect_rows(analytics.predict_spike_risk(spark, snapshots["large"]))
    assert [row[:3] for row in result] == sorted(
        row for row in examples if row[1].year >= 2025
    )
    spiked, risk = (pd.Series([row[i] for row in result]) for i in (2, 3))
    auc = (risk.rank()[spiked].mean() - (spiked.sum() + 1) / 2) / (~spiked).sum()
    base_rate = np.mean([row[2] for row in examples if row[1].year < 2025])
    assert auc > 0.7
    assert ((risk - spiked) ** 2).mean() < ((base_rate - spiked) ** 2).mean()


@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_spike_risk_without_training_data(spark, snapshots, snapshot):
    result = analytics.predict_spike_risk(spark, snapshots[snapshot])
    assert_matches_sql(
        result.drop("risk"), analytics_sql.SPIKE_LABELS, snapshots[snapshot]
    )
    assert all(0 < risk < 1 for (risk,) in collect_rows(result, "risk"))


def test_spike_features_have_no_lookahead(spark):
    history = [10 + n * n % 7 for n in range(30)]
    features_df = build_spike_features(
        series(spark, {1: history + [10, 11], 2: history + [0, 1e9]})
    )
    first, second = collect_rows(
        features_df.where(col("ref_date") == day(31)).select("past_share", *FEATURES)
    )
    assert first == second


@pytest.mark.parametrize("snapshot", ["large", "awkward", "empty"])
def test_clusters_are_compact_and_converged(spark, snapshots, snapshot):
    medians = dict(
        connect_duckdb(snapshots[snapshot])
        .sql(analytics_sql.MONTHLY_MEDIANS)
        .fetchall()
    )
    result = to_pandas(analytics.cluster_seasonal_profiles(spark, snapshots[snapshot]))
    assert list(result["series_id"]) == sorted(medians)
    if result.empty:
        return
    profiles = np.array([medians[key] for key in sorted(medians)], dtype=float)
    profiles -= profiles.mean(axis=1, keepdims=True)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    centroids = pd.DataFrame(profiles).groupby(result["cluster_id"]).mean()
    distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        result.index, centroids.index.get_indexer(result["cluster_id"])
    ]
    assert len(centroids) <= 6
    assert list(result.groupby("cluster_id")["series_id"].min()) == list(
        centroids.index
    )
    assert list(result["distance"]) == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1050)]
    components = dict(
        collect_rows(
            find_connected_components(
                spark.createDataFrame(edges, "high long, low long")
            )
        )
    )
    star = dict.fromkeys([*range(1001, 1050), 2000], 1000)
    assert components == dict.fromkeys(range(1, 300), 0) | star


@pytest.fixture(scope="module")
def adjusted(spark) -> tuple[dict, dict]:
    """Return the non-seasonal ground truth and seasonal adjustment output for synthetic series."""
    rng = np.random.default_rng(1)
    weekdays = np.array(
        [np.busday_count(month(n), month(n + 1)) for n in MONTHS.tolist()]
    )
    extra_days = weekdays - weekdays.reshape(-1, 12).mean(axis=0)[MONTHS % 12]
    trend = 100 * np.exp(MONTHS / 100 + rng.normal(0, 0.003, 96))
    ground_truth = {
        1: trend,
        2: rng.normal(-4, 0.3, 96),
        3: trend,
        4: trend,
        5: trend[:20],
    }
    monthly = {
        1: inject_errors(trend * np.exp(SEASONAL_PATTERN[MONTHS % 12] / 100)),
        2: inject_errors(ground_truth[2] + SEASONAL_PATTERN[MONTHS % 12]),
        3: trend * np.exp(extra_days / 50),
        4: trend,
        5: trend[:20],
    }
    quarterly = {
        6: inject_errors(trend[:40] * np.exp(np.tile([0.03, -0.01, -0.04, 0.02], 10)))
    }
    series_df = series(spark, monthly, month).unionByName(
        series(spark, quarterly, lambda n: month(3 * n))
    )
    catalog_df = listed(spark, monthly, "monthly").unionByName(
        listed(spark, quarterly, "Quarterly")
    )
    results = {}
    for key, group in to_pandas(seasonally_adjust(series_df, catalog_df)).groupby(
        "series_id"
    ):
        non_null_indices = [
            n for n, value in enumerate((monthly | quarterly)[key]) if value is not None
        ]
        results[key] = group.set_axis(non_null_indices)
    return ground_truth | {6: trend[:40]}, results


@pytest.mark.parametrize(
    "key", [1, 2, 3, 6], ids=["scaled", "added", "working days", "quarterly"]
)
def test_adjustment_removes_most_seasonal_and_calendar_effects(adjusted, key):
    ground_truth = adjusted[0][key]
    rows = adjusted[1][key].query("not is_outlier")
    unadjusted_error = rows["value_num"].astype(float) - ground_truth[rows.index]
    assert (
        rows["adjusted"] - ground_truth[rows.index]
    ).abs().mean() < 0.1 * unadjusted_error.abs().mean()


@pytest.mark.parametrize("key", [4, 5], ids=["no seasons", "too short"])
def test_adjustment_preserves_non_seasonal_and_short_series(adjusted, key):
    assert list(adjusted[1][key]["adjusted"]) == pytest.approx(
        adjusted[0][key], rel=0.002
    )


def test_adjustment_flags_outliers_and_components_sum_to_input(adjusted):
    outliers = {
        key: list(rows.index[rows["is_outlier"]]) for key, rows in adjusted[1].items()
    }
    assert outliers == {1: [20, 87], 2: [20, 87], 3: [], 4: [], 5: [], 6: [20, 31]}
    rows = pd.concat(adjusted[1].values())
    reconstructed = rows["adjusted"] + rows["seasonal_effect"] + rows["calendar_effect"]
    assert list(reconstructed) == pytest.approx(list(rows["value_num"].astype(float)))


# Pairs of (number of consecutive corrupted rows, scale factor applied to them).
CONSECUTIVE_ERROR_CASES = [
    (num_rows, factor) for num_rows in range(1, 7) for factor in (10, 100, 0)
]


@pytest.fixture(scope="module")
def breaks(spark) -> dict[str, list]:
    """Detect breaks in 20 synthetic series per scenario, as (replicate, kind, row, before, after)."""
    rng = np.random.default_rng(2)
    days = np.arange(400)

    def noise(size: int = 96) -> np.ndarray:
        return rng.normal(0, 1, size)

    def make_corrupted_series(num_rows: int, factor: int) -> np.ndarray:
        start = rng.choice([0, 96 - num_rows, *rng.integers(90, size=4)])
        return (100 + noise()) * np.where(
            (MONTHS >= start) & (MONTHS < start + num_rows), factor, 1
        )

    monthly = {
        "steady": lambda: 100 + noise(),
        "seasons and trend": lambda: (100 + MONTHS)
        * (1 + SEASONAL_PATTERN[MONTHS % 12] / 30)
        + noise(),
        "errors": lambda: inject_errors(100 + noise()),
        "short plateau": lambda: 100 + noise() + 10 * ((MONTHS >= 50) & (MONTHS < 54)),
        "level": lambda: inject_errors(
            100 + SEASONAL_PATTERN[MONTHS % 12] + noise() + 8 * (MONTHS >= 50)
        ),
        "volatility": lambda: 100 + noise() * np.where(MONTHS >= 50, 8, 1),
        **{
            case: partial(make_corrupted_series, *case)
            for case in CONSECUTIVE_ERROR_CASES
        },
    }
    daily = {
        "walk": lambda: inject_errors(100 * np.exp(noise(400).cumsum() / 100)),
        "devaluation": lambda: 100
        * np.exp(noise(400).cumsum() / 100 + 0.25 * (days >= 250)),
        "unrest": lambda: 100
        * np.exp((noise(400) * np.where(days >= 250, 3, 1)).cumsum() / 100),
        "rate step": lambda: 10 + 0.25 * (days >= 250),
    }
    scenarios = [*monthly, *daily]
    detected = {name: [] for name in scenarios}
    series_dfs, catalog_dfs, row_indices = [], [], {}
    for generators, frequency, date_fn in (
        (monthly, "monthly", month),
        (daily, "daily", day),
    ):
        values_by_id = {
            scenarios.index(name) * 20 + n: generators[name]()
            for name in generators
            for n in range(20)
        }
        series_dfs.append(series(spark, values_by_id, date_fn))
        catalog_dfs.append(listed(spark, values_by_id, frequency))
        row_indices |= dict.fromkeys(values_by_id, {date_fn(n): n for n in range(400)})
    result = detect_structural_breaks(
        series_dfs[0].unionByName(series_dfs[1]),
        catalog_dfs[0].unionByName(catalog_dfs[1]),
    )
    for key, break_date, kind, before, after, _ in collect_rows(result):
        detected[scenarios[key // 20]].append(
            (key % 20, kind, row_indices[key][break_date], before, after)
        )
    return detected


@pytest.mark.parametrize(
    "name", ["steady", "seasons and trend", "errors", "short plateau", "walk"]
)
def test_break_detection_ignores_normal_variation(breaks, name):
    assert len(breaks[name]) <= 1


@pytest.mark.parametrize("run", CONSECUTIVE_ERROR_CASES, ids=str)
def test_break_detection_ignores_consecutive_data_errors(breaks, run):
    assert len(breaks[run]) <= 1


@pytest.mark.parametrize(
    ("name", "kind", "row", "slack"),
    [
        ("level", "level", 50, 1),
        ("devaluation", "level", 250, 1),
        ("rate step", "level", 250, 0),
        ("volatility", "volatility", 50, 6),
        ("unrest", "volatility", 250, 20),
    ],
)
def test_persistent_shifts_are_detected_once(breaks, name, kind, row, slack):
    true_positives = [
        b
        for b in breaks[name]
        if b[1] == kind and abs(b[2] - row) <= slack and b[4] > b[3]
    ]
    assert len({b[0] for b in true_positives}) == len(true_positives) >= 17
    assert len(breaks[name]) - len(true_positives) <= 3


@pytest.mark.parametrize(
    "query", [analytics.adjust_for_seasons, analytics.find_structural_breaks]
)
def test_edge_case_rows_produce_finite_results(spark, snapshots, query):
    result = to_pandas(query(spark, snapshots["awkward"]))
    assert np.isfinite(result.select_dtypes(float)).all(axis=None)
