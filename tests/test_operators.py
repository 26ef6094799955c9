"""Example-based tests for the operators, including their handling of skewed keys."""

import statistics
from random import Random

import pytest

from seriesmart.layout import MartLayout
from seriesmart.operators import (
    alignment,
    constraints,
    events,
    mart,
    merge,
    revisions,
    timeseries,
)
from seriesmart.operators.summaries import compute_exact_median
from seriesmart.schemas import CATALOG, EVENTS, FEED, MART
from tests.support import (
    NOW,
    collect_column,
    day,
    dec,
    at_minute,
    month,
    collect_rows,
    series,
    table,
)


def test_yearly_inflation_uses_row_based_window(spark):
    monthly_rates = [None if n == 6 else n / 10 for n in range(1, 15)]
    mart_df = mart.build_mart_rows(
        series(spark, {433: monthly_rates, 99: [None] * 5 + [1]}, month)
    )
    sums = collect_column(mart_df, "ipca_12m")
    assert [sums[i] for i in (0, 1, 5, 12, 13)] == list(
        map(dec, [0.1, 0.3, None, 8.5, 9.8])
    )


def test_pivot_matches_date_spine_joins(spark):
    df = series(spark, {7: [1, None, 0], 8: [None, 2], 9: [None, None, None, 3]})
    columns = {7: "seven", 8: "eight"}
    series_dfs = [timeseries.select_series(df, *item) for item in columns.items()]
    expected = [
        (day(1), 1, None),
        (day(2), None, 2),
        (day(3), 0, None),
        (day(4), None, None),
    ]
    assert (
        collect_rows(
            alignment.align_on_spine(alignment.build_date_spine(df), series_dfs)
        )
        == expected
    )
    layout = MartLayout({name: series_id for series_id, name in columns.items()})
    assert collect_rows(mart.pivot(df, layout).drop("series_count")) == expected


def test_forward_fill_stops_seven_rows_after_last_observation(spark):
    values = [None, 5, *[None] * 8, 6]
    mart_df = table(
        spark, MART, "ref_date usd_brl_ptax", *zip(map(month, range(11)), values)
    )
    assert collect_column(mart.forward_fill(mart_df), "usd_brl_ptax_ff") == [
        None,
        *[5] * 8,
        None,
        6,
    ]


def test_alerts_check_latest_change_or_full_history(spark):
    rates = [
        (day(1), 4, 10.5),
        (day(2), None, None),
        (day(3), 4.4, 10.25),
        (day(4), 4.41, None),
    ]
    mart_df = table(spark, MART, "ref_date usd_brl_ptax selic_meta_aa", *rates)
    spike = (day(3), 1, "SPIKE_UP", dec(4.4), 10, '{"pct_change":10.000000}')
    details = '{"previous":10.500000,"current":10.250000}'
    change = (day(3), 432, "POLICY_CHANGE", dec(10.25), None, details)
    assert collect_rows(events.detect_mart_alerts(mart_df)) == [change]
    assert collect_rows(
        events.detect_mart_alerts(mart_df, timeseries.with_previous)
    ) == [spike, change]
    assert collect_rows(
        events.detect_mart_alerts(mart_df, timeseries.with_previous, threshold=10.1)
    ) == [change]


def test_crossovers_skip_ties(spark):
    df = series(
        spark, {1: [5, 4, 3, 4, 6, 5, 3], 2: [3, 2, 2, 2, 2, 1], 3: [3, 2, 2, 2, 3, 4]}
    )
    columns = "series_id ref_date direction"
    expected = [(1, day(5), "up"), (1, day(7), "down"), (3, day(5), "up")]
    assert collect_rows(events.detect_crossovers(df, 2, 3), columns) == expected
    assert collect_rows(
        events.detect_crossovers(df, 2, 3, newest_only=True), columns
    ) == [expected[1]]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.createDataFrame([(1, None)], "series_id long, frequency string")
    filled_df = merge.apply_defaults(df, CATALOG, NOW)
    expected = [(None, "STAT/API", True, None, NOW)]
    assert (
        collect_rows(filled_df, "frequency source active unit created_at") == expected
    )


def test_surrogate_ids_are_unique_and_deterministic(spark):
    existing_df = table(spark, EVENTS, "event_id", (70,), (2**63 - 1,))
    first, retry = (
        collect_rows(
            merge.assign_surrogate_ids(
                spark.range(0, 20_000, 1, num_partitions),
                existing_df,
                "event_id",
                ["id"],
            )
        )
        for num_partitions in (1, 7)
    )
    ids = {event_id for _, event_id in first}
    assert first == retry
    assert len(ids) == 20_000 and min(ids) > 70


def test_feed_rules_reject_invalid_batch(spark):
    columns = "arrival_id series_id ref_date value_raw source"
    valid_row = (1, 1, day(1), "n/d", "")
    invalid_row = (2, None, day(1), "1e12", "s")
    result = constraints.validate_batch(
        table(spark, FEED, columns, valid_row), FEED, constraints.build_feed_rules()
    )
    assert result.rows == 1
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.validate_batch(
            table(spark, FEED, columns, valid_row, invalid_row),
            FEED,
            constraints.build_feed_rules(),
        )
    assert exc_info.value.counts == {"series_id_null": 1, "value_out_of_range": 1}


@pytest.mark.parametrize(
    "texts", ["a", "aaaaaaaaab", "abc"], ids=["one", "long", "short"]
)
def test_splitting_skewed_keys_preserves_versions(spark, texts):
    rng = Random(3)
    arrivals = [
        (n, rng.choice([1, 1, 1, 2, n]), day(1), rng.choice(texts), at_minute(n % 3))
        for n in range(400)
    ]
    columns = "arrival_id series_id ref_date value_raw received_at"
    feed_df = table(spark, FEED, columns, *arrivals, *arrivals[:1] * 100)
    assert collect_rows(revisions.versions(feed_df, rows_per_task=20)) == collect_rows(
        revisions.versions(feed_df)
    )


def test_bucketed_median_is_exact(spark):
    rng = Random(4)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)] for size in range(1, 60)
    }
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g int, v long"
    )
    medians = dict(collect_rows(compute_exact_median(df, ["g"], "v", bucket_bits=2)))
    assert medians == {
        size: statistics.median(values) for size, values in groups.items()
    }
