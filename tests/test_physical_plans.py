"""Tests for the physical plan properties that determine how the queries scale."""

import re
from datetime import timedelta

import pytest

from seriesmart.operators.responses import (
    join_requests,
    overdue_requests,
    parse_elements,
    get_request_outcomes,
)
from seriesmart.plans.ingest import parse_active_elements
from seriesmart.queries import (
    alerts,
    analytics,
    catalog,
    dashboard,
    fetching,
    quality,
    revisions,
    series,
)
from seriesmart.schemas import REQUESTS, RESPONSES
from seriesmart.session import configure_session
from seriesmart.sources.snapshot import read_snapshot, snapshot_path
from seriesmart.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def plan_of(spark, snapshots):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return (
        lambda query: query(session, snapshots["sample"])
        ._jdf.queryExecution()
        .simpleString()
    )


def name_of(value) -> str:
    return getattr(value, "__name__", str(value))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (series.pivot_series, 1),
        (series.rolling_sum_by_series, 1),
        (series.resample_monthly, 1),
        (series.latest_by_series, 1),
        (alerts.detect_spikes, 1),
        (alerts.detect_ma_crossovers, 1),
        (analytics.detect_zscore_outliers, 1),
        (analytics.smooth_exponentially, 1),
        (revisions.revision_history, 1),
        (revisions.values_as_known, 2),
        (alerts.detect_level_changes, 2),
        (quality.find_gaps, 2),
        (series.compound_12_months, 2),
        (analytics.extract_trend, 2),
        (analytics.adjust_for_seasons, 2),
        (analytics.forecast_monthly_series, 2),
    ],
    ids=name_of,
)
def test_queries_use_minimal_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SinglePartition" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [
        catalog.normalize_catalog_exports,
        quality.check_payloads,
        dashboard.monthly_event_summary,
    ],
    ids=name_of,
)
def test_json_is_parsed_once_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [fetching.explode_observations, fetching.match_responses], ids=name_of
)
def test_bodies_are_parsed_once_in_jvm_with_conditional_udf_fallback(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson(concat") == 1
    (udf_node,) = [line for line in plan.splitlines() if "EvalPython" in line]
    assert "ArrowEvalPython [split(CASE WHEN" in udf_node


@pytest.mark.parametrize("paired", [False, True])
def test_multi_file_bodies_are_shuffled_only_for_request_join(
    spark, snapshots, tmp_path, plan_of, paired
):
    responses_df = read_snapshot(spark, snapshots["sample"], RESPONSES)
    num_files = spark.sparkContext.defaultParallelism
    responses_df.repartition(num_files).write.parquet(
        snapshot_path(tmp_path, RESPONSES)
    )

    def query_elements(session, snapshot_dir):
        landed_df = read_snapshot(session, tmp_path, RESPONSES)
        joined_df = join_requests(
            landed_df, read_snapshot(session, snapshot_dir, REQUESTS)
        )
        warehouse = Warehouse.from_snapshot(session, str(tmp_path), snapshot_dir)
        return (
            parse_active_elements(warehouse, joined_df)
            if paired
            else parse_elements(landed_df)
        )

    plan_above_scan, _, _ = plan_of(query_elements).partition("FileScan")
    assert plan_above_scan.count("Exchange") == paired


def test_break_detection_scans_and_sorts_silver_once(plan_of):
    plan = plan_of(analytics.find_structural_breaks)
    assert plan.count("series_daily.parquet") == 1
    assert len(re.findall(r"Sort \[.*ref_date", plan)) == 1 and "Window" not in plan


def test_request_outcomes_drop_multi_file_bodies_before_shuffle(
    spark, snapshots, tmp_path
):
    requests_df = read_snapshot(spark, snapshots["sample"], REQUESTS)
    responses_df = read_snapshot(spark, snapshots["sample"], RESPONSES)
    num_files = spark.sparkContext.defaultParallelism
    responses_df.repartition(num_files).write.parquet(
        snapshot_path(tmp_path, RESPONSES)
    )
    outcomes_df = get_request_outcomes(
        requests_df, read_snapshot(spark, tmp_path, RESPONSES)
    )
    plan_after_shuffle, _, _ = (
        outcomes_df._jdf.queryExecution().simpleString().rpartition("Exchange")
    )
    assert "body" not in plan_after_shuffle


def test_latest_values_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of(dashboard.latest_values)
    assert "In(series_id, [1,432,433])" in plan
    assert (
        "ReadSchema: struct<series_id:bigint,ref_date:date,value_num:decimal(18,6)>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        series.convert_at_exchange_rate,
        series.forward_fill_by_series,
        analytics.correlate_with_exchange_rate,
    ],
    ids=name_of,
)
def test_date_joins_are_broadcast(plan_of, query):
    assert set(re.findall(r"(\w+Join) \[[^]]*ref_date", plan_of(query))) == {
        "BroadcastHashJoin"
    }


def test_overdue_requests_uses_skew_join_for_hot_key(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    requests_df = session.range(100).selectExpr(
        "id AS request_id", "id AS series_id", "timestamp_micros(id) AS requested_at"
    )
    responses_df = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id < 100, id, 7) AS request_id",
        "500 AS http_status",
        "timestamp_micros(id) AS fetched_at",
    )
    overdue_df = overdue_requests(requests_df, responses_df, timedelta(minutes=10))
    assert max(row.failed_attempts for row in overdue_df.collect()) == 49_901
    assert "skew=true" in overdue_df._jdf.queryExecution().executedPlan().toString()
