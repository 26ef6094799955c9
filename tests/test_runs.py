"""End-to-end pipeline tests from API to events, including reruns and recovery from failed writes."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import concat_ws, lit

from seriesmart.operators.catalog import build_default_series
from seriesmart.operators.mart import forward_fill, pivot
from seriesmart.operators.merge import apply_defaults
from seriesmart.plans import layers, runs
from seriesmart.plans.drill import InjectedWriteError, FaultInjectingWarehouse
from seriesmart.plans.run_log import StageCounts, run_stages
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    CHECKPOINTS,
    EVENTS,
    FAILED_REQUESTS,
    MART,
    REJECTED_ELEMENTS,
    REJECTED_VALUES,
    RUN_LOG,
    SILVER,
)
from seriesmart.sources.transports import http_transport
from seriesmart.sources.warehouse import Warehouse
from tests.awkward import body
from tests.support import collect_column, dec, collect_rows, table

RUN_TIME = datetime(2024, 1, 5, 10, 30, tzinfo=UTC)
OUTPUT_TABLES = (
    BRONZE,
    SILVER,
    MART,
    EVENTS,
    REJECTED_ELEMENTS,
    REJECTED_VALUES,
    FAILED_REQUESTS,
)


def make_fake_transport():
    """Return a transport for a fake API whose URLs are bare series IDs. Series 11 returns 503."""
    bodies = {
        "1": body(
            ("02/01/2024", "4,0000"), ("03/01/2024", "4,0400"), ("05/01/2024", "4,1410")
        ),
        "432": body(
            ("03/01/2024", "n/d"), ("04/01/2024", "10,50"), ("05/01/2024", "10,25")
        ),
        "433": body(
            ("01/12/2023", "0,50"), ("1/1/2024", "0,40"), ("31/11/2023", "0,1")
        ),
    }

    def fake_get(url: str):
        response_body = bodies.get(url.partition("?")[0])
        return (200, response_body) if response_body else (503, "")

    return http_transport(fake_get, tasks=2)


def make_warehouse_with_catalog(spark, root) -> Warehouse:
    """Return a warehouse containing only the default series catalog, pointed at the fake API."""
    catalog_df = apply_defaults(
        build_default_series(spark, "{series_id}"), CATALOG, RUN_TIME
    )
    return Warehouse(spark, str(root), {CATALOG: catalog_df})


def read_run_log_entries(warehouse: Warehouse) -> list[str]:
    entry_col = concat_ws(" ", "workflow_name", "status")
    entries_df = warehouse.read(RUN_LOG).withColumn("entry", entry_col)
    return collect_column(entries_df, "entry", "run_id")


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory) -> Warehouse:
    """Return an initialized warehouse with published views and one uninterrupted daily run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    layers.initialize_warehouse(warehouse, RUN_TIME, "unbroken_", "{series_id}")
    layers.publish_views(warehouse, "unbroken_")
    assert spark.table("unbroken_gold.v_series_pivot").isEmpty()
    runs.run_daily(warehouse, make_fake_transport(), RUN_TIME)
    return warehouse


def test_daily_run_populates_all_layers(unbroken):
    assert collect_rows(
        unbroken.read(MART), "ref_date selic_meta_aa usd_brl_ptax ipca_12m"
    ) == [
        (date(2023, 12, 1), None, None, dec(0.5)),
        (date(2024, 1, 1), None, None, dec(0.9)),
        (date(2024, 1, 2), None, dec(4), None),
        (date(2024, 1, 3), None, dec(4.04), None),
        (date(2024, 1, 4), dec(10.5), None, None),
        (date(2024, 1, 5), dec(10.25), dec(4.141), None),
    ]
    assert collect_rows(
        unbroken.read(EVENTS), "series_id event_type zscore created_at"
    ) == [
        (1, "SPIKE_UP", dec(2.5), RUN_TIME),
        (432, "POLICY_CHANGE", None, RUN_TIME),
    ]


def test_daily_run_records_row_counts_and_rejects(unbroken):
    run_log_df = unbroken.read(RUN_LOG)
    assert collect_rows(
        run_log_df, "run_id workflow_name status rows_read rows_written"
    ) == [
        (1, "ingest", "WARN", 10, 8),
        (2, "refine", "WARN", 8, 7),
        (3, "mart", "SUCCESS", 7, 6),
        (4, "alerts", "SUCCESS", 6, 2),
    ]
    assert collect_rows(unbroken.read(FAILED_REQUESTS), "url http_status") == [
        ("11?formato=json&dataInicial=05/01/2023&dataFinal=05/01/2024", 503)
    ]
    assert collect_rows(unbroken.read(REJECTED_ELEMENTS), "reason original_json") == [
        ("bad_date", '{"data":"31/11/2023","valor":"0,1"}')
    ]
    assert collect_rows(unbroken.read(REJECTED_VALUES)) == [
        (432, date(2024, 1, 3), "n/d", "unreadable")
    ]


def test_views_reflect_writes_after_publishing(spark, unbroken):
    mart_df = unbroken.read(MART)
    pivot_df = pivot(unbroken.read(SILVER)).drop("series_count")
    expected = {
        "gold.v_macro_daily": mart_df,
        "gold.v_macro_daily_ffill": forward_fill(mart_df.drop("load_ts")),
        "gold.v_series_pivot": pivot_df,
        "silver.v_series_pivot": pivot_df,
        "bronze.series_raw": unbroken.read(BRONZE),
    }
    for name, expected_df in expected.items():
        assert collect_rows(
            spark.newSession().table(f"unbroken_{name}")
        ) == collect_rows(expected_df)


def test_rerun_is_idempotent_except_for_load_timestamps(spark, unbroken, tmp_path):
    specs = (CATALOG, BRONZE, SILVER, MART, EVENTS)
    warehouse = Warehouse(
        spark, str(tmp_path), {spec: unbroken.read(spec) for spec in specs}
    )
    rerun_time = RUN_TIME + timedelta(hours=5)
    runs.run_daily(warehouse, make_fake_transport(), rerun_time)
    updated_timestamps = {
        BRONZE: {"ingested_at": lit(rerun_time)},
        MART: {"load_ts": lit(rerun_time)},
    }
    for spec in specs:
        expected_df = unbroken.read(spec).withColumns(updated_timestamps.get(spec, {}))
        assert collect_rows(warehouse.read(spec)) == collect_rows(expected_df)


@pytest.mark.parametrize("stage", range(4), ids=["bronze", "silver", "mart", "events"])
def test_restart_after_failure_matches_uninterrupted_run(
    spark, unbroken, tmp_path, stage
):
    warehouse = make_warehouse_with_catalog(spark, tmp_path)
    baseline_log = read_run_log_entries(unbroken)
    with pytest.raises(InjectedWriteError):
        runs.run_daily(
            FaultInjectingWarehouse(warehouse, OUTPUT_TABLES[stage]),
            make_fake_transport(),
            RUN_TIME,
        )
    assert not any(warehouse.table(spec).exists() for spec in OUTPUT_TABLES[stage:4])

    runs.run_daily(warehouse, lambda requests: pytest.fail("fetched twice"), RUN_TIME)
    error_entry = f"{baseline_log[stage].split()[0]} ERROR"
    assert read_run_log_entries(warehouse) == [
        *baseline_log[:stage],
        error_entry,
        *baseline_log[stage:],
    ]
    for spec in OUTPUT_TABLES:
        assert collect_rows(warehouse.read(spec)) == collect_rows(unbroken.read(spec))


def test_api_outage_is_logged_as_warning(spark, tmp_path):
    warehouse = make_warehouse_with_catalog(spark, tmp_path)
    runs.run_daily(warehouse, http_transport(lambda url: (None, None)), RUN_TIME)
    assert read_run_log_entries(warehouse)[0] == "ingest WARN"
    assert collect_rows(warehouse.read(FAILED_REQUESTS), "series_id") == [
        (1,),
        (11,),
        (432,),
        (433,),
    ]


def test_killed_stage_is_logged_as_error_on_restart(warehouse):
    def simulate_kill():
        raise SystemExit

    with pytest.raises(SystemExit):
        run_stages(warehouse, "run", {"first": StageCounts, "second": simulate_kill})
    for _ in range(2):
        run_stages(warehouse, "run", {"first": simulate_kill, "second": StageCounts})
    assert read_run_log_entries(warehouse) == [
        "first SUCCESS",
        "second ERROR",
        "second SUCCESS",
    ]


def test_backfill_fetches_by_year_and_emits_no_alerts(spark, unbroken, tmp_path):
    warehouse = make_warehouse_with_catalog(spark, tmp_path)
    runs.run_backfill(
        warehouse, make_fake_transport(), RUN_TIME, start=date(2022, 3, 1)
    )
    assert warehouse.read(FAILED_REQUESTS).count() == 3
    assert collect_rows(warehouse.read(MART)) == collect_rows(unbroken.read(MART))
    assert warehouse.table(EVENTS).exists() and warehouse.read(EVENTS).isEmpty()


def test_onboarding_resumes_same_series_after_failure(spark, tmp_path):
    warehouse = make_warehouse_with_catalog(spark, tmp_path)
    warehouse.table(BRONZE).append(
        table(spark, BRONZE, "series_id value_raw", (1, "7"))
    )
    with pytest.raises(InjectedWriteError):
        runs.run_onboarding(
            FaultInjectingWarehouse(warehouse, SILVER), make_fake_transport(), RUN_TIME
        )
    assert collect_rows(
        runs.run_onboarding(warehouse, make_fake_transport(), RUN_TIME)
    ) == [(11,), (432,), (433,)]
    assert collect_rows(warehouse.read(SILVER).groupBy("series_id").count()) == [
        (432, 2),
        (433, 2),
    ]


def test_catchup_advances_checkpoints_only_for_successful_fetches(spark, tmp_path):
    warehouse = make_warehouse_with_catalog(spark, tmp_path)
    runs.run_catchup(warehouse, make_fake_transport(), RUN_TIME)
    checkpoints = collect_rows(
        warehouse.read(CHECKPOINTS), "checkpoint_key checkpoint_val"
    )
    assert checkpoints == [
        (f"ingest.{series_id}", "2024-01-05") for series_id in (1, 432, 433)
    ]
    assert collect_rows(warehouse.read(FAILED_REQUESTS), "series_id") == [(11,)] * len(
        range(2015, 2025)
    )
    assert warehouse.read(EVENTS).count() == 2
