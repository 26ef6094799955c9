"""Test that individual jobs are idempotent and recover from partial failures when rerun."""

import pytest
from pyspark.sql.functions import col

from seriesmart.plans import catalog, checkpoints, gold, ingest, refine
from seriesmart.plans.drill import InjectedWriteError, FaultInjectingWarehouse
from seriesmart.queries.shared import read_landed_responses
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    CHECKPOINTS,
    EVENTS,
    EXPORTS,
    FEED,
    REJECTED_ARRIVALS,
    REJECTED_ELEMENTS,
    REJECTED_ENTRIES,
    REJECTED_VALUES,
    SILVER,
)
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.warehouse import Warehouse
from tests.support import NOW, collect_rows


@pytest.fixture
def stocked(spark, snapshots, tmp_path) -> Warehouse:
    return Warehouse.from_snapshot(spark, str(tmp_path), snapshots["awkward"])


def assert_idempotent(warehouse: Warehouse, job, *specs) -> None:
    job()
    first_run_rows = [collect_rows(warehouse.read(spec)) for spec in specs]
    job()
    assert [collect_rows(warehouse.read(spec)) for spec in specs] == first_run_rows


def count_by_reason(warehouse: Warehouse, spec) -> dict[str, int]:
    return dict(collect_rows(warehouse.read(spec).groupBy("reason").count()))


def test_ingest_is_idempotent(spark, snapshots, stocked):
    responses_df = read_landed_responses(spark, snapshots["awkward"])
    assert_idempotent(
        stocked,
        lambda: ingest.ingest(stocked, responses_df, NOW),
        BRONZE,
        REJECTED_ELEMENTS,
    )
    expected = {
        "bad_body": 3,
        "not_object": 4,
        "no_date": 5,
        "no_value": 1,
        "bad_date": 4,
    }
    assert count_by_reason(stocked, REJECTED_ELEMENTS) == expected


def test_ingest_feed_is_idempotent(spark, snapshots, stocked):
    feed_df = read_snapshot(spark, snapshots["awkward"], FEED)
    assert_idempotent(
        stocked,
        lambda: ingest.ingest_feed(stocked, feed_df, NOW),
        BRONZE,
        REJECTED_ARRIVALS,
    )
    assert count_by_reason(stocked, REJECTED_ARRIVALS) == {
        "no_series": 1,
        "no_date": 1,
        "no_value": 1,
    }


def test_refine_is_idempotent(stocked):
    assert_idempotent(
        stocked, lambda: refine.refine(stocked, NOW), SILVER, REJECTED_VALUES
    )
    assert count_by_reason(stocked, REJECTED_VALUES).keys() == {
        "unreadable",
        "unlisted",
    }


def test_register_is_idempotent(spark, snapshots, stocked):
    exports_df = read_snapshot(spark, snapshots["awkward"], EXPORTS)
    assert_idempotent(
        stocked,
        lambda: catalog.register(stocked, exports_df, NOW),
        CATALOG,
        REJECTED_ENTRIES,
    )
    assert count_by_reason(stocked, REJECTED_ENTRIES) == {
        "bad_body": 4,
        "not_object": 2,
        "bad_series_id": 7,
        "no_source_url": 1,
        "no_series_name": 1,
        "bad_active": 2,
    }


def test_revise_is_idempotent(stocked):
    assert not refine.revise(stocked, NOW).isEmpty()
    assert refine.revise(stocked, NOW).isEmpty()


def test_decimal_mark_is_configurable_per_series(stocked):
    refine.refine(stocked, NOW)
    series_df = stocked.read(CATALOG).filter("series_id = 4")
    changes_df = refine.set_decimal_mark(stocked, series_df, "dot", NOW)
    assert refine.revise(stocked, NOW).filter("old_value IN (1.5, 51234)").isEmpty()
    assert collect_rows(changes_df, "series_id old_value value_num") == [(4, 15, 1.5)]


def test_events_are_recorded_once(stocked):
    for job in (gold.alert_on_catalog, gold.recover_events):
        assert job(stocked, NOW) > 0
        assert job(stocked, NOW) == 0
    event_ids = collect_rows(stocked.read(EVENTS), "event_id")
    assert len(set(event_ids)) == len(event_ids)


def test_rerun_completes_interrupted_deletion(stocked):
    def delete_inactive(warehouse: Warehouse) -> None:
        catalog.delete_series(warehouse, warehouse.read(CATALOG).filter(~col("active")))

    def get_tables_containing_series() -> list:
        specs = (CATALOG, BRONZE, SILVER)
        return [
            spec
            for spec in specs
            if not stocked.read(spec).filter("series_id = 3").isEmpty()
        ]

    with pytest.raises(InjectedWriteError):
        delete_inactive(FaultInjectingWarehouse(stocked, SILVER))
    assert get_tables_containing_series() == [CATALOG, SILVER]
    assert_idempotent(
        stocked, lambda: delete_inactive(stocked), CATALOG, BRONZE, SILVER
    )
    assert get_tables_containing_series() == []


def test_extract_rerun_after_checkpoint_failure_writes_no_duplicates(stocked):
    flow = checkpoints.SILVER_FLOW
    with pytest.raises(InjectedWriteError):
        checkpoints.extract(FaultInjectingWarehouse(stocked, CHECKPOINTS), NOW)
    written_rows = collect_rows(stocked.read(checkpoints.build_extract_spec(flow)))
    assert written_rows and checkpoints.read_watermark(stocked, flow) == "2025-06-11"

    assert collect_rows(checkpoints.extract(stocked, NOW)) == written_rows
    assert checkpoints.extract(stocked, NOW).isEmpty()
    assert checkpoints.read_watermark(stocked, flow) == "2025-06-13"


def test_invalid_watermark_triggers_full_extract(stocked):
    assert (
        checkpoints.extract(stocked, NOW, "ingest.6").count()
        == stocked.read(BRONZE).count()
    )
