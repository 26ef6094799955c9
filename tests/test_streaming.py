"""Tests that streaming jobs produce the same result with out-of-order and replayed micro-batches."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesmart.queries import streams_sql
from seriesmart.queries.shared import read_mart_with_totals
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    EVENTS,
    FEED,
    REJECTED_ARRIVALS,
    REJECTED_ELEMENTS,
    REQUESTS,
    RESPONSES,
    SILVER,
)
from seriesmart.sources.snapshot import read_snapshot
from seriesmart.sources.versions import DELTA
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import (
    alerts,
    bronze,
    cards,
    landing,
    overdue,
    refresh,
    volume,
)
from tests.awkward import EDGE_CASE_TABLES
from tests.support import (
    NOW,
    make_arrow_table,
    assert_matches_sql,
    at_minute,
    collect_rows,
)


@pytest.fixture
def folder(snapshots) -> str:
    return snapshots["awkward"]


@pytest.fixture
def store(spark, folder, tmp_path) -> Warehouse:
    return Warehouse.from_snapshot(spark, str(tmp_path / "store"), folder, [CATALOG])


@pytest.fixture
def feed_roughly(monkeypatch, tmp_path):
    """Land batches one at a time, crashing the job before each checkpoint commit to force a replay."""

    def crashing_drain(warehouse, job, stream, handle):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        landing.drain(warehouse, job, stream, handle_and_crash)

    def run(module, job, batches_by_spec: dict) -> None:
        landing_dirs = [tmp_path / spec.name for spec in batches_by_spec]
        for batch_index, batches in enumerate(zip(*batches_by_spec.values())):
            for landing_dir, batch in zip(landing_dirs, batches):
                landing_dir.mkdir(exist_ok=True)
                pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
            with monkeypatch.context() as patch:
                patch.setattr(module, "drain", crashing_drain)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job(*map(str, landing_dirs))
            job(*map(str, landing_dirs))

    return run


def split_round_robin(spec, first: int = 0) -> list:
    """Split rows round-robin into two batches, so duplicates span batches and arrive out of order."""
    return [
        make_arrow_table(spec, EDGE_CASE_TABLES[spec][start::2])
        for start in (first, 1 - first)
    ]


def test_bronze(store, folder, feed_roughly):
    feed_roughly(
        bronze,
        partial(bronze.upsert_from_feed, store),
        {FEED: split_round_robin(FEED, first=1)},
    )
    assert_matches_sql(store.read(BRONZE), streams_sql.BRONZE_FROM_FEED, folder)
    assert collect_rows(store.read(REJECTED_ARRIVALS), "arrival_id") == [
        (15,),
        (16,),
        (17,),
    ]


def test_cards(store, folder, feed_roughly):
    feed_roughly(
        cards, partial(cards.update_cards, store), {FEED: split_round_robin(FEED)}
    )
    assert_matches_sql(
        store.read(cards.CARDS).drop("arrival_id"), streams_sql.SERIES_CARDS, folder
    )


def test_volume(store, folder, feed_roughly):
    feed_roughly(
        volume, partial(volume.watch_volume, store), {FEED: split_round_robin(FEED)}
    )
    assert_matches_sql(
        store.read(volume.FEED_HOURS), streams_sql.HOURLY_FEED_VOLUME, folder
    )


def test_overdue(store, folder, feed_roughly):
    batches_by_spec = {
        REQUESTS: split_round_robin(REQUESTS),
        RESPONSES: split_round_robin(RESPONSES, first=1),
    }
    feed_roughly(overdue, partial(overdue.watch_requests, store), batches_by_spec)
    assert_matches_sql(
        overdue.get_overdue_requests(store), streams_sql.OVERDUE_REQUESTS, folder
    )
    table = store.table(overdue.OVERDUE)
    first, second = table.versions()
    assert second.kind == DELTA
    assert (
        table.read_versions([second]).intersect(table.read_versions([first])).isEmpty()
    )


def test_alerts(store, folder, feed_roughly):
    silver = make_arrow_table(SILVER, EDGE_CASE_TABLES[SILVER]).sort_by("load_ts")
    split_index = sum(
        load_ts <= at_minute(2) for load_ts in silver["load_ts"].to_pylist()
    )
    batches_by_spec = {SILVER: [silver[:split_index], silver[split_index:]]}
    feed_roughly(alerts, partial(alerts.alert_on_loads, store), batches_by_spec)
    columns = "series_id ref_date event_type event_value previous_value created_at event_id".split()
    assert_matches_sql(
        store.read(alerts.LIVE_EVENTS)[columns],
        streams_sql.FIRST_TRIGGERED_ALERTS,
        folder,
    )


def test_refresh(spark, store, folder, feed_roughly):
    requests_df = read_snapshot(spark, folder, REQUESTS)
    job = partial(refresh.refresh_layers, store, requests=requests_df, now=NOW)
    feed_roughly(refresh, job, {RESPONSES: split_round_robin(RESPONSES)})
    mart_df = read_mart_with_totals(store).drop("bronze_rows")
    assert_matches_sql(mart_df, streams_sql.REFRESHED_MART, folder)
    events = collect_rows(store.read(EVENTS), "series_id event_type")
    assert events == [
        (1, "SPIKE_DOWN"),
        (1, "SPIKE_DOWN"),
        (1, "SPIKE_UP"),
        (432, "POLICY_CHANGE"),
    ]
    assert store.read(REJECTED_ELEMENTS).count() == 17
