"""Multi-day warehouse lifecycle tests that interleave batch jobs, streams and catalog changes."""

from datetime import UTC, date, datetime

import pytest

from seriesmart.functions.numbers import read_comma_number
from seriesmart.layout import DEFAULT_LAYOUT, MartLayout
from seriesmart.operators.catalog import get_fetchable_series
from seriesmart.operators.refine import get_new_bronze_rows
from seriesmart.operators.responses import join_requests
from seriesmart.plans import catalog, refine, runs
from seriesmart.plans.drill import InjectedWriteError, FaultInjectingWarehouse
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    MART,
    REQUESTS,
    RESPONSES,
    SILVER,
    UNKNOWN_SERIES,
    PENDING_ROWS,
)
from seriesmart.streaming.refresh import refresh_layers
from tests.awkward import body
from tests.support import EARLIER, dec, collect_rows, table

RAW_VALUE_COLUMNS = "series_id ref_date value_raw"


def july_run_time(day: int) -> datetime:
    return datetime(2025, 7, day, 10, 30, tzinfo=UTC)


@pytest.fixture
def store(spark, warehouse):
    warehouse.table(CATALOG).append(table(spark, CATALOG, "series_id", (1,), (2,)))
    return warehouse


@pytest.fixture
def requests(spark):
    return table(spark, REQUESTS, "request_id series_id", (1, 1), (2, 2))


@pytest.fixture
def answer(spark, requests):
    """Return a factory for fake responses fetched on a July day, with raw values keyed by June day."""

    def make_response(series_id: int, fetch_day: int, values_by_day: dict[int, str]):
        response_body = body(
            *((f"{day}/6/2025", value) for day, value in values_by_day.items())
        )
        row = (fetch_day, series_id, 200, july_run_time(fetch_day), response_body)
        response_df = table(spark, RESPONSES, " ".join(RESPONSES.columns), row)
        return join_requests(response_df, requests)

    return make_response


@pytest.fixture
def stream(store, requests, tmp_path):
    def run(responses_df, now: datetime) -> None:
        responses_df.select(*RESPONSES.columns).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        refresh_layers(store, str(tmp_path / "landing"), requests, now)

    return run


def test_late_arriving_rows_and_new_series_reach_mart_in_later_runs(
    spark, store, answer
):
    bronze = store.table(BRONZE)
    bronze.append(
        table(
            spark,
            BRONZE,
            RAW_VALUE_COLUMNS,
            (1, "2016-01-04", "3"),
            (11, "2017-01-02", "7"),
        )
    )
    runs.run_daily(store, answer(1, 1, {1: "5"}), july_run_time(1), lookback_days=30)
    assert collect_rows(store.read(PENDING_ROWS), "series_id") == [(11,)]

    bronze.upsert(table(spark, BRONZE, RAW_VALUE_COLUMNS, (1, "2018-01-02", "4")))
    catalog.add_series(
        store, table(spark, CATALOG, "series_id", (11,)), july_run_time(2)
    )
    assert not any(
        "ref_year=2016" in file for file in refine.pending_rows(store).inputFiles()
    )
    runs.run_daily(store, answer(1, 2, {2: "6"}), july_run_time(2), lookback_days=30)
    assert collect_rows(store.read(MART), "ref_date usd_brl_ptax selic_diaria_ad") == [
        (date(2016, 1, 4), 3, None),
        (date(2017, 1, 2), None, 7),
        (date(2018, 1, 2), 4, None),
        (date(2025, 6, 1), 5, None),
        (date(2025, 6, 2), 6, None),
    ]


def test_pending_rows_match_full_comparison_after_each_job(spark, store):
    def upsert_bronze(*rows):
        store.table(BRONZE).upsert(table(spark, BRONZE, RAW_VALUE_COLUMNS, *rows))

    def refine_with_write_failure(spec):
        with pytest.raises(InjectedWriteError):
            refine.refine(FaultInjectingWarehouse(store, spec), july_run_time(1))

    external_silver_df = table(spark, SILVER, "series_id ref_date", (2, "1990-01-01"))
    steps = [
        lambda: upsert_bronze(
            (1, "2020-01-01", "n/d"), (2, "1990-01-01", "n/d"), (9, "2021-01-01", "1")
        ),
        lambda: refine.refine(store, july_run_time(1)),
        lambda: upsert_bronze(
            (1, "2020-01-01", "2"), (1, "1980-01-01", "2"), (2, "2022-01-01", "1e11.0")
        ),
        lambda: refine_with_write_failure(SILVER),
        lambda: refine_with_write_failure(PENDING_ROWS),
        lambda: refine.refine(store, july_run_time(1)),
        lambda: upsert_bronze((1, "1980-01-01", "3")),
        lambda: store.table(SILVER).upsert(external_silver_df),
        lambda: catalog.delete_series(store, table(spark, CATALOG, "series_id", (9,))),
    ]
    for step in steps:
        step()
        expected_df = get_new_bronze_rows(store.read(BRONZE), store.read(SILVER))
        assert collect_rows(
            refine.pending_rows(store), RAW_VALUE_COLUMNS
        ) == collect_rows(expected_df, RAW_VALUE_COLUMNS)


def test_concurrent_bronze_writes_are_deferred_to_next_refine(spark, store):
    def parse_with_concurrent_write(text):
        store.table(BRONZE).upsert(
            table(spark, BRONZE, RAW_VALUE_COLUMNS, (2, "2020-01-01", "2"))
        )
        return read_comma_number(text)

    store.table(BRONZE).append(
        table(spark, BRONZE, RAW_VALUE_COLUMNS, (1, "2020-01-01", "1"))
    )
    assert (
        refine.refine(store, july_run_time(1), parse_with_concurrent_write).rows_written
        == 1
    )
    assert refine.refine(store, july_run_time(2)).rows_written == 1


def test_batch_and_stream_upserts_keep_latest_value_and_original_source(
    spark, store, answer, stream
):
    store.table(BRONZE).append(
        table(spark, BRONZE, "ref_date source", ("2025-06-01", "MANUAL"))
    )
    runs.run_backfill(store, answer(1, 5, {1: "5", 2: "5", 3: "5"}), july_run_time(5))
    stream(answer(1, 7, {1: "7", 2: "7"}), july_run_time(7))
    runs.run_daily(store, answer(1, 9, {2: "9", 4: "9"}), july_run_time(9))
    stream(answer(1, 3, dict.fromkeys(range(1, 6), "3")), july_run_time(10))

    def collect_values_and_sources(spec, value_col):
        return [
            row[1:]
            for row in collect_rows(store.read(spec), f"ref_date {value_col} source")
        ]

    sources = ["MANUAL", *["STAT/API"] * 4]
    assert collect_values_and_sources(BRONZE, "value_raw") == list(
        zip("79593", sources)
    )
    assert collect_values_and_sources(SILVER, "value_num") == list(
        zip([7, 7, 5, 9, 3], sources)
    )


def test_dot_decimal_repair_persists_across_later_jobs(store, answer, stream):
    runs.run_daily(
        store,
        answer(1, 1, {1: "5.25"}).union(answer(2, 1, {1: "1.000,5"})),
        july_run_time(1),
    )
    repaired_df = refine.repair_dot_decimal_series(store, july_run_time(2))
    assert collect_rows(repaired_df, "series_id old_value value_num") == [
        (1, 525, dec(5.25))
    ]
    assert refine.revise(store, july_run_time(3)).isEmpty()
    runs.run_daily(store, answer(1, 4, {2: "5.5"}), july_run_time(4))
    stream(answer(1, 5, {3: "5.75"}), july_run_time(5))
    values = collect_rows(store.read(SILVER), "series_id value_num")
    assert values == [(1, dec(5.25)), (1, dec(5.5)), (1, dec(5.75)), (2, dec(1000.5))]


def test_catalog_update_changes_fetchable_series_and_preserves_history(spark, store):
    store.table(BRONZE).append(table(spark, BRONZE, "series_id", (1,)))
    rows = [(1, False, None), (2, True, "moved"), (3, True, None)]
    updates_df = spark.createDataFrame(
        rows, "series_id long, active boolean, source_url string"
    )
    assert catalog.update_catalog_series(store, updates_df, july_run_time(1)) == 2
    assert catalog.update_catalog_series(store, updates_df, july_run_time(2)) == 0
    assert collect_rows(
        get_fetchable_series(store.read(CATALOG)), "series_id source_url"
    ) == [(2, "moved")]
    assert (
        collect_rows(store.read(CATALOG), "created_at updated_at")
        == [(EARLIER, july_run_time(1))] * 2
    )
    assert collect_rows(store.read(UNKNOWN_SERIES)) == [
        (3, july_run_time(1)),
        (3, july_run_time(2)),
    ]
    assert store.read(BRONZE).count() == 1


@pytest.mark.parametrize(
    "extra",
    [
        MartLayout({"ipca_mm": 5}),
        MartLayout({"ipca_12m": 5}),
        MartLayout({"load_ts": 5}),
        MartLayout({"two words": 5}),
        MartLayout({"fifth": "5 OR true"}),
        MartLayout(sums={"total": "absent"}),
    ],
)
def test_invalid_layout_is_rejected(extra):
    with pytest.raises(ValueError):
        DEFAULT_LAYOUT.extended(extra)
