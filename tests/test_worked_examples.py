"""Query tests that compare results on small synthetic datasets with hand-computed values."""

import logging

import pytest

from seriesmart import schemas
from seriesmart.plans import gold, layers
from seriesmart.queries import (
    analytics,
    catalog,
    fetching,
    quality,
    revisions,
    runs,
    series,
)
from seriesmart.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_TABLES, body
from tests.support import (
    NOW,
    day,
    dec,
    at_minute,
    month,
    named,
    collect_rows,
    write_snapshot,
)

POINTS = "series_id ref_date value_num"
TEXTS = "series_id ref_date value_raw"
CHECKPOINT_COLUMNS = "checkpoint_key checkpoint_val"


@pytest.fixture
def snapshot(tmp_path):
    """Return a snapshot factory taking ``NAME=(columns, *rows)``; omitted tables are empty."""

    def create_snapshot(**tables) -> str:
        rows_by_table = {
            getattr(schemas, name): named(*rows) for name, rows in tables.items()
        }
        return write_snapshot(
            tmp_path / "snapshot", dict.fromkeys(EDGE_CASE_TABLES, []) | rows_by_table
        )

    return create_snapshot


def test_gap_requests_are_split_at_year_boundaries(spark, snapshot):
    snapshot_dir = snapshot(
        CATALOG=("series_id frequency", (1, "monthly"), (2, "daily"), (3, "weekly")),
        SILVER=(
            "series_id ref_date",
            *(
                (1, ref_date)
                for ref_date in ("2018-12-01", "2020-03-01", "2020-04-01", "2020-06-01")
            ),
            *((2, ref_date) for ref_date in ("2021-12-29", "2022-01-05")),
            *((3, ref_date) for ref_date in ("2024-12-27", "2025-01-10")),
        ),
    )
    requests = collect_rows(fetching.plan_gap_requests(spark, snapshot_dir))
    assert [
        (series_id, str(start), str(end), missing)
        for series_id, start, end, missing, _ in requests
    ] == [
        (1, "2019-01-01", "2019-12-31", 12),
        (1, "2020-01-01", "2020-05-31", 3),
        (2, "2021-12-30", "2021-12-31", 2),
        (2, "2022-01-01", "2022-01-04", 2),
        (3, "2024-12-28", "2024-12-31", 1),
        (3, "2025-01-01", "2025-01-09", 1),
    ]


def test_watermarks_advance_only_for_ingested_series_without_gaps(spark, snapshot):
    response_body = body(("20/01/2025", "1"))
    snapshot_dir = snapshot(
        CATALOG=("series_id active", (1, True), (2, False), (4, True)),
        CHECKPOINTS=(
            CHECKPOINT_COLUMNS,
            *((f"ingest.{n}", "2025-01-10") for n in (1, 2, 3, 4)),
        ),
        REQUESTS=(
            "request_id series_id window_start window_end",
            *((n, n, day(12 if n == 4 else 11), day(31)) for n in (1, 2, 3, 4)),
        ),
        RESPONSES=(
            "response_id request_id http_status body",
            *((n, n, 200, response_body) for n in (1, 2, 3, 4)),
        ),
    )
    watermarks = collect_rows(
        runs.advance_ingest_marks(spark, snapshot_dir), CHECKPOINT_COLUMNS
    )
    assert [watermark for _, watermark in watermarks] == [
        "2025-01-31",
        *["2025-01-10"] * 3,
    ]


def test_repairs_only_series_with_mostly_dot_decimal_separators(spark, snapshot):
    raw_values = [
        (1, "5.25"),
        (1, "5.5"),
        (1, "5,75"),
        (2, "1.5"),
        (2, "2,5"),
        (2, "3,5"),
    ]
    snapshot_dir = snapshot(
        CATALOG=("series_id", (1,), (2,)),
        BRONZE=(
            TEXTS,
            *(
                (series_id, day(n), value)
                for n, (series_id, value) in enumerate(raw_values)
            ),
        ),
        SILVER=(POINTS, (1, day(0), 525), (1, day(2), 5.75), (2, day(3), 15)),
    )
    changes_df = revisions.repair_decimal_dots(spark, snapshot_dir)
    assert collect_rows(changes_df, "ref_date change_kind old_value value_num") == [
        (day(0), "update", 525, dec(5.25)),
        (day(1), "insert", None, dec(5.5)),
    ]


def test_pending_rows_and_spine_alignment_when_silver_lags_bronze(spark, snapshot):
    bronze_rows = [
        (1, day(1), "9"),
        (1, day(2), "1.234,5"),
        (1, day(3), "n/d"),
        (7, day(3), "2"),
    ]
    snapshot_dir = snapshot(
        CATALOG=("series_id", (1,)),
        BRONZE=(TEXTS, *bronze_rows),
        SILVER=(POINTS, (1, day(1), 4), (11, day(2), 6), (1, day(9), 5)),
    )
    assert collect_rows(
        quality.pending_silver_rows(spark, snapshot_dir), f"{POINTS} reason"
    ) == [
        (1, day(2), dec(1234.5), None),
        (1, day(3), None, "unreadable"),
        (7, day(3), 2, "unlisted"),
    ]
    aligned_rows = collect_rows(
        series.align_on_spine(spark, snapshot_dir),
        "ref_date usd_brl_ptax selic_diaria_ad",
    )
    assert aligned_rows == [(day(1), 4, None), (day(2), None, 6), (day(3), None, None)]


def test_reissued_series_is_spliced_into_single_history(spark, snapshot):
    original_rows = [(5, month(n), n + 1) for n in range(60)]
    reissued_rows = [(8, month(n), n + 1) for n in range(10, 70)]
    snapshot_dir = snapshot(
        SILVER=(POINTS, *original_rows, *reissued_rows, (9, month(1), 2))
    )
    spliced_rows = collect_rows(
        analytics.splice_reissued_series(spark, snapshot_dir), "ref_date value_num"
    )
    assert spliced_rows == [(month(n), n + 1) for n in range(70)]


def test_active_series_and_gold_views_are_sorted(spark, snapshot, tmp_path):
    shuffled = [7, 3, 9, 1, 8, 2]
    snapshot_dir = snapshot(
        CATALOG=("series_id active", *((n, n != 8) for n in shuffled)),
        SILVER=("ref_date", *((day(n),) for n in shuffled)),
        MART=("ref_date", *((day(n),) for n in shuffled)),
    )
    active_series = catalog.list_active_series(spark, snapshot_dir).collect()
    assert [row.series_id for row in active_series] == [1, 2, 3, 7, 9]
    layers.publish_views(
        Warehouse.from_snapshot(spark, str(tmp_path / "store"), snapshot_dir),
        "ordered_",
    )
    for view in ("v_macro_daily", "v_macro_daily_ffill", "v_series_pivot"):
        rows = spark.table(f"ordered_gold.{view}").collect()
        assert [row.ref_date.day for row in rows] == sorted(shuffled)


def test_alert_stage_logs_twenty_latest_events(spark, snapshot, tmp_path, caplog):
    existing_events = ((n, day(n), "CROSS_MM", at_minute(n)) for n in range(1, 26))
    snapshot_dir = snapshot(
        MART=("ref_date usd_brl_ptax", (day(40), 4), (day(41), 5)),
        EVENTS=("event_id ref_date event_type created_at", *existing_events),
    )
    with caplog.at_level(logging.INFO, gold.__name__):
        gold.alert_on_mart(
            Warehouse.from_snapshot(spark, str(tmp_path / "store"), snapshot_dir), NOW
        )
    assert [
        record.getMessage() for record in caplog.records if record.name == gold.__name__
    ] == [
        "newest events, 1: 2025-02-10, series 1, SPIKE_UP at 5.000000",
        *(
            f"newest events, {n}: {day(27 - n)}, series 1, CROSS_MM at None"
            for n in range(2, 21)
        ),
    ]
