"""Tests for validated, atomic and incremental table writes."""

import re
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from seriesmart.functions.dates import DateRange
from seriesmart.operators.constraints import ConstraintError
from seriesmart.schemas import BRONZE, EVENTS
from seriesmart.sources import versions
from seriesmart.sources.files import find, new_scratch_path
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.bronze import FEED_BRONZE
from tests.support import collect_rows, table

OLD, NEW = date(2020, 5, 1), date(2025, 5, 1)
COLUMNS = "series_id ref_date value_raw payload_json source"
EXISTING_ROWS = [(1, OLD, "1", "{}", "old"), (2, NEW, "2", "{}", "old")]


@pytest.fixture
def bronze(spark, warehouse):
    bronze_table = warehouse.table(BRONZE)
    bronze_table.append(table(spark, BRONZE, COLUMNS, *EXISTING_ROWS))
    return bronze_table


def files_in(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_unwritten_table_returns_empty_dataframe_with_schema(warehouse):
    assert warehouse.read(BRONZE).schema.simpleString() == BRONZE.schema.simpleString()
    assert warehouse.read(BRONZE).isEmpty()


def test_upsert_writes_only_affected_keys(spark, bronze):
    files_before, pre_upsert_df = files_in(bronze.path), bronze.read()
    batch = [(2, NEW, "9", None, "new"), (3, NEW, "3", None, "new")]
    assert bronze.upsert(table(spark, BRONZE, COLUMNS, *batch), keep=["source"]) == 2
    assert collect_rows(bronze.read(), COLUMNS) == [
        EXISTING_ROWS[0],
        (2, NEW, "9", None, "old"),
        batch[1],
    ]
    assert {file.parent.name for file in files_in(bronze.path) - files_before} == {
        "ref_year=2025"
    }
    assert collect_rows(pre_upsert_df, COLUMNS) == EXISTING_ROWS

    bronze.append(
        table(spark, BRONZE, "series_id ref_date", *((n, NEW) for n in range(10, 500)))
    )
    files_before = files_in(bronze.path)
    bronze.upsert(
        table(spark, BRONZE, COLUMNS, *batch, (10, NEW, "7", None, "x")),
        keep=["source"],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files_in(bronze.path) - files_before
        )
        == 1
    )


def test_read_and_sql_view_merge_deltas_in_commit_order(spark, bronze):
    bronze.expose("layered_bronze")
    for raw_value in ("7", "9", "8"):
        bronze.upsert(table(spark, BRONZE, COLUMNS, (2, NEW, raw_value, None, "new")))
    bronze.append(table(spark, BRONZE, COLUMNS, (3, NEW, "3", None, "new")))
    bronze.upsert(table(spark, BRONZE, COLUMNS, (3, NEW, "4", None, "new")))
    for df in (bronze.read(), spark.table("layered_bronze")):
        assert collect_rows(df, "series_id value_raw") == [(1, "1"), (2, "8"), (3, "4")]


def test_read_after_compaction_skips_older_versions(spark, bronze, monkeypatch):
    bronze.upsert(table(spark, BRONZE, COLUMNS, EXISTING_ROWS[0]))
    bronze.compact()
    bronze.expose("compacted_bronze")
    patterns = []
    monkeypatch.setattr(
        versions, "find", lambda *args: patterns.append(args[-1]) or find(*args)
    )
    assert collect_rows(bronze.read(), COLUMNS) == EXISTING_ROWS
    accessed_paths = [*patterns, *spark.table("compacted_bronze").inputFiles()]
    assert set(re.findall(r"version=[\w*-]+", " ".join(accessed_paths))) == {
        "version=00000003-full"
    }


def test_noop_rerun_refreshes_stale_view_after_post_commit_crash(
    spark, bronze, monkeypatch
):
    bronze.expose("stopped_bronze")
    batch_df = table(spark, BRONZE, "series_id", (3,))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(type(bronze), "_point", lambda *_: sys.exit())
        bronze.insert_missing(batch_df)
    assert spark.table("stopped_bronze").count() == 2
    assert bronze.insert_missing(batch_df) == 0
    assert spark.table("stopped_bronze").count() == 3


def test_out_of_range_years_share_partition_and_are_preserved_by_upsert(spark, bronze):
    bronze.append(table(spark, BRONZE, "ref_date", ("1500-01-01",), ("1999-01-01",)))
    bronze.upsert(table(spark, BRONZE, "ref_date", ("1999-01-01",), ("9999-01-01",)))
    years = [ref_date.year for (ref_date,) in collect_rows(bronze.read(), "ref_date")]
    assert years == [1500, 1999, 2020, 2025, 9999]
    assert len({file.parent.name for file in files_in(bronze.path)}) == 4


def test_insert_missing_is_noop_for_existing_keys(spark, bronze):
    files_before = files_in(bronze.path)
    assert (
        bronze.insert_missing(table(spark, BRONZE, "series_id ref_date", (1, OLD))) == 0
    )
    assert files_in(bronze.path) == files_before


@pytest.mark.parametrize(
    ("spec", "columns", "rows", "rule"),
    [
        (BRONZE, "value_raw", [(None,)], "value_raw_null"),
        (BRONZE, "value_raw", [("1",), ("2",)], "repeated_key"),
        (EVENTS, "event_type", [("OTHER",)], "event_type_not_allowed"),
    ],
)
def test_invalid_batch_is_rejected_before_writing(
    spark, warehouse, spec, columns, rows, rule
):
    with pytest.raises(ConstraintError, match=rule):
        warehouse.table(spec).upsert(table(spark, spec, columns, *rows))
    assert not Path(warehouse.root).exists()


def test_version_without_success_marker_is_ignored(spark, bronze):
    uncommitted_path = f"{bronze.path}/version=00000002-full"
    table(spark, BRONZE, "series_id", (9,)).write.parquet(
        f"{uncommitted_path}/ref_year=2025"
    )
    bronze.append(table(spark, BRONZE, "series_id", (3,)))
    assert collect_rows(bronze.read(), "series_id") == [(1,), (2,), (3,)]
    assert bronze.unused_folders() == [uncommitted_path]


def test_partition_emptied_by_delete_stays_empty(spark, bronze):
    bronze.delete(spark.createDataFrame([(1,)], "series_id long"))
    assert collect_rows(bronze.read(), COLUMNS) == EXISTING_ROWS[1:]


def test_scan_prunes_partitions_outside_date_range(bronze):
    scan_df = bronze.scan(["series_id"], DateRange(date(2024, 7, 1), NEW))
    assert collect_rows(scan_df) == [(2,)]
    assert {Path(file).parent.name for file in scan_df.inputFiles()} == {
        "ref_year=2025"
    }


def test_first_write_copies_seed_rows_without_validation(spark, warehouse):
    invalid_df = table(spark, EVENTS, "event_type", ("spike_up",), ("spike_up",))
    seeded_table = Warehouse(spark, warehouse.root, {EVENTS: invalid_df}).table(EVENTS)
    seeded_table.append(table(spark, EVENTS, "event_type", ("CROSS_MM",)))
    seeded_table.create()
    assert collect_rows(warehouse.read(EVENTS), "event_type") == [
        ("CROSS_MM",),
        *[("spike_up",)] * 2,
    ]


def test_compaction_preserves_rows_and_old_files(spark, bronze):
    files_before = files_in(bronze.path)
    bronze.compact()
    assert collect_rows(bronze.read(), COLUMNS) == EXISTING_ROWS
    assert set().union(*map(files_in, bronze.unused_folders())) == files_before


def test_rewrites_preserve_columns_added_by_streaming(spark, warehouse, bronze):
    feed_table = warehouse.table(FEED_BRONZE)
    feed_table.append(table(spark, FEED_BRONZE, "series_id arrival_id", (3, 30)))
    bronze.compact()
    bronze.delete(spark.createDataFrame([(1,)], "series_id long"))
    assert collect_rows(feed_table.read(), "series_id arrival_id") == [
        (2, None),
        (3, 30),
    ]


def test_sql_view_switches_from_snapshot_to_table_on_first_write(
    spark, warehouse, snapshots
):
    seeded_table = Warehouse.from_snapshot(
        spark, warehouse.root, snapshots["awkward"]
    ).table(BRONZE)
    seeded_table.expose("opened_bronze")
    count_before = spark.table("opened_bronze").count()
    assert count_before and not seeded_table.exists()
    seeded_table.append(table(spark, BRONZE, "series_id", (1000,)))
    assert spark.table("opened_bronze").count() == count_before + 1


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(mock_spark, "step").startswith("hdfs:///shared/step_")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}), "step")
