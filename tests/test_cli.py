"""End-to-end CLI tests, including warehouse initialization."""

import pytest

from seriesmart.cli import main, discover_queries
from seriesmart.queries import quality_sql, streams_sql
from seriesmart.schemas import CATALOG, FEED, RUN_LOG, SILVER
from seriesmart.sources.snapshot import read_snapshot, snapshot_path
from seriesmart.streaming.volume import FEED_HOURS
from tests.support import assert_matches_sql, collect_column, collect_rows


def test_stages_run_individually_and_as_pipeline(warehouse, snapshots, capsys):
    root = warehouse.root
    snapshot_dir = snapshots["awkward"]
    run_time_arg = "--at=2025-07-01T07:30-03:00"
    main(["init", root, "--snapshot", snapshot_dir, "--sql-prefix", "cli_"])
    main(["register", root, snapshot_dir])
    main(["ingest", root, snapshot_dir, run_time_arg])
    for command in ("refine", "revise", "mart", "alerts"):
        main([command, root, run_time_arg])
    main(
        ["daily", root, "--landed", snapshot_dir, "--lookback-days", "30", run_time_arg]
    )
    main(["correct", root, snapshot_dir, run_time_arg])
    main(
        [
            "update",
            root,
            "1",
            "12345",
            "--no-active",
            "--unit",
            "new unit",
            run_time_arg,
        ]
    )
    main(["repair", root, run_time_arg])
    main(["decimal", root, "dot", "2", run_time_arg])
    main(
        [
            "measure",
            root,
            "other",
            "2",
            "--fill-as",
            "other_ff",
            "--sql-prefix",
            "cli_",
            run_time_arg,
        ]
    )
    main(["delete", root, "3", "4"])
    silver_rows = collect_rows(warehouse.read(SILVER))
    main(["compact", root])

    assert "6 series added" in capsys.readouterr().out
    stages = collect_column(
        warehouse.read(RUN_LOG).dropna(subset="details"), "workflow_name", "run_id"
    )
    assert stages == ["ingest", "refine", "mart", "alerts"] * 2
    assert warehouse.read(CATALOG).filter("series_id IN (3, 4)").isEmpty()
    updated_df = warehouse.read(CATALOG).filter("series_id = 1")
    assert collect_rows(updated_df, "active unit") == [(False, "new unit")]
    filled_df = warehouse.spark.table("cli_gold.v_macro_daily_ffill")
    assert not filled_df.filter("other = 5.1234 AND other_ff = other").isEmpty()
    assert collect_rows(warehouse.spark.table("cli_silver.series_daily")) == silver_rows


def test_stream_reads_source_table_from_landing_dir(
    spark, warehouse, snapshots, tmp_path
):
    read_snapshot(spark, snapshots["awkward"], FEED).write.parquet(
        snapshot_path(tmp_path, FEED)
    )
    warehouse.table(CATALOG).create()
    main(["stream", "volume", warehouse.root, str(tmp_path)])
    assert_matches_sql(
        warehouse.read(FEED_HOURS), streams_sql.HOURLY_FEED_VOLUME, snapshots["awkward"]
    )


def test_rejects_uninitialized_warehouse(warehouse):
    with pytest.raises(SystemExit, match="run init first"):
        main(["mart", warehouse.root])


def test_runs_query_by_name(spark, snapshots, tmp_path):
    output_path = str(tmp_path / "coverage")
    main(["query", "series_coverage", snapshots["awkward"], "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), quality_sql.COVERAGE, snapshots["awkward"]
    )


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
