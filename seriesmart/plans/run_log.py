"""Stage execution with a run log that serves as both audit trail and restart checkpoint."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import get_json_object, lit, timestamp_micros, unix_micros

from seriesmart.operators.merge import max_surrogate_id
from seriesmart.schemas import RUN_LOG
from seriesmart.sources import files
from seriesmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StageCounts(NamedTuple):
    """Row counts for one stage. ``rows_rejected`` is included in ``rows_read``."""

    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0


Stage = Callable[[], StageCounts]


def run_stage(
    warehouse: Warehouse, stage_name: str, stage: Stage, run_name: str | None = None
) -> StageCounts:
    """Run one stage and log its status: SUCCESS, WARN if it rejected rows, or ERROR if it failed.

    Exceptions are re-raised. If ``run_name`` is given, an empty marker file is written first, so
    that an attempt whose process is killed can be logged on restart.
    """
    start_micros = _now_micros()
    if run_name:
        files.touch(
            warehouse.spark,
            f"{_get_attempts_path(warehouse, run_name)}/{stage_name}-{start_micros}",
        )
    try:
        counts = stage()
    except Exception as error:
        details = {"run": run_name, "error": f"{type(error).__name__}: {error}"}
        _write_log_entry(
            warehouse,
            stage_name,
            "ERROR",
            start_micros,
            _now_micros(),
            StageCounts(),
            details,
        )
        raise
    status = "WARN" if counts.rows_rejected else "SUCCESS"
    details = {"run": run_name, "rows_rejected": counts.rows_rejected}
    _write_log_entry(
        warehouse, stage_name, status, start_micros, _now_micros(), counts, details
    )
    return counts


def run_stages(
    warehouse: Warehouse, run_name: str, stages: Mapping[str, Stage]
) -> None:
    """Run the stages in order, skipping those already logged as completed for ``run_name``.

    A stage is logged only after its table is written, and a failure stops the run. Stages are
    idempotent, so one that was interrupted between its write and its log entry is safely rerun.
    """
    logger.info("starting %s", run_name)
    log_columns = "workflow_name", unix_micros("started_at"), "status"
    log_entries = read_run_log(warehouse, run_name).select(*log_columns).collect()
    logged_attempts = {
        f"{stage_name}-{start_micros}" for stage_name, start_micros, _ in log_entries
    }
    for attempt in files.find(
        warehouse.spark, _get_attempts_path(warehouse, run_name), "*"
    ):
        if attempt not in logged_attempts:
            stage_name, _, start_micros = attempt.rpartition("-")
            details = {
                "run": run_name,
                "error": "the attempt was killed before it could be logged",
            }
            _write_log_entry(
                warehouse,
                stage_name,
                "ERROR",
                int(start_micros),
                None,
                StageCounts(),
                details,
            )

    completed_stages = {
        stage_name for stage_name, _, status in log_entries if status != "ERROR"
    }
    for stage_name, stage in stages.items():
        if stage_name in completed_stages:
            logger.info("%s is already done for %s", stage_name, run_name)
        else:
            run_stage(warehouse, stage_name, stage, run_name)


def read_run_log(warehouse: Warehouse, run_name: str) -> DataFrame:
    """Return the log entries for ``run_name``, one per stage attempt."""
    return warehouse.read(RUN_LOG).filter(
        get_json_object("details", "$.run") == run_name
    )


def _now_micros() -> int:
    return time.time_ns() // 1000


def _get_attempts_path(warehouse: Warehouse, run_name: str) -> str:
    return f"{warehouse.table(RUN_LOG).path}/_attempts/{run_name}"


def _write_log_entry(
    warehouse: Warehouse,
    stage_name: str,
    status: str,
    start_micros: int,
    end_micros: int | None,
    counts: StageCounts,
    details: Mapping[str, object],
) -> None:
    log_table = warehouse.table(RUN_LOG)
    entry_df = log_table.read().agg(
        (max_surrogate_id("run_id") + 1).alias("run_id"),
        lit(stage_name).alias("workflow_name"),
        lit(status).alias("status"),
        timestamp_micros(lit(start_micros)).alias("started_at"),
        timestamp_micros(lit(end_micros).cast("long")).alias("finished_at"),
        lit(counts.rows_read).cast("long").alias("rows_read"),
        lit(counts.rows_written).cast("long").alias("rows_written"),
        lit(json.dumps(details)).alias("details"),
    )
    log_table.load(entry_df)
    logger.info(
        "%s: %s, %d rows read, %d written, %d rejected", stage_name, status, *counts
    )
