"""Ledger tables that persist rows from earlier micro-batches as streaming state.

Rows are stored by ``day``, so a batch looks up only the days it affects, regardless of how late it
arrives or how long the stream has been running.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from seriesmart.schemas import BIGINT, DATE, TableSpec, required
from seriesmart.sources.table import Table


def build_ledger_spec(name: str, *fields: StructField) -> TableSpec:
    """Build the spec for a ledger table with ``day``, ``batch_id`` and the given ``fields``."""
    columns = (required("day", DATE), required("batch_id", BIGINT), *fields)
    return TableSpec("state", name, columns, key=("day", "batch_id"), dated_by="day")


def record_batch(ledger: Table, batch_df: DataFrame, batch_id: int) -> set[date]:
    """Idempotently append a micro-batch to the ledger and return the days it affects.

    The days are safe to collect: their count is bounded by the calendar, not by the batch size.
    """
    days = {day for (day,) in batch_df.select("day").distinct().collect()}
    if ledger.read_days(days).filter(col("batch_id") == batch_id).isEmpty():
        ledger.load(batch_df.withColumn("batch_id", lit(batch_id).cast("long")))
    return days
