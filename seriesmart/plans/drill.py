"""Fault injection for recovery drills: fail a job mid-write to verify that a restart recovers."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, monotonically_increasing_id

from seriesmart.schemas import TableSpec
from seriesmart.sources.table import SUCCESS_MARKER_CONFIG_KEY, Table
from seriesmart.sources.warehouse import Warehouse

_FAULT_MESSAGE = "the recovery drill stopped this write"


class InjectedWriteError(RuntimeError):
    """Raised when a recovery drill deliberately fails a write."""


class FaultInjectingWarehouse(Warehouse):
    """A view of ``warehouse`` in which every write to the ``stop_at`` table fails partway."""

    def __init__(self, warehouse: Warehouse, stop_at: TableSpec):
        super().__init__(warehouse.spark, warehouse.root, warehouse.opening)
        self.stop_at = stop_at

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, with fault injection if it is the ``stop_at`` table."""
        table = super().table(spec)
        if spec.name != self.stop_at.name:
            return table
        return _FaultInjectingTable(self.spark, table.spec, table.path, table.opening)


class _FaultInjectingTable(Table):
    def _save(self, df: DataFrame, output_dir: str) -> None:
        # Each task fails on its second row, while its output file is open. A write with at most
        # one row per task completes, but still produces no success marker.
        fault_condition = assert_true(
            monotonically_increasing_id() % 2 == 0, _FAULT_MESSAGE
        ).isNull()
        try:
            self._writer(df.filter(fault_condition)).option(
                SUCCESS_MARKER_CONFIG_KEY, False
            ).parquet(output_dir)
        except (PySparkException, Py4JJavaError) as error:
            if _FAULT_MESSAGE not in str(error):
                raise
        raise InjectedWriteError(f"{_FAULT_MESSAGE}: {output_dir}")
