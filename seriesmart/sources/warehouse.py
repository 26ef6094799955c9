"""Access to the warehouse tables stored under a single root folder."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from seriesmart.layout import DEFAULT_LAYOUT, MartLayout
from seriesmart.schemas import LAYER_TABLES, MART, MART_LAYOUT, TableSpec
from seriesmart.session import configure_session
from seriesmart.sources.files import to_absolute_path
from seriesmart.sources.snapshot import snapshot_path
from seriesmart.sources.table import InitialData, Table


class Warehouse:
    """A collection of tables stored at ``<root>/<layer>/<table>``.

    ``initial_data`` maps tables to their initial rows. The object holds no other state: jobs read
    everything else from storage under the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_data: Mapping[TableSpec, InitialData] | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = to_absolute_path(spark, root)
        self.opening = dict(initial_data or {})

    @classmethod
    def from_snapshot(
        cls,
        spark: SparkSession,
        root: str,
        snapshot_dir: str,
        specs: Iterable[TableSpec] = LAYER_TABLES,
    ) -> Warehouse:
        """Create a warehouse initialized from a snapshot. The snapshot is never modified."""
        folder = to_absolute_path(spark, snapshot_dir)
        return cls(spark, root, {spec: snapshot_path(folder, spec) for spec in specs})

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. The mart has every measure in this warehouse's layout."""
        spec = self.mart_layout().spec if spec is MART else spec
        path = f"{self.root}/{spec.layer}/{spec.name}"
        initial_data_by_name = {
            table_spec.name: data for table_spec, data in self.opening.items()
        }
        return Table(self.spark, spec, path, initial_data_by_name.get(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a table."""
        return self.table(spec).read()

    def mart_layout(self) -> MartLayout:
        """Return the mart's stored column layout, or the default if none is stored."""
        layout_table = self.table(MART_LAYOUT)
        if not layout_table.exists():
            return DEFAULT_LAYOUT
        return MartLayout(**json.loads(layout_table.read().first().layout))
