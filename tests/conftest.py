import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seriesmart.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_TABLES
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # A large half-hour UTC offset with DST exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class Snapshots(dict):
    """Snapshot directories by name. Only tests that use sample data require TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"sample": "sf0.01", "large": "sf0.1"}[name]
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(f"set TEST_DATA_DIR to the folder that holds {scale_factor}")
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> Snapshots:
    """Input directories: sample data at two scale factors, edge-case rows, and empty tables."""
    base_dir = tmp_path_factory.mktemp("snapshots")
    return Snapshots(
        awkward=write_snapshot(base_dir / "awkward", EDGE_CASE_TABLES),
        empty=write_snapshot(base_dir / "empty", dict.fromkeys(EDGE_CASE_TABLES, [])),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
