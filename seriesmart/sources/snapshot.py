"""Read snapshots: directories with one ``<table>.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.schemas import TableSpec


def snapshot_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table within a snapshot."""
    return f"{folder}/{spec.name}.parquet"


def read_snapshot(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from a snapshot using its declared schema."""
    return spark.read.schema(spec.schema).parquet(snapshot_path(folder, spec))
