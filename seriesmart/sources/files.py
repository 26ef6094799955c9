"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Lazily yield the names in ``folder`` that match a glob pattern, in descending order."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(path) or ()
    return (matches[i].getPath().getName() for i in reversed(range(len(matches))))


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to an absolute path."""
    fs, path = _get_filesystem_and_path(spark, location)
    return (
        location.rstrip("/") if path.isAbsolute() else fs.makeQualified(path).toString()
    )


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, so that readers of ``target`` see all its files at once."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seriesmart-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    scratch_path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
