"""Spark session configuration and helpers for partitioning, caching and running actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    # A duplicate key in a JSON object must not make the whole document fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE choose the partition count of cached DataFrames based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs require to an existing session."""
    for name, value in RUNTIME_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that they are shipped with each task.

    Executors then need numpy, pandas and pyarrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(import_module(__package__))


def spread(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition ``rows`` by ``key_columns`` before CPU-intensive work such as parsing.

    AQE coalesces partitions by byte size and would leave cores idle on a small input, so small
    inputs get one partition per core. For larger inputs, Spark chooses the partition count.
    """
    return (
        rows.repartition(_get_default_parallelism(rows), *key_columns)
        if _is_small_input(rows)
        else rows.repartition(*key_columns)
    )


def repartition_if_few_files(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition like ``spread``, but only if input files are too few and small to use all cores."""
    needs_repartition = _count_input_files(rows) < _get_default_parallelism(
        rows
    ) and _is_small_input(rows)
    return (
        rows.repartition(_get_default_parallelism(rows), *key_columns)
        if needs_repartition
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _is_small_input(rows: DataFrame) -> bool:
    """Check whether the estimated input size of ``rows`` is less than one full split per core."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    max_partition_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return input_bytes < max_partition_bytes * _get_default_parallelism(rows)


def _count_input_files(rows: DataFrame) -> int:
    # Avoid DataFrame.inputFiles(), which makes one JVM call per file name.
    return len(rows._jdf.inputFiles())
