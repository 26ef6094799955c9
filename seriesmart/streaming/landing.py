"""Helpers for streaming from landing folders and replaying stored tables into them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from seriesmart.schemas import TableSpec
from seriesmart.session import run_concurrently
from seriesmart.sources import files
from seriesmart.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the declared schema."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def drain(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available data to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored under the warehouse root, and the next call with the same ``job_name``
    resumes from it. An interrupted batch is replayed with the same rows and batch ID.
    The checkpoint is tied to the job's tables: use a new root to start from scratch.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_in_batches(
    df: DataFrame, time_column: str, folder: str, num_batches: int
) -> Iterator[int]:
    """Write ``df`` to ``folder`` in time-ordered batches, yielding each index once it has landed.

    Batches are roughly equal in size, and rows with the same timestamp stay in the same batch.
    """
    spark = df.sparkSession
    quantiles = [step / num_batches for step in range(1, num_batches + 1)]
    bounds = df.agg(
        percentile_approx(unix_micros(time_column), quantiles, 100)
    ).first()[0]
    cutoffs = [timestamp_micros(lit(bound)) for bound in bounds or [0] * num_batches]

    def stage_batch(index: int) -> None:
        batch_df = (
            df if index == 0 else df.filter(col(time_column) > cutoffs[index - 1])
        )
        if index < num_batches - 1:
            batch_df = batch_df.filter(col(time_column) <= cutoffs[index])
        batch_df.write.parquet(f"{folder}_staged/{index}")

    run_concurrently(
        spark, *(partial(stage_batch, index) for index in range(num_batches))
    )
    for index in range(num_batches):
        files.move(spark, f"{folder}_staged/{index}", f"{folder}/{index}")
        yield index
