"""Streaming job that upserts the observation feed into bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from seriesmart.operators.feed import get_incomplete_arrivals, deduplicate_arrivals
from seriesmart.schemas import (
    BIGINT,
    BRONZE,
    FEED,
    TIMESTAMP,
    REJECTED_ARRIVALS,
    optional,
)
from seriesmart.session import run_concurrently
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream

# Bronze rows track their first and last arrival so that late data can be merged in the right order.
FEED_BRONZE = BRONZE.extended(
    optional("arrival_id", BIGINT),
    optional("first_received_at", TIMESTAMP),
    optional("first_arrival_id", BIGINT),
)


def upsert_from_feed(
    warehouse: Warehouse, folder: str, files_per_batch: int | None = None
) -> None:
    """Merge the feed files in ``folder`` into bronze, and quarantine incomplete rows.

    Regardless of file order, each key takes its raw value and ``ingested_at`` from its last arrival
    and its source from its first. A row written by another job is overwritten only by arrivals
    received after its ``ingested_at``, and keeps its source.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = deduplicate_arrivals(batch_df).withColumnRenamed(
            "received_at", "ingested_at"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(FEED_BRONZE).merge(
                deduplicated_df, _merge_by_arrival_order
            ),
            lambda: warehouse.table(REJECTED_ARRIVALS).insert_missing(
                get_incomplete_arrivals(batch_df)
            ),
        )

    drain(
        warehouse,
        "bronze",
        read_landing_stream(warehouse.spark, folder, FEED, files_per_batch),
        process_batch,
    )


def _merge_by_arrival_order(old: Column, new: Column) -> dict[str, Column]:
    def last_arrival_key(row: Column) -> Column:
        return struct(row["ingested_at"], row["arrival_id"].isNull(), row["arrival_id"])

    def first_arrival_key(row: Column) -> Column:
        return struct(row["first_received_at"], row["first_arrival_id"])

    first_arrival_cols = ("source", "first_received_at", "first_arrival_id")
    return {
        "*": last_arrival_key(old) >= last_arrival_key(new),
        **dict.fromkeys(
            first_arrival_cols, first_arrival_key(old) <= first_arrival_key(new)
        ),
    }
