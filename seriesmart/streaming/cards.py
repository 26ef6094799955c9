"""Streaming job that maintains a card for each series with its latest parseable value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from seriesmart.functions.numbers import read_comma_number
from seriesmart.operators.feed import ARRIVAL_ORDER, filter_valid_arrivals
from seriesmart.operators.merge import get_last_per_key, overwrite_if_newer
from seriesmart.schemas import (
    BIGINT,
    DATE,
    FEED,
    TIMESTAMP,
    VALUE_DECIMAL,
    TableSpec,
    required,
)
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream

CARDS = TableSpec(
    "gold",
    "series_cards",
    (
        required("series_id", BIGINT),
        required("ref_date", DATE),
        required("value_num", VALUE_DECIMAL),
        required("received_at", TIMESTAMP),
        required("arrival_id", BIGINT),
    ),
    key=("series_id",),
)

# A revision of the latest date updates the card; late-arriving data for an older date does not.
_CARD_ORDER = ("ref_date", *ARRIVAL_ORDER)


def update_cards(
    warehouse: Warehouse, folder: str, files_per_batch: int | None = None
) -> None:
    """Update the series cards from the feed files in ``folder``."""
    feed_df = read_landing_stream(warehouse.spark, folder, FEED, files_per_batch)
    parsed_df = (
        filter_valid_arrivals(feed_df)
        .withColumn("value_num", read_comma_number(col("value_raw")))
        .filter(isnotnull("value_num"))
        .select(*CARDS.columns)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = get_last_per_key(batch_df, CARDS.key, _CARD_ORDER)
        merge_rule = overwrite_if_newer(
            lambda card: struct(*(card[name] for name in _CARD_ORDER))
        )
        warehouse.table(CARDS).merge(latest_df, merge_rule)

    drain(warehouse, "cards", parsed_df, process_batch)
