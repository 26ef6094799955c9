"""Streaming version of the recurring run: loads responses into bronze, silver, mart and events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from seriesmart.functions.numbers import NumberParser, read_comma_number
from seriesmart.operators.events import detect_mart_alerts
from seriesmart.operators.merge import (
    MergeRule,
    apply_defaults,
    get_last_per_key,
    overwrite_if_newer,
)
from seriesmart.operators.refine import (
    UNREADABLE,
    with_catalog_metadata,
    with_parsed_value,
)
from seriesmart.operators.responses import (
    ELEMENT_ORDER,
    join_requests,
    deduplicate_elements,
)
from seriesmart.operators.screening import filter_accepted, filter_rejected
from seriesmart.operators.timeseries import with_previous
from seriesmart.plans.gold import record_events, refresh_mart
from seriesmart.plans.ingest import parse_active_elements
from seriesmart.plans.refine import decimal_marks
from seriesmart.schemas import (
    BIGINT,
    BRONZE,
    CATALOG,
    TIMESTAMP,
    INT,
    MART,
    OBSERVATION_KEY,
    REJECTED_ELEMENTS,
    REJECTED_VALUES,
    RESPONSES,
    SILVER,
    optional,
)
from seriesmart.session import cached, run_concurrently
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream

# Rows track their source element so that an older response never overwrites a newer one.
_LINEAGE_FIELDS = (
    optional("fetched_at", TIMESTAMP),
    optional("response_id", BIGINT),
    optional("element_pos", INT),
)
BRONZE_WITH_LINEAGE = BRONZE.extended(*_LINEAGE_FIELDS)
SILVER_WITH_LINEAGE = SILVER.extended(*_LINEAGE_FIELDS)


def refresh_layers(
    warehouse: Warehouse,
    folder: str,
    requests: DataFrame,
    now: datetime,
    files_per_batch: int | None = None,
    read_number: NumberParser = read_comma_number,
) -> None:
    """Process the response files in ``folder`` through all layers.

    Unlike the daily run, this applies revisions: silver keeps each date's latest parseable value.
    Alerts are evaluated on all dates, since a batch may contain many. A row written by another job
    is overwritten only by responses fetched after it was loaded. Existing keys keep their source.
    """

    def process_batch(responses_df: DataFrame, _batch_id: int) -> None:
        elements_df = parse_active_elements(
            warehouse, join_requests(responses_df, requests)
        )
        parsed_df = with_parsed_value(
            elements_df, read_number, decimal_marks(warehouse)
        )
        # Deduplicate unparseable values separately so they can't replace a date's latest valid one.
        deduplicated_df = deduplicate_elements(
            parsed_df, apart=when(isnull("value_num"), col("value_raw"))
        )
        with cached(apply_defaults(deduplicated_df, BRONZE, now)) as batch_df:
            if batch_df.count():
                valid_df = filter_accepted(batch_df).filter(isnotnull("value_num"))
                run_concurrently(
                    warehouse.spark,
                    lambda: _upsert_bronze(warehouse, filter_accepted(batch_df)),
                    lambda: _update_silver_and_gold(warehouse, valid_df, now),
                    lambda: _quarantine_invalid_rows(warehouse, batch_df),
                )

    stream_df = read_landing_stream(warehouse.spark, folder, RESPONSES, files_per_batch)
    drain(warehouse, "refresh", stream_df, process_batch)


def _build_keep_latest_rule(load_time_col: str) -> MergeRule:
    def recency_key(row: Column) -> Column:
        effective_ts = coalesce(row["fetched_at"], row[load_time_col])
        tiebreakers = row["response_id"], row["element_pos"]
        return struct(effective_ts, row["fetched_at"].isNull(), *tiebreakers)

    return overwrite_if_newer(recency_key, keep=["source"])


def _upsert_bronze(warehouse: Warehouse, accepted_df: DataFrame) -> None:
    latest_df = get_last_per_key(
        accepted_df.select(*BRONZE_WITH_LINEAGE.columns), OBSERVATION_KEY, ELEMENT_ORDER
    )
    warehouse.table(BRONZE_WITH_LINEAGE).merge(
        latest_df, _build_keep_latest_rule("ingested_at")
    )


def _update_silver_and_gold(
    warehouse: Warehouse, valid_df: DataFrame, now: datetime
) -> None:
    silver_df = apply_defaults(
        with_catalog_metadata(valid_df, warehouse.read(CATALOG)), SILVER, now
    )
    warehouse.table(SILVER_WITH_LINEAGE).merge(
        silver_df, _build_keep_latest_rule("load_ts"), cache=False
    )
    refresh_mart(warehouse, warehouse.read(SILVER), valid_df, now)
    record_events(
        warehouse, detect_mart_alerts(warehouse.read(MART), with_previous), now
    )


def _quarantine_invalid_rows(warehouse: Warehouse, rows: DataFrame) -> None:
    warehouse.table(REJECTED_ELEMENTS).insert_missing(
        filter_rejected(rows), cache=False
    )
    unparseable_df = (
        filter_accepted(rows)
        .filter(isnull("value_num"))
        .withColumn("reason", lit(UNREADABLE))
    )
    warehouse.table(REJECTED_VALUES).insert_missing(unparseable_df, cache=False)
