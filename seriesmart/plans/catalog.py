"""Add, update and delete catalog series."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from seriesmart.operators.catalog import (
    ENTRY_ORDER,
    apply_catalog_changes,
    parse_entries,
    validate_entries,
)
from seriesmart.operators.merge import apply_defaults, get_first_per_key
from seriesmart.operators.screening import filter_accepted, filter_rejected
from seriesmart.schemas import BRONZE, CATALOG, REJECTED_ENTRIES, SILVER, UNKNOWN_SERIES
from seriesmart.session import cached, run_concurrently
from seriesmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def add_series(warehouse: Warehouse, series: DataFrame, now: datetime) -> int:
    """Insert series with new ids, using defaults for omitted columns. Return the insert count."""
    return warehouse.table(CATALOG).insert_missing(apply_defaults(series, CATALOG, now))


def register(warehouse: Warehouse, exports: DataFrame, now: datetime) -> int:
    """Insert the first valid entry for each new series in ``exports``; quarantine invalid ones."""
    with cached(validate_entries(parse_entries(exports))) as entries:
        warehouse.table(REJECTED_ENTRIES).insert_missing(
            filter_rejected(entries), cache=False
        )
        valid_entries = filter_accepted(entries).drop("original_json")
        return add_series(
            warehouse, get_first_per_key(valid_entries, CATALOG.key, ENTRY_ORDER), now
        )


def update_catalog_series(
    warehouse: Warehouse, changes: DataFrame, now: datetime
) -> int:
    """Activate, deactivate or edit existing catalog series, and return the number changed.

    ``changes`` has one row per ``series_id``, with any of ``series_name``, ``source_url``, ``unit``
    and ``active``; nulls keep the stored value. Only changed series get a new ``updated_at``, and
    their history is preserved. Ids missing from the catalog go to the ``unknown_series`` table.
    """
    catalog = warehouse.table(CATALOG)
    unknown_table = warehouse.table(UNKNOWN_SERIES)
    with cached(changes.select("*")) as cached_changes:
        unmatched = cached_changes.join(catalog.read(), "series_id", "left_anti")
        if count := unknown_table.insert_missing(
            apply_defaults(unmatched, UNKNOWN_SERIES, now), False
        ):
            logger.warning(
                "%d series are not listed; their ids are in %s",
                count,
                unknown_table.path,
            )
        updated = apply_catalog_changes(catalog.read(), cached_changes).drop(
            "updated_at"
        )
        return catalog.upsert(apply_defaults(updated, CATALOG, now))


def delete_series(warehouse: Warehouse, series: DataFrame) -> None:
    """Delete ``series`` from bronze, silver and the catalog, leaving the mart and events unchanged.

    Catalog entries are deleted last, so an interrupted call can be retried and never leaves
    orphaned bronze or silver rows.
    """
    series_ids = series.select("series_id")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(BRONZE).delete(series_ids),
        lambda: warehouse.table(SILVER).delete(series_ids),
    )
    warehouse.table(CATALOG).delete(series_ids)
