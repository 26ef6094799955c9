"""The refine stage (bronze to silver), and the jobs that apply revisions and late arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seriesmart.functions.dates import DateRange
from seriesmart.functions.numbers import NumberParser, read_comma_number
from seriesmart.operators.audits import profile_number_formats
from seriesmart.operators.catalog import filter_by_series
from seriesmart.operators.constraints import validate_batch
from seriesmart.operators.feed import classify_arrivals, deduplicate_arrivals
from seriesmart.operators.merge import apply_defaults, join_observations
from seriesmart.operators.refine import (
    UNREADABLE,
    get_new_bronze_rows,
    compute_silver_changes,
    parse_bronze_rows,
    with_parsed_value,
)
from seriesmart.operators.screening import filter_accepted, filter_rejected
from seriesmart.plans.ingest import upsert_bronze
from seriesmart.plans.run_log import StageCounts
from seriesmart.schemas import (
    BRONZE,
    CATALOG,
    DECIMAL_MARKS,
    OBSERVATION_KEY,
    REJECTED_VALUES,
    SILVER,
    PENDING_ROWS,
)
from seriesmart.session import cached, run_concurrently
from seriesmart.sources.files import list_names_descending, materialize, touch
from seriesmart.sources.table import Table
from seriesmart.sources.warehouse import Warehouse


def refine(
    warehouse: Warehouse,
    now: datetime,
    read_number: NumberParser = read_comma_number,
    series: DataFrame | None = None,
) -> StageCounts:
    """Parse and append bronze rows of any age missing from silver, optionally only for ``series``.

    Existing silver rows are never updated. Unparseable values and rows of series not in the
    catalog are quarantined; the latter don't count as read. Both are retried on every run.
    """
    silver = warehouse.table(SILVER)
    quarantine = warehouse.table(REJECTED_VALUES)
    # List versions before reading, so that a concurrent write is not checkpointed as processed.
    bronze_versions = warehouse.table(BRONZE).versions()
    pending_df = filter_by_series(pending_rows(warehouse), series)
    with cached(_parse_bronze(warehouse, pending_df, read_number)) as parsed_df:
        silver_df = apply_defaults(parsed_df, SILVER, now)
        batch = validate_batch(
            silver_df, SILVER, unreadable=col("reason") == UNREADABLE
        )
        run_concurrently(
            warehouse.spark,
            lambda: silver.append(filter_accepted(silver_df), checked=batch),
            lambda: quarantine.insert_missing(filter_rejected(parsed_df), cache=False),
        )
        if bronze_versions and series is None:
            _save_refine_checkpoint(
                warehouse, filter_rejected(parsed_df), bronze_versions[-1].number
            )
    unparseable_count = batch.tallies["unreadable"]
    return StageCounts(batch.rows + unparseable_count, batch.rows, unparseable_count)


def pending_rows(warehouse: Warehouse) -> DataFrame:
    """Return exactly the bronze rows whose series and date are missing from silver.

    Reads incrementally: only the rows left pending by the last refine stage, the rows written
    since, and the matching years of silver. Falls back to a full comparison of both tables if
    there is no checkpoint yet, or if either table has been rewritten.
    """
    bronze, silver, pending = map(warehouse.table, (BRONZE, SILVER, PENDING_ROWS))
    checkpoint = next(
        list_names_descending(warehouse.spark, f"{pending.path}/_as_of", "*"), "0-0"
    )
    new_bronze_versions, new_silver_versions = map(
        Table.added_since, (bronze, silver), map(int, checkpoint.split("-"))
    )
    if new_bronze_versions is None or new_silver_versions is None:
        return get_new_bronze_rows(
            bronze.read().select(*PENDING_ROWS.columns), silver.read()
        )
    incremental_df = bronze.read_versions(new_bronze_versions).select(
        *PENDING_ROWS.columns
    )
    still_pending_df = get_new_bronze_rows(
        get_new_bronze_rows(pending.read(), incremental_df),
        silver.read_versions(new_silver_versions),
    )
    return get_new_bronze_rows(
        incremental_df, silver.read(bronze.years_of(new_bronze_versions))
    ).unionByName(still_pending_df)


def decimal_marks(warehouse: Warehouse) -> DataFrame | None:
    """Return the per-series decimal mark overrides, or None if none was ever set."""
    overrides = warehouse.table(DECIMAL_MARKS)
    return overrides.read() if overrides.exists() else None


def set_decimal_mark(
    warehouse: Warehouse, series: DataFrame, decimal_mark: str, now: datetime
) -> DataFrame:
    """Set the decimal mark that all jobs use for ``series``; return the corrected silver rows."""
    series_ids_df = materialize(series.select("series_id").distinct())
    warehouse.table(DECIMAL_MARKS).upsert(
        series_ids_df.withColumn("decimal_mark", lit(decimal_mark)), cache=False
    )
    return revise(warehouse, now, series=series_ids_df)


def repair_dot_decimal_series(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Set the decimal mark to a dot for series whose raw values mostly use decimal dots."""
    dot_decimal_df = profile_number_formats(warehouse.read(BRONZE)).filter("suspect")
    return set_decimal_mark(warehouse, dot_decimal_df, "dot", now)


def revise(
    warehouse: Warehouse,
    now: datetime,
    read_number: NumberParser = read_comma_number,
    series: DataFrame | None = None,
) -> DataFrame:
    """Upsert silver from bronze to apply revised values and renames to rows already loaded.

    Returns the written rows, with ``change_kind`` and ``old_value``. Unchanged rows keep their
    load timestamp, and unparseable values are ignored.
    """
    silver = warehouse.table(SILVER)
    bronze_df = filter_by_series(warehouse.read(BRONZE), series)
    valid_df = filter_accepted(_parse_bronze(warehouse, bronze_df, read_number))
    with_defaults_df = apply_defaults(
        compute_silver_changes(valid_df, filter_by_series(silver.read(), series)),
        SILVER,
        now,
    )
    changes_df = materialize(
        with_defaults_df.select(*SILVER.columns, "change_kind", "old_value")
    )
    silver.upsert(changes_df, cache=False)
    return changes_df


def process_late_arrivals(
    warehouse: Warehouse, feed_df: DataFrame, now: datetime, window: DateRange
) -> DataFrame:
    """Load late-arriving observations into bronze and silver, and return the ``outcome`` of each.

    Within ``window``, every raw value of a cataloged series is upserted into bronze. Only dates
    missing from silver are appended to it, so revisions stay in bronze until ``revise`` is run.
    """
    catalog_df = warehouse.read(CATALOG)
    silver = warehouse.table(SILVER)
    parsed_df = with_parsed_value(
        deduplicate_arrivals(feed_df), read_comma_number, decimal_marks(warehouse)
    )
    classified_df = classify_arrivals(parsed_df, catalog_df, silver.read(), window)
    arrivals_df = materialize(
        classified_df.select(
            *OBSERVATION_KEY,
            "value_raw",
            "payload_json",
            "source",
            "arrived_value",
            "outcome",
        )
    )
    outcome = col("outcome")
    accepted_df = arrivals_df.filter(~outcome.isin("unlisted", "outside_window"))
    upsert_bronze(warehouse, accepted_df, now, cache=False)
    # Re-read bronze: silver takes its source from there, and existing keys keep their original one.
    bronze_df = warehouse.table(BRONZE).scan(PENDING_ROWS.columns, window)
    new_df = join_observations(
        bronze_df, arrivals_df.filter(outcome == "new"), "left_semi"
    )
    silver.append(
        apply_defaults(_parse_bronze(warehouse, new_df, read_comma_number), SILVER, now)
    )
    return arrivals_df.select(*OBSERVATION_KEY, "outcome", "arrived_value")


def _parse_bronze(
    warehouse: Warehouse, bronze_df: DataFrame, read_number: NumberParser
) -> DataFrame:
    return parse_bronze_rows(
        bronze_df, warehouse.read(CATALOG), read_number, decimal_marks(warehouse)
    )


def _save_refine_checkpoint(
    warehouse: Warehouse, pending_df: DataFrame, bronze_version: int
) -> None:
    """Save the pending rows, then the table versions up to which all other rows are in silver."""
    pending = warehouse.table(PENDING_ROWS)
    silver_version = warehouse.table(SILVER).versions()[-1].number
    pending.replace(pending_df)
    touch(
        warehouse.spark,
        f"{pending.path}/_as_of/{bronze_version:08d}-{silver_version:08d}",
    )
