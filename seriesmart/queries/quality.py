"""Data-quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmart.operators import audits, constraints
from seriesmart.operators.refine import get_new_bronze_rows, parse_bronze_rows
from seriesmart.schemas import BRONZE, CATALOG, EVENTS, FEED, RUN_LOG, SILVER, TableSpec
from seriesmart.sources.snapshot import read_snapshot


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return constraint violations in the feed, run log and events, one per row and rule.

    The same rules can be enforced on write: see ``constraints.validate_batch``.
    """
    rules = {
        FEED: constraints.build_feed_rules(),
        RUN_LOG: constraints.build_allowed_value_rules(RUN_LOG),
        EVENTS: constraints.build_allowed_value_rules(EVENTS),
    }
    violations = {
        spec: constraints.find_violations(
            read_snapshot(spark, folder, spec), table_rules
        ).select(col(spec.columns[0]).alias("row_id"), "rule_name")
        for spec, table_rules in rules.items()
    }
    return _union_table_reports(violations).distinct()


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys in the feed, flagging those with conflicting values."""
    return constraints.find_duplicate_keys(read_snapshot(spark, folder, FEED))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series in bronze, silver and the feed that are missing from the catalog."""
    catalog = read_snapshot(spark, folder, CATALOG)
    orphans = {
        spec: audits.find_orphan_series(read_snapshot(spark, folder, spec), catalog)
        for spec in (BRONZE, SILVER, FEED)
    }
    return _union_table_reports(orphans).select(
        "table_name",
        "series_id",
        col("n").alias("row_count"),
        "first_date",
        "last_date",
    )


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and row count of each bronze series, as a post-ingest check."""
    return audits.coverage(read_snapshot(spark, folder, BRONZE))


def check_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze rows whose raw API payload is missing, malformed or differs from the row."""
    return audits.find_payload_mismatches(read_snapshot(spark, folder, BRONZE))


def audit_number_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile number formats per series to find those whose values the default parser inflates."""
    return audits.profile_number_formats(read_snapshot(spark, folder, BRONZE))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile bronze with silver and count the differences per series."""
    bronze, silver, catalog = (
        read_snapshot(spark, folder, s) for s in (BRONZE, SILVER, CATALOG)
    )
    return audits.reconcile_bronze_silver(bronze, silver, catalog)


def pending_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the refine stage: return bronze rows not yet in silver, with any rejection reason."""
    bronze, silver, catalog = (
        read_snapshot(spark, folder, s) for s in (BRONZE, SILVER, CATALOG)
    )
    return parse_bronze_rows(get_new_bronze_rows(bronze, silver), catalog).select(
        "series_id",
        "ref_date",
        "series_name",
        "unit",
        "source",
        "value_raw",
        "value_num",
        "reason",
    )


def series_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness of each active series in bronze, flagging missing or stale data."""
    catalog = read_snapshot(spark, folder, CATALOG)
    return audits.freshness(catalog, read_snapshot(spark, folder, BRONZE))


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each silver series, based on its frequency."""
    return audits.gaps(
        read_snapshot(spark, folder, SILVER), read_snapshot(spark, folder, CATALOG)
    )


def audit_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate stored alerts against current silver data, since events are never retracted."""
    events = read_snapshot(spark, folder, EVENTS)
    return audits.revalidate_events(events, read_snapshot(spark, folder, SILVER))


def _union_table_reports(reports: Mapping[TableSpec, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(s.name).alias("table_name"), "*") for s, df in reports.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
