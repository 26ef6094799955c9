"""Operators for the observation feed, whose records may be duplicated, revised or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from seriesmart.functions.dates import DateRange, utc_day
from seriesmart.functions.text import fill_blank_text
from seriesmart.operators.merge import join_observations
from seriesmart.schemas import OBSERVATION_KEY
from seriesmart.settings import DEFAULT_SOURCE

# Columns that sort arrivals from oldest to newest.
ARRIVAL_ORDER = ("received_at", "arrival_id")


def is_complete() -> Column:
    """Check whether an arrival has the series, date and value that bronze requires."""
    return isnotnull("series_id") & isnotnull("ref_date") & isnotnull("value_raw")


def get_incomplete_arrivals(feed: DataFrame) -> DataFrame:
    """Return the distinct arrivals that lack a required field, with the rejection ``reason``."""
    reason = (
        when(isnull("series_id"), "no_series")
        .when(isnull("ref_date"), "no_date")
        .otherwise("no_value")
    )
    return feed.filter(~is_complete()).distinct().withColumn("reason", reason)


def filter_valid_arrivals(feed: DataFrame) -> DataFrame:
    """Return the complete arrivals dated on or before the UTC day they were received."""
    return feed.filter(is_complete() & (col("ref_date") <= utc_day("received_at")))


def deduplicate_arrivals(feed: DataFrame) -> DataFrame:
    """Deduplicate complete arrivals by series and date, keeping the last value and first source.

    The result is the same as upserting the arrivals one at a time.
    """
    latest = F.max(struct(*ARRIVAL_ORDER, "value_raw", "payload_json"))
    first_arrival_columns = (col(name).alias(f"first_{name}") for name in ARRIVAL_ORDER)
    source = fill_blank_text("source", DEFAULT_SOURCE).alias("source")
    earliest = F.min(struct(*first_arrival_columns, source))
    by_key = feed.filter(is_complete()).groupBy(*OBSERVATION_KEY)
    aggregated_df = by_key.agg(latest.alias("last"), earliest.alias("first"))
    return aggregated_df.select(*OBSERVATION_KEY, "last.*", "first.*")


def classify_arrivals(
    deduplicated_df: DataFrame, catalog: DataFrame, silver: DataFrame, window: DateRange
) -> DataFrame:
    """Add an ``outcome`` to deduplicated arrivals, and rename ``value_num`` to ``arrived_value``."""
    catalog_ids_df = catalog.select("series_id", lit(True).alias("listed"))
    existing_df = silver.select(*OBSERVATION_KEY, "value_num").filter(window.holds())
    outcome = (
        when(isnull("listed"), "unlisted")
        .when(~window.holds(), "outside_window")
        .when(isnull("arrived_value"), "unreadable")
        .when(isnull("value_num"), "new")
        .when(col("arrived_value") != col("value_num"), "revised")
        .otherwise("same")
    )
    return (
        join_observations(
            deduplicated_df.withColumnRenamed("value_num", "arrived_value"),
            existing_df,
            "left",
        )
        .join(catalog_ids_df, "series_id", "left")
        .withColumn("outcome", outcome)
        .drop("listed", "value_num")
    )
