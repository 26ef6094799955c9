"""Transformations from raw bronze text to typed silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from seriesmart.functions.numbers import (
    NumberParser,
    read_comma_number,
    parse_number_by_separator,
)
from seriesmart.functions.text import fill_blank_text
from seriesmart.operators.merge import join_observations
from seriesmart.schemas import OBSERVATION_KEY
from seriesmart.settings import DEFAULT_SOURCE

UNLISTED, UNREADABLE = "unlisted", "unreadable"


def get_new_bronze_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the bronze rows whose series and date are not in silver. Values aren't compared."""
    return join_observations(bronze, silver, "left_anti")


def with_catalog_metadata(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``series_name`` and ``unit`` from the catalog, including for inactive series.

    Both are null if the series is not in the catalog.
    """
    metadata_df = catalog.select(
        "series_id", "series_name", fill_blank_text("unit", "").alias("unit")
    )
    return df.join(metadata_df, "series_id", "left")


def with_parsed_value(
    df: DataFrame, read_number: NumberParser, separators_df: DataFrame | None
) -> DataFrame:
    """Parse ``value_raw`` into ``value_num``.

    Uses the series' decimal separator from ``separators_df``, falling back to ``read_number``.
    """
    raw_value = col("value_raw")
    if separators_df is None:
        return df.withColumn("value_num", read_number(raw_value))
    parsed_value = parse_number_by_separator(
        raw_value, col("decimal_mark"), read_number
    )
    return (
        df.join(separators_df, "series_id", "left")
        .withColumn("value_num", parsed_value)
        .drop("decimal_mark")
    )


def parse_bronze_rows(
    bronze: DataFrame,
    catalog: DataFrame,
    read_number: NumberParser = read_comma_number,
    separators_df: DataFrame | None = None,
) -> DataFrame:
    """Add the silver columns to bronze rows, with a ``reason`` for unknown series or parse errors."""
    reason = when(isnull("series_name"), UNLISTED).when(isnull("value_num"), UNREADABLE)
    parsed_df = with_parsed_value(
        with_catalog_metadata(bronze, catalog), read_number, separators_df
    )
    source = fill_blank_text("source", DEFAULT_SOURCE)
    return parsed_df.withColumns({"source": source, "reason": reason})


def compute_silver_changes(parsed_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the rows to insert or update in silver, with ``change_kind`` and ``old_value``."""
    compared_values = struct("value_num", "series_name", "unit", "source")
    existing_df = silver.select(*OBSERVATION_KEY, compared_values.alias("stored"))
    change_columns = {
        "change_kind": when(isnull("stored"), "insert").otherwise("update"),
        "old_value": col("stored.value_num"),
    }
    joined_df = join_observations(parsed_df, existing_df, "left")
    return (
        joined_df.filter(~compared_values.eqNullSafe(col("stored")))
        .withColumns(change_columns)
        .drop("stored")
    )
