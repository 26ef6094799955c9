"""Summaries of the event table and the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    isnull,
    min_by,
    shiftright,
    struct,
    trunc,
    unix_micros,
    when,
)

from seriesmart.functions import variants
from seriesmart.functions.dates import local_day
from seriesmart.schemas import RUN_STATUSES
from seriesmart.settings import LOCAL_TIMEZONE

MICROS_PER_SECOND = 1_000_000


def summarize_events_by_month(events: DataFrame) -> DataFrame:
    """Count events and series per month and type, and find the largest absolute percent change."""
    abs_pct_change = F.abs(
        variants.number_value(variants.get_field("document", "pct_change"))
    )
    per_series = (
        variants.with_parsed_json(events, "details")
        .withColumn("move", abs_pct_change)
        .groupBy(
            trunc("ref_date", "month").alias("month_start"), "event_type", "series_id"
        )
        .agg(F.count("*").alias("events"), F.max("move").alias("move"))
    )
    largest_first = when(isnotnull("move"), struct(-col("move"), "series_id"))
    return per_series.groupBy("month_start", "event_type").agg(
        F.sum("events").alias("event_count"),
        F.count("*").alias("series_count"),
        F.max("move").alias("largest_move"),
        min_by("series_id", largest_first).alias("top_series_id"),
    )


def summarize_runs_by_day(
    run_log: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate run statuses, row counts and median duration per stage and local day."""
    group_cols = ["workflow_name", "run_day"]
    runs = run_log.withColumn("run_day", local_day("started_at", timezone))
    status = col("status")
    totals = runs.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        count_if(status == "SUCCESS").alias("succeeded"),
        count_if(status == "WARN").alias("warned"),
        count_if(status == "ERROR").alias("failed"),
        count_if(~status.isin(*RUN_STATUSES)).alias("other_status"),
        count_if(isnull("finished_at")).alias("unfinished"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_written").alias("rows_written"),
    )
    durations = runs.filter(col("finished_at") >= col("started_at")).withColumn(
        "micros", unix_micros("finished_at") - unix_micros("started_at")
    )
    medians = compute_exact_median(durations, group_cols, "micros").select(
        *group_cols, (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )
    return totals.join(medians, group_cols, "left")


def compute_exact_median(
    df: DataFrame, group_cols: Sequence[str], column: str, bucket_bits: int = 20
) -> DataFrame:
    """Compute an integer column's exact ``median`` per group, without loading a group in one task.

    Spark's built-in median holds all of a group's values in memory. This function uses a histogram
    to find the buckets containing the middle ranks and sorts only their distinct values, at most
    ``2 ** bucket_bits`` per bucket. The grouping columns and ``column`` must not be null.
    """
    bucketed = df.select(
        *group_cols, column, shiftright(column, bucket_bits).alias("bucket")
    )
    count = col("count")
    cumulative_count = col("reached")
    total = col("total")
    # A rank range contains a middle rank if at most half of the rows lie on each side of it.
    contains_median = ((cumulative_count - count) * 2 <= total) & (
        cumulative_count * 2 >= total
    )

    group_window = Window.partitionBy(*group_cols)
    median_buckets = (
        bucketed.groupBy(*group_cols, "bucket")
        .count()
        .withColumn("reached", F.sum(count).over(group_window.orderBy("bucket")))
        .withColumn("total", F.sum(count).over(group_window))
        .filter(contains_median)
        .select(*group_cols, "bucket", total, (cumulative_count - count).alias("below"))
    )
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy(column)
    return (
        bucketed.groupBy(*group_cols, "bucket", column)
        .count()
        .join(median_buckets, [*group_cols, "bucket"])
        .withColumn("reached", col("below") + F.sum(count).over(bucket_window))
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(avg(column).alias("median"))
    )
