"""Reconstruct observation revision history from the feed, since bronze overwrites old values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from seriesmart.functions.dates import utc_midnight
from seriesmart.operators.feed import ARRIVAL_ORDER, is_complete, filter_valid_arrivals
from seriesmart.schemas import OBSERVATION_KEY
from seriesmart.sources.files import materialize

# Maximum number of arrivals for one series and date that a single task should sort.
ROWS_PER_TASK = 500_000

# Cap on the slice count, to limit shuffle partitions. Beyond it, slices get larger instead.
MAX_SLICES = 20_000


def versions(feed: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return one row per run of consecutive equal values for each key, with its validity interval.

    To handle skew, keys with more than ``rows_per_task`` arrivals are range-partitioned into
    slices. Runs are computed per slice in parallel, then merged across slice boundaries.
    """
    key_cols = list(OBSERVATION_KEY)
    arrivals = feed.filter(is_complete()).select(*key_cols, *ARRIVAL_ORDER, "value_raw")
    hot_keys = (
        feed.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .count()
        .filter(col("count") > rows_per_task)
    )
    hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if not hot_row_count:
        return _find_value_runs(arrivals, key_cols)

    hot_keys = materialize(hot_keys.select(*key_cols))
    num_slices = min(hot_row_count // rows_per_task + 1, MAX_SLICES)
    sliced = (
        arrivals.join(hot_keys, key_cols, "left_semi")
        .distinct()
        .repartitionByRange(num_slices, *key_cols, *ARRIVAL_ORDER)
        .withColumn("slice", spark_partition_id())
    )
    # Range bounds are sampled and can change on recomputation, so materialize the runs before reuse.
    sliced_runs = materialize(_find_value_runs(sliced, [*key_cols, "slice"]))
    return _find_value_runs(
        arrivals.join(hot_keys, key_cols, "left_anti"), key_cols
    ).unionByName(_merge_adjacent_runs(sliced_runs))


def get_snapshots_as_of(feed: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Summarize each series using only data received before 00:00 UTC on each of the ``cutoffs``.

    The feed is aggregated once, by observation and the earliest cutoff that includes the arrival.
    Only the per-series summaries are then expanded to later cutoffs.
    """
    cutoffs = sorted(set(cutoffs))
    first_cutoff = coalesce(
        *(when(col("received_at") < utc_midnight(lit(day)), day) for day in cutoffs)
    )
    updates_by_cutoff = (
        filter_valid_arrivals(feed)
        .filter(col("received_at") < utc_midnight(lit(cutoffs[-1])))
        .groupBy(*OBSERVATION_KEY, first_cutoff.alias("seen_on"))
        .agg(
            F.min("value_raw").alias("least"),
            F.max("value_raw").alias("greatest"),
            F.max(struct("ref_date", *ARRIVAL_ORDER, "value_raw")).alias("newest"),
        )
        .repartition("series_id")
    )
    cumulative_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("seen_on")
    is_revised = F.min("least").over(cumulative_window) != F.max("greatest").over(
        cumulative_window
    )
    increments = (
        updates_by_cutoff.withColumn("revised", is_revised)
        .withColumn("is_new", row_number().over(cumulative_window) == 1)
        .withColumn(
            "newly_revised",
            col("revised") & ~lag("revised", 1, False).over(cumulative_window),
        )
        .groupBy("series_id", "seen_on")
        .agg(
            count_if("is_new").alias("new_dates"),
            count_if("newly_revised").alias("revised_dates"),
            F.max("newest").alias("newest"),
        )
    )
    return (
        increments.withColumn("known_on", explode(lit(cutoffs)))
        .filter(col("known_on") >= col("seen_on"))
        .groupBy("known_on", "series_id")
        .agg(
            F.sum("new_dates").alias("known_dates"),
            F.sum("revised_dates").alias("revised_dates"),
            F.max("newest")["ref_date"].alias("newest_date"),
            F.max("newest")["value_raw"].alias("value_raw"),
        )
    )


def _find_value_runs(arrivals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find runs of consecutive equal values within each group, using one shuffle and one sort."""
    window = Window.partitionBy(*group_cols).orderBy(*ARRIVAL_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicate arrivals share a dense rank, so they are counted once.
    run_starts = (
        arrivals.withColumn("place", dense_rank().over(window).cast("long"))
        .withColumn(
            "starts_run", ~lag("value_raw").over(window).eqNullSafe(col("value_raw"))
        )
        .withColumn("past_last", F.max("place").over(unbounded_window) + 1)
        .filter("starts_run")
    )
    return run_starts.select(
        *group_cols,
        row_number().over(window).cast("long").alias("version_no"),
        "value_raw",
        col("received_at").alias("valid_from"),
        lead("received_at").over(window).alias("valid_to"),
        (coalesce(lead("place").over(window), "past_last") - col("place")).alias(
            "arrivals"
        ),
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that span slice boundaries and renumber versions consecutively per key."""
    slice_key = [*OBSERVATION_KEY, "slice"]
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("slice")
    continues_previous_run = lag("last_text").over(window).eqNullSafe(col("first_text"))
    slice_offsets = (
        runs.groupBy(*slice_key)
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("start"),
            min_by("value_raw", "version_no").alias("first_text"),
            max_by("value_raw", "version_no").alias("last_text"),
        )
        .withColumn("new_runs", col("runs") - continues_previous_run.cast("long"))
        .select(
            *slice_key,
            (F.sum("new_runs").over(window) - col("runs")).alias("offset"),
            lead("start").over(window).alias("next_start"),
        )
    )
    version_no = (col("version_no") + col("offset")).alias("version_no")
    return (
        runs.join(slice_offsets, slice_key)
        .groupBy(*OBSERVATION_KEY, version_no, "value_raw")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_start"), "slice").alias("valid_to"),
            F.sum("arrivals").alias("arrivals"),
        )
    )
