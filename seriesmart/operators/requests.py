"""Request planning for the remote service: series, date windows and URLs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from seriesmart.functions.dates import (
    DateRange,
    format_day_first,
    parse_iso_date,
    year_bounds,
)
from seriesmart.operators.audits import missing_periods
from seriesmart.settings import SHORT_LOOKBACK_DAYS

# The series' source URL plus the service's query string: response format, start date and end date.
REQUEST_URL_TEMPLATE = "%s?formato=json&dataInicial=%s&dataFinal=%s"

# A series' checkpoint key is this prefix followed by the series id.
INGEST_CHECKPOINT_PREFIX = "ingest."


def single_window(series: DataFrame, dates: DateRange) -> DataFrame:
    """Build one request per series covering all of ``dates``, regardless of frequency."""
    return series.withColumns(
        {"window_start": lit(dates.start), "window_end": lit(dates.end)}
    )


def yearly_windows(series: DataFrame, dates: DateRange) -> DataFrame:
    """Build one request per series and calendar year in ``dates``, so a backfill can be distributed."""
    if dates.start > dates.end:
        raise ValueError(
            f"the range starts on {dates.start}, after its end on {dates.end}"
        )
    return split_requests_by_year(single_window(series, dates))


def split_requests_by_year(requests: DataFrame) -> DataFrame:
    """Split each request into one per calendar year, clipping its window to that year."""
    years = explode(sequence(F.year("window_start"), F.year("window_end")))
    year_start, year_end = year_bounds("year")
    clipped_bounds = {
        "window_start": greatest("window_start", year_start),
        "window_end": least("window_end", year_end),
    }
    return requests.withColumn("year", years).withColumns(clipped_bounds).drop("year")


def build_catchup_windows(
    series: DataFrame,
    checkpoints: DataFrame,
    history: DateRange,
    overlap_days: int = SHORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Build one request per series, from ``overlap_days`` before its watermark to ``history.end``.

    The overlap picks up revisions. A watermark that is missing, unparseable or in the future is
    invalid, so that series gets a full backfill.
    """
    request_columns = {
        "fetch_mode": when(isnull("last_mark"), "backfill").otherwise("resume"),
        "window_start": greatest(
            date_sub("last_mark", overlap_days), lit(history.start)
        ),
        "window_end": lit(history.end),
    }
    return (
        _with_watermark(series, checkpoints, history)
        .drop("checkpoint_key")
        .withColumns(request_columns)
    )


def compute_advanced_watermarks(
    completed_requests: DataFrame, checkpoints: DataFrame, history: DateRange
) -> DataFrame:
    """Return new checkpoints for the series whose completed requests extend past their watermark.

    A watermark advances only over contiguous fetched dates, starting from its previous value or
    else from ``history.start``. A failed window is therefore retried even if later ones succeeded.
    """
    intervals_df = completed_requests.groupBy("series_id", "window_start").agg(
        F.max("window_end").alias("end")
    )
    ordered_window = Window.partitionBy("series_id").orderBy("window_start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    current_watermark = greatest("last_mark", lit(history.start - timedelta(days=1)))
    covered_through = greatest(F.max("end").over(preceding_window), current_watermark)
    return (
        _with_watermark(intervals_df, checkpoints, history)
        .withColumn("after_hole", datediff("window_start", covered_through) > 1)
        .withColumn("cut_off", bool_or("after_hole").over(ordered_window))
        .withColumn("end", least("end", lit(history.end)))
        .filter(~col("cut_off") & (col("end") > current_watermark))
        .groupBy("series_id", "checkpoint_key")
        .agg(F.max("end").cast("string").alias("checkpoint_val"))
    )


def build_gap_windows(series: DataFrame, gaps: DataFrame) -> DataFrame:
    """Build one request per series and year with missing periods, from its first gap to its last.

    A missing week that spans two years is requested and counted in both.
    """
    start = date_add("date_before", 1)
    end = date_sub("date_after", 1)
    gap_bounds = {"window_start": start, "window_end": end}
    year = F.year("window_start")
    yearly_gaps_df = split_requests_by_year(
        gaps.join(series, "series_id").withColumns(gap_bounds)
    )
    gap_counts_df = yearly_gaps_df.withColumn(
        "missing_periods", missing_periods(*year_bounds(year))
    )
    by_year = gap_counts_df.filter("missing_periods > 0").groupBy(
        *series.columns, year.alias("year")
    )
    return by_year.agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.sum("missing_periods").alias("missing_periods"),
    ).drop("year")


def with_url(requests: DataFrame) -> DataFrame:
    """Add the ``url`` for each request's date window."""
    bounds = format_day_first("window_start"), format_day_first("window_end")
    return requests.withColumn(
        "url", format_string(REQUEST_URL_TEMPLATE, "source_url", *bounds)
    )


def ingest_checkpoint_key() -> Column:
    """Build the ``checkpoint_key`` for a row's series."""
    return concat(lit(INGEST_CHECKPOINT_PREFIX), col("series_id").cast("string"))


def _with_watermark(
    df: DataFrame, checkpoints: DataFrame, history: DateRange
) -> DataFrame:
    """Add each series' ``checkpoint_key`` and watermark (``last_mark``, null if missing or invalid)."""
    watermark = parse_iso_date(col("checkpoint_val"))
    watermarks_df = checkpoints.select("checkpoint_key", watermark.alias("last_mark"))
    valid_watermarks_df = watermarks_df.filter(col("last_mark") <= history.end)
    keyed_df = df.withColumn("checkpoint_key", ingest_checkpoint_key())
    return keyed_df.join(valid_watermarks_df, "checkpoint_key", "left")
