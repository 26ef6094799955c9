"""Window functions over long-format rows of ``series_id``, ``ref_date`` and ``value_num``.

Rows are unique per series and date, so a series has at most 36,525 rows per century. Data volume
grows with the number of series, and every window in this module is partitioned by series.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    trunc,
    when,
)

from seriesmart.functions.changes import percent_change
from seriesmart.functions.dates import month_number
from seriesmart.schemas import TOTAL_DECIMAL, VALUE_DECIMAL
from seriesmart.settings import ROLLING_WINDOW_ROWS


def select_points(silver: DataFrame) -> DataFrame:
    """Select the series, date and value columns from silver."""
    return silver.select("series_id", "ref_date", "value_num")


def select_series(
    rows: DataFrame, series_id: int, output_col: str = "value_num"
) -> DataFrame:
    """Return one series as ``ref_date`` and a value column named ``output_col``."""
    series_rows = rows.filter(col("series_id") == series_id)
    return series_rows.select("ref_date", col("value_num").alias(output_col))


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy("series_id").orderBy("ref_date")


def with_previous(rows: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_value`` from the series' prior row, ignoring gaps."""
    window = series_window()
    return rows.withColumns(
        {
            "previous_date": lag("ref_date").over(window),
            "previous_value": lag("value_num").over(window),
        }
    )


def with_pct_change(rows: DataFrame) -> DataFrame:
    """Add the previous observation and the ``pct_change`` from it."""
    change = percent_change(col("value_num"), col("previous_value"))
    return with_previous(rows).withColumn("pct_change", change)


def with_trailing_sums(
    rows: DataFrame, window_sizes: Mapping[str, int], column: str = "value_num"
) -> DataFrame:
    """Add a trailing sum of ``column`` for each output name and row count in ``window_sizes``.

    Each sum includes the current row and is computed as a difference of running totals. The cost
    per row is independent of window size, whereas a sliding frame is re-aggregated for every row.
    """
    window = series_window()
    running_total = col("running_total")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: running_total - lag(running_total, size, 0).over(window)
        for name, size in window_sizes.items()
    }
    totals = rows.withColumn("running_total", F.sum(column).over(cumulative_window))
    return totals.withColumns(sums).drop("running_total")


def with_rolling_sum(
    rows: DataFrame, window_size: int = ROLLING_WINDOW_ROWS
) -> DataFrame:
    """Add ``rolling_sum`` over ``window_size`` rows, plus the window's row count and start date.

    Date gaps are ignored, and partial windows at the start of a series are also summed.
    """
    window = series_window()
    first_date = first("ref_date").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_trailing_sums(rows, {"rolling_sum": window_size}).withColumns(
        {
            "rolling_sum": col("rolling_sum").cast(TOTAL_DECIMAL),
            "window_rows": least(row_number().over(window), lit(window_size)),
            "window_start": coalesce(
                lag("ref_date", window_size - 1).over(window), first_date
            ),
        }
    )


def get_latest_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per series, ranked by ``recency`` (1 is the latest).

    Spark applies the limit both before and after the shuffle, so older history is not shuffled.
    """
    ranked = rows.withColumn("recency", row_number().over(_latest_first_window()))
    return ranked.filter(col("recency") <= limit)


def latest_with_previous(rows: DataFrame) -> DataFrame:
    """Return the latest row per series, with the same added columns as ``with_previous``."""
    window = _latest_first_window()
    latest_two = get_latest_rows(rows, 2).withColumns(
        {
            "previous_date": lead("ref_date").over(window),
            "previous_value": lead("value_num").over(window),
        }
    )
    return latest_two.filter(col("recency") == 1).drop("recency")


def aggregate_monthly_bars(rows: DataFrame) -> DataFrame:
    """Compute open, close, low, high and mean for each series and calendar month with data.

    Repartitioning by series lets this aggregation and later per-series windows share one shuffle.
    """
    return (
        select_points(rows)
        .repartition("series_id")
        .groupBy("series_id", trunc("ref_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n"),
            min_by("value_num", "ref_date").alias("open_value"),
            max_by("value_num", "ref_date").alias("close_value"),
            F.min("value_num").alias("low_value"),
            F.max("value_num").alias("high_value"),
            avg("value_num").cast(VALUE_DECIMAL).alias("mean_value"),
        )
    )


def with_yoy_change(bars: DataFrame) -> DataFrame:
    """Add the year-over-year difference in monthly close, or null if there is no prior value."""
    prior_year_close = F.max("close_value").over(
        _monthly_window().rangeBetween(-12, -12)
    )
    return bars.withColumn(
        "year_change", (col("close_value") - prior_year_close).cast(TOTAL_DECIMAL)
    )


def compound_monthly_rates(bars: DataFrame, months: int = 12) -> DataFrame:
    """Sum and compound monthly closing percentages over the trailing ``months`` calendar months.

    ``compounded_pct`` is null unless every month in the window has a value.
    """
    window = _monthly_window().rangeBetween(1 - months, 0)
    month_count = count("*").over(window)
    growth_factor = product("factor").over(window)
    return bars.withColumn(
        "factor", (col("close_value") + 100).cast("double") / 100
    ).select(
        "series_id",
        "month_start",
        month_count.cast("int").alias("months_found"),
        F.sum("close_value").over(window).cast(TOTAL_DECIMAL).alias("plain_sum"),
        when(month_count == months, growth_factor * 100 - 100).alias("compounded_pct"),
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy(desc("ref_date"))


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy(month_number("month_start"))
