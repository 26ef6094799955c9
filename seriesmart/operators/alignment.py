"""Align time series by date.

Dates are heavily skewed, since every monthly series is dated on the first of the month. Long-format
data is therefore never shuffled by date here; the side of the join with one row per date is
broadcast instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    try_divide,
)

from seriesmart.operators.timeseries import (
    series_window,
    select_points,
    select_series,
    with_rolling_sum,
)
from seriesmart.settings import (
    EXCHANGE_RATE,
    FORWARD_FILL_ROWS,
    INFLATION_SERIES_ID,
    ROLLING_WINDOW_ROWS,
)


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return the distinct dates on which any series has a row, not a continuous calendar."""
    return df.select("ref_date").distinct()


def join_by_date(df: DataFrame, per_date_df: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast join a table that has at most one row per ``ref_date``.

    Such a table has at most 36,525 rows per century regardless of the number of series, so it is
    safe to broadcast.
    """
    return df.join(broadcast(per_date_df), "ref_date", how)


def align_on_spine(spine: DataFrame, series_dfs: Iterable[DataFrame]) -> DataFrame:
    """Left join single-series DataFrames, from any source, onto the dates of ``spine``."""
    for series_df in series_dfs:
        spine = join_by_date(spine, series_df)
    return spine


def forward_fill_on_spine(df: DataFrame, limit: int = FORWARD_FILL_ROWS) -> DataFrame:
    """Forward fill each observation for up to ``limit`` spine dates, or until its series' next row.

    Each row is exploded into the dates it fills, so the cost scales with the output size and the
    cross join of series and dates is never built.
    """
    lookahead_window = Window.orderBy("ref_date").rowsBetween(Window.currentRow, limit)
    fill_dates = sort_array(collect_list("ref_date").over(lookahead_window))
    fill_dates_df = build_date_spine(df).withColumn("reach", fill_dates)
    observations = select_points(df).withColumn(
        "next_date", lead("ref_date").over(series_window())
    )
    return (
        join_by_date(observations, fill_dates_df)
        .withColumnsRenamed({"ref_date": "observed_date", "value_num": "value_ff"})
        .select("*", posexplode("reach").alias("rows_back", "ref_date"))
        .filter(isnull("next_date") | (col("ref_date") < col("next_date")))
        .select("series_id", "ref_date", "value_ff", "observed_date", "rows_back")
    )


def join_as_of(
    df: DataFrame, quotes: DataFrame, quote_date_col: str, max_age_days: int
) -> DataFrame:
    """As-of join each row to the latest quote of a single series, at most ``max_age_days`` older.

    The quote's date is added as ``quote_date_col``. Each quote is exploded into the days on which
    it is effective, which turns the range lookup into an equi-join on date.
    """
    day_before_next = date_sub(
        lead(quote_date_col).over(Window.orderBy(quote_date_col)), 1
    )
    daily_quotes = (
        quotes.withColumnRenamed("ref_date", quote_date_col)
        .withColumn(
            "until", least(day_before_next, date_add(quote_date_col, max_age_days))
        )
        .withColumn("age", explode(sequence(lit(0), datediff("until", quote_date_col))))
        .withColumn("ref_date", date_add(quote_date_col, "age"))
    )
    return join_by_date(df, daily_quotes.drop("until", "age"))


def convert_currency(
    amounts: DataFrame, silver: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Convert amounts at the as-of exchange rate, ignoring non-positive rates."""
    rates = select_series(silver, EXCHANGE_RATE, "rate").filter(col("rate") > 0)
    converted = col("value_num").cast("double") / col("rate").cast("double")
    return join_as_of(amounts, rates, "rate_date", max_age_days).select(
        "series_id",
        "ref_date",
        "value_num",
        "rate_date",
        "rate",
        converted.alias("converted"),
    )


def compute_real_rates(
    rates: DataFrame, silver: DataFrame, max_age_days: int = 92
) -> DataFrame:
    """Convert nominal annual rates to real rates using the latest complete 12-month inflation."""
    inflation = (
        with_rolling_sum(silver.filter(col("series_id") == INFLATION_SERIES_ID))
        .filter(col("window_rows") == ROLLING_WINDOW_ROWS)
        .select("ref_date", col("rolling_sum").alias("inflation"))
    )
    spread = (col("value_num") - col("inflation")).cast("double")
    real_rate = try_divide(spread * 100, (col("inflation") + 100).cast("double"))
    return join_as_of(rates, inflation, "inflation_date", max_age_days).select(
        "series_id",
        "ref_date",
        col("value_num").alias("nominal_rate"),
        "inflation_date",
        "inflation",
        real_rate.alias("real_rate"),
    )
