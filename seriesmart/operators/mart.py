"""The wide daily mart and the dashboard datasets.

The pivot is the only step that processes all of silver, and it aggregates before the shuffle.
Downstream tables have one row per date, so window sizes are bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from seriesmart.layout import DEFAULT_LAYOUT, MartLayout
from seriesmart.operators.timeseries import get_latest_rows, select_points
from seriesmart.schemas import TOTAL_DECIMAL, VALUE_DECIMAL
from seriesmart.settings import (
    EXCHANGE_RATE,
    FORWARD_FILL_ROWS,
    FORWARD_FILL_COLUMNS,
    INFLATION_SERIES_ID,
    POLICY_RATE,
    PREVIEW_ROWS,
    ROLLING_WINDOW_ROWS,
    SERIES_COLUMNS,
    YEARLY_INFLATION_COLUMN,
)

# The measure column to chart for each series.
CHART_MEASURES = {**SERIES_COLUMNS, INFLATION_SERIES_ID: YEARLY_INFLATION_COLUMN}

# Maps each series with a dashboard card to the number of latest rows that the card sums.
CARD_ROW_COUNTS = {
    POLICY_RATE: 1,
    INFLATION_SERIES_ID: ROLLING_WINDOW_ROWS,
    EXCHANGE_RATE: 1,
}


def pivot(silver: DataFrame, layout: MartLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Pivot silver to one row per date, with a column per mapped series and a ``series_count``."""
    value_columns = [
        F.max(when(col("series_id") == series_id, col("value_num"))).alias(name)
        for name, series_id in layout.series.items()
    ]
    return silver.groupBy("ref_date").agg(
        *value_columns, F.count("*").alias("series_count")
    )


def unpivot_series(
    wide_df: DataFrame, columns: Mapping[int, str] = SERIES_COLUMNS
) -> DataFrame:
    """Unpivot the mapped columns to long format, dropping null values."""
    series_structs = [
        struct(
            lit(series_id).cast("long").alias("series_id"), col(name).alias("value_num")
        )
        for series_id, name in columns.items()
    ]
    return wide_df.select("ref_date", inline(array(*series_structs))).filter(
        isnotnull("value_num")
    )


def pivot_with_rolling_sums(
    silver: DataFrame, layout: MartLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Pivot silver and add the layout's rolling sums, which are null on decimal overflow."""
    rolling_sums = {
        name: _rolling_sum(column).try_cast(VALUE_DECIMAL)
        for name, column in layout.sums.items()
    }
    return pivot(silver, layout).withColumns(rolling_sums)


def build_mart_rows(
    silver: DataFrame, layout: MartLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute the measures for every date in silver. Dates with only unmapped series get nulls."""
    return pivot_with_rolling_sums(silver, layout).select("ref_date", *layout.measures)


def compute_mart_changes(
    silver: DataFrame,
    batch_df: DataFrame,
    mart: DataFrame,
    layout: MartLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the rows to upsert into ``mart`` after ``batch_df`` has been loaded into silver.

    Unmapped series can only add dates, so only mapped series are read from silver. Recomputing
    them in full also propagates a late-arriving inflation value to the subsequent rolling sums.
    """
    is_mapped = col("series_id").isin(*{*layout.series.values()} - {None})
    relevant_df = (
        select_points(silver)
        .filter(is_mapped)
        .unionByName(select_points(batch_df).filter(~is_mapped))
    )
    return build_mart_rows(relevant_df, layout).subtract(
        mart.select("ref_date", *layout.measures)
    )


def forward_fill(
    wide_df: DataFrame,
    layout: MartLayout = DEFAULT_LAYOUT,
    limit: int = FORWARD_FILL_ROWS,
) -> DataFrame:
    """Add the layout's forward-filled columns, using the last non-null value within ``limit`` rows.

    The limit counts rows, not days, and filled values are not propagated further.
    """
    lookback_window = Window.orderBy("ref_date").rowsBetween(-limit, Window.currentRow)
    filled_columns = {
        name: last(column, True).over(lookback_window)
        for name, column in layout.fills.items()
    }
    return wide_df.withColumns(filled_columns)


def rank_top_rows(
    df: DataFrame, *order_by: Column, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, with their rank in ``place``.

    The limit is applied first, so only the returned rows are ranked.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(rank.alias("place"), "*")


def cards(silver: DataFrame) -> DataFrame:
    """Return the latest policy rate, 12-month inflation and exchange rate, each with its own date.

    A series with no rows still gets a card, with null values.
    """
    card_series_df = select_points(silver).filter(
        col("series_id").isin(*CARD_ROW_COUNTS)
    )
    card_structs = []
    for series_id, row_count in CARD_ROW_COUNTS.items():
        is_included = (col("series_id") == series_id) & (col("recency") <= row_count)
        card_structs.append(
            struct(
                lit(CHART_MEASURES[series_id]).alias("measure"),
                F.max(when(is_included, col("ref_date"))).alias("ref_date"),
                F.sum(when(is_included, col("value_num")))
                .cast(TOTAL_DECIMAL)
                .alias("latest_value"),
            )
        )
    latest_df = get_latest_rows(card_series_df, max(CARD_ROW_COUNTS.values()))
    return latest_df.agg(array(*card_structs).alias("cards")).select(inline("cards"))


def build_chart_lines(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Return the observed value, forward-filled value and event markers per date and measure."""
    yearly_inflation = _rolling_sum(SERIES_COLUMNS[INFLATION_SERIES_ID])
    wide_df = pivot(silver).withColumn(YEARLY_INFLATION_COLUMN, yearly_inflation)
    measure_structs = [
        struct(
            lit(series_id).cast("long").alias("series_id"),
            lit(name).alias("measure"),
            col(name).cast(TOTAL_DECIMAL).alias("observed_value"),
            col(FORWARD_FILL_COLUMNS[name]).cast(TOTAL_DECIMAL).alias("line_value"),
        )
        for series_id, name in CHART_MEASURES.items()
    ]
    lines_df = forward_fill(wide_df).select("ref_date", inline(array(*measure_structs)))
    markers_df = (
        events.filter(col("series_id").isin(*CHART_MEASURES))
        .groupBy("ref_date", "series_id")
        .agg(concat_event_types().alias("markers"))
    )
    joined_df = lines_df.join(markers_df, ["ref_date", "series_id"], "left")
    return joined_df.drop("series_id").fillna({"markers": ""})


def concat_event_types() -> Column:
    """Aggregate event types into a sorted, comma-separated string.

    Intended for small groups, such as the events of one mart series and date.
    """
    return array_join(sort_array(collect_list("event_type")), ",")


def _rolling_sum(column: str) -> Column:
    """Return the simple rolling sum of non-null ``column`` values, or null where it is null."""
    window = Window.partitionBy(isnull(column)).orderBy("ref_date")
    return F.sum(column).over(
        window.rowsBetween(1 - ROLLING_WINDOW_ROWS, Window.currentRow)
    )
