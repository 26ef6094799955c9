"""Data quality reports for the stored layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    nullifzero,
    quarter,
    try_element_at,
    when,
    year,
)

from seriesmart.functions import dates, variants
from seriesmart.functions.changes import is_spike, spike_direction
from seriesmart.functions.numbers import read_comma_number
from seriesmart.functions.text import normalize_frequency, trim_whitespace
from seriesmart.operators.catalog import get_active_series, with_frequency
from seriesmart.operators.merge import join_observations
from seriesmart.operators.responses import build_payload_json
from seriesmart.operators.screening import keep_where
from seriesmart.operators.timeseries import series_window, select_points, with_previous
from seriesmart.schemas import OBSERVATION_KEY, TOTAL_DECIMAL

# A series is stale when its latest observation is older than this many days.
MAX_AGE_DAYS_BY_FREQUENCY = {
    "daily": 7,
    "weekly": 21,
    "monthly": 100,
    "quarterly": 280,
    "yearly": 900,
}

# Number formats, matched against trimmed text. The first match wins; the default is "other".
_GROUPED_DIGITS_PATTERN = r"[1-9][0-9]{0,2}(?:\.[0-9]{3})++"
NUMBER_FORMAT_PATTERNS = {
    "comma": rf"[+-]?(?:[0-9]++|{_GROUPED_DIGITS_PATTERN}),[0-9]++",
    "plain": r"[+-]?[0-9]++",
    "grouped": rf"[+-]?{_GROUPED_DIGITS_PATTERN}",
    "dot": r"[+-]?[0-9]++\.[0-9]++",
    "blank": r"\.*+",
}

# Map a date to a sequential period index, by frequency. For daily, weekends map to the next Monday.
_PERIOD_INDEX_FUNCTIONS = {
    "daily": dates.weekdays_before,
    "weekly": dates.week_number,
    "monthly": dates.month_number,
    "quarterly": lambda day: year(day) * 4 + quarter(day),
    "yearly": year,
}


def coverage(df: DataFrame) -> DataFrame:
    """Return the date range and row count of each series."""
    return df.groupBy("series_id").agg(
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        count("*").alias("n"),
    )


def find_orphan_series(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the coverage of series missing from the catalog, aggregating before the anti join."""
    return coverage(df.filter(isnotnull("series_id"))).join(
        catalog, "series_id", "left_anti"
    )


def freshness(
    catalog: DataFrame,
    bronze: DataFrame,
    allowed_age_days: Mapping[str, int] = MAX_AGE_DAYS_BY_FREQUENCY,
) -> DataFrame:
    """Report the freshness of each active series as of the latest bronze ingestion date."""
    as_of_date = bronze.agg(dates.utc_day(F.max("ingested_at"))).scalar()
    latest_dates = (
        bronze.filter(col("ref_date") <= as_of_date)
        .groupBy("series_id")
        .agg(F.max("ref_date").alias("last_date"))
        .withColumn("age_days", datediff(as_of_date, "last_date"))
    )
    max_age_map = create_map(
        *(lit(item) for pair in allowed_age_days.items() for item in pair)
    )
    max_age = try_element_at(max_age_map, normalize_frequency("frequency"))
    status = (
        when(isnull("last_date"), "no_data")
        .when(max_age.isNull(), "unknown_frequency")
        .when(col("age_days") > max_age, "stale")
        .otherwise("fresh")
    )
    series_ages = get_active_series(catalog).join(latest_dates, "series_id", "left")
    return series_ages.select(
        "series_id", "last_date", "age_days", status.alias("freshness")
    )


def gaps(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find consecutive rows of a series with whole periods of its frequency missing between them."""
    date_before = col("date_before")
    date_after = col("date_after")
    return (
        with_frequency(
            silver.select(*OBSERVATION_KEY), catalog, *_PERIOD_INDEX_FUNCTIONS
        )
        .withColumn("date_before", lag("ref_date").over(series_window()))
        .withColumnRenamed("ref_date", "date_after")
        .select(
            "series_id",
            date_before,
            date_after,
            missing_periods(date_before, date_after).alias("missing_periods"),
        )
        .filter(col("missing_periods") > 0)
    )


def missing_periods(start: Column, end: Column) -> Column:
    """Count the periods between ``date_before`` and ``date_after`` that overlap ``start`` to ``end``.

    For a daily ``frequency``, only Monday to Friday count as periods.
    """

    def count_periods(
        frequency: str, period_index: Callable[[Column], Column]
    ) -> Column:
        def next_period_index(day: Column) -> Column:
            return (
                period_index(date_add(day, 1))
                if frequency == "daily"
                else period_index(day) + 1
            )

        start_index = greatest(
            next_period_index(col("date_before")), period_index(start)
        )
        stop_index = least(period_index(col("date_after")), next_period_index(end))
        return when(
            normalize_frequency("frequency") == frequency, stop_index - start_index
        )

    return coalesce(
        *(count_periods(*entry) for entry in _PERIOD_INDEX_FUNCTIONS.items())
    ).cast("int")


def find_payload_mismatches(bronze: DataFrame) -> DataFrame:
    """Return bronze rows that don't match their stored payload, with the reason in ``problem``."""
    # Nearly every payload exactly matches the JSON that ingest writes, so skip parsing those.
    expected_payload = build_payload_json(
        dates.format_day_first("ref_date"), col("value_raw")
    )
    is_exact_match = (
        col("payload_json").eqNullSafe(expected_payload)
        & col("value_raw").rlike(r"\A[0-9.,-]*+\z")
        & year("ref_date").between(1, 9999)
    )
    date = variants.get_field("document", "data")
    value = variants.get_field("document", "valor")
    parsed = variants.with_parsed_json(
        bronze.filter(~is_exact_match), "payload_json"
    ).withColumns(
        {
            "payload_date": dates.read_day_first_date(date.try_cast("string")),
            "payload_value": when(date.isNotNull(), variants.stringify(value)),
        }
    )
    problem = (
        when(isnull("payload_json"), "missing")
        .when(isnull("payload_value"), "malformed")
        .when(~col("payload_date").eqNullSafe(col("ref_date")), "date_differs")
        .when(col("payload_value") != col("value_raw"), "value_differs")
    )
    classified = parsed.select(
        *OBSERVATION_KEY, problem.alias("problem"), "value_raw", "payload_value"
    )
    return keep_where(classified, isnotnull("problem"))


def profile_number_formats(bronze: DataFrame) -> DataFrame:
    """Count rows per series by number format; ``suspect`` if decimal dots outnumber commas."""
    text = col("text")
    matches = [
        when(text.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in NUMBER_FORMAT_PATTERNS.items()
    ]
    formats = bronze.withColumn("text", trim_whitespace("value_raw")).select(
        "series_id", coalesce(*matches, lit("other")).alias("shape")
    )
    counts = [
        count_if(col("shape") == name).alias(f"{name}_rows")
        for name in ("blank", "plain", "grouped", "dot", "comma", "other")
    ]
    is_suspect = col("dot_rows") > col("comma_rows")
    return formats.groupBy("series_id").agg(*counts).withColumn("suspect", is_suspect)


def reconcile_bronze_silver(
    bronze: DataFrame, silver: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count each series' equal, revised, pending, unparseable and silver-only observations."""
    parsed_bronze = bronze.select(
        *OBSERVATION_KEY,
        lit(True).alias("in_bronze"),
        read_comma_number(col("value_raw")).alias("raw_value"),
    )
    bronze_value = col("raw_value")
    silver_value = col("value_num")
    in_bronze = isnotnull("in_bronze")
    in_silver = silver_value.isNotNull()
    revision = nullifzero(F.abs(bronze_value - silver_value))
    per_series = (
        join_observations(parsed_bronze, select_points(silver), "full_outer")
        .groupBy("series_id")
        .agg(
            count_if(bronze_value == silver_value).alias("equal_rows"),
            count_if(
                in_bronze & in_silver & ~bronze_value.eqNullSafe(silver_value)
            ).alias("revised_rows"),
            count_if(~in_silver & bronze_value.isNotNull()).alias("pending_rows"),
            count_if(~in_silver & bronze_value.isNull()).alias("unreadable_rows"),
            count_if(~in_bronze).alias("silver_only_rows"),
            F.max(revision).cast(TOTAL_DECIMAL).alias("largest_revision"),
        )
    )
    catalog_series = catalog.select("series_id", lit(True).alias("listed"))
    return per_series.join(catalog_series, "series_id", "left").select(
        "series_id", isnotnull("listed").alias("listed"), *per_series.columns[1:]
    )


def revalidate_events(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Revalidate each stored spike and policy change event against the current silver data."""
    current = col("value_num")
    previous = col("previous_value")
    event_type = col("event_type")
    is_supported = when(event_type == "POLICY_CHANGE", current != previous).otherwise(
        is_spike(current, previous) & (spike_direction(current, previous) == event_type)
    )
    verdict = (
        when(current.isNull(), "no_observation")
        .when(~is_supported.eqNullSafe(True), "not_supported")
        .when(~current.eqNullSafe(col("event_value")), "value_differs")
        .otherwise("confirmed")
    )
    events_to_check = events.filter(
        event_type.isin("SPIKE_UP", "SPIKE_DOWN", "POLICY_CHANGE")
    )
    return join_observations(
        events_to_check, with_previous(select_points(silver)), "left"
    ).select(
        "event_id",
        event_type,
        current.alias("silver_value"),
        previous,
        verdict.alias("verdict"),
    )
