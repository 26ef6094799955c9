"""Date and timestamp helpers. Results are independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    least,
    lit,
    make_date,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from seriesmart.settings import LOCAL_TIMEZONE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


class DateRange(NamedTuple):
    """An inclusive range of calendar dates from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def lookback(cls, now: datetime, days: int) -> DateRange:
        """Return the range from ``days`` days before the local date of ``now`` to that date."""
        today = local_today(now)
        return cls(today - timedelta(days=days), today)

    @classmethod
    def since(cls, start: date, now: datetime) -> DateRange:
        """Return the range from ``start`` to the local date of ``now``."""
        return cls(start, local_today(now))

    def holds(self, column: str = "ref_date") -> Column:
        """Return whether the date in ``column`` falls within the range."""
        return col(column).between(self.start, self.end)


def local_today(now: datetime, timezone: str = LOCAL_TIMEZONE) -> date:
    """Return the date of ``now`` in ``timezone``, which defaults to the series publisher's."""
    if now.tzinfo is None:
        raise ValueError(f"the run time {now} has no time zone")
    return now.astimezone(ZoneInfo(timezone)).date()


def read_day_first_date(text: Column) -> Column:
    """Parse a d/M/yyyy date with optional zero padding; return null if it is invalid."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    is_well_formed = text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a zero-padded yyyy-MM-dd date; return null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def format_day_first(day: Column | str) -> Column:
    """Format a date as dd/MM/yyyy, as the source API expects."""
    return date_format(day, "dd/MM/yyyy")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_day(timestamp: Column | str, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Return the date of a timestamp in ``timezone``."""
    return utc_day(from_utc_timestamp(timestamp, timezone))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def year_bounds(year: Column | str) -> tuple[Column, Column]:
    """Return the first and last day of a calendar year."""
    return make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index in which every January is a multiple of 12."""
    return F.year(day) * 12 + F.month(day) - 1


def week_number(day: Column | str) -> Column:
    """Return a sequential index of weeks starting on Monday. Epoch day 0 is a Thursday."""
    return floor((unix_date(day) + 3) / 7)


def weekdays_before(day: Column | str) -> Column:
    """Return a running count of the weekdays (Monday to Friday) before a date."""
    return week_number(day) * 5 + least(weekday(day), lit(5))
