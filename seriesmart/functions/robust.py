"""Outlier-robust statistics over window frames."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array_size,
    collect_list,
    get,
    percentile,
    shiftright,
    sort_array,
    when,
)

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
MAD_TO_SD = 1.4826


def window_median(value: Column | str, window: WindowSpec) -> Column:
    """Return the median over a window spanning its whole partition, computed once per partition."""
    return percentile(value, 0.5).over(window)


def sorted_window_values(value: Column | str, window: WindowSpec) -> Column:
    """Collect the non-null values of a small window frame into a sorted array."""
    return sort_array(collect_list(value).over(window))


def twice_median(values: Column | str) -> Column:
    """Return twice the median of a sorted array (exact for decimals), or null if it is empty."""
    size = array_size(values)
    return get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))


def clamp(value: Column, limit: Column) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
