"""Percent change and spike detection between a previous and a current value.

Thresholds are compared on exact decimals by cross-multiplying: in floating point, 4.0 to 4.1 falls
just short of 2.5 percent. If the previous value is null or zero, the percent change is undefined
and both it and the threshold checks are null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, try_divide, try_mod, when

from seriesmart.schemas import TOTAL_DECIMAL
from seriesmart.settings import SPIKE_THRESHOLD

MILLIONTH = Decimal("0.000001")


def percent_change(current: Column, previous: Column) -> Column:
    """Return ``100 * (current - previous) / previous`` as a double."""
    ratio = try_divide((current - previous).cast("double"), previous.cast("double"))
    # Adding 0.0 normalizes the -0.0 produced by an unchanged negative value.
    return ratio * 100 + 0.0


def rounded_percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change as a decimal, rounded half away from zero to six places.

    Decimal division rounds its own result, so a quotient just below the rounding midpoint can land
    exactly on it. Only these ties are ambiguous; the remainder is used to avoid double rounding.
    """
    scaled_delta = (current - previous) * 100
    quotient = try_divide(scaled_delta, previous)
    rounded = F.round(quotient, 6)
    is_tie = F.abs(rounded) - F.abs(quotient) == MILLIONTH / 2
    is_below_half = F.abs(try_mod(scaled_delta * 1_000_000, previous)) * 2 < F.abs(
        previous
    )
    step = signum(rounded).cast("int") * MILLIONTH
    return (
        when(is_tie & is_below_half, rounded - step)
        .otherwise(rounded)
        .cast(TOTAL_DECIMAL)
    )


def threshold_margin(
    current: Column, previous: Column, percent: Decimal | float
) -> Column:
    """Compare the absolute change to ``percent``: positive if above, 0 if equal, else negative."""
    margin = F.abs(current - previous) * 100 - F.abs(previous) * Decimal(str(percent))
    return when(previous != 0, margin)


def is_spike(
    current: Column, previous: Column, threshold: Decimal | float = SPIKE_THRESHOLD
) -> Column:
    """Return whether the change is at least ``threshold`` percent in either direction."""
    return threshold_margin(current, previous, threshold) >= 0


def spike_direction(current: Column, previous: Column) -> Column:
    """Return SPIKE_UP or SPIKE_DOWN by the sign of the percent change, so -4 to -5 is up."""
    return when((current > previous) == (previous > 0), "SPIKE_UP").otherwise(
        "SPIKE_DOWN"
    )
