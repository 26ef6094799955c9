"""Seasonal adjustment of monthly and quarterly series.

Every step is a window function within a series, so the adjustment needs only one shuffle. Window
frames are ranges of calendar months, so gaps leave fewer rows in a frame but never shift seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    log,
    make_date,
    regr_r2,
    regr_slope,
    signum,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from seriesmart.functions.dates import month_number, weekdays_before
from seriesmart.functions.robust import (
    MAD_TO_SD,
    clamp,
    window_median,
    twice_median,
    sorted_window_values,
)
from seriesmart.functions.text import normalize_frequency
from seriesmart.operators.timeseries import select_points
from seriesmart.session import spread

MONTHS_PER_PERIOD = {"monthly": 1, "quarterly": 3}

# Minimum observations per season needed to distinguish a seasonal pattern from an outlier.
MIN_YEARS = 3

# Thresholds, in standard deviations, for winsorizing a residual and for flagging it as an outlier.
WINSORIZE_THRESHOLD = 3.0
OUTLIER_THRESHOLD = 6.0

# A working-day effect is removed only if it is this many standard errors from zero.
CALENDAR_SIGNIFICANCE = 3.0


def seasonally_adjust(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every row of the monthly and quarterly series with its seasonally ``adjusted`` value.

    ``value_num`` equals ``adjusted + seasonal_effect + calendar_effect``. Outliers are flagged and
    excluded from the estimates, but remain in ``adjusted`` so that alerts can detect them. Series
    too short to estimate a seasonal pattern pass through unchanged.
    """
    scaled = with_model_scale(
        spread(with_series_metadata(silver, catalog).filter(is_seasonal()), "series_id")
    )
    value = col("value_num").cast("double")

    def remove_effect(effect: Column) -> Column:
        return when(col("in_logs"), value / exp(effect)).otherwise(value - effect)

    deseasonalized = remove_effect(col("seasonal"))
    adjusted = remove_effect(col("seasonal") + col("calendar"))
    return decompose(scaled).select(
        "series_id",
        "ref_date",
        "value_num",
        (value - deseasonalized).alias("seasonal_effect"),
        (deseasonalized - adjusted).alias("calendar_effect"),
        adjusted.alias("adjusted"),
        "is_outlier",
    )


def with_series_metadata(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join points to their series' ``frequency`` and ``is_rate``, null if not in the catalog."""
    metadata = catalog.select(
        "series_id",
        normalize_frequency("frequency").alias("frequency"),
        col("unit").startswith("%").alias("is_rate"),
    )
    return select_points(silver).join(metadata, "series_id", "left")


def is_seasonal() -> Column:
    """Return a predicate for rows whose frequency supports seasonal adjustment."""
    return col("frequency").isin(*MONTHS_PER_PERIOD)


def with_model_scale(df: DataFrame) -> DataFrame:
    """Add ``y``, the value on the modelling scale, along with ``in_logs`` and ``month``.

    Amounts and indexes vary in proportion to their level, so they are log-transformed and
    occasional zeros become null. Rates, and series with negative values or frequent zeros, are
    left untransformed.
    """
    value = col("value_num").cast("double")
    full_window = full_series_window()
    is_mostly_positive = (F.min(value).over(full_window) >= 0) & (
        avg(signum(value)).over(full_window) > 0.9
    )
    use_log = is_mostly_positive & ~col("is_rate").eqNullSafe(True)
    scaled = when(col("in_logs"), log(value)).otherwise(value)
    with_month = df.withColumn("month", month_number("ref_date"))
    return with_month.withColumn("in_logs", use_log).withColumn("y", scaled)


def decompose(df: DataFrame) -> DataFrame:
    """Decompose ``y`` into ``drift``, ``seasonal``, ``calendar`` and the remainder ``rest``.

    A median-based first pass detects outliers, which are removed from ``rest``; a mean-based second
    pass estimates the components from the cleaned values. Rows with a null ``y`` do not affect the
    estimates but are still assigned effects.
    """
    period_months = when(
        col("frequency") == "quarterly", MONTHS_PER_PERIOD["quarterly"]
    ).otherwise(1)
    with_season = df.withColumn("months", period_months).withColumn(
        "season", F.month("ref_date") - (F.month("ref_date") - 1) % col("months")
    )
    components = _with_calendar(
        _with_seasonal(_winsorize_outliers(_with_drift(with_season)))
    )
    remainder = col("cleaned") - col("seasonal") - col("calendar")
    return components.select(
        *df.columns,
        "drift",
        "seasonal",
        "calendar",
        remainder.alias("rest"),
        "is_outlier",
    )


def month_ordered_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``month`` number."""
    return Window.partitionBy("series_id").orderBy("month")


def full_series_window() -> WindowSpec:
    """Return a window over all rows of a series, ordered so that sums are deterministic."""
    return month_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _season_window() -> WindowSpec:
    return Window.partitionBy("series_id", "season").orderBy("ref_date")


def _full_season_window() -> WindowSpec:
    return _season_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_drift(df: DataFrame) -> DataFrame:
    """Add linear ``drift`` from the median same-season slope, and the detrended value ``flat``."""
    y = col("y")
    month = col("month")
    window = _season_window()
    slope = try_divide(y - lag(y).over(window), month - lag(month).over(window))
    full_window = full_series_window()
    drift = zeroifnull(window_median("slope", full_window)) * (
        month - F.min(month).over(full_window)
    )
    with_drift = df.withColumn("slope", slope).withColumn("drift", drift)
    return with_drift.withColumn("flat", y - col("drift"))


def _winsorize_outliers(df: DataFrame) -> DataFrame:
    """Add ``is_outlier`` and ``cleaned``: ``flat`` with residuals winsorized, or zeroed if outliers."""
    year_window = month_ordered_window().rangeBetween(-6, 6)
    detrended, initial_seasonal, residual, noise_sd = (
        col(c) for c in ("flat", "rough", "residual", "spread")
    )
    deviation = detrended - twice_median("around") / 2
    has_min_years = count(detrended).over(_full_season_window()) >= MIN_YEARS
    # Residuals from medians are often exactly zero, so estimate noise from seasonal differences.
    abs_seasonal_diff = F.abs(col("swing") - lag("swing").over(_season_window()))
    is_outlier = F.abs(residual) > noise_sd * OUTLIER_THRESHOLD
    winsorized = when(is_outlier, 0.0).otherwise(
        clamp(residual, noise_sd * WINSORIZE_THRESHOLD)
    )
    return (
        df.withColumn("around", sorted_window_values(detrended, year_window))
        .withColumn("swing", deviation)
        .withColumns(
            {
                "rough": when(
                    has_min_years, window_median("swing", _full_season_window())
                ),
                "surprise": abs_seasonal_diff,
            }
        )
        .withColumns(
            {
                "around": sorted_window_values(
                    detrended - initial_seasonal, year_window
                ),
                "spread": window_median("surprise", full_series_window())
                * (MAD_TO_SD / 2**0.5)
                + 1e-6,
            }
        )
        .withColumn("residual", deviation - initial_seasonal)
        .withColumns(
            {
                "cleaned": detrended - zeroifnull(residual - winsorized),
                "is_outlier": coalesce(is_outlier, detrended.isNull()),
            }
        )
    )


def _with_seasonal(df: DataFrame) -> DataFrame:
    """Add ``seasonal``: each season's mean deviation from the centred 12-month moving average.

    The pattern is shrunk by the fraction of its variance attributable to noise, so a non-seasonal
    series is left almost unchanged.
    """
    full_window = full_series_window()
    season_window = _full_season_window()
    initial_seasonal = col("rough")
    deseasonalized = col("cleaned") - zeroifnull(initial_seasonal)
    trend = (
        avg(deseasonalized).over(month_ordered_window().rangeBetween(-6, 5))
        + avg(deseasonalized).over(month_ordered_window().rangeBetween(-5, 6))
    ) / 2
    deviation = col("swing")
    pattern = col("pattern")
    weight = col("share")
    # Weight all seasons equally when centring the pattern, regardless of their observation counts.
    pattern_mean = F.sum(pattern * weight).over(full_window) / F.sum(weight).over(
        full_window
    )
    noise_variance = avg(try_divide(F.pow("irregular", 2), col("years") - 1)).over(
        full_window
    )
    shrinkage_factor = greatest(
        1 - try_divide(noise_variance, var_pop(pattern).over(full_window)), lit(0.0)
    )
    return (
        df.withColumn(
            "swing", when(initial_seasonal.isNotNull(), col("cleaned") - trend)
        )
        .withColumns(
            {
                "pattern": avg(deviation).over(season_window),
                "years": count(deviation).over(season_window),
                "share": when(
                    initial_seasonal.isNotNull(), 1 / count("*").over(season_window)
                ),
            }
        )
        .withColumn("irregular", deviation - pattern)
        .withColumn("seasonal", zeroifnull((pattern - pattern_mean) * shrinkage_factor))
    )


def _with_calendar(df: DataFrame) -> DataFrame:
    """Add ``calendar``: the working-day effect of having more or fewer weekdays than usual."""
    period_start = make_date(year("ref_date"), "season", lit(1))
    weekdays = weekdays_before(
        add_months(period_start, col("months"))
    ) - weekdays_before(period_start)
    extra_weekdays = col("extra")
    irregular = col("irregular")
    full_window = full_series_window()
    observed_weekdays = when(irregular.isNotNull(), col("weekdays"))
    slope = regr_slope(irregular, extra_weekdays).over(full_window)
    r_squared = regr_r2(irregular, extra_weekdays).over(full_window)
    degrees_of_freedom = count(irregular).over(full_window) - 12 / col("months") - 1
    is_significant = (
        r_squared * degrees_of_freedom > (1 - r_squared) * CALENDAR_SIGNIFICANCE**2
    )
    return (
        df.withColumn("weekdays", weekdays)
        .withColumn(
            "extra",
            col("weekdays") - avg(observed_weekdays).over(_full_season_window()),
        )
        .withColumn(
            "calendar", zeroifnull(when(is_significant, slope * extra_weekdays))
        )
    )
