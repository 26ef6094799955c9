"""Structural break detection: persistent shifts in the level or volatility of a series.

Seasonality and short runs of outliers are removed first. Each row is then scored as a candidate
change point by comparing the window starting at that row with the window before it. The silver
table is scanned and sorted once, and scoring is vectorized over each series.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from seriesmart.analytics.seasons import (
    MIN_YEARS,
    MONTHS_PER_PERIOD,
    with_series_metadata,
)
from seriesmart.analytics.smoothing import map_series_batches
from seriesmart.functions.robust import MAD_TO_SD

# Up to ERROR_ROWS consecutive outliers count as a data error; a regime spans at least REGIME_ROWS.
ERROR_ROWS, REGIME_ROWS = 7, 9

# Rows on each side of a candidate break used to measure the level shift.
DIFF_WINDOW_ROWS = 6

# Rows on each side over which a shift must persist, as (daily series, all other frequencies).
LEVEL_WINDOW_ROWS = (40, 18)
VOLATILITY_WINDOW_ROWS = (120, 30)

# A shift is persistent if the medians of the longer windows differ by at least LASTING_SHARE of it,
# and at least STAYING_SHARE of each window's rows lie on that window's side of the midpoint.
LASTING_SHARE, STAYING_SHARE = 0.7, 0.8

# Minimum factor by which the mean absolute first difference must increase or decrease.
VOLATILITY_FACTOR = 2.0

# A value or first difference is an outlier beyond WILD_STEPS times the median absolute first
# difference of the surrounding NEAREST_ROWS rows.
WILD_STEPS, NEAREST_ROWS = 5.0, 31

# Standard deviations under pure noise: of a level shift, in typical absolute differences, and of an
# absolute difference, relative to its mean and corrected for overlap between adjacent differences.
_JUMP_NOISE = 0.6
_STEP_NOISE = 0.9
_EPSILON = 1e-6

_BREAKS_SCHEMA = pa.schema(
    {"series_id": pa.int64(), "ref_date": pa.date32(), "break_kind": pa.string()}
    | dict.fromkeys(("before", "after", "score"), pa.float64())
)


def detect_structural_breaks(
    silver: DataFrame, catalog: DataFrame, min_score: float = 5.0
) -> DataFrame:
    """Return one row per structural break, dated at the first row of the new regime.

    ``break_kind`` is ``level`` or ``volatility``. ``before`` and ``after`` are the median level or
    the mean absolute first difference, in the series' unit. ``score`` is the shift in standard
    deviations of the series' normal variation, so a random walk needs a larger shift than a stable
    series.
    """
    points = with_series_metadata(silver, catalog).withColumn(
        "value_num", col("value_num").cast("double")
    )
    return map_series_batches(
        points,
        partial(_detect_batch_breaks, min_score=min_score),
        from_arrow_schema(_BREAKS_SCHEMA),
    )


def _detect_batch_breaks(
    batch: pa.RecordBatch, lengths: np.ndarray, min_score: float
) -> pa.RecordBatch:
    values = batch["value_num"].to_numpy()
    months = pc.month(batch["ref_date"]).to_numpy()
    starts, breaks = np.cumsum(lengths) - lengths, []
    for start, length, first_row in zip(
        starts, lengths, batch.take(starts).to_pylist()
    ):
        indices = np.arange(start, start + length)
        frequency = first_row["frequency"]
        # Amounts vary in proportion to their level, so use a log scale and treat zeros as missing.
        is_positive = values[indices] > 0
        use_log = (
            not first_row["is_rate"]
            and values[indices].min() >= 0
            and is_positive.mean() > 0.8
        )
        indices = indices[is_positive] if use_log else indices
        if len(indices) < 2 * REGIME_ROWS:
            continue
        y = np.log(values[indices]) if use_log else values[indices]
        if frequency in MONTHS_PER_PERIOD:
            y = _deseasonalize(y, months[indices], MONTHS_PER_PERIOD[frequency])
        is_inlier = ~_is_outlier(y)
        for idx, *fields in _detect_series_breaks(
            y[is_inlier], frequency != "daily", use_log, min_score
        ):
            break_date = batch["ref_date"][indices[is_inlier][idx]].as_py()
            breaks.append(
                dict(
                    zip(
                        _BREAKS_SCHEMA.names,
                        (first_row["series_id"], break_date, *fields),
                    )
                )
            )
    return pa.RecordBatch.from_pylist(breaks, _BREAKS_SCHEMA)


def _deseasonalize(y: np.ndarray, months: np.ndarray, period_months: int) -> np.ndarray:
    """Subtract each season's trimmed mean deviation from the rolling median of ``y``."""
    season = (months - 1) // period_months
    periods_per_year = 12 // period_months
    counts = np.bincount(season, minlength=periods_per_year)
    rank = np.arange(len(y)) - np.repeat(np.cumsum(counts) - counts, counts)
    n_years = np.repeat(counts, counts)
    is_interquartile = (np.minimum(rank, n_years - 1 - rank) >= (n_years + 1) // 4) & (
        n_years >= MIN_YEARS
    )
    for _ in range(2):
        detrended = y - _rolling_median(y, periods_per_year + 1)
        retained = np.lexsort((detrended, season))[is_interquartile]
        retained_counts = np.bincount(season[retained], minlength=periods_per_year)
        seasonal = np.bincount(
            season[retained], detrended[retained], periods_per_year
        ) / np.maximum(retained_counts, 1)
        y = y - (seasonal - seasonal.mean())[season]
    return y


def _is_outlier(y: np.ndarray) -> np.ndarray:
    """Flag values far from the rolling median, which ignores short runs but tracks level shifts."""
    diffs = np.diff(y)
    detrended = y - np.median(diffs) * np.arange(len(y))
    local_scale = _rolling_median(np.abs(np.append(diffs[0], diffs)), NEAREST_ROWS)
    return (
        np.abs(detrended - _rolling_median(detrended, 2 * ERROR_ROWS + 1))
        > WILD_STEPS * local_scale + _EPSILON
    )


def _detect_series_breaks(
    y: np.ndarray, is_low_frequency: bool, use_log: bool, min_score: float
) -> Iterator[tuple]:
    """Yield ``(index, kind, before, after, score)`` for each break in a cleaned series."""
    if len(y) < 2 * REGIME_ROWS:
        return
    positions = np.arange(len(y))
    is_candidate = np.minimum(positions, len(y) - positions) >= REGIME_ROWS
    (before, after), _ = _before_after_means(y, DIFF_WINDOW_ROWS)
    drift = np.median((after - before)[is_candidate]) / DIFF_WINDOW_ROWS
    detrended = y - drift * positions
    level_shift = after - before - drift * DIFF_WINDOW_ROWS

    # Cap the differences so that a single level shift is not mistaken for high volatility.
    abs_diffs = np.abs(np.diff(detrended, prepend=detrended[1]))
    window_size = VOLATILITY_WINDOW_ROWS[is_low_frequency]
    local_scale = _rolling_median(np.abs(np.diff(y, prepend=y[1])), NEAREST_ROWS)
    volatilities, counts = _before_after_means(
        np.minimum(abs_diffs, WILD_STEPS * local_scale), window_size
    )
    ratio = volatilities.max(axis=0) / np.maximum(volatilities.min(axis=0), _EPSILON)
    has_changed = (ratio >= VOLATILITY_FACTOR) & (
        (volatilities > _EPSILON) & (2 * counts >= window_size)
    ).all(axis=0)
    scores = (
        np.log(np.where(has_changed, ratio, 1))
        / np.sqrt((1 / counts).sum(axis=0))
        / _STEP_NOISE
    )
    for idx in _find_peaks(scores, window_size, min_score):
        yield idx, "volatility", *volatilities[:, idx] * (
            np.exp(y[idx]) if use_log else 1
        ), scores[idx]

    # Normalize each level shift by the typical absolute difference on its more volatile side.
    scale = np.maximum(
        np.maximum(volatilities.max(axis=0), local_scale),
        np.abs(np.diff(y)).mean() + _EPSILON,
    )
    relative_shift = np.abs(level_shift) / scale * is_candidate
    scores = relative_shift / max(
        np.median(relative_shift[is_candidate]) * MAD_TO_SD, _JUMP_NOISE
    )
    for idx in _find_peaks(scores, DIFF_WINDOW_ROWS, min_score):
        if _is_persistent_shift(
            detrended / level_shift[idx], idx, LEVEL_WINDOW_ROWS[is_low_frequency]
        ):
            levels = np.median(
                y[idx - DIFF_WINDOW_ROWS : idx + DIFF_WINDOW_ROWS].reshape(2, -1),
                axis=1,
            )
            yield idx, "level", *(np.exp(levels) if use_log else levels), scores[idx]


def _is_persistent_shift(normalized: np.ndarray, idx: int, window_size: int) -> bool:
    before = normalized[max(idx - window_size, 0) : idx]
    after = normalized[idx : idx + window_size]
    old_level = np.median(before)
    new_level = np.median(after)
    separated_fraction = min(
        (before < (old_level + new_level) / 2).mean(),
        (after > (old_level + new_level) / 2).mean(),
    )
    return (
        new_level - old_level >= LASTING_SHARE and separated_fraction >= STAYING_SHARE
    )


def _find_peaks(scores: np.ndarray, radius: int, min_score: float) -> np.ndarray:
    """Return the indices that reach ``min_score`` and are the local maximum within ``radius``."""
    candidates = np.flatnonzero(scores >= min_score)
    windows = sliding_window_view(np.pad(scores, radius), 2 * radius + 1)[candidates]
    return candidates[windows.argmax(axis=1) == radius]


def _before_after_means(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return means and counts of up to ``window_size`` values before and starting at each index."""
    positions = np.arange(len(values))
    prefix_sums = np.append(0, np.cumsum(values))
    bounds = np.clip(
        [positions - window_size, positions, positions + window_size], 0, len(values)
    )
    counts = np.maximum(np.diff(bounds, axis=0), 1)
    return np.diff(prefix_sums[bounds], axis=0) / counts, counts


def _rolling_median(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the centred rolling median, using the nearest full window at the edges."""
    window_size = min(window_size, len(values))
    medians = np.sort(sliding_window_view(values, window_size), axis=1)[
        :, window_size // 2
    ]
    return medians.take(np.arange(len(values)) - window_size // 2, mode="clip")
