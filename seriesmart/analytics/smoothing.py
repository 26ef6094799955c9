"""Smoothers that depend on an entire series and cannot be expressed as window functions.

Rows are partitioned and sorted by series, and each task processes many complete series per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from seriesmart.operators.timeseries import select_points
from seriesmart.session import register_pickle_by_value, spread

# Conventional Hodrick-Prescott smoothing parameter (lambda) for monthly data.
MONTHLY_PENALTY = 14_400.0


def with_exponential_smoothing(silver: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add ``smoothed``: the exponential moving average with smoothing factor ``weight``."""
    return _with_smoother_column(
        silver, "smoothed", partial(_exponential_moving_average, weight=weight)
    )


def with_trend(silver: DataFrame, penalty: float = MONTHLY_PENALTY) -> DataFrame:
    """Add the Hodrick-Prescott ``trend``, treating each series' rows as equally spaced."""
    return _with_smoother_column(
        silver, "trend", partial(_hodrick_prescott, penalty=penalty)
    )


def map_series_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with each batch of complete, date-ordered series and their lengths.

    Most series are short, so many share an Arrow batch instead of being sent as one group each. A
    task holds one batch in memory, plus any series that continues into the next batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches):
            yield func(
                batch, np.unique(batch["series_id"].to_numpy(), return_counts=True)[1]
            )

    register_pickle_by_value()
    sorted_df = spread(df, "series_id").sortWithinPartitions("series_id", "ref_date")
    return sorted_df.mapInArrow(process_partition, schema)


def _with_smoother_column(
    silver: DataFrame, output_col: str, smoother: Callable[..., np.ndarray]
) -> DataFrame:
    def smooth_batch(batch: pa.RecordBatch, lengths: np.ndarray) -> pa.RecordBatch:
        smoothed = pa.array(smoother(batch[output_col].to_numpy(), lengths))
        return batch.set_column(
            batch.schema.get_field_index(output_col), output_col, smoothed
        )

    points = select_points(silver).withColumn(
        output_col, col("value_num").cast("double")
    )
    return map_series_batches(points, smooth_batch, points.schema)


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no series is split across a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        series_ids = batch["series_id"].to_numpy()
        last_series_start = int(np.searchsorted(series_ids, series_ids[-1]))
        if last_series_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_series_start)])
            pending = []
        pending.append(batch.slice(last_series_start))
    if pending:
        yield pa.concat_batches(pending)


def _exponential_moving_average(
    values: np.ndarray, lengths: np.ndarray, weight: float
) -> np.ndarray:
    grouped = pd.Series(values).groupby(np.repeat(np.arange(len(lengths)), lengths))
    return grouped.ewm(alpha=weight, adjust=False).mean().to_numpy()


def _hodrick_prescott(
    values: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute HP trends, bucketing series by length and solving each bucket as a padded matrix."""
    trend = values.copy()
    buckets = np.ceil(np.log2(lengths))
    for bucket in np.unique(buckets[lengths > 2]):
        bucket_lengths = lengths[buckets == bucket]
        in_bucket = np.repeat(buckets == bucket, lengths)
        valid_mask = np.arange(bucket_lengths.max()) < bucket_lengths[:, None]
        padded = np.zeros(valid_mask.shape)
        padded[valid_mask] = values[in_bucket]
        trend[in_bucket] -= _solve_hp_cycles(
            np.diff(padded, 2).T, valid_mask[:, 2:].T, penalty
        ).T[valid_mask]
    return trend


def _solve_hp_cycles(
    second_diffs: np.ndarray, valid_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the cycle ``D'z`` for each column, where ``(I/penalty + DD')z = Dy``.

    D is the second-difference operator. The matrix has the constant band 1, -4, 6 + 1/penalty, -4,
    1, so one LDL' factorization works for series of any length. Solving for the cycle rather than
    the trend keeps the rounding error independent of the series' level.
    """
    z = np.pad(second_diffs, ((2, 2), (0, 0)))
    subdiag, inv_diag = np.zeros((2, len(z)))
    for row in range(2, len(z) - 2):
        off_diag = -4.0 - subdiag[row - 1]
        subdiag[row] = off_diag * inv_diag[row - 1]
        inv_diag[row] = 1.0 / (
            6.0 + 1.0 / penalty - subdiag[row] * off_diag - inv_diag[row - 2]
        )
        z[row] -= subdiag[row] * z[row - 1] + inv_diag[row - 2] * z[row - 2]
    z[2:-2] *= valid_mask
    for row in reversed(range(2, len(z) - 2)):
        z[row] = inv_diag[row] * (z[row] - z[row + 2]) - subdiag[row + 1] * z[row + 1]
    return np.diff(z, 2, axis=0)
