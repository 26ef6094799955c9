"""Shared training utilities: label cleaning, deterministic folds, sampling and the sigmoid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false for null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping invalid rows and resolving conflicts to 1."""
    non_null_df = labels.select("doc_id", col("label").cast("int")).dropna()
    return (
        non_null_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``key`` hash, or all rows if there are fewer.

    Rows that are very unlikely to be selected are filtered out before the shuffle, which keeps the
    input to the final top-k task small.
    """
    unit_hash = xxhash64(key) / 2.0**64 + 0.5
    candidates_df = df.filter(unit_hash * df.count() <= 2 * limit + 100)
    return candidates_df.orderBy(unit_hash, key).limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2
