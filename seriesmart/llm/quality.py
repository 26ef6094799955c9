"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is represented by a few features, transformed to be roughly normal. Each class gets its
own Gaussian: good prose clusters tightly, while low-quality text deviates in many directions, so
the classes are not linearly separable. Each class covariance is shrunk towards the pooled
covariance and towards the diagonal, and factorised once. The score is the sigmoid of the difference
in log density.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from seriesmart.llm.arrays import item_lengths
from seriesmart.llm.batches import Batches, map_batches, map_texts
from seriesmart.llm.labels import clean_labels, sigmoid
from seriesmart.llm.words import split_words
from seriesmart.session import register_pickle_by_value

POOLING, SHRINKAGE = 0.02, 0.02

SIZE_FEATURES = ("words", "word_bytes", "line_words")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "compressed",
    "distinct_words",
    "top_word",
    "doubled_words",
    "short_words",
    "distinct_lines",
    "closed_lines",
)
QUALITY_FEATURES = SIZE_FEATURES + RATIO_FEATURES

_PUNCTUATION_CHARS = ".,;:'\"()-?"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in (
            string.ascii_uppercase,
            string.digits,
            _PUNCTUATION_CHARS,
            set(string.punctuation) - set(_PUNCTUATION_CHARS),
        )
    ],
    np.int64,
)

# Additive smoothing for the logit, so that zero and near-zero ratios map to similar values.
_RATIO_FLOOR = 0.02


@dataclass(frozen=True, eq=False)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor of the covariance, and log scale."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Factorise the covariance once, so that a Mahalanobis distance costs one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        return (
            self.log_scale
            - (((features - self.mean) @ self.whitener.T) ** 2).sum(axis=1) / 2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A quality classifier with one Gaussian for poor documents and one for good documents."""

    poor: Gaussian
    good: Gaussian

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good, given its ``text_statistics``."""
        register_pickle_by_value()

        def predict_proba(column: pa.Array) -> pa.Array:
            features = _to_feature_matrix(column)
            return pa.array(
                sigmoid(
                    self.good.log_density(features) - self.poor.log_density(features)
                )
            )

        return arrow_udf(predict_proba, "double")(statistics)


def text_statistics(text: Column | str) -> Column:
    """Compute ``QUALITY_FEATURES`` as log sizes and logit ratios. Null is treated as empty text."""
    return map_texts(text, lambda: _transformed_statistics, "array<double>")


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all labelled rows of ``features_df`` (``doc_id``, ``statistics``).

    ``labels_df`` has ``doc_id`` and ``label``, 1 for good. ``pooling`` and ``shrinkage`` are the
    weights of the pooled covariance and of the overall variances; a class with few rows gives the
    pooled covariance more weight. Duplicate documents are counted each time they occur. If either
    class has no examples, every text scores the smoothed fraction of good examples, which is 0.5
    when there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    num_features = len(QUALITY_FEATURES)
    labelled_df = features_df.select("doc_id", "statistics").join(
        clean_labels(labels_df), "doc_id"
    )
    partial_sums_df = map_batches(
        labelled_df, _compute_moments, "cell long, total double"
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for flat_index, total in partial_sums_df.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(num_features), np.eye(num_features), p)
                for p in priors
            )
        )
    pooled_cov = sum(map(_scatter_matrix, moments)) / counts.sum()
    variances = np.diag(
        _scatter_matrix(moments.sum(axis=0)).diagonal() / counts.sum() + 1e-4
    )
    gaussians = []
    for class_moments, count, prior in zip(moments, counts, priors):
        pooled_weight = max(pooling, num_features / (num_features + count))
        blended_cov = (1 - pooled_weight) * _scatter_matrix(
            class_moments
        ) / count + pooled_weight * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + shrinkage * variances
        gaussians.append(Gaussian.of(class_moments[0, 1:] / count, covariance, prior))
    return QualityModel(*gaussians)


def _raw_statistics(text: bytes) -> list[float]:
    words = split_words(text)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    word_counts = Counter(words)
    word_lengths = item_lengths(words)
    byte_class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        word_lengths.sum() / n_words,
        len(words) / n_lines,
        *byte_class_counts / n_bytes,
        min(len(zlib.compress(text, 1, wbits=-12)) / n_bytes, 1),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (word_lengths <= 3).sum() / n_words,
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.?!"' for line in lines) / n_lines,
    ]


def _transformed_statistics(texts: list[bytes]) -> list[np.ndarray]:
    sizes, ratios = np.hsplit(
        np.array(list(map(_raw_statistics, texts)), float), [len(SIZE_FEATURES)]
    )
    logits = np.log((ratios + _RATIO_FLOOR) / (1 - ratios + _RATIO_FLOOR))
    return list(np.hstack([np.log1p(sizes), logits]))


def _to_feature_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(QUALITY_FEATURES))


def _compute_moments(batches: Batches) -> Batches:
    """Compute a task's per-class count, sums and sums of products, keyed by flat array index."""
    moments = np.zeros((2, len(QUALITY_FEATURES) + 1, len(QUALITY_FEATURES) + 1))
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    flat_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": flat_indices, "total": moments.ravel()[flat_indices]}
    )


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
