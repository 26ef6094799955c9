"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a latent vector. A text's logit is the sum of its term weights plus the
pairwise inner products of their vectors, so an insult combined with a group's name can score higher
than the two separately. Features are binary, so a long text doesn't dilute an insult.

Terms are the hashes of a text's words and word stems. Terms significantly associated with toxicity,
and the most frequent ones, get a dedicated weight and vector. All others are hashed into shared
buckets that also have both, so any term can take part in a pairwise interaction.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    lit,
    log,
    pmod,
    when,
)

from seriesmart.llm.arrays import (
    hash_spans,
    mix64,
    uint64_windows,
    runs,
    item_lengths,
    start_offsets,
)
from seriesmart.llm.batches import map_texts, store
from seriesmart.llm.labels import bounded_sample, clean_labels, sigmoid
from seriesmart.llm.words import normalize_text

MAX_TRAINING_ROWS = 40_000
MAX_TERMS = 4096
FACTORS = 8

# Bucket indices must fit in a uint16.
NUM_SHARED_BUCKETS = 1 << 16

# Prefixes of these lengths serve as stems, linking rare word forms to those seen in training.
STEM_PREFIX_BYTES = (4, 6, 8)

# Minimum G statistic and toxic-to-clean frequency ratio for a term to be significant.
MIN_EVIDENCE, MIN_RATIO = 15.0, 4.5

STEPS, BATCH_ROWS = 1500, 128
WEIGHT_RATE, WEIGHT_PENALTY = 0.5, 1e-5
VECTOR_RATE, VECTOR_PENALTY = 0.05, 0.03

# Regularize insignificant terms heavily, or their summed weights would mask an insult in long texts.
INSIGNIFICANT_TERM_PENALTY = 1.0

# Each bucket occurs in few texts, so the penalty for frequent terms would shrink its vector to zero.
SHARED_BUCKET_PENALTY = 0.003


class BinaryFeatureMatrix:
    """Binary features, one row per text: dense for dedicated terms, then sparse for shared buckets."""

    def __init__(self, dense: np.ndarray, buckets: list[np.ndarray]):
        self.own = dense
        self.sizes = item_lengths(buckets)
        self.buckets = np.concatenate(buckets).astype(np.intp)

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        term_values, bucket_values = np.split(values, [self.own.shape[1]])
        sums = self.own @ term_values
        starts = start_offsets(self.sizes)[self.sizes > 0]
        gathered = np.take(bucket_values.T, self.buckets, axis=-1)
        sums[self.sizes > 0] += np.add.reduceat(gathered, starts, axis=-1).T
        return sums

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Return ``X.T @ values``: per term and bucket, the sum over the texts that contain it."""
        sums = np.empty(
            (self.own.shape[1] + NUM_SHARED_BUCKETS, values.shape[1]), values.dtype, "F"
        )
        sums[:-NUM_SHARED_BUCKETS] = self.own.T @ values
        for bucket_sums, column in zip(
            sums[-NUM_SHARED_BUCKETS:].T, values.T.astype(float)
        ):
            bucket_sums[:] = np.bincount(
                self.buckets, column.repeat(self.sizes), NUM_SHARED_BUCKETS
            )
        return sums


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Weights and latent vectors for the hashed ``terms``, followed by those for shared buckets."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""

        def score_batch(texts: list[bytes]) -> np.ndarray:
            dense, buckets = _extract_features(texts, self.terms)
            return sigmoid(
                self.logits(BinaryFeatureMatrix(dense.astype(float), buckets))
            )

        return map_texts(text, lambda: score_batch, "double")

    def logits(self, features: BinaryFeatureMatrix | np.ndarray) -> np.ndarray:
        """Return the logit of each binary feature row, summing pairwise interactions in linear time."""
        linear_weights = (
            self.weights - np.einsum("ij,ij->i", self.vectors, self.vectors) / 2
        )
        return (
            self.bias
            + features @ linear_weights
            + ((features @ self.vectors) ** 2).sum(axis=1) / 2
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    factors: int = FACTORS,
) -> ToxicityModel:
    """Train on the texts of ``docs`` that appear in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    At most ``max_rows`` labelled documents are sampled by id hash. Terms are counted on the cluster.
    Per document, the driver collects one bit for each dedicated term (at most ``max_terms``) and two
    bytes for each shared bucket used. Duplicate ids keep their lexicographically greatest text, and
    duplicate texts count once per label. Without examples of both classes, the model returns a
    constant score, which is below 0.5 unless all examples are toxic.
    """
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = store(texts.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")))
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)
        weights = np.zeros(NUM_SHARED_BUCKETS)
        vectors = np.empty((NUM_SHARED_BUCKETS, 0))
        return ToxicityModel(np.empty(0, np.int64), np.log([odds]), weights, vectors)

    terms, log_ratios = _select_terms(
        sample, class_counts[1], class_counts[0], max_terms
    )
    packed_features = map_texts(
        "text", lambda: partial(_extract_packed_features, terms=terms), "binary"
    )
    rows = (
        sample.select("doc_id", "label", packed_features.alias("bits"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _train_model(
        terms, log_ratios, rows["bits"].to_pylist(), rows["label"].to_numpy(), factors
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose text scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of every stem shorter than its word."""
    normalized = [normalize_text(text) for text in texts]
    joined = b" ".join(normalized) + b" "
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    lengths = np.diff(ends, prepend=-1) - 1
    starts = (ends - lengths)[lengths > 0]
    lengths = lengths[lengths > 0]
    text_idx = (
        np.searchsorted(start_offsets(item_lengths(normalized) + 1), starts, "right")
        - 1
    )
    windows = uint64_windows(joined)
    text_indices = [text_idx]
    hashes = [hash_spans(windows, starts, lengths)]
    for prefix_len in STEM_PREFIX_BYTES:
        is_longer = lengths > prefix_len
        text_indices.append(text_idx[is_longer])
        hashes.append(mix64(windows[starts[is_longer]] << 8 * (8 - prefix_len)))
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _get_distinct_term_hashes(texts: list[bytes]) -> list[np.ndarray]:
    text_idx, hashes = hash_terms(texts)
    ends = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
    return list(
        map(np.unique, np.split(hashes[np.argsort(text_idx, kind="stable")], ends[:-1]))
    )


def _extract_features(
    texts: list[bytes], terms: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a presence matrix for ``terms`` and the distinct buckets of each text's other terms."""
    text_idx, hashes = hash_terms(texts)
    term_idx = (
        pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(len(terms)).to_numpy()
    )
    presence = np.zeros((len(texts), len(terms) + 1), bool)
    presence[text_idx, term_idx] = True
    is_bucketed = term_idx == len(terms)
    flat_idx = np.sort(
        text_idx[is_bucketed] * NUM_SHARED_BUCKETS
        + hashes[is_bucketed] % NUM_SHARED_BUCKETS
    )
    text_idx, buckets = np.divmod(flat_idx[runs(flat_idx)[0]], NUM_SHARED_BUCKETS)
    bounds = np.searchsorted(text_idx, np.arange(1, len(texts)))
    return presence[:, :-1], np.split(buckets.astype(np.uint16), bounds)


def _extract_packed_features(texts: list[bytes], terms: np.ndarray) -> list[bytes]:
    dense, buckets = _extract_features(texts, terms)
    return [
        bits.tobytes() + bucket_ids.tobytes()
        for bits, bucket_ids in zip(np.packbits(dense, axis=1), buckets)
    ]


def _unpack_features(packed: list[bytes], terms: int) -> BinaryFeatureMatrix:
    bitmap_bytes = (terms + 7) // 8
    bits = np.array([np.frombuffer(row[:bitmap_bytes], np.uint8) for row in packed])
    dense = np.unpackbits(bits, axis=1, count=terms).astype(np.float32)
    return BinaryFeatureMatrix(
        dense, [np.frombuffer(row[bitmap_bytes:], np.uint16) for row in packed]
    )


def _select_terms(
    sample: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dedicated terms and their toxic-to-clean log ratios, zero if not significant.

    The term ratios are followed by one per shared bucket: the maximum over the terms in it.
    """
    terms = sample.select(
        "label", map_texts("text", lambda: _get_distinct_term_hashes, "array<long>")
    )
    occurrences = terms.toDF("label", "terms").select(
        "label", explode_outer("terms").alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        count("term").alias("docs"), F.sum("label").alias("toxic")
    )
    counts = store(counts.filter("docs > 1"))

    doc_freq = col("docs")
    toxic_freq = col("toxic")
    total = num_toxic + num_clean
    contingency_cells = (
        (toxic_freq, doc_freq, num_toxic),
        (doc_freq - toxic_freq, doc_freq, num_clean),
        (num_toxic - toxic_freq, total - doc_freq, num_toxic),
        (num_clean - doc_freq + toxic_freq, total - doc_freq, num_clean),
    )
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (row_total * (col_total / total)))
        ).otherwise(0)
        for observed, row_total, col_total in contingency_cells
    )
    ratio = (toxic_freq / num_toxic + 1 / total) / (
        (doc_freq - toxic_freq) / num_clean + 1 / total
    )
    is_significant = (g_statistic >= MIN_EVIDENCE) & (ratio >= MIN_RATIO)
    log_ratio = when(is_significant, log(ratio)).otherwise(0).alias("strength")
    scored = counts.select("term", "docs", g_statistic.alias("evidence"), log_ratio)
    significant = (
        scored.filter("strength > 0")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms // 2)
    )
    frequent = scored.orderBy(desc("docs"), "term").limit(max_terms // 2)
    selected = significant.union(frequent).toArrow()
    terms, first_idx = np.unique(selected["term"].to_numpy(), return_index=True)
    log_ratios = np.append(
        selected["strength"].to_numpy()[first_idx], np.zeros(NUM_SHARED_BUCKETS)
    )
    if np.count_nonzero(log_ratios) >= max_terms // 2:
        unselected = scored.filter("strength > 0").join(
            significant.union(frequent), "term", "left_anti"
        )
        by_bucket = unselected.groupBy(pmod("term", lit(NUM_SHARED_BUCKETS))).max(
            "strength"
        )
        for bucket, max_log_ratio in by_bucket.collect():
            log_ratios[len(terms) + bucket] = max_log_ratio
    return terms, log_ratios


def _train_model(
    terms: np.ndarray,
    log_ratios: np.ndarray,
    packed: list[bytes],
    labels: np.ndarray,
    factors: int,
) -> ToxicityModel:
    """Minimize logistic loss with AdaGrad, applying a stronger L2 penalty to insignificant terms."""
    rng = np.random.default_rng(0)
    log_ratios = log_ratios.astype(np.float32)
    model = ToxicityModel(
        terms,
        np.log([labels.mean() / (1 - labels.mean())], dtype=np.float32),
        np.zeros(len(log_ratios), np.float32),
        rng.normal(0, 0.01, (len(log_ratios), factors)).astype(np.float32, "F"),
    )
    parameters = (model.bias, model.weights, model.vectors)
    learning_rates = (WEIGHT_RATE, WEIGHT_RATE * (0.05 + log_ratios / 4), VECTOR_RATE)
    weight_l2 = np.where(
        log_ratios > 0,
        WEIGHT_PENALTY / (0.05 + log_ratios) ** 2,
        INSIGNIFICANT_TERM_PENALTY,
    )
    vector_l2 = np.repeat(
        np.float32([VECTOR_PENALTY, SHARED_BUCKET_PENALTY]),
        [len(terms), NUM_SHARED_BUCKETS],
    )
    penalties = (0, weight_l2, vector_l2[:, None])
    grad_sq_sums = [np.full_like(param, 1e-4) for param in parameters]
    for batch_indices in rng.integers(len(labels), size=(STEPS, BATCH_ROWS)):
        features = _unpack_features([packed[i] for i in batch_indices], len(terms))
        errors = (
            (sigmoid(model.logits(features)) - labels[batch_indices]) / BATCH_ROWS
        ).astype(np.float32)
        weight_grad = features.column_sums(errors[:, None])
        vector_grad = features.column_sums(errors[:, None] * (features @ model.vectors))
        vector_grad -= weight_grad * model.vectors
        gradients = (errors.sum(), weight_grad.ravel(), vector_grad)
        param_groups = zip(
            parameters, gradients, learning_rates, penalties, grad_sq_sums
        )
        for param, grad, learning_rate, penalty, grad_sq_sum in param_groups:
            grad += penalty * param
            grad_sq_sum += grad**2
            grad /= np.sqrt(grad_sq_sum)
            param -= learning_rate * grad
    return model
