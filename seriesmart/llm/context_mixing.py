"""Numerical routines for a logistic context-mixing model, based on Mahoney's "Adaptive weighing of
context models for lossless data compression" (2005).

Each bit of a byte is predicted from several contexts, using counts stored in a hashed table. A
mixer sums their log odds using a weight set selected by a gate, and an adaptive probability map
(APM) refines the result. A byte and its context are packed into a 64-bit *n-gram*, with that byte
in the most significant position and up to seven preceding bytes below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from seriesmart.llm.arrays import (
    GOLDEN,
    mix64,
    uint64_windows,
    range_indices,
    concat_ranges,
    runs,
    item_lengths,
    start_offsets,
    sum_by_key,
)
from seriesmart.llm.labels import sigmoid
from seriesmart.llm.words import split_words

# Context lengths in bytes. Long contexts are truncated at the word start, so they act as word models.
ORDERS = (0, 1, 2, 3, 4, 5, 7)
ACROSS_WORDS = 4
LONGEST = 7

# N-grams are sharded by this many preceding bytes, which co-locates contexts of this order or higher.
SHARD_ORDER = 3

# A state packs the number of zeros (low byte) and ones (high byte) observed after a context.
MAX_COUNT = 255
_ONES, _ZEROS = np.divmod(np.arange(1 << 16), 1 << 8)
_LOG_ODDS = np.log((_ONES + 0.3) / (_ZEROS + 0.3)).astype(np.float32)
_COUNT_BUCKET = np.searchsorted([1, 2, 4, 12, 48], _ZEROS + _ONES)
_CONFIDENCE = (2 * _COUNT_BUCKET + (_ZEROS * _ONES == 0)).astype(np.uint8)
NUM_CONFIDENCE_LEVELS = int(_CONFIDENCE.max()) + 1

GATES = len(ORDERS) * NUM_CONFIDENCE_LEVELS
MAX_LOGIT = 12
NUM_APM_KNOTS = 2 * MAX_LOGIT + 2
MIXER_RATE, MAP_INERTIA = 0.06, 200.0


class BitFeatures(NamedTuple):
    """Per-bit target values, gates and byte-tree node indices, plus one row per mixer input."""

    values: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    inputs: np.ndarray


class ContextTable(NamedTuple):
    """Sorted context ``hashes``, each with a row of ``states`` for nibble-tree nodes 1 to 15."""

    hashes: np.ndarray
    states: np.ndarray

    def states_at(self, hashes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Look up the state of each node, returning zero for unseen contexts."""
        if not len(self.hashes):
            return np.zeros(nodes.shape, np.uint16)
        rows = np.searchsorted(self.hashes[:-1], hashes)
        return self.states.take(rows * 16 + nodes) * (self.hashes.take(rows) == hashes)


def extract_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts and the number of n-grams per text.

    Each text is tokenized with ``split_words``, then rejoined with a space after every word and a
    trailing newline.
    """
    lines = [b" ".join([*split_words(text), b"\n"]) for text in texts]
    padding = b"\n" * LONGEST
    lengths = item_lengths(lines)
    stream = padding + padding.join(lines)
    count = len(stream) - LONGEST
    is_whitespace = np.frombuffer(stream, np.uint8) <= ord(" ")
    crossed_boundary = np.zeros(count, bool)
    unused_bits = np.zeros(count, np.uint8)
    for lag in range(1, LONGEST):
        crossed_boundary |= is_whitespace[LONGEST - lag : -lag]
        if lag >= ACROSS_WORDS:
            unused_bits += crossed_boundary * np.uint8(8)
    ngrams = uint64_windows(stream)[:count] >> unused_bits << unused_bits
    padding_idx = concat_ranges(
        (start_offsets(lengths + LONGEST) + lengths)[:-1],
        np.full(len(lengths) - 1, LONGEST),
    )
    return np.delete(ngrams, padding_idx), lengths


def context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return one row of keys per nibble: the context hash, with the nibble in the low four bits."""
    context = (ngrams << 8 >> 8 >> 8 * (LONGEST - order) << 8 | order << 5) + GOLDEN
    high, low = ngrams >> 60, ngrams >> 56 & 15
    return np.stack([mix64(context) << 4 | high, mix64(context + high + 1) << 4 | low])


def count_contexts(
    ngrams: np.ndarray, counts: np.ndarray, orders: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct context keys for the given orders, and their total counts."""
    keys = np.concatenate([context_keys(ngrams, order).ravel() for order in orders])
    return sum_by_key(keys, np.tile(counts, 2 * len(orders)))


def build_context_table(keys: np.ndarray, counts: np.ndarray) -> ContextTable:
    """Build a table with one row per context from sorted distinct keys and their counts."""
    run_starts, run_lengths = runs(keys >> 4)
    tree = np.zeros((len(run_starts), 32), np.float32)
    tree[range_indices(run_lengths), 16 + (keys & 15)] = counts
    for node in range(15, 0, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    zeros, ones = tree[:, 0::2], tree[:, 1::2]
    scale = MAX_COUNT / np.maximum(np.maximum(zeros, ones), MAX_COUNT)
    states = (np.rint(zeros * scale) + 256 * np.rint(ones * scale)).astype(np.uint16)
    return ContextTable(keys[run_starts] >> 4, states)


def predict_bits(
    short: ContextTable, long: ContextTable, ngrams: np.ndarray, counted: bool = False
) -> BitFeatures:
    """Compute each context's log odds for each bit of ``ngrams``; ``long`` must cover their shards.

    Set ``counted`` if the n-grams are already included in the tables. Leave-one-out counts are then
    used, so the mixer learns weights that generalize to unseen text. The gate encodes the longest
    context with observations for the bit, and that context's confidence level.
    """
    bit_pos = np.arange(8, dtype=np.int32)[:, None]
    byte = (ngrams >> 56).astype(np.int32)
    values = byte >> 7 - bit_pos & 1
    nodes = (byte | 256) >> 8 - bit_pos
    nibble_nodes = (nodes & (1 << bit_pos % 4) - 1 | 1 << bit_pos % 4).reshape(2, 4, -1)
    inputs = np.full((len(ORDERS) + 1, values.size), 0.5, np.float32)
    gates = np.zeros(values.size, np.uint8)
    for order_idx, order in enumerate(ORDERS):
        table = short if order < SHARD_ORDER else long
        states = table.states_at(
            context_keys(ngrams, order)[:, None] >> 4, nibble_nodes
        ).ravel()
        if counted:
            states = _leave_one_out(states, values.ravel())
        inputs[order_idx] = _LOG_ODDS.take(states)
        gates = np.maximum(
            gates,
            (_CONFIDENCE.take(states) + order_idx * NUM_CONFIDENCE_LEVELS)
            * (states > 0),
        )
    return BitFeatures(
        values.ravel().astype(np.float32), gates.astype(np.intp), nodes.ravel(), inputs
    )


class Mixer:
    """Gated logistic mixing, followed by an adaptive probability map.

    ``parameters`` holds all learned values. ``experience`` holds the weighted number of bits each
    parameter was trained on, so that mixers from multiple tasks can be averaged.
    """

    def __init__(self):
        weights = np.full((len(ORDERS) + 1) * GATES, 1 / len(ORDERS))
        apm_probs = np.tile(sigmoid(np.arange(NUM_APM_KNOTS) - MAX_LOGIT), 256)
        self.parameters = np.append(weights, apm_probs).astype(np.float32)
        self.experience = np.zeros(len(self.parameters))
        self._squares = np.ones((len(ORDERS) + 1, GATES))

    def costs(self, bits: BitFeatures) -> np.ndarray:
        """Return the code length of each n-gram, in bits."""
        mixed, refined, _, _ = self._predict(bits)
        likelihood = np.abs(1 - bits.values - (mixed + refined) / 2)
        return -np.log2(likelihood.clip(1e-6, 1 - 1e-6)).reshape(8, -1).sum(axis=0)

    def learn(self, bits: BitFeatures, sample_weight: np.ndarray) -> None:
        """Run one online step, updating the weights and the APM from the errors on ``bits``."""
        mixed, refined, knots, frac = self._predict(bits)
        weights, apm_probs = self._split(self.parameters)
        weight_counts, apm_counts = self._split(self.experience)

        errors = (bits.values - mixed) * sample_weight
        gradients = np.array(
            [np.bincount(bits.gates, errors * row, GATES) for row in bits.inputs]
        )
        self._squares += gradients**2
        weights += MIXER_RATE * gradients / np.sqrt(self._squares)
        weight_counts += np.bincount(bits.gates, sample_weight, GATES)

        knots = np.append(knots, knots + 1)
        knot_weights = np.stack([1 - frac, frac]) * sample_weight
        apm_errors = np.bincount(
            knots, (knot_weights * (bits.values - refined)).ravel(), len(apm_probs)
        )
        apm_counts += np.bincount(knots, knot_weights.ravel(), len(apm_probs))
        np.clip(
            apm_probs + apm_errors / (MAP_INERTIA + apm_counts), 0, 1, out=apm_probs
        )

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            values[: self._squares.size].reshape(-1, GATES),
            values[self._squares.size :],
        )

    def _predict(self, bits: BitFeatures) -> tuple[np.ndarray, ...]:
        weights, apm_probs = self._split(self.parameters)
        logits = sum(
            weight_row.take(bits.gates) * row
            for weight_row, row in zip(weights, bits.inputs)
        )
        logits = logits.clip(-MAX_LOGIT, MAX_LOGIT)
        lower = np.floor(logits)
        knots = bits.nodes * NUM_APM_KNOTS + lower.astype(np.intp) + MAX_LOGIT
        frac = logits - lower
        refined = apm_probs.take(knots) * (1 - frac) + apm_probs.take(knots + 1) * frac
        return sigmoid(logits), refined, knots, frac


def _leave_one_out(states: np.ndarray, values: np.ndarray) -> np.ndarray:
    shift = (8 * values).astype(np.uint16)
    is_exact = np.maximum(states & 255, states >> 8) < MAX_COUNT
    return states - ((is_exact & (states >> shift & 255 > 0)) << shift)
