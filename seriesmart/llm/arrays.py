"""Vectorized NumPy helpers for processing a batch within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def item_lengths(items: Sequence) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset after concatenation (the exclusive prefix sum of sizes)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def range_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the source range for each element of the ``concat_ranges`` output."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; a larger item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``counts`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, _ = runs(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to uint64 values."""
    values = (values ^ values >> 30) * MIX_FIRST
    values = (values ^ values >> 27) * MIX_SECOND
    return values ^ values >> 31


def hash_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, given the data's ``uint64_windows``."""
    block_counts = (lengths + 7) // 8
    block_idx = concat_ranges(0, block_counts)
    remaining = (np.repeat(lengths, block_counts) - 8 * block_idx).astype(np.uint64)
    blocks = windows[np.repeat(starts, block_counts) + 8 * block_idx] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        mix64(blocks + remaining * GOLDEN), start_offsets(block_counts)
    )
