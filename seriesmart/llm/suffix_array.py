"""Build an enhanced suffix array over one task's strings and find its maximal repeats.

The bottom-up traversal of longest common prefix (LCP) intervals follows Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for the byte before the start of a string, and for suffixes whose preceding bytes differ.
LEFT_DIVERSE = -1


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the given suffixes of ``data``.

    The LCP array holds each sorted suffix's common prefix length with the next; zero for the last.
    Suffixes are short here, so they are sorted as fixed-width keys.
    """
    width = int(lengths.max())
    keys = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    keys *= np.arange(width + 4, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    keys[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width + 4}").ravel())
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(lcp, 0)


def find_maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length, first rank and suffix count of each maximal repeat, as three rows.

    ``prev_bytes`` holds the byte preceding each sorted suffix. An LCP interval can't be extended
    to the right; it is a maximal repeat if its preceding bytes also differ (it is left-diverse).
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    ranks = _candidate_ranks(lcp, prev_bytes)
    intervals: list[int] = []
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, depth, left_byte in zip(
        ranks.tolist(), lcp[ranks].tolist(), prev_bytes[ranks].tolist()
    ):
        first_rank = rank
        while depth < stack[-1][0]:
            length, first_rank, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE:
                intervals += (length, first_rank, rank + 1 - first_rank)
        if depth > stack[-1][0]:
            stack.append([depth, first_rank, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = LEFT_DIVERSE
    return np.array(intervals, np.int64).reshape(-1, 3).T


def _candidate_ranks(lcp: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the ranks in left-diverse top-level intervals; only these contain maximal repeats."""
    interval_ids = np.cumsum(lcp == 0) - (lcp == 0)
    differs_from_next = (lcp > 0) & (
        (prev_bytes != np.roll(prev_bytes, -1)) | (prev_bytes == LEFT_DIVERSE)
    )
    return np.flatnonzero(np.bincount(interval_ids, differs_from_next)[interval_ids])
