"""Detect benchmark contamination in documents using approximate string matching.

An item allowed ``k`` edits is split into ``k + 1`` seeds, at least one of which must appear
unchanged in a matching document. A single Aho-Corasick pass finds all exact seed hits, and Myers'
bit-parallel algorithm computes the edit distance around each. Most hits are false positives, so
each is first verified against a small group of adjacent seeds that fits in a machine word. By the
same pigeonhole argument, at least one group has fewer edits than seeds, so this filter introduces
no false negatives (Navarro and Baeza-Yates, 1999).

Matching ignores case and punctuation and collapses whitespace. Edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from seriesmart.llm.arrays import (
    concat_ranges,
    runs,
    item_lengths,
    slices,
    start_offsets,
)
from seriesmart.llm.batches import map_texts, store, to_utf8_bytes
from seriesmart.llm.words import normalize_text

ERROR_RATE, MIN_ITEM_BYTES = 0.1, 20

# Approximate benchmark bytes a task holds at a time. Larger benchmarks need one pass per block.
BLOCK_BYTES = 4 << 20

GROUP_PIECES = 3
WORD_BITS = 64
HITS_AT_ONCE = 1 << 14
_LEAKS_TYPE = "array<struct<item_id: long, distance: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_bytes: int = MIN_ITEM_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and a ``leaks`` array of (``item_id``, ``distance``) per row of ``docs``.

    An item of ``benchmark`` (``item_id``, ``text``) has leaked if its edit distance to some
    substring of the document is at most ``error_rate`` times its length. Items that are null or
    shorter than ``min_item_bytes`` are not evidence of a leak and never match. Duplicate items
    count once. A null text has no leaks. Null ids are passed through, and duplicate documents each
    get an output row.
    """
    leaks_df = _with_leaks(
        docs, col("doc_id"), benchmark, error_rate, min_item_bytes, block_bytes
    )
    return leaks_df.select(
        col("row").alias("doc_id"), sort_array("leaks").alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_bytes: int = MIN_ITEM_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks (see ``find_leaks``), keeping all columns."""
    leaks_df = _with_leaks(
        docs, struct("*"), benchmark, error_rate, min_item_bytes, block_bytes
    )
    return leaks_df.filter(size("leaks") == 0).select("row.*")


def myers_distances(match_masks: Iterable, length) -> Iterator:
    """Yield the minimum edit distance of a pattern match ending at each text byte (Myers, 1999).

    ``match_masks`` gives, for each text byte, a bitmask of the pattern positions equal to it. The
    masks and the pattern ``length`` are either Python integers of any size or, for vectorized
    searches, ``uint64`` arrays.
    """
    last_bit = length - 1
    all_bits = (2 << last_bit) - 1
    # Bit vectors of the +1 and -1 vertical (v_*) and horizontal (h_*) deltas in the DP matrix.
    v_pos = all_bits
    v_neg = all_bits & 0
    distance = length
    for eq_mask in match_masks:
        diagonal = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & all_bits
        v_neg = h_pos << 1 & diagonal & all_bits
        yield distance


class BenchmarkMatcher:
    """A seed index over one block of benchmark items, used to search batches of texts."""

    def __init__(
        self, items: list[tuple[int | None, bytes]], error_rate: float, min_bytes: int
    ):
        normalized = dict.fromkeys(
            (item_id, normalize_text(text)) for item_id, text in items
        )
        self.items = [item for item in normalized if len(item[1]) >= max(min_bytes, 1)]
        self.budgets = [int(len(text) * error_rate) for _, text in self.items]
        groups, postings = [], defaultdict(list)
        for item_idx, ((_, text), max_edits) in enumerate(
            zip(self.items, self.budgets)
        ):
            seed_bounds = [
                seed_idx * len(text) // (max_edits + 1)
                for seed_idx in range(max_edits + 2)
            ]
            for first_seed in range(0, max_edits + 1, GROUP_PIECES):
                bounds = seed_bounds[first_seed : first_seed + GROUP_PIECES + 1]
                for start, stop in zip(bounds, bounds[1:]):
                    postings[text[start:stop]].append((len(groups), stop - bounds[0]))
                groups.append(
                    (
                        item_idx,
                        bounds[0],
                        len(bounds) - 2,
                        text[bounds[0] : bounds[-1]][:WORD_BITS],
                    )
                )
        if groups:
            self._index(groups, postings)

    def __call__(self, texts: list[bytes]) -> list[list[tuple[int | None, int]]]:
        """Return the id and edit distance of every matching item, for each text."""
        leaks: list[list] = [[] for _ in texts]
        if not self.items:
            return leaks
        texts = [normalize_text(text) for text in texts]
        text_idx, item_idx, starts = self._candidates(texts)
        for first, count in zip(*runs(text_idx, item_idx)):
            (item_id, pattern), max_edits = (
                self.items[item_idx[first]],
                self.budgets[item_idx[first]],
            )
            candidate_starts = starts[first : first + count]
            distance = _min_edit_distance(
                pattern, texts[text_idx[first]], candidate_starts, max_edits
            )
            if distance <= max_edits:
                leaks[text_idx[first]].append((item_id, distance))
        return leaks

    def _index(
        self, groups: list[tuple], postings: dict[bytes, list[tuple[int, int]]]
    ) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self.automaton.add_word(seed.decode("latin-1"), seed_id)
        self.automaton.make_automaton()
        self.use_counts = item_lengths(list(postings.values()))
        self.use_starts = start_offsets(self.use_counts)
        self.use_group, self.use_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        *group_fields, patterns = zip(*groups)
        self.group_item, self.group_start, self.group_budget = map(
            np.array, group_fields
        )
        self.group_length = item_lengths(patterns)

        # Store match masks per nibble, which takes 32 words per group instead of 256.
        data = np.frombuffer(b"".join(patterns), np.uint8)
        rows = 16 * np.repeat(np.arange(len(groups)), self.group_length)
        bits = np.uint64(1) << concat_ranges(0, self.group_length).astype(np.uint64)
        self.high, self.low = np.zeros((2, 16 * len(groups)), np.uint64)
        np.add.at(self.high, rows + (data >> 4), bits)
        np.add.at(self.low, rows + (data & 15), bits)

    def _candidates(self, texts: list[bytes]) -> np.ndarray:
        """Return sorted verified hits as three rows: text index, item index and estimated start."""
        joined = b"\n".join(texts)
        text_offsets = start_offsets(item_lengths(texts) + 1)
        hits = chain.from_iterable(self.automaton.iter(joined.decode("latin-1")))
        hit_ends, seed_ids = np.fromiter(hits, np.int64).reshape(-1, 2).T
        data = np.frombuffer(joined, np.uint8)
        candidates = [np.empty((3, 0), np.int64)]
        for chunk in slices(self.use_counts[seed_ids], HITS_AT_ONCE):
            counts = self.use_counts[seed_ids[chunk]]
            posting_idx = concat_ranges(self.use_starts[seed_ids[chunk]], counts)
            ends = hit_ends[chunk].repeat(counts)
            group_idx = self.use_group[posting_idx]
            starts = ends + 1 - self.use_end[posting_idx]
            is_match = (
                self._group_distances(data, group_idx, starts)
                <= self.group_budget[group_idx]
            )
            text_idx = np.searchsorted(text_offsets, ends[is_match], "right") - 1
            group_idx = group_idx[is_match]
            starts = (
                starts[is_match] - self.group_start[group_idx] - text_offsets[text_idx]
            )
            candidates.append(np.stack([text_idx, self.group_item[group_idx], starts]))
        return np.unique(np.hstack(candidates), axis=1)

    def _group_distances(
        self, data: np.ndarray, group_idx: np.ndarray, starts: np.ndarray
    ):
        lengths = self.group_length[group_idx]
        margin = GROUP_PIECES - 1
        rows = 16 * group_idx
        offsets = range(-margin, lengths.max() + margin)
        columns = (data.take(starts + offset, mode="clip") for offset in offsets)
        match_masks = (
            self.high[rows + (byte >> 4)] & self.low[rows + (byte & 15)]
            for byte in columns
        )
        return reduce(
            np.minimum, myers_distances(match_masks, lengths.astype(np.uint64))
        )


def _min_edit_distance(
    pattern: bytes, text: bytes, starts: np.ndarray, max_edits: int
) -> int:
    """Return the minimum edit distance near the sorted ``starts``, scanning no byte twice."""
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    best = len(pattern)
    max_span = len(pattern) + max_edits
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > max_span + max_edits) + 1
    ):
        window = text[max(cluster[0] - max_edits, 0) : cluster[-1] + max_span]
        best = min(
            best,
            min(myers_distances(map(match_masks.__getitem__, window), len(pattern))),
        )
    return best


def _with_leaks(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    error_rate: float,
    min_item_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Select ``passthrough_col`` as ``row`` and add the ``leaks`` from all benchmark blocks."""
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must be from 0 to 0.5")
    items_df = benchmark.select(
        col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    items_df = items_df.filter(F.length("text") > 0).distinct()
    num_blocks = max(
        1, -(-(items_df.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes)
    )
    result_df = docs.select(
        passthrough_col.alias("row"), "text", array().cast(_LEAKS_TYPE).alias("leaks")
    )
    for block in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        block_items = [(item_id, bytes(text)) for item_id, text in block_df.collect()]
        leaks = map_texts(
            "text",
            partial(BenchmarkMatcher, block_items, error_rate, min_item_bytes),
            _LEAKS_TYPE,
        )
        # Materialize between passes so that a task never holds more than one block.
        result_df = store(result_df) if block else result_df
        result_df = result_df.withColumn("leaks", array_union("leaks", leaks))
    return result_df
