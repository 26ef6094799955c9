"""Exact substring deduplication using the maximal repeats of an enhanced suffix array.

The suffix array of a corpus is too large for one task, so it is partitioned: texts are split into
``segments``, identical segments are deduplicated, and each task sorts the suffixes of segments that
share an anchor. A stack-based scan of the longest common prefix (LCP) intervals yields each repeat
that cannot be extended left or right within its segments, with all its occurrences in the corpus.
A longer passage appears as a chain of overlapping repeats, which ``find_repeat_groups`` merges.

Texts are processed as UTF-8 bytes, null is treated as empty, and repeats never span documents. Rows
with the same ``doc_id`` are one document: each gets its own result, and they do not count as
duplicates of each other. Rows with a null id are excluded from matching.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from seriesmart.llm.arrays import (
    hash_spans,
    uint64_windows,
    range_indices,
    concat_ranges,
    runs,
    item_lengths,
    start_offsets,
)
from seriesmart.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    store,
    to_utf8_bytes,
    rebatch_by_key,
)
from seriesmart.llm.segments import anchor_length, find_shared_segments
from seriesmart.llm.suffix_array import (
    LEFT_DIVERSE,
    find_maximal_intervals,
    build_suffix_array,
)

MIN_REPEAT_LENGTH = 50

# Anchors with more suffixes than this are split across several cells to limit skew.
SUFFIXES_PER_CELL = 2048

_SEGMENT_KEY = ["hash", "check"]
_REPEATS_SCHEMA = (
    "hash long, check int, segment_doc long, whole boolean, offset long, length long,"
    " repeat_id long, first_doc long, occurrences long"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    cell_suffixes: int = SUFFIXES_PER_CELL,
) -> DataFrame:
    """Find all occurrences of cross-document repeats of at least ``min_length`` bytes.

    Returns the group's ``repeat_id``, ``length``, number of ``occurrences`` and smallest document
    id as ``first_doc``, plus the occurrence's ``doc_id`` and ``start``. A passage of any length is
    one group, unless a substring of it also occurs elsewhere: that substring forms its own group
    and splits the passage. This keeps near duplicates from producing a group per pair of edits.
    """
    locations, repeats = _find_repeats(_prepare_texts(docs), min_length, cell_suffixes)
    columns = ("repeat_id", "length", "occurrences", "first_doc", "doc_id", "start")
    joined = locations.join(store(repeats), _SEGMENT_KEY)
    matches = store(
        joined.withColumn("start", col("start") + col("offset")).select(*columns)
    )
    return (
        matches.drop("length")
        .join(store(_resolve_repeat_chains(matches)), "repeat_id")
        .select(*columns)
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    cell_suffixes: int = SUFFIXES_PER_CELL,
) -> DataFrame:
    """Remove from each text every repeat that also occurs in a document with a smaller ``doc_id``.

    Returns, per input row, ``doc_id``, ``n_bytes``, the merged ``removed`` spans (``start``,
    ``length``) and the ``kept`` bytes. Repeats are detected on the original input, and a span
    boundary may fall inside a multi-byte character.
    """
    texts = _prepare_texts(docs)
    locations, repeats = _find_repeats(texts, min_length, cell_suffixes)

    # Later documents lose the whole segment, so partial repeats only matter in its first document.
    removable = repeats.filter(col("whole") | (col("first_doc") < col("segment_doc")))
    removable = store(removable.drop("repeat_id", "occurrences"))
    applies_to_doc = col("whole") | (col("doc_id") == col("segment_doc"))
    duplicates = (
        locations.join(removable, _SEGMENT_KEY)
        .filter(applies_to_doc)
        .filter("first_doc < doc_id")
    )
    packed_span = shiftleft(col("start") + col("offset"), 32) + col("length")
    row_key = ["doc_id", "text_hash"]
    spans = (
        duplicates.select(*row_key, packed_span.alias("span"))
        .repartition(*row_key)
        .groupBy(*row_key)
    )
    spans_by_row = store(spans.agg(sort_array(collect_list("span")).alias("spans")))
    return map_batches(
        texts.join(spans_by_row.hint("merge"), row_key, "left").drop("text_hash"),
        _remove_repeated_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary",
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    return texts.withColumn("text_hash", xxhash64("text"))


def _find_repeats(
    texts: DataFrame, window: int, cell_suffixes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segment locations and the repeats found in each distinct segment."""
    if window < 1:
        raise ValueError("min_length must be positive")
    locations = store(find_shared_segments(texts.filter("doc_id IS NOT NULL"), window))
    distinct_segments = locations.groupBy("segment", "anchor_at").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("occurrences"),
    )
    cells = _assign_cells(store(distinct_segments), window, cell_suffixes).repartition(
        "cell"
    )
    all_offsets = sequence(lit(0), F.length("segment") - window)
    cells = cells.sortWithinPartitions("cell").withColumns(
        {"offsets": coalesce("offsets", all_offsets), **_segment_key()}
    )
    repeats = map_batches(cells, partial(_scan_cells, window=window), _REPEATS_SCHEMA)
    return locations.withColumns(_segment_key()).drop("segment", "anchor_at"), repeats


def _resolve_repeat_chains(matches: DataFrame) -> DataFrame:
    """Return the first ``repeat_id`` and total ``length`` of each chain of co-occurring repeats."""
    in_first_doc = matches.filter("doc_id = first_doc").groupBy("repeat_id")
    with_origin = matches.join(
        store(in_first_doc.agg(F.min("start").alias("origin"))), "repeat_id"
    )
    signature = bit_xor(xxhash64("doc_id", col("start") - col("origin"))).alias("shape")
    signatures = with_origin.groupBy("repeat_id", "first_doc", "origin", "length").agg(
        signature
    )

    window_spec = Window.partitionBy("first_doc", "shape").orderBy(
        "origin", "repeat_id"
    )
    end = col("origin") + col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chained = signatures.withColumn("after_gap", col("origin") > prev_max_end)
    chained = chained.withColumn("chain", count_if("after_gap").over(window_spec))
    merged = chained.groupBy("first_doc", "shape", "chain").agg(
        F.min(struct("origin", "repeat_id"))["repeat_id"].alias("repeat_id"),
        (F.max(end) - F.min("origin")).alias("length"),
    )
    return merged.select("repeat_id", "length")


def _segment_key() -> dict[str, Column]:
    """Return the 96-bit segment hash used as the join key between repeats and locations."""
    return {"hash": xxhash64("segment"), "check": F.hash("segment")}


def _assign_cells(segments: DataFrame, window: int, cell_suffixes: int) -> DataFrame:
    """Assign segments to each ``cell`` with the suffix ``offsets`` to sort there (null means all).

    Each anchor normally maps to one cell. A skewed anchor is salted with the hash of each suffix's
    first ``window`` bytes, so suffixes that could form a repeat still land in the same cell.
    """
    anchor = xxhash64(substring("segment", col("anchor_at") + 1, anchor_length(window)))
    df = segments.withColumn("anchor", anchor)
    suffix_count = F.sum(F.length("segment") - window + 1)
    salt_counts = df.groupBy("anchor").agg(
        ceil(suffix_count / cell_suffixes).alias("shares")
    )
    df = df.join(store(salt_counts.filter("shares > 1")), "anchor", "left")
    offsets = sequence(lit(0), F.length("segment") - window)
    salts = transform(
        offsets,
        lambda pos: pmod(xxhash64(substring("segment", pos + 1, window)), "shares"),
    )
    df = df.withColumn("share_of", when(col("shares").isNotNull(), salts))
    df = df.withColumn("share", explode_outer(array_distinct("share_of")))
    cell_offsets = F.filter(offsets, lambda pos: col("share_of")[pos] == col("share"))
    return df.select(
        *segments.drop("anchor_at").columns,
        xxhash64("anchor", "share").alias("cell"),
        when(col("share").isNotNull(), cell_offsets).alias("offsets"),
    )


def _scan_cells(batches: Batches, window: int) -> Batches:
    """Yield a row for each occurrence of a cross-document maximal repeat within a segment."""
    for batch in rebatch_by_key(batches, "cell"):
        segment_idx, offset, is_synthetic = _enumerate_suffixes(batch)
        if not len(segment_idx):
            continue
        strings = batch["segment"].to_pylist()
        sizes = item_lengths(strings)
        joined = b"".join(strings)
        data = np.frombuffer(joined, np.uint8)
        position = start_offsets(sizes)[segment_idx] + offset
        order, lcp = build_suffix_array(data, position, sizes[segment_idx] - offset)
        prev_bytes = np.where(
            offset > 0, data[position - 1].astype(np.int16), LEFT_DIVERSE
        )
        length, first_rank, count = find_maximal_intervals(
            lcp, prev_bytes[order], window
        )

        members = order[concat_ranges(first_rank, count)]
        group = range_indices(count)
        group_starts = start_offsets(count)
        member_rows = batch.drop_columns(["segment", "offsets"]).take(
            segment_idx[members]
        )
        is_original = ~is_synthetic[members]
        first_doc = np.minimum.reduceat(
            member_rows["first_doc"].to_numpy(), group_starts
        )
        last_doc = np.maximum.reduceat(member_rows["last_doc"].to_numpy(), group_starts)
        occurrences = np.add.reduceat(
            member_rows["occurrences"].to_numpy() * is_original, group_starts
        )
        repeat_id = hash_spans(
            uint64_windows(joined), position[order[first_rank]], length
        ).view(np.int64)
        columns = {
            **{name: member_rows[name] for name in _SEGMENT_KEY},
            "segment_doc": member_rows["first_doc"],
            "whole": length[group] == sizes[segment_idx[members]],
            "offset": offset[members],
            "length": length[group],
            "repeat_id": repeat_id[group],
            "first_doc": first_doc[group],
            "occurrences": occurrences[group],
        }
        yield pa.record_batch(columns).filter(
            is_original & (first_doc < last_doc)[group]
        )


def _enumerate_suffixes(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and offset of each suffix to sort, and whether it is synthetic.

    A segment that occurs in several documents gets a second, synthetic entry representing its
    deduplicated copies. If a segment is alone in its cell, its proper suffixes are skipped because
    they cannot start a maximal repeat.
    """
    segment_idx = range_indices(batch["offsets"].value_lengths().to_numpy())
    offset = batch["offsets"].flatten().to_numpy().astype(np.int64)
    _, cell_sizes = runs(batch["cell"].to_numpy())
    shares_cell = np.repeat(cell_sizes > 1, cell_sizes)
    in_multiple_docs = batch["first_doc"].to_numpy() < batch["last_doc"].to_numpy()
    candidates = np.flatnonzero(shares_cell[segment_idx] | (offset == 0))
    synthetic = np.flatnonzero(in_multiple_docs[segment_idx] & (offset == 0))
    selected = np.append(candidates, synthetic)
    return (
        segment_idx[selected],
        offset[selected],
        np.arange(len(selected)) >= len(candidates),
    )


def _remove_repeated_spans(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch, "text"):
            texts = chunk["text"].to_pylist()
            removed = [
                _merge_spans(row.values) if row.is_valid else []
                for row in chunk["spans"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": item_lengths(texts),
                    "removed": pa.array(removed, pa.list_(_SPAN_TYPE)),
                    "kept": pa.array(map(_delete_spans, texts, removed), pa.binary()),
                }
            )


def _merge_spans(spans: pa.Array) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, given sorted and packed as ``start << 32 | length``."""
    start, length = np.divmod(spans.to_numpy(), 1 << 32)
    max_end = np.maximum.accumulate(start + length)
    gaps = np.flatnonzero(start[1:] > max_end[:-1])
    merged_start = start[np.append(0, gaps + 1)]
    merged_end = max_end[np.append(gaps, -1)]
    return list(zip(merged_start.tolist(), (merged_end - merged_start).tolist()))


def _delete_spans(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    keep_starts = [0, *(start + length for start, length in removed)]
    keep_ends = [*(start for start, _ in removed), len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
