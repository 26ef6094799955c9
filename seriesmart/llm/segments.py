"""Split a corpus into short segments so its suffix array can be built in independent partitions.

Every window of ``window`` bytes has an *anchor* (a minimizer): its substring of about half that
length with the smallest hash. Identical windows have the same anchor regardless of position. A
*segment* is a run of consecutive windows with the same anchor position, so if a string lies within
one segment, all of its occurrences lie in segments with the same anchor.

Most anchors occur in only one document. They are filtered out by hash before any segment bytes are
shuffled; a hash collision only lets an unneeded segment through.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from seriesmart.llm.arrays import (
    GOLDEN,
    hash_spans,
    mix64,
    uint64_windows,
    range_indices,
    concat_ranges,
    runs,
    item_lengths,
    start_offsets,
)
from seriesmart.llm.batches import (
    Batches,
    to_binary_array,
    get_bucket_count,
    iter_chunks,
    map_batches,
    pack_by_key,
    unpack_column,
)

# The lowest bit of an anchor's 32-bit tag is set if the anchor is already known to be shared.
_KNOWN_SHARED_FLAG = np.uint32(1)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start, length, anchor offset and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find the segments of ``texts`` (``doc_id``, ``text_hash``, ``text``) that may be duplicated.

    Returns ``doc_id``, ``text_hash``, ``start``, ``anchor_at`` and the bytes as ``segment``.
    """
    assign_buckets = partial(
        _bucket_anchors, window=window, buckets=get_bucket_count(texts)
    )
    bucketed = map_batches(
        texts.drop("text_hash"), assign_buckets, "bucket long, tags binary, docs binary"
    )
    shared_tags = bucketed.groupBy("bucket").applyInArrow(
        _find_shared_tags, "doc_id long, tag long"
    )
    tags_by_doc = (
        shared_tags.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("tag").alias("tags"))
    )
    return map_batches(
        texts.join(tags_by_doc.hint("merge"), "doc_id"),
        partial(_extract_tagged_segments, window=window),
        "doc_id long, text_hash long, start long, anchor_at long, segment binary",
    )


def anchor_length(window: int) -> int:
    """Return the anchor length; longer anchors mean fewer chance matches but more segments."""
    return max(1, (window - 1) // 2)


def split_into_segments(texts: list[bytes], window: int) -> Segments:
    """Split ``texts`` into segments so that each window belongs to exactly one."""
    sizes = item_lengths(texts)
    anchor_bytes = anchor_length(window)
    words64 = uint64_windows(b"".join(texts) + bytes(window))

    keys = (words64 << 8 * max(0, 8 - anchor_bytes)) * GOLDEN
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    num_candidates = window - anchor_bytes + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        keys = np.minimum(keys[:-step], keys[step:])
        num_compared = num_compared + step

    # Also split runs with the same minimizer at the start of each text and after its last window.
    text_starts = start_offsets(sizes)
    window_counts = np.maximum(sizes - window + 1, 0)
    is_boundary = np.append(True, keys[1:] != keys[:-1])
    is_boundary[text_starts] = is_boundary[text_starts + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(text_starts, boundaries, "right") - 1
    valid_idx = np.flatnonzero(boundaries < (text_starts + window_counts)[text_idx])
    starts = boundaries[valid_idx]
    text_idx = text_idx[valid_idx]
    anchor_starts = (keys[starts] & _POSITION_MASK).astype(np.int64)
    anchors = hash_spans(
        words64, anchor_starts, np.full(len(anchor_starts), anchor_bytes)
    )
    lengths = boundaries[valid_idx + 1] - starts + window - 1
    return Segments(
        text_idx,
        starts - text_starts[text_idx],
        lengths,
        anchor_starts - starts,
        anchors,
    )


def _anchor_tags(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> 32).astype(np.uint32) & ~_KNOWN_SHARED_FLAG


def _bucket_anchors(batches: Batches, window: int, buckets: int) -> Batches:
    """Hash-partition each document's anchors into buckets.

    Each batch sends an anchor to that anchor's bucket only once. Other documents in the batch with
    the same anchor are already known to share it and are partitioned by document id instead, so a
    very common passage does not cause skew.
    """
    for batch in filter(len, batches):
        chunk_results = []
        for chunk in iter_chunks(batch, "text"):
            segments = split_into_segments(chunk["text"].to_pylist(), window)
            chunk_results.append(
                (segments.anchor, chunk["doc_id"].to_numpy()[segments.text])
            )
        anchors, doc_ids = map(np.concatenate, zip(*chunk_results))
        order = np.argsort(anchors, kind="stable")
        order = order[runs(anchors[order], doc_ids[order])[0]]
        anchors, doc_ids = anchors[order], doc_ids[order]
        run_starts, doc_counts = runs(anchors)
        partition_keys = mix64(doc_ids.view(np.uint64))
        partition_keys[run_starts] = anchors[run_starts]
        tags = _anchor_tags(anchors) | np.repeat(doc_counts > 1, doc_counts)
        yield pack_by_key(
            "bucket",
            partition_keys.astype(np.uint32) % buckets,
            tags=tags,
            docs=doc_ids,
        )


def _find_shared_tags(bucket: pa.Table) -> pa.Table:
    flagged_tags = unpack_column(bucket["tags"], np.uint32)
    doc_ids = unpack_column(bucket["docs"], np.int64)
    tags = flagged_tags & ~_KNOWN_SHARED_FLAG
    _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) | (flagged_tags != tags)
    return pa.table(
        {"doc_id": doc_ids[is_shared], "tag": tags[is_shared].astype(np.int64)}
    )


def _extract_tagged_segments(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch, "text"):
            texts = chunk["text"].to_pylist()
            segments = split_into_segments(texts, window)
            row_idx = range_indices(chunk["tags"].value_lengths().to_numpy())
            shared_keys = pa.array(row_idx << 32 | chunk["tags"].flatten().to_numpy())
            is_shared = pc.is_in(
                pa.array(segments.text << 32 | _anchor_tags(segments.anchor)),
                shared_keys,
            )
            text_idx, start, length, anchor_at, _ = (
                field[np.asarray(is_shared)] for field in segments
            )
            byte_idx = concat_ranges(
                start_offsets(item_lengths(texts))[text_idx] + start, length
            )
            data = np.frombuffer(b"".join(texts), np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "text_hash": chunk["text_hash"].take(text_idx),
                    "start": start,
                    "anchor_at": anchor_at,
                    "segment": to_binary_array(data[byte_idx], length),
                }
            )
