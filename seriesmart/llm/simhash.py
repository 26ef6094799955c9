"""Near-duplicate detection using SimHash fingerprints, with a covering code for blocking.

The blocking keys, or anchors, are the codewords of a Hamming code with covering radius 1: every bit
string has a *home* anchor at most one bit away. Replicating a string to every anchor within the
covering radius plus the distance threshold sends it to the home anchor of each of its neighbours.
Each anchor therefore only needs to compare its home strings with all the strings it receives.

On all 64 bits this would require about 10,000 copies of each fingerprint. However, fingerprints
within Hamming distance 3 differ by at most one bit in one of their halves, so each half uses its
own code with threshold 1. This requires 33 copies, spread over 2^28 anchors, and misses no pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from seriesmart.llm.arrays import range_indices, concat_ranges, runs, slices
from seriesmart.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    store,
    rebatch_by_key,
)
from seriesmart.llm.components import connected_components, spanning_forest_edges
from seriesmart.llm.words import split_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42
COVERING_RADIUS = 1

# Skewed anchors are split into slices of about this many fingerprints, then compared pairwise.
SLICE_ROWS = 2048
PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. A text shorter than ``shingle_words`` is one shingle; null or blank text gives zero.
    """

    def hash_texts(texts: list[bytes]) -> list[int]:
        return [_compute_simhash(split_words(text), shingle_words) for text in texts]

    return map_texts(text, lambda: hash_texts, "long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and the
    component id is the smallest ``doc_id`` in the connected component. Null and blank texts are
    duplicates of each other. Duplicate rows each get a result. Rows with a null id are matched
    like any other; the component id is null only if every member has a null id.
    """
    fingerprints = store(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    members = store(with_duplicate_groups(fingerprints, max_distance))
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = members.join(store(groups.filter("n > 1").drop("n")), "group", "left")
    component_id = coalesce("first", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per near-duplicate group, preserving all columns.

    Keeps the smallest ``doc_id``, with nulls ordered last. Of duplicate rows, only one is kept.
    """
    key_exprs = (isnull("doc_id"), zeroifnull("doc_id"), xxhash64("text"))
    key_names = ["has_no_id", "id", "text_hash"]
    key_cols = [expr.alias(name) for expr, name in zip(key_exprs, key_names)]
    fingerprints = store(
        docs.select(*key_cols, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    groups = with_duplicate_groups(fingerprints, max_distance).groupBy("group")
    canonical_keys = groups.agg(F.min(struct(*key_names)).alias("first")).select(
        "first.*"
    )
    # The inner join already partitions rows by the window key, which avoids another shuffle.
    canonical_docs = docs.select(*key_cols, struct("*").alias("row")).join(
        canonical_keys, key_names
    )
    row_number = F.row_number().over(Window.partitionBy(*key_names).orderBy("id"))
    return (
        canonical_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def with_duplicate_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a ``group`` column identifying the connected component of each row's ``fingerprint``.

    Fingerprints are deduplicated first, so a large group of exact duplicates costs only one row.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    node = xxhash64("fingerprint").alias("node")
    cells = _assign_cells(
        store(fingerprints.select("fingerprint").distinct()), max_distance, slice_rows
    )
    sorted_cells = (
        cells.repartition("cell").sortWithinPartitions("cell").select("*", node)
    )
    edges = map_batches(
        sorted_cells,
        partial(_compare_within_cells, max_distance=max_distance),
        "a long, b long",
    )
    with_roots = fingerprints.select("*", node).join(
        connected_components(edges), "node", "left"
    )
    return with_roots.select(
        *fingerprints.columns, coalesce("root", "node").alias("group")
    )


def anchor_flips(width: int, radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``radius`` bits that map a string to an anchor.

    The mask for the home anchor comes first. A string's syndrome is the XOR of the positions of
    its set bits, and anchors have syndrome zero.
    """
    masks: list[list[int]] = [[] for _ in range(width)]
    for num_bits in range(radius + 1):
        for bits in combinations(range(width), num_bits):
            masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return masks


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Replicate each fingerprint to its comparison cells: anchors, or slice pairs of an anchor."""
    num_bands = max(2, 1 << (max_distance // 2).bit_length())
    width = 64 // num_bands
    radius = COVERING_RADIUS + max_distance // num_bands
    values = [
        shiftright("fingerprint", width * n).bitwiseAND(2**width - 1)
        for n in range(num_bands)
    ]
    bands = fingerprints.select(
        "fingerprint", posexplode(array(*values)).alias("part", "value")
    )

    # Values that occur once can't skew an anchor, since only a few hundred lie within its radius.
    repeated_values = bands.groupBy("part", "value").count().filter("count > 1")
    by_anchor = _explode_by_anchor(repeated_values, width, radius).groupBy(
        "part", "anchor"
    )
    skewed_anchors = by_anchor.agg(
        ceil(F.sum("count") / slice_rows).alias("slices")
    ).filter("slices > 1")

    replicated = _explode_by_anchor(bands, width, radius).join(
        store(skewed_anchors), ["part", "anchor"], "left"
    )
    slice_count = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), slice_count)
    paired = replicated.withColumn("other", explode(sequence(lit(0), slice_count - 1)))
    cell = xxhash64(
        "part", "anchor", least(slice_id, "other"), greatest(slice_id, "other")
    )
    return paired.select(cell.alias("cell"), "fingerprint", "at_home")


def _explode_by_anchor(df: DataFrame, width: int, radius: int) -> DataFrame:
    """Explode each row into one row per anchor within ``radius`` bits of its ``value``."""
    syndrome = lit(0)
    for parity_bit in range(width.bit_length() - 1):
        parity_mask = sum(1 << bit for bit in range(width) if bit >> parity_bit & 1)
        syndrome += shiftleft(
            bit_count(col("value").bitwiseAND(parity_mask)) % 2, parity_bit
        )
    flip_masks = from_json(lit(str(anchor_flips(width, radius))), "array<array<long>>")
    exploded = df.select("*", posexplode(flip_masks[syndrome]).alias("place", "flip"))
    anchor = col("value").bitwiseXOR(col("flip"))
    return exploded.withColumns({"anchor": anchor, "at_home": col("place") == 0})


def _compare_within_cells(batches: Batches, max_distance: int) -> Batches:
    """Compare fingerprints within each cell and yield a spanning forest of the matching pairs."""
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        starts, sizes = runs(batch["cell"].to_numpy())
        home_rows = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
        cells = range_indices(sizes)[home_rows]
        edges = np.empty((2, 0), np.int64)
        for chunk in slices(sizes[cells], PAIRS_PER_BATCH):
            cell_starts = starts[cells[chunk]]
            cell_sizes = sizes[cells[chunk]]
            pairs = np.stack(
                [
                    np.repeat(home_rows[chunk], cell_sizes),
                    concat_ranges(cell_starts, cell_sizes),
                ]
            )
            left, right = fingerprints[pairs]
            is_match = (left < right) & (np.bitwise_count(left ^ right) <= max_distance)
            edges = spanning_forest_edges(np.hstack([edges, nodes[pairs[:, is_match]]]))
        yield pa.record_batch({"a": edges[0], "b": edges[1]})
