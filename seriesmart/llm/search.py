"""Exact top-k inner product search with pivot-based candidate pruning.

Each vector's distance to every pivot is computed once. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance. That gives an
upper bound on their inner product, which is (|q|^2 + |x|^2 - distance^2) / 2. A query scores its
candidates in descending bound order and stops when the next bound falls below its k-th best score.

Queries and candidates are partitioned into blocks of bounded size and cogrouped on a grid. Pruning
depends on the data: it skips most pairs for clustered vectors and none for uniformly distributed
high-dimensional ones.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from seriesmart.llm.arrays import range_indices, concat_ranges, runs
from seriesmart.llm.batches import Batches, get_bucket_count, map_batches, store
from seriesmart.llm.labels import bounded_sample

PIVOTS, PIVOT_SAMPLE, BLOCK_ROWS = 24, 2048, 4096
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 16, 128

# Inner products fit in 64 bits as long as both squared norms are below this limit.
MAX_SQUARED_NORM = 2.0**62
_UNSCORED = np.iinfo(np.int64).min


class VectorBlock(NamedTuple):
    """A block of vectors sorted by id, with their pivot distances."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def quantize(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down; null or non-finite ones become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(embedding, quantize_component)


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int = PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and
    a query never matches its own id. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector. A row is dropped if its id, vector or any component is null, or if
    its scores could overflow 64 bits. Pivots are chosen from a sample of ``PIVOT_SAMPLE``
    candidates and affect only performance.
    """
    candidates = store(_clean_vectors(candidates))
    sample = bounded_sample(candidates, "vec_id", PIVOT_SAMPLE).toArrow()
    add_distances = partial(
        _with_distances, pivots=choose_pivots(_to_matrix(sample["vector"]), pivots)
    )
    schema = "vec_id long, vector array<long>, distances array<double>"
    query_df = store(map_batches(_clean_vectors(queries), add_distances, schema))
    candidate_df = store(map_batches(candidates, add_distances, schema))
    grid_rows, grid_cols = (
        max(1, -(-df.count() // block_rows)) for df in (query_df, candidate_df)
    )

    def search_cell(left: pa.Table, right: pa.Table) -> pa.Table:
        matches, _ = search_block(_to_vector_block(left), _to_vector_block(right), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    grid = _group_by_grid_cell(query_df, "row", grid_rows, "column", grid_cols).cogroup(
        _group_by_grid_cell(candidate_df, "column", grid_cols, "row", grid_rows)
    )
    local_top_k = grid.applyInArrow(
        search_cell, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(count, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector (row) to each pivot (column)."""
    vectors, pivots = _pad_to_same_width(vectors, pivots)
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> tuple[np.ndarray, int]:
    """Return the top ``k`` matches and the number of pairs scored.

    The matches are an array with three rows: query ids, candidate ids and scores.
    """
    matches = [np.empty((3, 0), np.int64)]
    num_scored = 0
    if not len(queries.ids) or not len(candidates.ids):
        return matches[0], num_scored
    query_vectors, candidate_vectors = _pad_to_same_width(
        queries.vectors, candidates.vectors
    )
    query_sq_norms, candidate_sq_norms = (
        (matrix.astype(float) ** 2).sum(axis=1)
        for matrix in (query_vectors, candidate_vectors)
    )
    pivot_table = np.ascontiguousarray(candidates.distances.T)
    tolerance = 1e-9 * max(queries.distances.max(), pivot_table.max()) ** 2
    for start in range(0, len(query_vectors), QUERIES_AT_ONCE):
        chunk = slice(start, start + QUERIES_AT_ONCE)
        min_distances = np.array(
            [
                abs(pivot_table - row[:, None]).max(axis=0)
                for row in queries.distances[chunk]
            ]
        )
        bounds = (
            query_sq_norms[chunk, None] + candidate_sq_norms - min_distances**2
        ) / 2 + tolerance
        bounds[queries.ids[chunk, None] == candidates.ids] = -np.inf
        scores, kth_scores = _score_in_bound_order(
            query_vectors[chunk], candidate_vectors, bounds, k
        )
        num_scored += int((scores != _UNSCORED).sum())

        query_idx, candidate_idx = np.nonzero(
            (scores >= kth_scores[:, None]) & (scores != _UNSCORED)
        )
        order = np.lexsort(
            (candidate_idx, -scores[query_idx, candidate_idx], query_idx)
        )
        top_k = order[concat_ranges(0, runs(query_idx)[1]) < k]
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        pairs = queries.ids[chunk][query_idx], candidates.ids[candidate_idx]
        matches.append(np.stack([*pairs, scores[query_idx, candidate_idx]]))
    return np.hstack(matches), num_scored


def _score_in_bound_order(
    queries: np.ndarray, candidates: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score matrix (``_UNSCORED`` where pruned) and each query's k-th best score."""
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _UNSCORED)
    top_k = np.full((len(queries), k), _UNSCORED)
    active = np.arange(len(queries))
    for start in range(0, len(candidates), CANDIDATES_AT_ONCE):
        active = active[bounds[active, order[active, start]] >= top_k[active, 0]]
        if not len(active):
            break
        query_idx = active[:, None]
        candidate_idx = order[active, start : start + CANDIDATES_AT_ONCE]
        new_scores = np.einsum("qcd,qd->qc", candidates[candidate_idx], queries[active])
        new_scores[np.isinf(bounds[query_idx, candidate_idx])] = _UNSCORED
        scores[query_idx, candidate_idx] = new_scores
        top_k[active] = np.partition(
            np.hstack([top_k[active], new_scores]), -k, axis=1
        )[:, -k:]
    return scores, top_k[:, 0]


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _group_by_grid_cell(
    df: DataFrame, hash_axis: str, num_blocks: int, replica_axis: str, num_replicas: int
):
    """Hash-partition ``df`` along one grid axis, replicate it along the other and group by cell."""
    hashed = df.withColumn(
        hash_axis, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    replicated = hashed.withColumn(
        replica_axis, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    # Blocks are CPU-heavy for their size, so AQE must not coalesce these partitions. The grid
    # grows quadratically with the data, so on large inputs each task processes many cells.
    num_partitions = min(2 * num_blocks * num_replicas, get_bucket_count(df))
    return replicated.repartition(num_partitions, "row", "column").groupBy(
        "row", "column"
    )


def _with_distances(batches: Batches, pivots: np.ndarray) -> Batches:
    for batch in batches:
        distances = pivot_distances(_to_matrix(batch["vector"]), pivots)
        yield batch.append_column(
            "distances", pa.array(list(distances), pa.list_(pa.float64()))
        )


def _to_vector_block(table: pa.Table) -> VectorBlock:
    table = table.sort_by("vec_id")
    return VectorBlock(
        table["vec_id"].to_numpy(),
        _to_matrix(table["vector"]),
        _to_matrix(table["distances"]),
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[range_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
