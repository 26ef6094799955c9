import math
import re

import numpy as np
import pytest

from seriesmart.llm.batches import get_bucket_count
from seriesmart.llm.search import (
    VectorBlock,
    choose_pivots,
    pivot_distances,
    quantize,
    search_block,
    find_top_k_matches,
)
from tests.llm.corpus import make_df, get_physical_plan
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k=5):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("spread, block_rows", [(200, 4096), (2, 25)])
def test_matches_brute_force_with_ties_and_many_blocks(spark, spread, block_rows):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-spread, spread, (300, 4)).tolist())
    )
    rows += [
        (300, []),
        (301, [9]),
        (302, [1, 1, 1, 1, 1, 1]),
        (310, [2**30, 2**30 + 1]),
    ]
    invalid_rows = [
        (320, None),
        (330, [1, None]),
        (None, [5, 5]),
        (340, [2**40]),
        rows[0],
        (301, [8]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows + invalid_rows)
    matches_df = find_top_k_matches(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_rows=block_rows
    )
    assert collect_rows(matches_df) == list(
        reference_top_k([r for r in rows if r[0] % 10 == 0], rows, 5)
    )


def test_partition_count_is_independent_of_grid_size(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(n, [n]) for n in range(200)])
    plan = get_physical_plan(find_top_k_matches(vectors_df, vectors_df, block_rows=1))
    partition_counts = re.findall(
        r"hashpartitioning\(row#\d+, column#\d+, (\d+)\)", plan
    )
    assert set(map(int, partition_counts)) == {get_bucket_count(vectors_df)}


def test_pivot_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (30, 16))
    vectors = centroids[rng.integers(30, size=4000)] + rng.integers(-5, 5, (4000, 16))
    candidates = VectorBlock(
        np.arange(4000), vectors, pivot_distances(vectors, choose_pivots(vectors, 24))
    )
    matches, scored_count = search_block(
        VectorBlock(*(column[:20] for column in candidates)), candidates, 5
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        [query_id, match_id, score]
        for query_id, _, match_id, score in reference_top_k(rows[:20], rows)
    ]
    assert matches.T.tolist() == expected
    assert scored_count < 0.15 * 20 * 4000


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    df = make_df(
        spark, "embedding array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert collect_rows(find_top_k_matches(vectors_df, vectors_df)) == list(
        reference_top_k(rows, rows, 5)
    )
