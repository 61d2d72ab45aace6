from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marksdue.llm.cover_tree import BASE, INT64_INFO, CoverTree, DualTreeSearch
from marksdue.llm.search import quantize, top_k
from marksdue.runtime import create_small_df
from tests.support import collect_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries, data, k):
    neighbors = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], 1)
        neighbors += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return neighbors


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (30, 8))
    return centres[rng.integers(30, size=count)] + rng.integers(-8, 8, (count, 8))


def search(points, every, k):
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[::every], points[::every])
    result = DualTreeSearch(query_tree, CoverTree.build(ids, points), k)
    rows = [
        (query_tree.ids[row], rank + 1, result.ids[row, rank], result.scores[row, rank])
        for row, rank in zip(*np.nonzero(result.scores > INT64_INFO.min))
    ]
    data = list(enumerate(points.tolist()))
    assert sorted(rows) == brute_force_knn(data[::every], data, k)
    return result


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(np.arange(600), make_clustered_vectors(600))
    for node in np.flatnonzero(tree.sizes > 1):
        points = tree.points[tree.firsts[node] :][: tree.sizes[node]]
        assert np.linalg.norm(points - points[0], axis=1).max() == tree.radii[node]
        children = tree.children(np.array([node]))
        centres = tree.centres(children)
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.sizes[children].sum() == len(points) and np.array_equal(
            centres[0], points[0]
        )
        assert (
            tree.radii[children].max()
            <= tree.radii[node] / BASE + 1e-9
            <= distances.min() + 2e-9
        )


def test_prunes_most_pairs_of_clustered_vectors():
    assert (
        search(make_clustered_vectors(3000), every=20, k=5).pairs_scored
        < 0.1 * 150 * 3000
    )


@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=60),
    st.integers(1, 6),
    st.sampled_from([1, 2**28 + 1]),
)
@settings(deadline=None)
def test_pruning_preserves_ties_and_integer_precision(points, k, scale):
    search(np.array(points) * scale + 1, every=2, k=k)


@pytest.mark.parametrize("block_components", [2**19, 800])
def test_top_k_matches_brute_force_for_any_block_size(spark, block_components):
    data = list(
        enumerate(
            make_clustered_vectors(400).tolist()
            + [[150] * 8] * 200
            + [[0] * 8, [], [900, 900]]
        )
    )
    queries, vectors = (
        create_small_df(spark, rows, SCHEMA) for rows in (data[::3], data)
    )
    neighbors = top_k(queries, vectors, 5, block_components)
    assert sorted(collect_tuples(neighbors)) == brute_force_knn(data[::3], data, 5)


def test_top_k_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 4]), (2, [0, 9])]
    rows += [(3, None), (4, [1, None]), (None, [5, 5])]
    vectors = create_small_df(
        spark, [*rows, (5, [2**62, 2**62])], SCHEMA
    ).selectExpr("*", "0 AS score")
    neighbors = top_k(vectors.filter("vec_id <> 2 AND vec_id <> 5"), vectors, 5)
    assert sorted(collect_tuples(neighbors)) == [
        (1, 1, 5, INT64_INFO.max),
        (1, 2, 2, 11),
    ]


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    vectors = create_small_df(spark, rows, "x array<float>").select(
        quantize(F.col("x"))
    )
    assert collect_tuples(vectors) == [([128, -1],)] + [(None,)] * 4
