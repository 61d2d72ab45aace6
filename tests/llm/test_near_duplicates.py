from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marksdue.llm import near_duplicates
from marksdue.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from marksdue.llm.superminhash import EMPTY_SLOT, draw, compute_signatures
from marksdue.llm.union_find import UnionFind
from marksdue.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    fold,
    generate_text,
    word,
    words_of,
)
from tests.support import collect_tuples


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, width):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(fold(text)) for text in texts)
    ]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 5 * (overlap := len(left & right)) >= 4 * (len(left) + len(right) - overlap)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            reference_components(len(shingle_sets), edges),
        )
    )


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_early_stopping_matches_full_permutation_signatures():
    sizes = np.array([1, 0, 3, 40, 400])
    num_slots = 24
    elements = random_elements(0, sizes.sum())
    draws = [draw(elements, rank, num_slots) for rank in range(num_slots)]
    expected = np.full((len(sizes), num_slots), EMPTY_SLOT)
    for i, set_id in enumerate(np.repeat(np.arange(len(sizes)), sizes)):
        perm = list(range(num_slots))
        for rank, (swap_indices, hash_values) in enumerate(draws):
            perm[rank], perm[swap_indices[i]] = perm[swap_indices[i]], perm[rank]
            expected[set_id, perm[rank]] = min(
                expected[set_id, perm[rank]], hash_values[i]
            )
    assert np.array_equal(compute_signatures(elements, sizes, num_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials, num_slots = 600, 128
    elements = random_elements(1, 40 * num_trials).reshape(num_trials, 40)
    sets = elements[:, :30], elements[:, 10:]
    left, right = (
        compute_signatures(side.ravel(), np.full(num_trials, 30), num_slots)
        for side in sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.006)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / num_slots


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
@settings(deadline=None)
def test_union_find_root_is_smallest_member(edges):
    union_find = UnionFind(np.arange(20))
    union_find.union(*np.array(edges).T)
    assert list(union_find.find(np.arange(20))) == reference_components(20, edges)


@pytest.mark.parametrize(("width", "block_bytes"), [(2, 2**20), (2, 6000), (5, 6000)])
def test_clusters_match_brute_force_across_block_sizes(spark, width, block_bytes):
    base_text = generate_text("base", 100)
    texts = [
        mutate_text(base_text, seed, 1 + seed % (8 if width == 2 else 3))
        for seed in range(70)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(300, 0, -10)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "a b c",
        "A  B\nC",
        "a b c d",
    ]
    texts += [
        generate_text("long", 30_000),
        mutate_text(generate_text("long", 30_000), 1, 100),
    ]
    clusters_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(width), block_bytes
    )
    assert sorted(collect_tuples(clusters_df)) == brute_force_clusters(texts, width)


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = [
        " ".join(word(1000 * pair_id + i) for i in range(length))
        for pair_id in range(400)
        for length in (100, 80 - pair_id % 2)
    ]
    clusters_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    duplicates = collect_tuples(clusters_df.filter("doc_id <> component_id"), "doc_id")
    assert sorted(duplicates) == [(doc_id,) for doc_id in range(1, 800, 4)]


def test_large_cluster_uses_small_tiles_and_avoids_all_pairs_comparison(spark):
    texts = [mutate_text(generate_text("crowd", 200), seed, 2) for seed in range(3000)]
    with mock.patch.object(
        near_duplicates, "_compare", wraps=near_duplicates._compare
    ) as mock_compare:
        clusters_df = group_near_duplicates(
            documents(spark, texts), SimilarityConfig(2), block_bytes=200_000
        )
    assert collect_tuples(clusters_df.select("component_id").distinct()) == [(0,)]
    tile_count_dfs = [
        call.args[0].groupBy("tile").count() for call in mock_compare.call_args_list
    ]
    tile_sizes = [size for df in tile_count_dfs for _, size in df.collect()]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 10 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 300)
    rows = [
        ("b", 4, text),
        ("b", 4, text),
        ("a", 9, mutate_text(text, 1, 1)),
        ("c", None, text),
    ]
    rows += [(None, 10, None), (None, 11, None)]
    docs_df = create_small_df(
        spark, rows, "component_id string, doc_id bigint, text string"
    )
    deduplicated = sorted(
        collect_tuples(drop_near_duplicates(docs_df)), key=lambda row: row[1]
    )
    assert deduplicated == [("b", 4, text), (None, 10, None), (None, 11, None)]
