import numpy as np
import pytest
from pyspark.sql import functions as F

from marksdue.llm import packets, repeats
from marksdue.llm.anchors import find_candidate_passages
from marksdue.llm.repeats import find_deep_nodes, find_repeats, remove_repeats
from marksdue.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    words_of,
)
from tests.support import collect_tuples

PASSAGE = generate_text("passage", 60)


def brute_force_repeated_spans(texts, width):
    first_doc_by_ngram, removed = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed.append(set())
        for i in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + width]), doc_id)
                < doc_id
            ):
                removed[-1].update(range(i, i + width))
    return removed


@pytest.mark.parametrize(
    ("width", "group_suffixes"), [(13, 100_000), (13, 100), (1, 400), (4, 40)]
)
def test_spans_match_brute_force_for_any_tree_partitioning(
    spark, width, group_suffixes
):
    texts = [
        generate_text(seed, 150, vocabulary=2) for seed in range(25)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        f"{generate_text(seed, seed)}\n{mutate_text(PASSAGE, seed, seed % 3)}"
        for seed in range(60)
    ]
    texts += [" \t".join(PASSAGE.split()[:length]) for length in (12, 13, 14)]
    texts += [
        generate_text("long", 20_000),
        mutate_text(generate_text("long", 20_000), 1, 50),
    ]
    actual = dict(
        collect_tuples(
            find_repeats(documents(spark, texts), width, group_suffixes).drop("text")
        )
    )
    for doc_id, expected in enumerate(brute_force_repeated_spans(texts, width)):
        assert [i for span in actual[doc_id] for i in range(*span)] == sorted(expected)
        assert all(
            left.end < right.start
            for left, right in zip(actual[doc_id], actual[doc_id][1:])
        )


def test_relays_deliver_all_records_when_groups_exceed_fan_out(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 2)
    texts = [
        f"{generate_text(seed, seed)} {mutate_text(PASSAGE, seed, 2)}"
        for seed in range(30)
    ]
    actual = sorted(
        collect_tuples(find_repeats(documents(spark, texts)), "doc_id", "spans")
    )
    removed = [{i for span in spans for i in range(*span)} for _, spans in actual]
    assert removed == brute_force_repeated_spans(texts, 13)


def test_deep_nodes_group_suffixes_matching_over_full_width():
    leaves, is_node_start = find_deep_nodes(
        np.array([[1, 2, 3], [0, 2, 3], [1, 2, 4], [1, 2, 3], [0, 2, 3]])
    )
    assert (list(leaves), list(is_node_start)) == (
        [1, 4, 0, 3],
        [True, False, True, False],
    )


def test_hot_prefix_is_extended_until_subtrees_fit_size_limit(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_text(seed, 100).split())
        for seed in range(100)
    ]
    passages = documents(spark, texts).selectExpr("*", "0 AS start")
    hot_prefixes = np.sort(
        repeats._find_hot_prefixes(passages, 13, 500)["prefix"].to_numpy()
    )
    (suffixes,) = repeats._Suffixes.of(
        passages.toArrow().combine_chunks().to_batches(), 13
    )
    prefixes, hot_suffixes = suffixes.subtrees(hot_prefixes)
    assert len(prefixes) > 28_000 and len(hot_suffixes) == 0
    assert np.unique_counts(prefixes).counts.max() <= 500


def test_candidate_prefilter_excludes_unique_text(spark):
    texts = [f"{generate_text(seed, 2000)} {PASSAGE}" for seed in range(5)]
    passages = find_candidate_passages(documents(spark, texts), 13, groups=3).groupBy(
        "doc_id"
    )
    window_counts = collect_tuples(passages.agg(F.sum(F.col("n_words") - 12)))
    assert len(window_counts) == 5 and all(
        48 <= count <= 53 for _, count in window_counts
    )


def test_lowest_doc_id_keeps_passage_despite_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (5, f"Before\n{PASSAGE}\nafter", "x", 1),
        (5, f"Before\n{PASSAGE}\nafter", "x", 1),
        (5, None, "y", 2),
        (-3, f"{PASSAGE} {PASSAGE}", None, None),
        (None, PASSAGE, "z", 3),
    ]
    docs = create_small_df(
        spark, rows, "doc_id int, text string, spans string, start int"
    )
    assert sorted(collect_tuples(remove_repeats(docs))) == [
        (-3, f"{PASSAGE} {PASSAGE}", None, []),
        (5, "Before\n\nafter", 1, [(1, 61)]),
    ]
