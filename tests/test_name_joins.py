"""Tests for fuzzy name joins, checked against brute-force pairwise comparison."""

import random
import string
from itertools import combinations, product

import pytest

from marksdue.identity.clusters import approx_similar_names
from marksdue.operators import minhash, name_joins
from tests.support import (
    edit_distance,
    plain_tidy,
    read_table_rows,
    make_text_df,
    collect_tuples,
)


def words(name):
    return set(name.split(" ")) - {""}


def is_abbreviation(name, other):
    name_words = words(name)
    other_words = words(other)
    return any(
        name_words == (other_words - {word}) | {word[0]}
        for word in other_words
        if word[0] in name_words
    )


def is_contained(name, other):
    smaller, larger = sorted([words(name), words(other)], key=len)
    return len(smaller) >= 2 and smaller < larger


def brute_force_similar_pairs(names, threshold=0.7):
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    pairs = combinations(sorted(name for name in trigrams if trigrams[name]), 2)
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def assert_high_recall(result_df, expected):
    rows = collect_tuples(result_df)
    actual = {(name, other): score for name, other, score in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected) > 0


def add_typos(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "𝐀", " "])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(1)
    others = {"".join(rng.choices("ab𝐀 ", k=length)) for length in [*range(22)] * 3}
    names = {
        add_typos(rng, other, num_edits)
        for other in others
        for num_edits in (1, 2, 2, 2, 3)
    }
    expected = [pair for pair in product(names, others) if edit_distance(*pair) <= 2]
    result_df = name_joins.join_by_edit_distance(
        make_text_df(spark, names), make_text_df(spark, others)
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_trigram_and_word_prefix_joins_find_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(name_joins, "PAIRS_PER_SALT", 50)
    rng = random.Random(1)
    others = {"".join(rng.choices("abc𝐀 ", k=length)) for length in [*range(22)] * 5}
    names = {
        add_typos(rng, other, num_edits) for other in others for num_edits in (0, 3)
    }

    def is_similar(*pair):
        left_trigrams, right_trigrams = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in pair
        )
        return (
            len(left_trigrams & right_trigrams)
            / max(len(left_trigrams | right_trigrams), 1)
            >= 0.3
        )

    def has_prefix_match(name, other):
        return any(
            word.startswith(prefix)
            for prefix, word in product(words(name), words(other))
        )

    input_dfs = (make_text_df(spark, names), make_text_df(spark, others))
    pairs = sorted(product(names, others))
    trigram_df = name_joins.join_by_trigram_similarity(*input_dfs, 0.3)
    prefix_df = name_joins.join_by_word_prefix(*input_dfs)
    assert sorted(collect_tuples(trigram_df)) == [
        pair for pair in pairs if is_similar(*pair)
    ]
    assert sorted(collect_tuples(prefix_df)) == [
        pair for pair in pairs if has_prefix_match(*pair)
    ]


def test_edit_distance_join_finds_all_pairs_when_all_keys_are_treated_as_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(name_joins, "CROWD", 0)
    monkeypatch.setattr(name_joins, "PAIRS_PER_SALT", 2)
    rng = random.Random(4)
    others = {"".join(rng.choices("bcdef", k=length)) for length in [*range(9, 41)]}
    names = {add_typos(rng, other, 2) for other in others for _ in range(6)} - others
    expected = [pair for pair in product(names, others) if edit_distance(*pair) <= 2]
    result_df = name_joins.join_by_edit_distance(
        make_text_df(spark, names), make_text_df(spark, others)
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(5)
    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(16_000)
    ]
    names = [f"Online Substitute Teacher {suffix}" for suffix in suffixes]
    typo_pairs = {(f"{other[:28]}X{other[28:-1]}", other) for other in names[-50:]}
    left_df = make_text_df(spark, names[:8000] + [name for name, _ in typo_pairs])
    candidates = collect_tuples(
        name_joins.find_edit_candidates(left_df, make_text_df(spark, names[8000:]))
    )
    assert typo_pairs <= set(candidates) and len(candidates) < 2 * len(names)


@pytest.mark.parametrize(
    "join, matches",
    [
        (name_joins.same_words, lambda name, other: words(name) == words(other)),
        (name_joins.contained_words, is_contained),
        (name_joins.abbreviations, is_abbreviation),
    ],
)
def test_word_joins_find_all_matching_pairs(spark, join, matches):
    rng = random.Random(2)
    vocabulary = ["Ada", "ada", "A", "Lane", "L", "May", "Moss", ""]
    names, others = (
        {" ".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(120)}
        for _ in range(2)
    )
    # Simulate a free-text note pasted into the name field.
    long_name = " ".join(["Ada", "Moss", *[f"word{i}" for i in range(1000)]])
    names, others = names | {long_name, "word7 word70"}, others | {
        long_name,
        f"{long_name} May",
    }
    expected = sorted(pair for pair in product(names, others) if matches(*pair))
    assert (
        sorted(
            collect_tuples(
                join(make_text_df(spark, names), make_text_df(spark, others))
            )
        )
        == expected
        != []
    )


def test_approx_similar_names_has_high_recall_on_input_tables(spark, medium):
    raw_names = {row["teacher"] for row in read_table_rows(medium, "raw_export")}
    raw_names |= {row["roster_name"] for row in read_table_rows(medium, "roster")}
    expected = brute_force_similar_pairs(
        {plain_tidy(name) for name in raw_names - {None}}
    )
    assert_high_recall(approx_similar_names(spark, medium), expected)


def test_splitting_oversized_buckets_reduces_candidates_without_losing_matches(spark):
    rng = random.Random(3)
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(500)]
    names = [
        f"Visiting Teacher {suffix}"
        for suffix in suffixes + [suffix[:6] + "1234" for suffix in suffixes[:60]]
    ]
    expected = brute_force_similar_pairs(names)
    unsplit_pairs, split_pairs = (
        set(
            collect_tuples(
                minhash.find_candidate_pairs(
                    make_text_df(spark, names).toDF("name"), 0.7, max_bucket_size
                )
            )
        )
        for max_bucket_size in (len(names), 10)
    )
    assert split_pairs & expected.keys() == unsplit_pairs & expected.keys()
    assert len(split_pairs) < len(unsplit_pairs) / 10
    assert_high_recall(
        minhash.find_similar_pairs(make_text_df(spark, [*names, "", "ab"]), 0.7),
        expected,
    )


def test_hashes_per_band_increase_with_table_size():
    small_banding, large_banding = (
        minhash.Banding.choose(size, 0.7) for size in (10**3, 10**8)
    )
    assert small_banding.hashes_per_band < large_banding.hashes_per_band
    for banding in (small_banding, large_banding):
        assert (
            1 - 0.7**banding.hashes_per_band
        ) ** banding.bands <= minhash.MAX_FALSE_NEGATIVE_RATE
