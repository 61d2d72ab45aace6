"""Tests for tiled name comparison. All names and typos are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marksdue.functions.text import sorted_words, trigrams, words
from marksdue.functions.values import fill_default, jaccard
from marksdue.identity import matcher
from marksdue.models.classifier import fit_classifier
from marksdue.operators import name_joins, name_tiles
from marksdue.runtime import create_small_df
from tests.support import edit_distance, measured_stages, make_text_df, collect_tuples

NAMES_SCHEMA = "teacher string, known_match string"


def test_edit_distances_are_exact_at_any_length():
    rng = random.Random(1)
    lengths = [130, 65, 64, 63, 33, 32, 17, 16, 9, 8, 8, 3, 2, 1]
    names = ["".join(rng.choices("ab𝐀 é", k=length)) for length in lengths]
    batch = name_tiles.EditDistanceBatch(pa.chunked_array([names]))
    for text, step in product([*names, "xyz"], (1, 3)):
        distances = batch.edits(text, np.arange(0, len(names), step))
        assert distances.tolist() == [
            edit_distance(text, other) for other in names[::step]
        ]


def test_weighted_examples_match_all_pairs_from_exact_joins(spark, monkeypatch):
    monkeypatch.setattr(name_tiles, "OTHERS_PER_TILE", 30)
    rng = random.Random(2)
    roster_names = sorted(
        {"".join(rng.choices("abcé ", k=length)) for length in [*range(1, 20)] * 4}
    )
    misspellings = {f"x{name[1:]}": name for name in roster_names} | {
        name[::-1]: name for name in roster_names
    }
    names_df = matcher.with_normalized_name(
        create_small_df(spark, misspellings.items(), NAMES_SCHEMA), "teacher", "name"
    )
    roster_df = matcher.with_normalized_name(
        make_text_df(spark, roster_names).toDF("roster_name"), "roster_name", "other"
    )
    input_dfs = names_df.select("name").distinct(), roster_df.select("other").distinct()
    similar_df = name_joins.join_by_trigram_similarity(
        *input_dfs, matcher.SIMILARITY_THRESHOLD
    )
    pairs_df = (
        name_joins.variants(*input_dfs)
        .union(name_joins.join_by_word_prefix(*input_dfs))
        .union(similar_df)
    )
    name_words = words("name")
    other_words = words("other")
    max_length = F.greatest(F.length("name"), F.length("other"))
    prefix_matches = F.filter(
        name_words,
        lambda prefix: F.exists(other_words, lambda word: word.startswith(prefix)),
    )
    expected = collect_tuples(
        pairs_df.distinct().join(names_df, "name").join(roster_df, "other"),
        F.col("roster_name") == F.col("known_match"),
        F.levenshtein("name", "other") / max_length,
        F.levenshtein(sorted_words("name"), sorted_words("other")) / max_length,
        fill_default(jaccard(trigrams("name"), trigrams("other")), 0.0),
        F.size(prefix_matches) / F.size(name_words),
        F.size(F.array_except(name_words, other_words)),
        F.size(F.array_except(other_words, name_words)),
        name_words[0] == other_words[0],
        F.col("roster_name") != F.col("other"),
    )
    examples_df = matcher.build_weighted_examples(
        names_df.withColumn("fold", F.lit(0)), roster_df
    )
    actual = collect_tuples(examples_df, "pairs", "correct", *matcher.FEATURES)
    assert {example[1:]: example[0] for example in actual} == Counter(expected)


def test_weighted_examples_train_same_model_as_replicated_rows(spark):
    rows = [(0.0, False, 900), (0.5, False, 40), (0.5, True, 10), (1.0, True, 50)]
    weighted_df = create_small_df(spark, rows, "x double, y boolean, n int")
    replicated_df = weighted_df.withColumn("copy", F.expr("explode(sequence(1, n))"))
    weighted_model = fit_classifier(weighted_df, ["x"], "y", "n")
    replicated_model = fit_classifier(replicated_df, ["x"], "y")
    assert weighted_model.coefficients[0] == pytest.approx(
        replicated_model.coefficients[0], rel=1e-2
    )


def test_matches_names_with_common_word_without_shuffling_pairs(spark, monkeypatch):
    monkeypatch.setattr(name_tiles, "OTHERS_PER_TILE", 200)
    rng = random.Random(3)
    roster_names = {
        f"{''.join(rng.choices('bdklmaeiou', k=9)).title()} Lane" for _ in range(600)
    }
    names_df = create_small_df(
        spark, [(name.replace(" ", "x "), name) for name in roster_names], NAMES_SCHEMA
    )
    with measured_stages(spark) as stages:
        matches_df = matcher.match_names(
            names_df, make_text_df(spark, roster_names).toDF("roster_name")
        )
        actual = collect_tuples(matches_df, "known_match", "predicted_match")
    assert sorted(actual) == [(name, name) for name in sorted(roster_names)]
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < len(roster_names) ** 2 / 10
    )
