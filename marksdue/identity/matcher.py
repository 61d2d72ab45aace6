"""A supervised name matcher that learns misspelling patterns from the existing aliases."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.text import sorted_distinct_words
from marksdue.identity.names import filter_not_in_roster, find_unknown_names
from marksdue.models.classifier import fit_classifier
from marksdue.models.scores import record_accuracy
from marksdue.operators.columns import union_by_name
from marksdue.operators.grouping import distinct_values
from marksdue.operators.joins import with_normalized_names
from marksdue.operators.name_joins import MAX_EDIT_DISTANCE
from marksdue.operators.name_tiles import (
    InvertedIndex,
    EditDistanceBatch,
    map_tile_pairs,
)
from marksdue.runtime import (
    run_concurrently,
    materialize,
    materialize_partitioned,
    resolve_output_dir,
)
from marksdue.sources.tables import read_tables

NUM_FOLDS = 3
# Minimum trigram Jaccard index for two names to count as similar.
SIMILARITY_THRESHOLD = 0.3
FEATURES = [
    "edits",
    "edits_in_any_order",
    "shared_trigrams",
    "words_begun",
    "words_added",
    "words_dropped",
    "same_first_word",
    "untidy_roster_name",
]
PAIRS_PER_BATCH = 200_000


def get_names_to_match(
    exports: DataFrame, aliases: DataFrame, roster_names: DataFrame
) -> DataFrame:
    """Return unknown names, plus aliases of roster names labelled with their ``known_match``."""
    alias_pairs = aliases.selectExpr(
        "alias_name AS teacher", "canonical_name AS known_match"
    )
    labelled = filter_not_in_roster(alias_pairs, roster_names).join(
        roster_names.toDF("known_match"), "known_match", "left_semi"
    )
    all_names = union_by_name(
        labelled, find_unknown_names(exports, aliases, roster_names)
    )
    return all_names.groupBy("teacher").agg(F.max("known_match").alias("known_match"))


def compute_pair_features(
    names: pa.Table, roster: pa.Table, strangers: bool = False
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield each name in a tile with the ``FEATURES`` of its candidate roster names.

    A roster name is a candidate (``nominated``) if it has a word prefixed by one of the name's
    words, has similar trigrams, or is within ``MAX_EDIT_DISTANCE`` edits. This covers all of the
    name's ``variants``. If ``strangers`` is true, non-candidate roster names are included too.
    """
    roster = roster.take(
        pc.array_sort_indices(pc.utf8_length(roster["text"]), order="descending")
    )
    trigram_index = InvertedIndex(roster["trigrams"])
    word_index = InvertedIndex(roster["words"])
    first_word_index = InvertedIndex(pc.list_slice(roster["words"], 0, 1))
    text_batch = EditDistanceBatch(roster["text"])
    sorted_words_batch = EditDistanceBatch(roster["sorted_words"])
    roster_names = roster["roster_name"].combine_chunks()
    is_unnormalized = pc.not_equal(roster["roster_name"], roster["text"]).to_numpy()
    for name in names.to_pylist():
        name_length = len(name["text"])
        num_trigrams = len(name["trigrams"])
        shared_trigrams = trigram_index.count(name["trigrams"])
        prefix_matches = word_index.count(name["words"], as_start=True)
        # A single edit changes at most three trigrams.
        passes_edit_filter = shared_trigrams >= num_trigrams - 3 * MAX_EDIT_DISTANCE
        passes_edit_filter &= (
            text_batch.lengths >= name_length - MAX_EDIT_DISTANCE
        ) & (text_batch.lengths <= name_length + MAX_EDIT_DISTANCE)
        passes_overlap_filter = shared_trigrams >= max(
            1, int(SIMILARITY_THRESHOLD * num_trigrams)
        )
        indices = (
            np.arange(len(roster))
            if strangers
            else np.flatnonzero(
                (prefix_matches > 0) | passes_overlap_filter | passes_edit_filter
            )
        )
        jaccard = shared_trigrams[indices] / np.maximum(
            num_trigrams + trigram_index.sizes[indices] - shared_trigrams[indices], 1
        )
        is_similar = (prefix_matches[indices] > 0) | (jaccard >= SIMILARITY_THRESHOLD)
        if not strangers:
            mask = is_similar | passes_edit_filter[indices]
            indices = indices[mask]
            jaccard = jaccard[mask]
            is_similar = is_similar[mask]
        prefix_matches = prefix_matches[indices]
        shared_words = word_index.count(set(name["words"]))[indices]
        edit_distances = text_batch.edits(name["text"], indices)
        max_lengths = np.maximum(text_batch.lengths[indices], name_length)
        is_candidate = is_similar | (edit_distances <= MAX_EDIT_DISTANCE)
        pairs = pa.table(
            {
                "roster_name": pa.DictionaryArray.from_arrays(indices, roster_names),
                "nominated": is_candidate,
                "edits": edit_distances / max_lengths,
                "edits_in_any_order": sorted_words_batch.edits(
                    name["sorted_words"], indices
                )
                / max_lengths,
                "shared_trigrams": jaccard,
                "words_begun": prefix_matches / len(name["words"]),
                "words_added": len(set(name["words"])) - shared_words.astype(float),
                "words_dropped": word_index.sizes[indices] - shared_words.astype(float),
                "same_first_word": first_word_index.count(name["words"][:1])[
                    indices
                ].astype(float),
                "untidy_roster_name": is_unnormalized[indices].astype(float),
            }
        )
        pairs = pairs if strangers or is_candidate.all() else pairs.filter(is_candidate)
        if len(pairs):
            yield name, pairs


def get_non_candidate_feature_bounds(max_words: int) -> dict[str, tuple]:
    """Return the (lower, upper) bounds of each feature for non-candidate pairs of ``name``.

    Such a pair shares no words and few trigrams, and its edit distance exceeds
    ``MAX_EDIT_DISTANCE``. See ``compute_pair_features`` for the feature definitions.
    """
    num_words = F.size(sorted_distinct_words("name"))
    min_edits = MAX_EDIT_DISTANCE + 1
    return {
        "edits": (min_edits / (F.length("name") + min_edits), 1),
        "edits_in_any_order": (0, 1),
        "shared_trigrams": (0, SIMILARITY_THRESHOLD),
        "words_begun": (0, 0),
        "words_added": (num_words, num_words),
        "words_dropped": (1, max_words),
        "same_first_word": (0, 0),
        "untidy_roster_name": (0, 1),
    }


def stranger_ceiling(model: LogisticRegressionModel, max_words: int) -> Column:
    """Return an upper bound on the match probability of any non-candidate for ``name``."""
    bounds = get_non_candidate_feature_bounds(max_words)
    log_odds = F.lit(model.intercept)
    for feature, weight in zip(FEATURES, model.coefficients, strict=True):
        lower, upper = bounds[feature]
        log_odds += F.lit(upper if weight > 0 else lower) * float(weight)
    return 1 / (1 + F.exp(-log_odds))


def with_normalized_name(rows: DataFrame, name: str, into: str) -> DataFrame:
    """Normalize column ``name`` as ``into``, drop blank names, and materialize the result."""
    return materialize(
        with_normalized_names(rows, name, into).filter(F.col(into) != "")
    )


def find_candidate_matches(names: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Pair each name from ``get_names_to_match`` with fully or partially similar roster names."""

    def generate_candidates(*tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        for name, pairs in compute_pair_features(*tiles):
            candidates = pairs["roster_name"].cast(pa.string()).combine_chunks()
            yield pa.record_batch(
                {"name": [name["text"]] * len(candidates), "roster_name": candidates}
            )

    names = with_normalized_name(names, "teacher", "name")
    roster = with_normalized_name(roster_names, "roster_name", "other")
    join_inputs = names.select("name").distinct(), roster.distinct()
    pairs = map_tile_pairs(
        *join_inputs, generate_candidates, "name string, roster_name string"
    )
    return pairs.join(names, "name").join(roster, "roster_name")


def build_weighted_examples(labelled: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate labelled candidate pairs into distinct training examples weighted by ``pairs``."""
    group_keys = ["fold", "correct", *FEATURES]

    def aggregate_examples(examples: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(examples).group_by(group_keys, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select(
            [*group_keys, "count_all"]
        )
        return counts.rename_columns([*group_keys, "pairs"]).to_batches()

    def count_tile_examples(
        names: pa.Table, roster: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        # Sort by fold and length, since names that share both yield the most duplicate examples.
        sort_indices = np.lexsort(
            [pc.utf8_length(names["text"]).to_numpy(), names["fold"].to_numpy()]
        )
        examples, buffered_pairs = [], 0
        for name, pairs in compute_pair_features(names.take(sort_indices), roster):
            is_correct = pc.equal(pairs["roster_name"], name["known_match"])
            fold = pa.array(np.full(len(pairs), name["fold"], np.int32))
            examples.append(
                pa.table(
                    [fold, is_correct, *pairs.select(FEATURES).columns], group_keys
                )
            )
            buffered_pairs += len(pairs)
            if buffered_pairs >= PAIRS_PER_BATCH:
                yield from aggregate_examples(examples)
                examples, buffered_pairs = [], 0
        if examples:
            yield from aggregate_examples(examples)

    feature_schema = ", ".join(f"{feature} double" for feature in FEATURES)
    counts = map_tile_pairs(
        labelled,
        roster,
        count_tile_examples,
        f"fold int, correct boolean, {feature_schema}, pairs long",
    )
    return (
        counts.groupBy(group_keys)
        .agg(F.sum("pairs").alias("pairs"))
        .sortWithinPartitions(group_keys)
    )


def predict_best_matches(
    names: DataFrame,
    roster: DataFrame,
    models: Sequence[LogisticRegressionModel],
    strangers: bool = False,
) -> DataFrame:
    """Return each name's best candidate and its match probability (``chance``).

    ``total`` is the sum of the probabilities of all candidates. If ``strangers`` is true, the
    best match is taken from the whole roster and ``total`` is the amount it adds to that sum:
    zero if it is already a candidate, otherwise its probability.
    """
    model_params = [(model.intercept, model.coefficients.toArray()) for model in models]

    def score_tile(*tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        best_matches = []
        for name, pairs in compute_pair_features(*tiles, strangers):
            intercept, coefficients = model_params[name["fold"]]
            terms = (
                pairs[feature].to_numpy() * weight
                for feature, weight in zip(FEATURES, coefficients)
            )
            probabilities = 1 / (1 + np.exp(-sum(terms, intercept)))
            tied_indices = np.flatnonzero(probabilities == probabilities.max())
            roster_name, best_index = min(
                zip(pairs["roster_name"].take(tied_indices).to_pylist(), tied_indices)
            )
            added_probability = (
                0.0
                if pairs["nominated"][best_index].as_py()
                else probabilities[best_index]
            )
            best_matches.append(
                {
                    "teacher": name["teacher"],
                    "roster_name": roster_name,
                    "chance": probabilities[best_index],
                    "total": added_probability if strangers else probabilities.sum(),
                }
            )
        if best_matches:
            yield pa.RecordBatch.from_pylist(best_matches)

    schema = "teacher string, roster_name string, chance double, total double"
    total = _best_match_value("total") if strangers else F.sum("total")
    return _select_best_per_name(
        map_tile_pairs(names, roster, score_tile, schema), total
    )


def _best_match_value(name: str) -> Column:
    return F.expr(f"min_by({name}, struct(-chance, roster_name))")


def _select_best_per_name(scored: DataFrame, total: Column) -> DataFrame:
    return scored.groupBy("teacher").agg(
        _best_match_value("roster_name").alias("roster_name"),
        F.max("chance").alias("chance"),
        total.alias("total"),
    )


def match_names(names: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Add the most likely roster name and its ``score`` to names from ``get_names_to_match``.

    Predictions are out-of-fold: each name is scored by a model trained on the other folds, so its
    own alias cannot leak into its prediction. Candidates are scored first. If none exceeds the
    ``stranger_ceiling`` upper bound, the name is compared against the whole roster. Blank names
    get no prediction.
    """
    names, fold = materialize(names), F.col("fold")
    normalized = with_normalized_name(names, "teacher", "name")
    normalized = normalized.withColumn(
        "fold", F.pmod(F.hash("teacher"), F.lit(NUM_FOLDS))
    )
    roster = with_normalized_name(roster_names, "roster_name", "other")
    labelled = normalized.filter("known_match IS NOT NULL")
    examples = materialize_partitioned(
        build_weighted_examples(labelled, roster), "fold"
    )

    def fit_fold_model(held_out_fold: int) -> LogisticRegressionModel:
        return fit_classifier(
            examples.filter(fold != held_out_fold), FEATURES, "correct", "pairs"
        )

    models = run_concurrently(
        names.sparkSession, [partial(fit_fold_model, i) for i in range(NUM_FOLDS)]
    )
    normalized = normalized.select("teacher", "name", "fold").distinct()
    roster = roster.distinct()
    scored = materialize(predict_best_matches(normalized, roster, models))

    max_words = (
        roster.agg(F.max(F.size(sorted_distinct_words("other")))).first()[0] or 1
    )
    upper_bound = F.get(
        F.array([stranger_ceiling(model, max_words) for model in models]), fold
    )
    unresolved = materialize(
        normalized.join(scored, "teacher", "left")
        .filter(F.isnull("chance") | (F.col("chance") <= upper_bound))
        .select(normalized.columns)
    )
    fallback_matches = predict_best_matches(unresolved, roster, models, strangers=True)
    predictions = _select_best_per_name(
        union_by_name(scored, fallback_matches), F.sum("total")
    ).selectExpr(
        "teacher",
        "roster_name AS predicted_match",
        # Only one candidate can be correct, so normalize when the probabilities sum to over 1.
        "chance / greatest(total, 1D) AS score",
    )
    return names.join(predictions, "teacher", "left")


@job
def learned_name_matcher(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict a roster name for each unknown name, and record the accuracy on known aliases."""
    exports, aliases, roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster"
    )
    roster_names = materialize(distinct_values(roster, "roster_name"))
    matches = materialize(
        match_names(get_names_to_match(exports, aliases, roster_names), roster_names)
    )
    output_dir = resolve_output_dir(spark, out, "name-matcher")
    record_accuracy(matches, "known_match", "predicted_match", output_dir)
    return matches
