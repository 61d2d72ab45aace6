from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from marksdue.llm import quality
from marksdue.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from marksdue.llm.queries import quality_scores, read
from marksdue.llm.subwords import Features
from marksdue.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import collect_tuples

TEXTS = [
    generate_text(seed, 60).replace(" ", " " if seed % 4 else "$$ ")
    for seed in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_features_include_words_char_ngrams_bigrams_and_end_token():
    features = Features.of(pa.array(["é ab", None]), 2**20)
    e_features = ["é", " é "]
    ab_features = ["ab", " ab", "ab ", " ab "]
    assert len(set(features.of_text(0))) == len(
        [*e_features, *ab_features, "é ab", "ab, last", "end"]
    )
    assert len(features.of_text(1)) == 1


def test_batch_averages_match_per_text_averages():
    texts = TEXTS[:5] + EDGE_CASE_TEXTS
    weights = np.random.default_rng(0).normal(size=1000)
    per_text_features = [
        Features.of(pa.array([text], pa.string()), 1000) for text in texts
    ]
    expected = [weights[features.of_text(0)].mean() for features in per_text_features]
    assert Features.of(pa.array(texts), 1000).averages(weights) == pytest.approx(
        expected
    )


def test_classifies_held_out_documents_accurately(spark, large):
    scored_df = quality_scores(spark, large).filter("held_out")
    scored_df = scored_df.join(read(spark, large, "labels"), "doc_id")
    positive_rates = dict(collect_tuples(scored_df.groupBy("quality").avg("predicted")))
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.1


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    def compute_scores(doc_rows, label_rows):
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=doc_rows, labels=label_rows
        )
        return sorted(collect_tuples(quality_scores(spark, data_dir)))

    baseline = compute_scores(list(enumerate(TEXTS)), LABELS)
    flipped = [(doc_id, label ^ baseline[doc_id][1]) for doc_id, label in LABELS]
    assert (
        flipped != LABELS
        and compute_scores(list(enumerate(TEXTS))[::-1], flipped[::-1]) == baseline
    )


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark):
    docs_df = documents(
        spark, [*TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 400_000)]
    ).selectExpr("*", "'x' AS score")
    invalid_labels = [(None, 1), (90, None), (91, 7), (999, 0), LABELS[0]]
    model = train_quality_model(
        docs_df.union(docs_df), labels(spark, LABELS + invalid_labels)
    )
    scores = dict(collect_tuples(score_quality(docs_df, model), "doc_id", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[120] == scores[121]
    )
    filtered_df = drop_low_quality(docs_df.filter("doc_id BETWEEN 80 AND 119"), model)
    assert sorted(collect_tuples(filtered_df)) == [
        (i, TEXTS[i], "x") for i in range(80, 120) if i % 4
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = train_quality_model(docs_df, labels(spark, []))
    assert set(collect_tuples(score_quality(docs_df, model), "score")) == {(0.5,)}


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_examples=10), TrainingConfig(max_bytes=950)]
)
def test_training_sample_respects_size_limits(spark, training):
    docs_df = documents(spark, [text[:100].replace("é", "e") for text in TEXTS])
    with mock.patch.object(quality, "_descend") as mock_descend:
        train_quality_model(docs_df, labels(spark, LABELS), training)
    assert len(mock_descend.call_args.args[0]) == 10
