"""A fastText-style quality classifier on learned subword embeddings (Joulin et al., 2016).

Each hashed feature from ``subwords`` has an embedding. A document is represented by the mean of its
feature embeddings, which a softmax layer maps to class probabilities. The embeddings and the layer
are trained jointly by stochastic gradient descent on a bounded sample. Scoring covers all rows and
needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.llm.arrays import offsets
from marksdue.llm.documents import require
from marksdue.llm.subwords import Features
from marksdue.llm.words import rebatch_by_text_bytes, slice_texts_by_bytes
from marksdue.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_COLLECTED_ROWS,
    materialize,
    repartition_for_parallelism,
)

NUM_CLASSES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling limits for training the classifier.

    Training uses a seeded sample of labelled documents, none of them truncated. Sampling stops at
    ``max_examples`` documents or once ``max_bytes`` of text is reached, bounding memory and time.
    """

    max_examples: int = 5_000
    max_bytes: int = 12 * 2**20
    buckets: int = 2**19
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.3
    seed: int = 0

    def __post_init__(self):
        require(
            0 < self.max_examples <= MAX_COLLECTED_ROWS, "max_examples is out of range"
        )
        fits_broadcast = 4 * self.buckets <= MAX_BROADCAST_BYTES
        require(
            self.buckets > 2 and fits_broadcast, "the number of buckets is out of range"
        )


@dataclass(frozen=True)
class QualityModel:
    """An embedding for each hash bucket, plus the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""
        # The layer is linear, so it can be applied to each embedding before averaging, and a
        # two-class softmax depends only on the difference between the logits.
        logit_diffs = spark.sparkContext.broadcast(
            self.embeddings @ (self.weights[1] - self.weights[0])
        )
        biases = self.biases

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.zeros((len(texts), NUM_CLASSES))
            for batch_slice in slice_texts_by_bytes(texts):
                features = Features.of(texts[batch_slice], len(logit_diffs.value))
                logits[batch_slice, 1] = features.averages(logit_diffs.value)
            return pa.array(_softmax(logits + biases)[:, 1])

        return predict_proba(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` of 0 or 1) from text alone.

    Null labels and labels with no matching document are ignored. Duplicate rows count once, and
    conflicting rows count as separate examples. With no training examples, every score is 0.5.
    """
    examples = _sample_examples(docs, labels, config).mapInArrow(
        partial(_count_features, config.buckets),
        "turn bigint, quality int, buckets array<int>, shares array<float>",
    )
    return _descend(examples.toArrow(), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with values from 0 to 1, replacing any existing one."""
    return repartition_for_parallelism(docs, "doc_id").withColumn(
        "score", model.score(docs.sparkSession, F.col("text"))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return repartition_for_parallelism(docs, "doc_id").filter(
        model.score(docs.sparkSession, F.col("text")) >= min_score
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training examples, with a seeded sort key ``turn`` independent of partitioning."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(config.seed), "doc_id"), *valid_labels.columns
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled_labels.limit(config.max_examples).toArrow()
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.withColumn(
        "turn", F.xxhash64(F.lit(config.seed), *examples.columns)
    )
    examples = materialize(examples.dropDuplicates(["turn"]))
    sizes = examples.select("turn", F.expr("ifnull(octet_length(text), 0)")).orderBy(
        "turn"
    )
    sizes = np.array(sizes.take(config.max_examples), np.int64).reshape(-1, 2)
    selected_keys = sizes[offsets(sizes[:, 1])[:-1] < config.max_bytes, 0]
    return repartition_for_parallelism(
        examples.filter(F.col("turn") <= int(selected_keys.max(initial=-(2**63)))),
        "turn",
    )


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in rebatch_by_text_bytes(batches):
        features = Features.of(examples["text"], buckets)
        bucket_counts = [
            np.unique_counts(features.of_text(i)) for i in range(len(examples))
        ]
        frequencies = [
            (counts / counts.sum()).astype(np.float32) for _, counts in bucket_counts
        ]
        yield pa.record_batch(
            {
                "turn": examples["turn"],
                "quality": examples["quality"],
                "buckets": [
                    bucket_ids.astype(np.int32) for bucket_ids, _ in bucket_counts
                ],
                "shares": frequencies,
            }
        )


def _descend(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (NUM_CLASSES, config.dimensions))
    weights = weights.astype(np.float32)
    biases = np.zeros(NUM_CLASSES, np.float32)
    sorted_indices = np.argsort(examples["turn"].to_numpy())
    labels = examples["quality"].to_numpy()
    order = np.concatenate(
        [rng.permutation(sorted_indices) for _ in range(config.epochs)]
    )
    for step, index in enumerate(order):
        learning_rate = config.learning_rate * (1 - step / len(order))
        buckets, frequencies = (
            examples[name][index].values.to_numpy() for name in ("buckets", "shares")
        )
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ vectors
        errors = _softmax(weights @ doc_vector + biases)
        errors[labels[index]] -= 1
        # An unscaled step barely changes the mean of many embeddings, so scale it to move the mean
        # as far as it would move a single embedding.
        vectors -= np.outer(
            frequencies,
            errors @ weights * (learning_rate / (frequencies @ frequencies)),
        )
        embeddings[buckets] = vectors
        weights -= (
            learning_rate * np.outer(errors, doc_vector) / (1 + doc_vector @ doc_vector)
        )
        biases -= learning_rate * errors
    return QualityModel(embeddings, weights, biases)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
