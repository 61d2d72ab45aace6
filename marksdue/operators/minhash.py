"""Self-join of strings by trigram Jaccard similarity, using MinHash LSH banding."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.functions.text import trigrams
from marksdue.functions.values import prevent_inlining, jaccard
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import join_lookup, exclude_listed
from marksdue.runtime import repartition_before_explode, materialize

# Probability of missing a pair exactly at the threshold; it is lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 0.02
# The similarity of two different people's names that happen to share a word.
BASELINE_SIMILARITY = 0.2
# Buckets with more names than this are split before pairwise comparison.
CROWD = 100


class Banding(NamedTuple):
    """LSH banding parameters. Two strings are candidates if all hashes in any one band match."""

    bands: int
    hashes_per_band: int

    @classmethod
    def choose(cls, num_texts: int, threshold: float) -> "Banding":
        """Choose a band size that gives each string about one false positive per band at any
        table size, and enough bands to meet ``MAX_FALSE_NEGATIVE_RATE``."""
        band_size = max(
            3, math.ceil(math.log(max(num_texts, 1), 1 / BASELINE_SIMILARITY))
        )
        return cls(
            math.ceil(-math.log(MAX_FALSE_NEGATIVE_RATE) / threshold**band_size),
            band_size,
        )


def band_keys(hashes: Column, banding: Banding) -> Column:
    """Compute one bucket key per band from a non-empty array of 64-bit hashes."""
    coefficients = (
        np.random.default_rng(0).integers(2**64, size=(*banding, 2), dtype=np.uint64)
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_keys(hash_sets: pa.Array) -> pa.Array:
        flat_hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(hash_sets), len(coefficients)), np.uint64)
        for band, permutations in enumerate(coefficients):
            for multiplier, weight in permutations:
                keys[:, band] += (
                    np.minimum.reduceat(flat_hashes * multiplier, starts) * weight
                )
        key_offsets = np.arange(0, keys.size + 1, len(coefficients), dtype=np.int32)
        return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())

    return compute_keys(hashes)


def select_rarest_trigrams(names: DataFrame, threshold: float) -> DataFrame:
    """Select enough of the rarest trigrams per ``name`` that similar names always share a ``gram``.

    This is the prefix filter of Chaudhuri et al. (2006): a similar name lacks at most a fraction
    1 - ``threshold`` of a name's trigrams, so selecting one more than that guarantees an overlap.
    """
    grams = names.withColumn("gram", F.explode(trigrams("name")))
    window = Window.partitionBy("name")
    return (
        join_lookup(grams, count_by(grams, ["gram"], "uses"), ["gram"])
        .withColumn("size", F.count("*").over(window))
        .withColumn("rarer", F.row_number().over(window.orderBy("uses", "gram")) - 1)
        .filter((F.col("size") - F.col("rarer")) / F.col("size") >= threshold)
        .select("name", "gram")
    )


def split_oversized_buckets(
    bucketed: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Split each ``key`` with more than ``max_bucket_size`` names, keeping similar names together.

    Buckets become oversized when many names share a long substring. Their rarest trigrams fall
    outside that substring.
    """
    oversized = materialize(
        count_by(bucketed, ["key"], "names").filter(F.col("names") > max_bucket_size)
    )
    if oversized.isEmpty():
        return bucketed
    members = materialize(bucketed.join(oversized, "key", "left_semi"))
    grams = select_rarest_trigrams(members.select("name").distinct(), threshold)
    rebucketed = members.join(grams.hint("merge"), "name").select(
        "name", F.xxhash64("key", "gram")
    )
    return exclude_listed(bucketed, "key", oversized).union(rebucketed)


def find_candidate_pairs(
    names: DataFrame, threshold: float, max_bucket_size: int = CROWD
) -> DataFrame:
    """Return the distinct pairs ``name < other`` that share an LSH bucket."""
    hashes = F.transform(trigrams("name"), lambda gram: F.xxhash64(gram))
    keys = band_keys(hashes, Banding.choose(names.count(), threshold))
    signatures = materialize(repartition_before_explode(names).withColumn("keys", keys))
    bucketed = signatures.select("name", F.explode("keys").alias("key"))
    bucketed = split_oversized_buckets(bucketed, threshold, max_bucket_size)
    pairs = bucketed.join(bucketed.toDF("other", "key").hint("merge"), "key")
    return pairs.filter("name < other").select("name", "other").distinct()


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs ``name < other`` in a single-column DataFrame of distinct strings.

    Candidates are verified, so every returned pair has a ``similarity`` of at least ``threshold``.
    """
    names = materialize(texts.toDF("name").filter(F.length("name") >= 3))
    similarity = prevent_inlining(jaccard(trigrams("name"), trigrams("other")))
    scored_pairs = find_candidate_pairs(names, threshold).withColumn(
        "similarity", similarity
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)
