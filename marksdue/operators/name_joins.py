"""Exact similarity joins for fuzzy name matching.

Each join takes two single-column DataFrames of distinct names and returns ``(name, other)`` pairs.
It generates blocking keys shared by every matching pair and few others, joins on them, and verifies
the candidates. There are no false negatives, and names with little in common are never compared.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.text import trigrams, sorted_distinct_words
from marksdue.functions.values import prevent_inlining, jaccard
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import join_lookup
from marksdue.operators.minhash import select_rarest_trigrams
from marksdue.runtime import (
    broadcast_if_small,
    repartition_before_explode,
    materialize,
    get_shuffle_partitions,
)

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 8
MAX_PAIRED_WORDS = 8
# Hot key threshold: above this many comparisons per name, another round of blocking is cheaper.
CROWD = 100
PAIRS_PER_SALT = 100_000


def same_words(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return pairs with the same set of words."""
    left = names.toDF("name").withColumn("key", sorted_distinct_words("name"))
    right = others.toDF("other").withColumn("key", sorted_distinct_words("other"))
    return left.join(right, "key").select("name", "other")


def join_by_edit_distance(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return pairs within a Levenshtein distance of two. ``names`` should be the smaller side.

    ``other`` is split into eight segments. Two edits leave six intact, and these also appear in
    ``name``, shifted by a small bounded offset. Each combination of six is a blocking key, so a key
    covers three quarters of a name and the number of keys is independent of its length.
    """
    within_distance = F.levenshtein("name", "other", MAX_EDIT_DISTANCE) >= 0
    return find_edit_candidates(names, others).filter(within_distance).distinct()


def find_edit_candidates(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return candidate pairs for ``join_by_edit_distance``, one row per shared blocking key.

    Names that share a hot key agree in all but two segments, and any match is also within two edits
    in that ``part``. Blocking is therefore repeated on it until it is too short to be selective.
    """
    segment_pairs = list(combinations(range(NUM_SEGMENTS), 2))
    # Possible length changes, in characters, of the two edited segments.
    length_deltas = [
        (delta_i, delta_j)
        for delta_i, delta_j in product(
            range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2
        )
        if abs(delta_i) + abs(delta_j) <= MAX_EDIT_DISTANCE
    ]
    # Adjacent segments have no text between them to shift.
    edit_patterns = {
        (i, j, delta_i if j > i + 1 else 0, delta_i + delta_j)
        for i, j in segment_pairs
        for delta_i, delta_j in length_deltas
    }
    left = names.toDF("name").selectExpr("name", "name AS part", "0L AS key")
    right = others.toDF("other").selectExpr("other", "other AS part", "0L AS key")
    is_hot_key = F.expr(
        f"ours * theirs > {CROWD} * (ours + theirs) AND their_size > {MAX_EDIT_DISTANCE}"
    )
    pairs = []
    while True:
        right = _build_segment_keys(
            right, "other", [(i, j, 0, 0) for i, j in segment_pairs]
        )
        right_counts = count_by(
            right, ["key", F.length("part").alias("their_size")], "theirs"
        )
        left = _build_segment_keys(left, "name", sorted(edit_patterns))
        left = materialize(
            left.join(broadcast_if_small(right_counts), "key").distinct()
        )
        key_counts = materialize(count_by(left, right_counts.columns, "ours"))
        pairs.append(
            _join_salted(
                left.select("name", "key"), right, key_counts.filter(~is_hot_key)
            )
        )
        if key_counts.filter(is_hot_key).isEmpty():
            return reduce(DataFrame.union, pairs)
        hot_keys = broadcast_if_small(key_counts.filter(is_hot_key).select("key"))
        left, right = (
            side.join(hot_keys, "key", "left_semi") for side in (left, right)
        )


def _join_salted(left: DataFrame, right: DataFrame, keys: DataFrame) -> DataFrame:
    """Join on the given keys, salting by pair count because input size understates the output."""
    salt_counts = keys.selectExpr(
        "key", f"ceil(ours * theirs / {PAIRS_PER_SALT}) AS salts"
    )
    salt_counts = broadcast_if_small(salt_counts)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_left = left.join(salt_counts, "key").withColumn(
        "salt", F.pmod(F.xxhash64("name"), "salts")
    )
    salted_right = right.join(salt_counts, "key").withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    salted_left, salted_right = (
        side.repartition(num_partitions, "key", "salt")
        for side in (salted_left, salted_right)
    )
    return salted_left.join(salted_right.hint("merge"), ["key", "salt"]).select(
        "name", "other"
    )


def _build_segment_keys(
    names: DataFrame, name: str, edit_patterns: list[tuple]
) -> DataFrame:
    """Build one blocking key per edit pattern ``(i, j, shift, growth)``.

    A pattern assumes that edits to segments ``i`` and ``j`` offset the text between them by
    ``shift`` and lengthened ``part`` by ``growth``. The edited segments become the new ``part``.
    """

    def offset_expr(segment: str) -> str:
        return f"CAST(size * ({segment}) div {NUM_SEGMENTS} AS int)"

    def substring_expr(start: str, end: str) -> str:
        return f"substr(part, {start} + 1, {end} - ({start}))"

    bounds = [
        "0",
        offset_expr("i"),
        f"{offset_expr('i + 1')} + shift",
        f"{offset_expr('j')} + shift",
    ]
    bounds += [f"{offset_expr('j + 1')} + growth", "size + growth"]
    prefix, segment_i, middle, segment_j, suffix = map(
        substring_expr, bounds, bounds[1:]
    )
    edited_part = f"IF(j = i + 1, {substring_expr(bounds[1], bounds[4])}, concat({segment_i}, {segment_j}))"
    return (
        repartition_before_explode(names.select(name, "part", "key"))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, edit_patterns))})) AS (i, j, shift, growth)",
        )
        .withColumn("size", F.length("part") - F.col("growth"))
        .selectExpr(
            name,
            f"{edited_part} AS part",
            f"xxhash64(key, size, i, j, {prefix}, {middle}, {suffix}) AS key",
        )
    )


def contained_words(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return pairs where one name's words (at least two) are a proper subset of the other's."""
    return _join_by_word_subset(names, others).union(
        _join_by_word_subset(others, names).select("other", "name")
    )


def _join_by_word_subset(names: DataFrame, others: DataFrame) -> DataFrame:
    """Join each multi-word name to the longer names that contain all of its words.

    The blocking key is the name's two words that are rarest among the longer names. Longer names
    with too many words to enumerate their pairs are matched on the rarest word alone.
    """
    longer_names = (
        others.toDF("other")
        .withColumn("other_words", sorted_distinct_words("other"))
        .filter(F.size("other_words") > 2)
        .withColumn("word", F.explode("other_words"))
    )
    left = (
        names.toDF("name")
        .withColumn("word", F.explode(sorted_distinct_words("name")))
        .transform(join_lookup, longer_names.groupBy("word").count(), ["word"])
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("count", "word"))).alias("by_rarity"))
        # A word missing from all longer names has a null count, sorts first and excludes the name.
        .filter("size(by_rarity) >= 2 AND by_rarity[0].count IS NOT NULL")
        .selectExpr("name", "by_rarity.word AS words")
        .withColumn(
            "key",
            F.expr("stack(2, sort_array(slice(words, 1, 2)), slice(words, 1, 1))"),
        )
    )
    pairable_words = F.when(
        F.size("other_words") <= MAX_PAIRED_WORDS, F.col("other_words")
    )
    right = (
        longer_names.withColumn("later", F.explode_outer(pairable_words))
        .filter("later IS NULL OR word < later")
        .selectExpr("other", "nvl2(later, array(word, later), array(word)) AS key")
    )
    other_words = sorted_distinct_words("other")
    is_proper_subset = (F.size("words") < F.size(other_words)) & (
        F.size(F.array_except("words", other_words)) == 0
    )
    return (
        _shuffle_join_on_key(left, right)
        .filter(is_proper_subset)
        .select("name", "other")
    )


def abbreviations(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return pairs whose word sets match after abbreviating one word of ``other`` to its initial."""
    remaining_words = F.array_remove(sorted_distinct_words("other"), F.col("word"))
    abbreviated = F.sort_array(
        F.array_union(remaining_words, F.array(F.substring("word", 1, 1)))
    )
    left = names.toDF("name").withColumn("key", sorted_distinct_words("name"))
    right = others.toDF("other").withColumn(
        "word", F.explode(sorted_distinct_words("other"))
    )
    return (
        _shuffle_join_on_key(left, right.withColumn("key", abbreviated))
        .select("name", "other")
        .distinct()
    )


def fuzzy_join_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return distinct pairs that match by word set, by word subset, or within two edits."""
    word_matches = same_words(names, others).union(contained_words(names, others))
    return word_matches.union(join_by_edit_distance(names, others)).distinct()


def variants(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return distinct pairs that are fuzzy matches or abbreviations."""
    return (
        fuzzy_join_names(names, others).union(abbreviations(names, others)).distinct()
    )


def join_by_trigram_similarity(
    names: DataFrame, others: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs with trigram Jaccard similarity of at least ``threshold`` (must be positive).

    Matching names share a trigram from ``select_rarest_trigrams``, which may still be a hot key.
    """
    names, others = names.toDF("name"), others.toDF("name")
    grams = select_rarest_trigrams(names.union(others).distinct(), threshold)
    keyed = materialize(grams.toDF("name", "key"))
    left, right = (keyed.join(side, "name", "left_semi") for side in (names, others))
    similarity = prevent_inlining(jaccard(trigrams("name"), trigrams("other")))
    pairs = _find_pairs_sharing_key(left, right.toDF("other", "key")).withColumn(
        "similarity", similarity
    )
    return pairs.filter(F.col("similarity") >= threshold).select("name", "other")


def join_by_word_prefix(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return pairs where a word of ``name`` equals or is a prefix of a word of ``other``."""
    left = names.toDF("name").withColumn(
        "key", F.explode(sorted_distinct_words("name"))
    )
    right = (
        repartition_before_explode(others.toDF("other"))
        .withColumn("word", F.explode(sorted_distinct_words("other")))
        .withColumn("size", F.expr("explode(sequence(1, length(word)))"))
        .selectExpr("other", "substr(word, 1, size) AS key")
    )
    return _find_pairs_sharing_key(left, right)


def _find_pairs_sharing_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct pairs that share a ``key``, salting hot keys to spread them across tasks."""
    key_counts = _shuffle_join_on_key(
        count_by(left, ["key"], "ours"), count_by(right, ["key"], "theirs")
    )
    return _join_salted(left, right, key_counts).distinct()


def _shuffle_join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark's size estimates ignore exploded rows, so broadcast is unsafe."""
    return left.join(right.hint("merge"), "key")
