"""Joins between sessions and manually maintained lookup tables.

Every lookup table grows with the number of teachers, so none is broadcast without a size check.
Tables that are too large are shuffled, and skewed partitions are then split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.text import branch_key, tidy_name
from marksdue.functions.values import prevent_inlining
from marksdue.operators.grouping import distinct_values
from marksdue.runtime import broadcast_if_small, materialize
from marksdue.schemas import ASSIGNMENT_COLUMNS

MAX_SCREENED_KEYS = 1_000_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key on null-safe keys, tolerating skew in ``rows``.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle
    and no later step relies on their partitioning. Null-safe keys ensure both, because Spark then
    shuffles on expressions that no grouping or window shares.
    """
    right_keys = {key: f"_{key}" for key in keys}
    conditions = [F.expr(f"{key} <=> {right_keys[key]}") for key in keys]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def left_join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a potentially skewed lookup table on null-safe keys.

    AQE splits only the left side of a left join, but both sides of an inner join. Unmatched rows
    are therefore found separately, by an anti join against the lookup table's distinct keys.
    """
    unmatched = join_lookup(rows, lookup.select(*keys).distinct(), keys, "left_anti")
    matched = join_lookup(rows, lookup, keys, "inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup`` before a shuffle, allowing false positives.

    Broadcasts one hash per key, or skips filtering if there are more than ``MAX_SCREENED_KEYS``.
    Key types must match on both sides. The keys are counted eagerly.
    """
    key_hash = F.xxhash64(*keys)
    hashes = materialize(lookup.select(key_hash.alias("_key_hash")).distinct())
    if hashes.count() > MAX_SCREENED_KEYS:
        return rows
    return rows.join(F.broadcast(hashes), key_hash == F.col("_key_hash"), "left_semi")


def apply_per_distinct_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``transform(rows)`` once per distinct key. It must depend only on ``keys``.

    The same spelling of a teacher's name recurs in dozens of sessions, and normalizing it costs
    ten times as much as a lookup. The sessions are also joined only once, however many joins
    ``transform`` performs. Extracting the keys runs a separate eager scan of just those columns of
    ``rows``. Pass a ``source`` with the same keys if it is cheaper to scan.
    """
    original_keys = {key: f"_original_{key}" for key in keys}
    key_copies = {original: F.col(key) for key, original in original_keys.items()}
    source = rows if source is None else source
    transformed = broadcast_if_small(
        transform(source.select(*keys).distinct().withColumns(key_copies))
    )
    keyed = rows.withColumnsRenamed(original_keys)
    return join_lookup(keyed, transformed, list(key_copies), "inner").drop(*key_copies)


def with_normalized_names(
    rows: DataFrame, name: str = "teacher", into: str = "tidy_name"
) -> DataFrame:
    """Add the normalized form of column ``name`` as column ``into``."""
    return rows.withColumn(into, prevent_inlining(tidy_name(F.col(name))))


def replace_aliases(rows: DataFrame, name: str, aliases: DataFrame) -> DataFrame:
    """Set ``teacher`` to the canonical name for ``name``, falling back to ``name`` itself.

    Aliases match the full value and are not transitive. ``aliased`` indicates whether one matched.
    """
    alias_lookup = aliases.selectExpr(f"alias_name AS {name}", "canonical_name")
    resolved = rows.join(alias_lookup, name, "left").withColumns(
        {
            "teacher": F.coalesce("canonical_name", name),
            "aliased": F.isnotnull("canonical_name"),
        }
    )
    return resolved.drop("canonical_name")


def with_clean_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalize ``teacher`` and resolve aliases. Adds ``raw_teacher``, ``tidy_name`` and ``aliased``."""
    normalized = with_normalized_names(rows).withColumnRenamed("teacher", "raw_teacher")
    return replace_aliases(normalized, "tidy_name", aliases)


def join_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join roster assignments on ``teacher`` and ``roster_month``.

    Roster names are not normalized, and duplicate roster entries duplicate the row.
    ``listed`` distinguishes a teacher missing from the roster from one with a blank assignment.
    """
    assignments = roster.selectExpr(
        "roster_name AS teacher", "roster_month", *ASSIGNMENT_COLUMNS, "true AS listed"
    )
    keys = ["teacher", "roster_month"]
    joined = left_join_skewed(rows, assignments.dropna(subset=keys), keys)
    return joined.withColumn("listed", F.isnotnull("listed"))


def join_normalized_key(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join after title-casing and stripping ``key`` on both sides. The join is null-safe."""
    normalized = {key: prevent_inlining(branch_key(F.col(key)))}
    return left_join_skewed(
        rows.withColumns(normalized), dimension.withColumns(normalized), [key]
    )


def exclude_listed(rows: DataFrame, name: str, entries: DataFrame | None) -> DataFrame:
    """Remove rows whose ``name`` occurs in the same column of ``entries``.

    Unlike SQL's ``NOT IN``, this preserves nulls. If ``entries`` is None, no rows are removed.
    """
    if entries is None:
        return rows
    return join_lookup(rows, distinct_values(entries, name), [name], "left_anti")


def flag_listed(
    rows: DataFrame, name: str, entries: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that ``exclude_listed`` would remove."""
    listed = distinct_values(entries, name).withColumn(flag_col, F.lit(True))
    return join_lookup(rows, listed, [name]).withColumn(flag_col, F.isnotnull(flag_col))
