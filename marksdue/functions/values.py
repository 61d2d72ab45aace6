"""General-purpose column expressions: defaults, lookups, sums, ratios and fingerprints."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_default(value: Column | str, default: Any) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return F.coalesce(value, F.lit(default))


def lookup(key: Column | str, mapping: Mapping, data_type: str = "string") -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast(data_type)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(entries), key).cast(data_type)


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def fingerprint(col_names: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the given columns as two ``bigint`` columns, keyed by name.

    The probability of any collision among a trillion distinct rows is about 1e-15. ``xxhash64``
    skips nulls, so a bitmask of the null columns is included in the hash.
    """
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(col_names)
    )
    columns_sql = ", ".join(col_names)
    return {
        f"_hash_{seed}": F.expr(f"xxhash64({seed}, {null_mask}, {columns_sql})")
        for seed in (1, 2)
    }


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard index of two duplicate-free arrays, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Catalyst cannot inline it.

    Catalyst inlines a plain expression into downstream filters and pushes those filters below
    aggregations, which would evaluate it for every student row. Generator output is not inlined.
    """
    return F.explode(F.array(value))
