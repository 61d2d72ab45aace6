"""Sorting and row numbering for tables too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.functions.values import lookup
from marksdue.runtime import collect_small, materialize


def sort_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, comparing strings by code point."""
    return rows.orderBy(*map(F.asc_nulls_last, order))


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 0,
    per: str | None = "snapshot_date",
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` in ``order``, restarting for each ``per`` value.

    A window would send a whole snapshot to one task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the row counts of the preceding partitions. The sorted
    rows are checkpointed, because range bounds are sampled and would differ on recomputation. The
    result stays sorted and is cheap to reread. ``per`` must have low cardinality and no nulls.
    """
    sorted_rows = materialize(
        sort_rows(rows, [per, *order] if per else order).withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    group = F.col(per) if per else F.lit(True)
    # The input is sorted, so this has fewer rows than the number of partitions plus groups.
    partition_stats = sorted_rows.groupBy("_range", group).agg(
        F.min(name), F.count("*")
    )
    offsets, group_starts, rows_before = {}, {}, 0
    for partition_id, group_value, min_id, row_count in sorted(
        collect_small(partition_stats, "sorted ranges")
    ):
        offsets[partition_id] = rows_before - min_id
        group_starts.setdefault(group_value, rows_before)
        rows_before += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    global_index = F.expr(f"{name} + array({offsets_sql})[_range]")
    row_number = global_index - lookup(group, group_starts, "bigint") + start
    return sorted_rows.withColumn(name, row_number).drop("_range")
