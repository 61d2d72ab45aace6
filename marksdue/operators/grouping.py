"""Aggregations that tolerate heavily skewed grouping keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.runtime import collect_small, get_shuffle_partitions

ROWS_PER_TASK = 500_000
NUM_KEY_BUCKETS = 4_096


def count_by(rows: DataFrame, keys: Sequence, name: str = "sessions") -> DataFrame:
    """Count the rows per key, including null keys."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def distinct_values(rows: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-null values of one column."""
    return rows.select(name).filter(F.col(name).isNotNull()).distinct()


def aggregate_with_local_combine(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(rows)`` for aggregations within ``keys`` where most groups are small.

    Spark's partial aggregation hashes or sorts a whole input split before each shuffle, which
    gains little on small groups. These are instead shuffled once, into tasks of at most about
    ``ROWS_PER_TASK`` rows. Hot keys are still combined map-side. Detecting them runs an eager scan.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_BUCKETS))
    bucket_sizes = dict(collect_small(count_by(rows, [bucket]), "key slots"))
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total_rows / ROWS_PER_TASK)
    )
    skew_threshold = max(
        total_rows / num_partitions / 2, 2 * total_rows / NUM_KEY_BUCKETS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return aggregate(rows.repartition(num_partitions, *keys))
    unskewed_rows = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *keys
    )
    return aggregate(unskewed_rows).union(
        aggregate(rows.filter(bucket.isin(skewed_buckets)))
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, in ascending order with nulls last.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") <= n).drop("_place")


def with_running_counts(
    histogram: DataFrame, keys: Sequence[str], value: str, frequency: str
) -> DataFrame:
    """Prepare a histogram, one row per key and value, for exact percentiles.

    Adds ``running_count``, the cumulative frequency, and ``total_count``. Both exclude null
    values. A task holds only a key's distinct values, never its underlying rows.
    """
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(F.when(F.col(value).isNotNull(), F.col(frequency)))
    return histogram.withColumns(
        {
            "running_count": non_null_count.over(window.orderBy(value)),
            "total_count": non_null_count.over(window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate ``with_running_counts`` output to the value at rank ceil(percent * n / 100)."""
    reaches_rank = F.col("running_count") * 100 >= F.col("total_count") * percent
    return F.min(F.when(reaches_rank, F.col(value)))
