"""Two-pass uniform shuffle and sharding of datasets too large for one machine.

The first pass uses a seeded hash to scatter the rows into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets then gives a uniformly
random permutation of all rows (Rao, 1961; Sandelius, 1962). Only built-in Spark functions are used,
and only three aggregates are collected to the driver.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.llm.documents import named, integer_divide, require
from marksdue.runtime import (
    materialize,
    materialize_partitioned,
    get_shuffle_partitions,
)

BUCKET_BYTES = 16 * 2**20
# Per-field overhead in a bucket, excluding any text that the field holds.
BYTES_PER_FIELD = 32
COPIES_PER_BATCH = 4096
# Maximum buckets per shuffle. Any more are first split into bucket groups ("piles") of this size.
BUCKETS_PER_PILE = 2**15
BUCKETS_PER_PILE_FILE = 128


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, its contiguous 0-based index in that shard.

    Shard sizes differ by at most one row, so small inputs leave some shards empty. The order
    depends on the row values, ``seed`` and ``bucket_bytes``, but not on how the input is
    partitioned. Nulls are treated as ordinary values, duplicate rows are all kept and shuffled
    independently, and existing ``shard`` or ``slot`` columns are replaced. A task needs about ten
    times ``bucket_bytes`` of memory, regardless of the row count.
    """
    require(num_shards > 0, "there must be at least one shard")
    rows = rows.drop("shard", "slot")
    records = rows.select(
        F.struct("*").alias("row"),
        _fingerprint(rows).alias("print"),
        _estimate_row_bytes(rows).alias("bytes"),
    )
    fingerprint_counts = materialize(
        records.groupBy("print", "bytes").agg(F.count("*").alias("copies"))
    )
    stats = fingerprint_counts.selectExpr(
        "sum(copies)", "sum(bytes * copies)", "max(copies)"
    )
    total_rows, total_bytes, max_copies = stats.fillna(1).first()
    num_buckets = math.ceil(total_bytes / bucket_bytes)
    bucket_offsets = _compute_bucket_offsets(
        _assign_random_buckets(
            _explode_copies(fingerprint_counts, max_copies), seed, num_buckets
        )
    )

    # Duplicate rows can only be distinguished by counting them. Skip this if there are none.
    if max_copies > 1:
        records = records.groupBy("print", "row").agg(F.count("*").alias("copies"))
    else:
        records = records.withColumn("copies", F.lit(1).cast("bigint"))
    bucketed = _assign_random_buckets(
        _explode_copies(records, max_copies), seed, num_buckets
    )
    # Union each bucket's start offset with its records as an extra entry to avoid a join.
    entries = bucketed.select("bucket", F.struct("draw", "row").alias("record"))
    shuffled = _shuffle_bucket_groups(
        entries.unionByName(bucket_offsets, allowMissingColumns=True), seed, num_buckets
    )
    shard, slot = _position_to_shard_slot(F.col("position"), total_rows, num_shards)
    return shuffled.select(
        "record.row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    rows: DataFrame,
    out: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to the new directory ``out`` and read it back.

    Each shard is a ``shard=<n>`` partition directory. Reading its files in part-number order yields
    the rows in slot order.
    """
    sharded = shuffle_into_shards(rows, num_shards, seed, bucket_bytes)
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.parquet(out, partitionBy="shard", compression="zstd")
    written = rows.sparkSession.read.schema(sharded.schema).parquet(out)
    return written.select(*map(named, sharded.columns))


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, converting those that contain maps to JSON so Spark can hash them."""
    return [
        F.to_json(named(name)) if "map<" in dtype else named(name)
        for name, dtype in rows.dtypes
    ]


def _fingerprint(rows: DataFrame) -> Column:
    """Compute a 128-bit row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    hash_inputs = [
        part for column in _hashable_columns(rows) for part in (column.isNull(), column)
    ]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_text = F.concat_ws("", *(named(name).cast("string") for name in rows.columns))
    return F.octet_length(row_text).cast("bigint") + BYTES_PER_FIELD * (
        len(rows.columns) + 1
    )


def _explode_copies(records: DataFrame, max_copies: int) -> DataFrame:
    """Emit one row per ``copy`` of each record, batching large ``copies`` counts across tasks."""
    batch_starts = F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_BATCH))
    batches = records.withColumn("from", F.explode(batch_starts))
    if max_copies > COPIES_PER_BATCH:
        batches = batches.repartition(
            get_shuffle_partitions(records.sparkSession), "print", "from"
        )
    batch_end = F.least("copies", F.col("from") + COPIES_PER_BATCH - 1)
    return batches.withColumn("copy", F.explode(F.sequence("from", batch_end)))


def _assign_random_buckets(copies: DataFrame, seed: int, buckets: int) -> DataFrame:
    random_key = F.xxhash64(F.lit(seed), "print", "copy")
    return copies.withColumns(
        {"draw": random_key, "bucket": F.pmod(random_key, buckets).cast("int")}
    )


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its start offset as ``first``, using a two-level prefix sum."""

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    bucket_counts = (
        bucketed.groupBy("bucket").count().withColumn("pile", _bucket_group_id())
    )
    # This window has a single partition, but only one row per bucket group.
    groups = bucket_counts.groupBy("pile").agg(F.sum("count").alias("count"))
    groups = groups.select("pile", exclusive_prefix_sum("pile").alias("pile_begins"))
    local_offsets = bucket_counts.select(
        "pile", "bucket", exclusive_prefix_sum("bucket", "pile").alias("within_pile")
    )
    return local_offsets.join(groups, "pile").selectExpr(
        "bucket", "pile_begins + within_pile AS first"
    )


def _bucket_group_id() -> Column:
    return integer_divide(F.col("bucket"), BUCKETS_PER_PILE)


def _shuffle_bucket_groups(entries: DataFrame, seed: int, buckets: int) -> DataFrame:
    """Return each ``record`` with its global ``position``, which bucket grouping does not affect.

    A shuffle into millions of partitions would produce tiny blocks. Multiple bucket groups are
    therefore materialized first, in files of adjacent buckets, then read and shuffled separately.
    """
    if buckets <= BUCKETS_PER_PILE:
        return _shuffle_buckets(entries, seed, range(buckets))
    file_id = integer_divide(F.col("bucket"), BUCKETS_PER_PILE_FILE).cast("int")
    partitioned = entries.repartitionById(
        math.ceil(buckets / BUCKETS_PER_PILE_FILE), file_id
    )
    materialized = materialize_partitioned(
        partitioned.withColumn("pile", _bucket_group_id()), "pile"
    )
    shuffled_groups = []
    for group_id, first_bucket in enumerate(range(0, buckets, BUCKETS_PER_PILE)):
        bucket_range = range(
            first_bucket, min(first_bucket + BUCKETS_PER_PILE, buckets)
        )
        shuffled_groups.append(
            _shuffle_buckets(
                materialized.filter(F.col("pile") == group_id), seed, bucket_range
            )
        )
    return reduce(DataFrame.union, shuffled_groups)


def _shuffle_buckets(entries: DataFrame, seed: int, buckets: range) -> DataFrame:
    """Shuffle each bucket in a contiguous range, returning each ``record`` with its ``position``.

    Spark's ``shuffle`` is a Fisher-Yates shuffle whose generator is seeded with the seed plus the
    partition index. Each bucket gets its own partition and is sorted deterministically first, so a
    retried task assigns the same positions.
    """
    grouped = (
        entries.withColumn("task", F.col("bucket") - buckets.start)
        .repartitionById(len(buckets), "task")
        .groupBy("task")
        .agg(F.max("first").alias("first"), F.collect_list("record").alias("records"))
    )
    sorted_records = F.expr(
        "array_sort(records, (a, b) -> int(a.draw > b.draw) - int(a.draw < b.draw))"
    )
    shuffled = grouped.select(
        "first",
        F.shuffle(sorted_records, (seed << 32) + buckets.start).alias("records"),
    )
    exploded = shuffled.select(
        "first", F.posexplode("records").alias("place", "record")
    )
    return exploded.selectExpr("record", "first + place AS position")


def _position_to_shard_slot(
    position: Column, total: int, num_shards: int
) -> tuple[Column, Column]:
    """Map a global position to its shard and slot, splitting the rows into near-equal ranges."""
    shard = integer_divide(position * num_shards, total)
    return shard, position - integer_divide(shard * total + num_shards - 1, num_shards)
