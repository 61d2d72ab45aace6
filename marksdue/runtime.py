"""Job runtime helpers for checkpointing, small tables and concurrent Spark actions."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from marksdue.errors import ConfigurationError
from marksdue.filesystem import FileSystem

MAX_BROADCAST_BYTES = 128 * 2**20
# Fixed in-memory size of a field, excluding variable-length data and nested fields.
BYTES_PER_FIELD = 16
MAX_COLLECTED_ROWS = 1_000_000
MAX_CONCURRENT_STEPS = 8
# By default, Spark packs at most this many input files into one task.
MAX_OPEN_FILES = 32


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            FileSystem(spark, configured_dir).absolute(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="marksdue-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out: str | None, label: str) -> str:
    """Return ``out`` if given, otherwise a unique path under the shared directory."""
    return out or f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet partitioned by column ``name``, for partition pruning."""
    path = resolve_output_dir(rows.sparkSession, None, "staged")
    rows.write.parquet(path, partitionBy=name)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so the session's partitioned writes skip the sort.

    Each task keeps one file open per partition and buffers encoded pages instead of all its rows.
    At ``MAX_OPEN_FILES`` it falls back to sorting. An existing session limit takes precedence.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, int(previous_value) or MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows``, including nested values. Triggers one full scan."""
    field_sizes = [
        _estimate_field_bytes(rows[i], field.dataType)
        for i, field in enumerate(rows.schema)
    ]
    return rows.agg(F.sum(sum(field_sizes))).first()[0] or 0


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    zero = F.lit(0).cast("bigint")

    def sum_bytes(elements: Column, element_type: DataType) -> Column:
        return F.aggregate(
            elements, zero, lambda acc, x: acc + _estimate_field_bytes(x, element_type)
        )

    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_field_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = sum_bytes(value, kind.elementType)
        case MapType():
            keys = F.map_keys(value)
            values = F.map_values(value)
            payload_bytes = sum_bytes(keys, kind.keyType) + sum_bytes(
                values, kind.valueType
            )
        case _:
            payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + BYTES_PER_FIELD


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and hint a broadcast join if they fit, otherwise a sort-merge join."""
    rows = materialize(rows)
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    can_broadcast = (
        broadcast_enabled and estimate_size_in_bytes(rows) <= MAX_BROADCAST_BYTES
    )
    return rows.hint("broadcast" if can_broadcast else "merge")


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small table, such as dates or routes. Fail if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ConfigurationError(f"found more than {limit:,} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_for_parallelism(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *unique_key)
    )


def repartition_before_explode(rows: DataFrame) -> DataFrame:
    """Repartition before a row explosion, since Spark sizes partitions by the unexploded input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
