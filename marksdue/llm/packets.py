"""Shuffle large numbers of tiny records, such as one per word, as compressed packets.

As individual Spark rows, these records would be dominated by per-row overhead. A packet holds all
the records that one batch of a task sends to one address (the shuffle key).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.llm.arrays import release_memory, mark_run_starts

PACKET_SCHEMA = "address bigint, size bigint, packet binary"
# Maximum number of addresses per batch, which keeps packets from becoming too small.
FAN_OUT = 1024


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of one ``schema`` into ``groups`` groups that each fit in a task.

    With more than ``FAN_OUT`` groups, each address covers a range of groups. Packets then pass
    through relay stages, each of which narrows the range by that factor at the cost of a shuffle.
    """

    schema: pa.Schema
    groups: int

    def send(self, columns: list, hashes: np.ndarray) -> pa.RecordBatch:
        """Assign records to groups by hash and pack them as ``PACKET_SCHEMA``. Runs in a task."""
        group_ids = pa.array(hashes % self.groups, pa.int32())
        records = pa.record_batch(columns, schema=self.schema).append_column(
            "group", group_ids
        )
        return _pack(records, self._first_range)

    def receive(
        self,
        packets: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        output_schema: str,
    ) -> DataFrame:
        """Shuffle each group's records to a single task and return the output of ``func``."""

        def process_group(group: pa.Table) -> pa.Table:
            result = pa.table(func(self._unpack(group).drop_columns("group")))
            release_memory()
            return result

        width = self._first_range
        while width > 1:
            packets = self._relay(packets, width)
            width = width // FAN_OUT
        return packets.groupBy("address").applyInArrow(process_group, output_schema)

    @property
    def _first_range(self) -> int:
        width = 1
        while width * FAN_OUT < self.groups:
            width *= FAN_OUT
        return width

    def _relay(self, packets: DataFrame, width: int) -> DataFrame:
        def repack(bucket: pa.Table) -> pa.Table:
            return pa.table(_pack(self._unpack(bucket), width // FAN_OUT))

        # Salt each range into as many buckets as it has groups, so a bucket also fits in a task.
        num_buckets = F.least(F.lit(width), self.groups - F.col("address") * width)
        salted = packets.withColumn("share", F.pmod(F.xxhash64("packet"), num_buckets))
        return salted.groupBy("address", "share").applyInArrow(repack, PACKET_SCHEMA)

    def _unpack(self, packets: pa.Table) -> pa.RecordBatch:
        # Sort the packets so that the result is deterministic across task retries.
        packets, schema = packets.sort_by("packet"), self.schema.append(
            pa.field("group", "int32")
        )
        messages = (
            pa.decompress(packet.as_buffer(), size, "zstd")
            for packet, size in zip(packets["packet"], packets["size"].to_numpy())
        )
        return pa.concat_batches(
            [pa.ipc.read_record_batch(message, schema) for message in messages]
        )


def _pack(records: pa.RecordBatch, width: int) -> pa.RecordBatch:
    addresses = records["group"].to_numpy().astype(np.int64) // width
    order = np.argsort(addresses, kind="stable")
    records, addresses = records.take(order), addresses[order]
    starts = np.flatnonzero(mark_run_starts(addresses))
    messages = [
        records[start:end].serialize()
        for start, end in zip(starts, [*starts[1:], None])
    ]
    packets = [pa.compress(message, "zstd", asbytes=True) for message in messages]
    return pa.record_batch(
        {
            "address": addresses[starts],
            "size": pa.array(map(len, messages), pa.int64()),
            "packet": pa.array(packets, pa.binary()),
        }
    )
