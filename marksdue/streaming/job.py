"""Shared directory layout and exactly-once sinks for the streaming jobs.

No job sets a watermark, because a class can be exported more than a year after it took place.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import cycle

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marksdue.errors import MarksDueError
from marksdue.filesystem import FileSystem
from marksdue.runtime import resolve_output_dir, create_small_df
from marksdue.sinks.tables import StoredTable
from marksdue.sources.streams import Arrivals, create_file_stream_reader

BatchStep = Callable[[DataFrame], DataFrame]


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed to the table, e.g. on replay after a restart."""
    return table.notes().get("batch", -1) >= batch_id


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_small_df(stream.sparkSession, [], stream.schema.toDDL())


class StreamJob:
    """A streaming job that stores its output in ``result`` and step progress in ``checkpoints``.

    By default, each step processes all available data and then stops. Rerunning the job on the
    same directory, on a schedule or after a failure, resumes from the checkpoints. If ``every`` is
    set, the steps run concurrently and poll for new files at that interval (in seconds) until one
    of them is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str | None,
        label: str = "stream",
        every: int | None = None,
    ):
        self.spark = spark
        self.every = every
        self.folder = resolve_output_dir(spark, out, label)
        self.result_path = f"{self.folder}/result"
        self._waiting: dict[str, DataStreamWriter] = {}

    def condense(
        self, source: Arrivals, columns: Sequence[str], reducer: BatchStep
    ) -> DataFrame:
        """Pre-aggregate the ``columns`` of each micro-batch and stream the staged result.

        A stateful query can neither split a skewed join nor partially aggregate before it
        deduplicates. Grouping and joining therefore run here in batch mode, and only their small
        result reaches the state store. A replayed batch is staged twice, so the next step must
        drop duplicates.
        """
        source, staging_dir = source.select(columns), f"{self.folder}/condensed"

        def stage_batch(batch: DataFrame, _: int) -> None:
            reducer(source.rows(batch)).write.parquet(staging_dir, mode="append")

        self.for_each_batch("condense", source.stream, stage_batch)
        if not FileSystem(self.spark, staging_dir).exists(staging_dir):
            stage_batch(empty_batch(source.stream), 0)
        return create_file_stream_reader(
            self.spark, self.spark.read.parquet(staging_dir).schema
        ).parquet(staging_dir)

    def append(self, stream: DataFrame) -> DataFrame:
        """Append each row to the result exactly once, and return the result."""
        self._run(
            "result",
            stream.writeStream.format("parquet").option("path", self.result_path),
        )
        return self.spark.read.schema(stream.schema).parquet(self.result_path)

    def append_batches(
        self,
        stream: DataFrame,
        transform: BatchStep = lambda df: df,
        split_by: str | None = None,
    ) -> DataFrame:
        """Like ``append``, for rows that need a batch transform or come from a running aggregate."""
        table = StoredTable(self.spark, self.result_path, split_by)
        self._write_once(
            stream,
            table,
            lambda df, **metadata: table.append(transform(df), **metadata),
        )
        return table.read() if table.exists() else transform(empty_batch(stream))

    def upsert(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a running aggregate, partitioned by the first key, and return the result."""
        table = StoredTable(self.spark, self.result_path, split_by=keys[0])
        self._write_once(stream, table, partial(table.upsert, keys=keys))
        return table.read() if table.exists() else empty_batch(stream)

    def for_each_batch(
        self, step: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch of new or updated rows and its batch ID."""
        handler_errors = []

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                handler(batch, batch_id)
            except MarksDueError as error:
                handler_errors.append(error)
                raise

        try:
            self._run(
                step,
                stream.writeStream.outputMode("update").foreachBatch(process_batch),
            )
        except StreamingQueryException as query_error:
            # Spark propagates only the error message, but callers depend on the exception type.
            if handler_errors:
                raise handler_errors[0] from query_error
            raise

    def _write_once(
        self, stream: DataFrame, table: StoredTable, write: Callable
    ) -> None:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if is_batch_committed(table, batch_id):
                # The batch must still be evaluated for the state store to advance.
                batch.write.format("noop").save(mode="append")
            else:
                write(batch, batch=batch_id)

        self.for_each_batch("result", stream, write_batch)

    def _run(self, step: str, writer: DataStreamWriter) -> None:
        if self.every is None:
            self._run_together({step: writer.trigger(availableNow=True)})
            return
        self._waiting[step] = writer.trigger(processingTime=f"{self.every} seconds")
        if step == "result":
            self._run_together(self._waiting)

    def _run_together(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the queries concurrently until one terminates or fails, then stop them all."""
        with ExitStack() as stack:
            queries = []
            for step, writer in writers.items():
                queries.append(
                    writer.start(checkpointLocation=f"{self.folder}/checkpoints/{step}")
                )
                stack.callback(queries[-1].stop)
            for query in cycle(queries):
                if query.awaitTermination(timeout=1):
                    return
