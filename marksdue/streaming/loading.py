"""Streaming jobs for ingesting export files and detecting late-arriving rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.operators.columns import union_by_name
from marksdue.quality.headers import require_headers
from marksdue.runtime import collect_small, materialize
from marksdue.schemas import EXPORT_FILE_KEY, FOLDER_KEY, RAW_SESSION_KEY
from marksdue.sinks.tables import StoredTable
from marksdue.sources.csv_exports import parse_csv_exports
from marksdue.sources.folders import read_csv_folders
from marksdue.sources.streams import Arrivals, stream_table
from marksdue.streaming.job import StreamJob, empty_batch, is_batch_committed


def ingest_files(
    stream_job: StreamJob, files: Arrivals, header_gate: bool = False
) -> DataFrame:
    """Append each CSV export's rows exactly once to a date-partitioned table and return the table.

    With ``header_gate``, a file missing a required header fails the job before its batch is
    written. No other headers are checked, as the rest of its folder may not have arrived yet.
    """

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        files_df = files.rows(batch_df)
        return parse_csv_exports(
            require_headers(files_df, whole=False) if header_gate else files_df
        )

    return stream_job.append_batches(
        files.stream, parse_batch, split_by="snapshot_date"
    )


def compute_folder_totals(lines_df: DataFrame) -> DataFrame:
    """Count the ingested files, rows, students and raw sessions per site and snapshot."""
    return lines_df.groupBy(*FOLDER_KEY).agg(
        F.count_if(F.col("line_no") == 1).alias("files"),
        F.count("*").alias("export_rows"),
        F.count_distinct("code").alias("students"),
        F.count_distinct(F.struct(RAW_SESSION_KEY)).alias("raw_sessions"),
    )


class LateRowHandler:
    """Writes rows ingested after the start of a newer snapshot to a separate late-rows table.

    Batches must arrive in ascending ``src_order``. Lateness depends only on each snapshot's start
    offset, so batches are never sorted and those offsets are the only state kept between them.
    """

    def __init__(self, stream_job: StreamJob):
        self._stream = stream_job
        self._sizes = StoredTable(stream_job.spark, stream_job.result_path)
        self.late = StoredTable(stream_job.spark, f"{stream_job.folder}/late")

    def follow(self, exports: Arrivals) -> DataFrame:
        """Process the stream and return cumulative on-time and late row counts per file."""
        self._stream.for_each_batch(
            "result",
            exports.stream,
            lambda df, batch_id: self._take(exports.rows(df), batch_id),
        )
        if not self._sizes.exists():
            empty_df = exports.rows(empty_batch(exports.stream))
            return _compute_lateness_stats(_count_rows_per_file(empty_df), empty_df, {})
        return _compute_lateness_stats(
            self._sizes.read(), self.late.read(), self._starts()
        )

    def _starts(self) -> dict[date, int]:
        return {
            date.fromisoformat(day): offset
            for day, offset in self._sizes.notes().get("starts", [])
        }

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._sizes, batch_id):
            return
        counts_df = materialize(_count_rows_per_file(batch_df))
        first_rows_df = counts_df.groupBy("snapshot_date").min("first_row")
        start_offsets = (
            dict(collect_small(first_rows_df, "snapshot dates")) | self._starts()
        )
        if not is_batch_committed(self.late, batch_id):
            self.late.append(
                batch_df.filter(_delay_days(start_offsets) > 0), batch=batch_id
            )
        # This write must come last: it commits the batch, so any retry will skip it.
        self._sizes.append(
            counts_df, batch=batch_id, starts=sorted(start_offsets.items())
        )


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy(*EXPORT_FILE_KEY).agg(
        F.count("*").alias("export_rows"), F.min("src_order").alias("first_row")
    )


def _delay_days(start_offsets: dict[date, int]) -> Column:
    """Return the days from a row's snapshot to the latest one started before it was ingested."""
    snapshot_date = F.col("snapshot_date")
    started_dates = [
        F.when(F.col("src_order") > offset, day)
        for day, offset in start_offsets.items()
    ]
    return F.datediff(
        F.greatest(snapshot_date, *started_dates) if started_dates else snapshot_date,
        snapshot_date,
    )


def _compute_lateness_stats(
    counts_df: DataFrame, late_df: DataFrame, start_offsets: dict[date, int]
) -> DataFrame:
    late_count = F.count("delay")
    return (
        union_by_name(
            counts_df,
            late_df.select(*EXPORT_FILE_KEY, _delay_days(start_offsets).alias("delay")),
        )
        .groupBy(*EXPORT_FILE_KEY)
        .agg(
            (F.sum("export_rows") - late_count).alias("on_time_rows"),
            late_count.alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )


@job
def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    every: int | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Ingest export files as they arrive and return the current totals per site and snapshot."""
    if folders is None:
        files = stream_table(spark, data_dir, "export_files")
    else:
        files = Arrivals(read_csv_folders(spark, folders, as_stream=True))
    stream_job = StreamJob(spark, out, "export-ingest", every)
    return compute_folder_totals(ingest_files(stream_job, files, header_gate))


@job
def stream_late_rows(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Detect files ingested too late for their report, so the report can be reissued."""
    # Files from one load may interleave in src_order, so process all available data as one batch.
    exports = stream_table(spark, data_dir, "raw_export", bytes_per_batch=None)
    return LateRowHandler(StreamJob(spark, out, "late-rows", every)).follow(exports)
