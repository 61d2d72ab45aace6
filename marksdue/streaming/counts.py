"""Streaming jobs that upsert running counts into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.history.listings import distinct_listings
from marksdue.operators.grouping import count_by
from marksdue.plans.detail import CleaningRules, detail_rows
from marksdue.plans.summary import CELL_KEY, compute_summary_counts
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.streams import Arrivals, stream_table
from marksdue.sources.tables import read_table
from marksdue.streaming.job import StreamJob

WINDOW_WEEKS = 4


def update_summary_counts(
    stream: StreamJob,
    exports: Arrivals,
    rules: CleaningRules,
    excluded_teachers: DataFrame | None,
) -> DataFrame:
    """Upsert and return the running counts for the non-empty cells of each run's summary."""

    def count_per_session(batch: DataFrame) -> DataFrame:
        # A raw session produces the same counts for the same cells in every batch containing any
        # of its students, so identical rows can safely be deduplicated.
        key = [*CELL_KEY, "raw_teacher", "class_type", "class_date", "start_time"]
        return compute_summary_counts(detail_rows(batch, rules), excluded_teachers, key)

    columns = ["src_order", "snapshot_date", *RAW_SESSION_KEY]
    sessions = stream.condense(exports, columns, count_per_session).dropDuplicates()
    cell_counts = sessions.groupBy(*CELL_KEY).agg(F.sum("sessions").alias("sessions"))
    return stream.upsert(cell_counts, CELL_KEY)


def update_window_counts(
    stream: StreamJob, exports: Arrivals, aliases: DataFrame
) -> DataFrame:
    """Upsert and return session counts per center in sliding windows that start every Monday.

    Windows are computed from class dates because Spark's ``window`` would shift with the time zone.
    """

    def get_sessions(batch: DataFrame) -> DataFrame:
        return distinct_listings(batch, aliases, "center_name")

    key = ["window_start", "center_name"]
    starts = [
        F.date_sub(F.trunc("class_day", "week"), 7 * weeks)
        for weeks in range(WINDOW_WEEKS)
    ]
    windowed = (
        stream.condense(exports, [*RAW_SESSION_KEY, "center_name"], get_sessions)
        .dropDuplicates()
        .withColumn("window_start", F.explode(F.array(starts)))
        .withColumn("window_end", F.date_add("window_start", 7 * WINDOW_WEEKS))
    )
    return stream.upsert(count_by(windowed, [*key, "window_end"]), key)


@job
def stream_monthly_backlog(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Incrementally update the teacher-by-month summary as export rows arrive."""
    return update_summary_counts(
        StreamJob(spark, out, "live-summary", every),
        stream_table(spark, data_dir, "raw_export"),
        CleaningRules.read(spark, data_dir),
        read_table(spark, data_dir, "excluded_teachers"),
    )


@job
def stream_class_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Count the sessions awaiting marks per center in sliding four-week windows."""
    return update_window_counts(
        StreamJob(spark, out, "class-windows", every),
        stream_table(spark, data_dir, "raw_export"),
        read_table(spark, data_dir, "teacher_aliases"),
    )
