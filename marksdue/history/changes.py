"""Session changes between consecutive export snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.sessions import session_identifier
from marksdue.functions.text import join_sorted_with_pipe
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.ledger import build_ledger_rows
from marksdue.history.listings import read_history, explode_session_snapshots
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import flag_listed
from marksdue.schemas import SESSION_KEY
from marksdue.sources.tables import read_table

OVERDUE_AFTER_DAYS = 30
MIN_STREAK_LENGTH = 3


def compute_backlog_movements(
    sessions: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Count opened, cleared and carried-over sessions per teacher and snapshot after the first."""
    # A session only affects the snapshots that contain it and the one following each of them.
    affected_dates = F.array_union(
        "seen", F.transform("seen", lambda day: calendar.after(day))
    )
    in_current = F.array_contains("seen", F.col("snapshot_date"))
    in_previous = F.array_contains("seen", F.col("previous_date"))
    return (
        sessions.withColumn("snapshot_date", F.explode(affected_dates))
        .withColumn("previous_date", calendar.before("snapshot_date"))
        .filter(F.col("previous_date").isNotNull())
        .groupBy("snapshot_date", "teacher", "previous_date")
        .agg(
            F.count_if(in_current & ~in_previous).alias("opened"),
            F.count_if(in_previous & ~in_current).alias("cleared"),
            F.count_if(in_current & in_previous).alias("carried"),
        )
    )


def find_reopened_sessions(
    sessions: DataFrame, calendar: SnapshotCalendar, excluded_sessions: DataFrame
) -> DataFrame:
    """Return one row for each time a session dropped out of the exports and later reappeared."""
    gap_length = calendar.position("returned_on") - calendar.position("last_before") - 1
    gaps = (
        sessions.select("*", F.posexplode_outer("seen").alias("at", "returned_on"))
        .select(
            *SESSION_KEY,
            "returned_on",
            F.get("seen", F.col("at") - 1).alias("last_before"),
        )
        .withColumn("missed_snapshots", gap_length.cast("bigint"))
        .filter("missed_snapshots > 0")
        .withColumn("session_id", session_identifier("class_day"))
    )
    return flag_listed(gaps, "session_id", excluded_sessions, "already_excluded")


def find_late_listings(sessions: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Return sessions missing from snapshots taken between the class day and ``first_seen``."""
    missed_dates = F.filter(
        calendar.array,
        lambda day: (day > F.col("class_day")) & (day < F.col("first_seen")),
    )
    return (
        build_ledger_rows(sessions, calendar)
        .filter(calendar.before("first_seen") > F.col("class_day"))
        .select(
            *SESSION_KEY,
            "first_seen",
            F.array_min(missed_dates).alias("first_missed"),
            F.size(missed_dates).cast("bigint").alias("missed_snapshots"),
            F.datediff("first_seen", "class_day").alias("days_late"),
        )
    )


def find_overdue_streaks(
    sessions: DataFrame,
    calendar: SnapshotCalendar,
    overdue_after_days: int = OVERDUE_AFTER_DAYS,
    min_streak_length: int = MIN_STREAK_LENGTH,
) -> DataFrame:
    """Find streaks of consecutive snapshots in which a teacher had at least one overdue session."""
    age_days = F.datediff("snapshot_date", "class_day")
    overdue = explode_session_snapshots(sessions).filter(age_days > overdue_after_days)
    teacher_window = Window.partitionBy("teacher").orderBy("snapshot_date")
    # Gaps and islands: calendar position minus row number is constant within a streak.
    streak_id = calendar.position("snapshot_date") - F.row_number().over(teacher_window)
    return (
        count_by(overdue, ["teacher", "snapshot_date"])
        .withColumn("streak", streak_id)
        .groupBy("teacher", "streak")
        .agg(
            F.min("snapshot_date").alias("streak_start"),
            F.max("snapshot_date").alias("streak_end"),
            F.count("*").alias("snapshots"),
            F.max("sessions").alias("peak_overdue"),
        )
        .filter(F.col("snapshots") >= min_streak_length)
        .withColumn("ongoing", F.col("streak_end") == calendar.last)
        .drop("streak")
    )


def find_double_bookings(sessions: DataFrame) -> DataFrame:
    """Find time slots in which a teacher has sessions of more than one class type."""
    slots = sessions.groupBy("teacher", "class_day", "start_time").agg(
        F.count("*").alias("sessions"),
        join_sorted_with_pipe(F.collect_list("class_type")).alias("class_types"),
        F.sort_array(F.flatten(F.collect_list("seen"))).alias("seen"),
    )
    duplicate_dates = F.filter("seen", lambda day, i: day == F.get("seen", i + 1))
    double_booked = slots.filter("sessions > 1")
    return double_booked.withColumn("last_together", F.array_max(duplicate_dates)).drop(
        "seen"
    )


@job
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each teacher's opened, cleared and carried-over sessions between exports."""
    return compute_backlog_movements(*read_history(spark, data_dir))


@job
def reopened_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions that dropped out and reappeared, as candidates for the exclusion list."""
    return find_reopened_sessions(
        *read_history(spark, data_dir), read_table(spark, data_dir, "excluded_sessions")
    )


@job
def late_listed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving sessions, which caused earlier reports to understate the backlog."""
    return find_late_listings(*read_history(spark, data_dir))


@job
def teacher_overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teachers with sessions over 30 days old in three or more consecutive exports."""
    return find_overdue_streaks(*read_history(spark, data_dir))


@job
def teacher_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teachers booked for several class types at once, which inflates their backlog."""
    sessions, _ = read_history(spark, data_dir)
    return find_double_bookings(sessions)
