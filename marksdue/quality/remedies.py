"""Suggested fixes for a run: the roster month to use, unparseable dates and resigned teachers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import extract_date
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.ledger import build_ledger_rows
from marksdue.history.listings import read_history, filter_trackable_rows
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import (
    flag_listed,
    join_lookup,
    prefilter_by_keys,
    with_clean_names,
)
from marksdue.plans.detail import filter_taught_sessions, with_class_ts
from marksdue.runtime import materialize
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.tables import periods, read_exports, read_table, read_tables

# A teacher who has neither taught nor entered marks for longer than this has probably resigned.
IDLE_DAYS = 42


def evaluate_roster_months(
    exports: DataFrame, aliases: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count the teachers who would have no area for each snapshot and roster month.

    ``best_fit`` flags the month with the fewest unmapped teachers, breaking ties by latest month.
    """
    teacher_keys = ["teacher", "snapshot_date"]
    raw_names = filter_taught_sessions(exports).select(*teacher_keys).distinct()
    teachers = materialize(
        with_clean_names(raw_names, aliases).select(*teacher_keys).distinct()
    )
    mapped_teachers = (
        roster.groupBy(F.col("roster_name").alias("teacher"), "roster_month")
        .agg(F.every(F.col("teacher_area").isNotNull()).alias("has_area"))
        .filter("has_area")
    )
    join_keys = ["snapshot_date", "roster_month"]
    months = F.lit(periods(roster, "roster_month")).cast("array<string>")
    fit_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("mapped"), F.desc("roster_month")
    )
    return (
        count_by(teachers, ["snapshot_date"], "teachers")
        .withColumn("roster_month", F.explode(months))
        .join(
            count_by(teachers.join(mapped_teachers, "teacher"), join_keys, "mapped"),
            join_keys,
            "left",
        )
        .fillna(0)
        .withColumn("best_fit", F.row_number().over(fit_window) == 1)
        .selectExpr(
            *join_keys, "teachers", "teachers - mapped AS unmapped_teachers", "best_fit"
        )
    )


def suggest_date_fixes(
    exports: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each raw session with an unparseable date, plus a ``suggested_day`` and its ``basis``.

    The basis is ``text`` if a date can be extracted from the raw string. Otherwise it is
    ``students``: each student who appears in that teacher's slot on exactly one valid date across
    all exports votes for that date, with ties broken by latest date. If ``exports`` is a subset,
    pass the full set as ``history``.
    """
    session_keys = ["snapshot_date", *RAW_SESSION_KEY]
    student_slot_keys = ["code", "teacher", "class_type", "start_time"]
    undated = materialize(
        with_class_ts(filter_taught_sessions(exports))
        .filter("class_date IS NOT NULL AND class_ts IS NULL")
        .select(*session_keys, "code")
        .distinct()
    )
    students = drop_null_keys(exports if history is None else history, "code")
    # Partial aggregation barely reduces the shuffle, so prefilter to the undated sessions' keys.
    known_days = (
        filter_trackable_rows(prefilter_by_keys(students, undated, student_slot_keys))
        .groupBy(*student_slot_keys)
        .agg(F.min("class_day").alias("day"), F.max("class_day").alias("last_day"))
        .filter("day = last_day")
    )
    extracted_date = extract_date(F.col("class_date"))
    basis = F.when(extracted_date.isNotNull(), "text").when(
        F.col("day").isNotNull(), "students"
    )
    return (
        join_lookup(undated, known_days, student_slot_keys)
        .groupBy(*session_keys, "day")
        .agg(F.count("day").alias("votes"))
        .groupBy(*session_keys)
        .agg(F.max_by("day", F.struct("votes", "day")).alias("day"))
        .select(
            *session_keys,
            F.coalesce(extracted_date, "day").alias("suggested_day"),
            basis.alias("basis")
        )
    )


def find_idle_teachers(
    ledger: DataFrame, calendar: SnapshotCalendar, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return teachers with open sessions who have not taught or cleared one within ``idle_days``."""
    last_active = F.greatest("last_class", "last_cleared")
    return (
        ledger.groupBy("teacher")
        .agg(
            F.count_if(F.col("cleared_on").isNull()).alias("open_sessions"),
            F.max("class_day").alias("last_class"),
            F.max("cleared_on").alias("last_cleared"),
        )
        .withColumn("idle_days", F.datediff(calendar.last, last_active))
        .filter((F.col("open_sessions") > 0) & (F.col("idle_days") > idle_days))
    )


@job
def roster_month_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a roster month for each snapshot, since the manually configured one may be stale."""
    return evaluate_roster_months(
        *read_tables(spark, data_dir, "raw_export", "teacher_aliases", "roster")
    )


@job
def class_date_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each session whose unparseable class date blocks a report."""
    return suggest_date_fixes(read_exports(spark, data_dir))


@job
def resigned_teacher_suggestions(
    spark: SparkSession, data_dir: str, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Suggest teachers who appear to have resigned as candidates for the exclusion list."""
    sessions, calendar = read_history(spark, data_dir)
    idle_teachers = find_idle_teachers(
        build_ledger_rows(sessions, calendar), calendar, idle_days
    )
    excluded_teachers = read_table(spark, data_dir, "excluded_teachers")
    return flag_listed(idle_teachers, "teacher", excluded_teachers, "already_excluded")
