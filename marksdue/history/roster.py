"""Roster history built from the monthly rosters, and point-in-time backlog attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import month_key
from marksdue.functions.values import lookup
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.changes import compute_backlog_movements
from marksdue.history.digests import (
    find_changed_periods,
    digests_by,
    get_stored_digests,
)
from marksdue.history.listings import distinct_listings, read_history
from marksdue.operators.filters import drop_null_keys, filter_in
from marksdue.operators.grouping import top_n_per_key
from marksdue.operators.joins import join_lookup
from marksdue.runtime import resolve_output_dir
from marksdue.schemas import ASSIGNMENT_COLUMNS, SESSION_KEY
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import Runs, periods, read_table, read_tables

# When a name has several rows in one month, the first in this sort order is kept.
DEDUP_ORDER_COLUMNS = [
    "teacher_area",
    "teacher_center",
    "teacher_position",
    "teacher_working_days",
]
_ATTRIBUTE_COLUMNS = [*ASSIGNMENT_COLUMNS, "teacher_working_days"]


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep one row per name and month, so that duplicate names cannot cause join fan-out."""
    valid_rows = drop_null_keys(roster, "roster_name").select(
        "roster_name", "roster_month", *_ATTRIBUTE_COLUMNS
    )
    return top_n_per_key(
        valid_rows, ["roster_name", "roster_month"], DEDUP_ORDER_COLUMNS
    )


def upsert_roster(target: StoredTable, roster: DataFrame) -> DataFrame:
    """Atomically upsert new or changed roster months and return the table.

    Each name retains its row for every month, and an upserted month replaces the stored data for
    that month. Months can therefore arrive in any order, and the result equals a full rebuild.
    Names missing from the latest month are kept with ``active`` set to false.
    """
    stored_digests = get_stored_digests(target)
    incoming_digests = digests_by(
        roster, "roster_month", ["roster_name", *_ATTRIBUTE_COLUMNS]
    )
    pending_months = find_changed_periods(incoming_digests, stored_digests)
    if pending_months or not target.exists():
        rows = deduplicate_roster(filter_in(roster, "roster_month", pending_months))
        if stored_digests:
            stored_rows = target.read().select("roster_name", F.inline("months"))
            rows = rows.unionByName(
                stored_rows.filter(~F.col("roster_month").isin(pending_months))
            )
        months_desc = F.sort_array(
            F.collect_list(F.struct("roster_month", *_ATTRIBUTE_COLUMNS)), asc=False
        )
        teachers = rows.groupBy("roster_name").agg(months_desc.alias("months"))
        latest = F.col("months")[0]
        teachers = teachers.select(
            "roster_name",
            F.array_min("months.roster_month").alias("first_month"),
            latest["roster_month"].alias("last_month"),
            *(latest[column].alias(column) for column in _ATTRIBUTE_COLUMNS),
            (
                latest["roster_month"]
                == max(stored_digests | incoming_digests, default="")
            ).alias("active"),
            "months",
        )
        target.replace(teachers, digests=stored_digests | incoming_digests)
    return target.read().drop("months")


def build_posting_periods(roster: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows: one per name and run of consecutive months with the same posting."""
    months = periods(roster, "roster_month")
    month_index = lookup(
        "roster_month", {month: i for i, month in enumerate(months)}, "int"
    )
    # Gaps and islands: per name and posting, month index minus row number is constant in a run.
    posting_window = Window.partitionBy("roster_name", *ASSIGNMENT_COLUMNS).orderBy(
        "roster_month"
    )
    versions = (
        deduplicate_roster(roster)
        .repartition("roster_name")
        .withColumn("run", month_index - F.row_number().over(posting_window))
        .groupBy("roster_name", *ASSIGNMENT_COLUMNS, "run")
        .agg(
            F.min("roster_month").alias("valid_from"),
            F.max("roster_month").alias("valid_to"),
        )
    )
    version_window = Window.partitionBy("roster_name").orderBy("valid_from")
    return versions.select(
        "roster_name",
        "valid_from",
        "valid_to",
        F.row_number().over(version_window).alias("version_no"),
        *ASSIGNMENT_COLUMNS,
        F.col("valid_to").isin(months[-1:]).alias("is_current"),
    )


def join_posting_as_of_class(sessions: DataFrame, roster: DataFrame) -> DataFrame:
    """Join each session to its teacher's latest roster row in or before the class month.

    Each roster row is valid until the teacher's next one, which reduces this as-of join to an
    equi-join on the name with a range condition and at most one match.
    """
    teacher_window = Window.partitionBy("teacher").orderBy("roster_month")
    postings = (
        deduplicate_roster(roster)
        .withColumnRenamed("roster_name", "teacher")
        .withColumn("next_month", F.lead("roster_month").over(teacher_window))
    )
    as_of_condition = F.expr(
        "roster_month <= class_month AND coalesce(class_month < next_month, true)"
    )
    sessions_with_month = sessions.withColumn("class_month", month_key("class_day"))
    return join_lookup(
        sessions_with_month, postings, ["teacher"], where=as_of_condition
    ).select(*SESSION_KEY, "roster_month", "teacher_center", "teacher_area")


def find_area_transfers(
    sessions: DataFrame, calendar: SnapshotCalendar, roster: DataFrame, runs: Runs
) -> DataFrame:
    """Count carried-over sessions whose teacher's area changed between consecutive runs."""
    areas = deduplicate_roster(runs.select_months(roster)).withColumnRenamed(
        "roster_name", "teacher"
    )

    def with_area(df: DataFrame, snapshot_col: str, output_col: str) -> DataFrame:
        join_keys = ["teacher", "roster_month"]
        area_lookup = areas.select(*join_keys, F.col("teacher_area").alias(output_col))
        return (
            runs.with_roster_month(df, snapshot_col)
            .join(area_lookup, join_keys, "left")
            .drop("roster_month")
        )

    return (
        compute_backlog_movements(sessions, calendar)
        .filter("carried > 0")
        .transform(with_area, "previous_date", "from_area")
        .transform(with_area, "snapshot_date", "to_area")
        .filter("from_area IS DISTINCT FROM to_area")
        .groupBy("snapshot_date", "from_area", "to_area")
        .agg(F.sum("carried").alias("sessions"), F.count("*").alias("teachers"))
    )


@job
def roster_current_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the rosters into the table of all current and former teachers, and return it."""
    target = StoredTable(spark, resolve_output_dir(spark, out, "current-roster"))
    return upsert_roster(target, read_table(spark, data_dir, "roster"))


@job
def roster_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return each teacher's positions, centers and areas with their validity periods."""
    history = StoredTable(spark, resolve_output_dir(spark, out, "roster-history"))
    history.replace(build_posting_periods(read_table(spark, data_dir, "roster")))
    return history.read()


@job
def backlog_by_roster_at_class_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each session to its teacher's center and area at the time of the class."""
    exports, aliases, roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster"
    )
    return join_posting_as_of_class(distinct_listings(exports, aliases), roster)


@job
def backlog_area_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog that moved between areas solely because of roster changes."""
    roster = read_table(spark, data_dir, "roster")
    runs = Runs.read(spark, data_dir)
    return find_area_transfers(*read_history(spark, data_dir), roster, runs)
