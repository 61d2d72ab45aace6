"""Data quality checks, across all runs, for issues that would block or inflate an area report."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.errors import NoInputError
from marksdue.functions.text import join_sorted_with_pipe
from marksdue.functions.values import sum_if
from marksdue.history.listings import listings
from marksdue.operators.filters import drop_null_keys, filter_equal
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import flag_listed
from marksdue.plans.detail import CleaningRules, detail_rows, raw_sessions, read_inputs
from marksdue.quality import gates
from marksdue.schemas import ASSIGNMENT_COLUMNS, SESSION_KEY
from marksdue.sources.tables import Runs, read_area_routes, read_tables


def unmapped_teachers(detail: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the teachers in each snapshot who have sessions but no area, with the likely cause.

    ``blank_area``: in that month's roster with no area. ``other_month``: only in another month's
    roster. ``unknown``: not in any roster, so the teacher is new or needs an alias.
    """
    unmapped = count_by(
        filter_equal(detail, "teacher_area", None),
        ["snapshot_date", "teacher", "listed"],
    )
    reason = (
        F.when(F.col("listed"), "blank_area")
        .when(F.col("ever_listed"), "other_month")
        .otherwise("unknown")
    )
    roster_names = roster.selectExpr("roster_name AS teacher")
    flagged = flag_listed(unmapped, "teacher", roster_names, "ever_listed")
    return flagged.select(
        "snapshot_date", "teacher", reason.alias("reason"), "sessions"
    )


def row_conservation(routed: DataFrame, runs: Runs) -> DataFrame:
    """Reconcile routed and total detail row counts per run, splitting the difference by cause."""
    area_counts = count_by(routed, ["snapshot_date", "teacher_area", "bucket_name"])
    is_unrouted = F.col("teacher_area").isNotNull() & F.col("bucket_name").isNull()
    unrouted_labels = F.collect_list(F.when(is_unrouted, F.col("teacher_area")))
    return (
        runs.table(routed.sparkSession)
        .join(area_counts, "snapshot_date", "left")
        .fillna(0)
        .groupBy("snapshot_date")
        .agg(
            F.sum("sessions").alias("total_rows"),
            sum_if(F.col("bucket_name").isNotNull(), "sessions").alias("routed_rows"),
            sum_if(F.col("teacher_area").isNull(), "sessions").alias("null_area_rows"),
            sum_if(is_unrouted, "sessions").alias("unrouted_rows"),
            join_sorted_with_pipe(unrouted_labels).alias("unrouted_labels"),
        )
        .withColumn("passed", F.col("routed_rows") == F.col("total_rows"))
    )


def find_roster_duplicates(exports: DataFrame, rules: CleaningRules) -> DataFrame:
    """Names that stand more than once in a roster month, and the detail rows that this adds."""
    key_cols = ["roster_month", "roster_name"]
    duplicates = (
        count_by(
            drop_null_keys(rules.roster, "roster_name"),
            [*key_cols, *ASSIGNMENT_COLUMNS],
            "roster_rows",
        )
        .groupBy(*key_cols)
        .agg(F.sum("roster_rows").alias("roster_rows"), F.count("*").alias("variants"))
        .filter("roster_rows > 1")
    )
    # Count sessions against an empty roster so the check stays cheap however large the fan-out.
    sessions = detail_rows(exports, replace(rules, roster=rules.roster.limit(0)))
    session_counts = count_by(
        sessions.withColumnRenamed("teacher", "roster_name"), key_cols
    )
    return duplicates.join(session_counts, key_cols, "left").selectExpr(
        *duplicates.columns, "coalesce(sessions, 0) * (roster_rows - 1) AS extra_rows"
    )


def find_double_counted_sessions(exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find sessions duplicated within a snapshot under different teacher or date spellings."""
    return (
        listings(raw_sessions(exports), aliases)
        .groupBy("snapshot_date", *SESSION_KEY)
        .agg(
            F.count("*").alias("times_counted"),
            F.count_distinct("raw_teacher").alias("spellings"),
            F.min("src_order").alias("first_src_order"),
        )
        .filter("times_counted > 1")
    )


def _build_run_detail(
    exports: DataFrame, rules: CleaningRules, snapshot: date
) -> DataFrame:
    if snapshot not in rules.runs.roster_months:
        raise NoInputError(f"report_runs has no run for {snapshot}")
    return detail_rows(filter_equal(exports, "snapshot_date", snapshot), rules)


@job
def check_unmapped_teachers(
    spark: SparkSession, data_dir: str, gate: date | None = None
) -> DataFrame:
    """List the unmapped teachers that would block each run's report, with the cause.

    If ``gate`` is a snapshot date and that run has any, the job fails and reports their names.
    """
    exports, rules = read_inputs(spark, data_dir)
    if gate:
        gates.require_mapped_teachers(_build_run_detail(exports, rules, gate))
    return unmapped_teachers(detail_rows(exports, rules), rules.roster)


@job
def check_row_conservation(
    spark: SparkSession, data_dir: str, gate: date | None = None
) -> DataFrame:
    """Check that each run's bucket row counts add up to its detail row count.

    If ``gate`` is a snapshot date, the job fails when that run's counts do not reconcile.
    """
    exports, rules = read_inputs(spark, data_dir)
    routes = read_area_routes(spark, data_dir)
    if gate:
        run_detail = _build_run_detail(exports, rules, gate)
        gates.require_rows_conserved(routes.route(run_detail, "teacher_area"))
    return row_conservation(
        routes.route(detail_rows(exports, rules), "teacher_area"), rules.runs
    )


@job
def check_roster_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate roster names, which pass the quality gates but multiply report rows."""
    return find_roster_duplicates(*read_inputs(spark, data_dir))


@job
def check_double_counted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions that the area report double-counts because it deduplicates before cleaning."""
    return find_double_counted_sessions(
        *read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    )
