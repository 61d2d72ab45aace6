"""Steps that match sessions against rosters, exclusion lists and routes."""

from pyspark.sql import DataFrame, SparkSession

from marksdue.catalog import job
from marksdue.operators.filters import filter_equal
from marksdue.operators.joins import exclude_listed
from marksdue.plans.branch import BRANCH_COLUMNS, branch_rows
from marksdue.plans.detail import (
    DETAIL_FIELDS,
    enrich_sessions,
    raw_sessions,
    read_detail,
    read_inputs,
)
from marksdue.sources.tables import (
    read_area_routes,
    read_branch_routes,
    read_table,
    read_tables,
)


@job
def join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's sessions to the roster, before applying exclusions."""
    exports, rules = read_inputs(spark, data_dir)
    return enrich_sessions(raw_sessions(exports), rules).select(
        "snapshot_date", *DETAIL_FIELDS
    )


@job
def join_normalized_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions from both feeds to the branch roster on the normalized teacher name."""
    exports, branch_roster = read_tables(spark, data_dir, "raw_export", "branch_roster")
    return branch_rows(exports, branch_roster).select("snapshot_date", *BRANCH_COLUMNS)


@job
def anti_join_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-excluded sessions with the session ID used as the anti-join key."""
    return read_detail(spark, data_dir).select(
        "snapshot_date", *DETAIL_FIELDS, "session_id"
    )


@job
def anti_join_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows, excluding teachers who have resigned."""
    excluded_teachers = read_table(spark, data_dir, "excluded_teachers")
    filtered = exclude_listed(
        read_detail(spark, data_dir), "teacher", excluded_teachers
    )
    return filtered.select("snapshot_date", *DETAIL_FIELDS)


@job
def route_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each detail row to its area report bucket, if any."""
    detail = read_detail(spark, data_dir).select("snapshot_date", *DETAIL_FIELDS)
    return read_area_routes(spark, data_dir).route(detail, "teacher_area")


@job
def route_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to its branch report bucket, if any."""
    return read_branch_routes(spark, data_dir).route(
        join_normalized_key(spark, data_dir), "branch"
    )


@job
def check_unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teachers who need an area in each roster month for its runs to pass validation."""
    unmapped = filter_equal(read_detail(spark, data_dir), "teacher_area", None)
    return unmapped.select("roster_month", "teacher").distinct()
