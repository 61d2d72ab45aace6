"""The branch report: distinct sessions from the offline and online feeds, split by branch.

Counting differs from the area report. The deduplication key includes the level and, for online
sessions, the service type; staff appointments and rows without a teacher are kept; and unmatched
teachers are assigned to ``Other``.
"""

from collections import Counter, defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import fill_default
from marksdue.operators.columns import rename_columns, title_spaced
from marksdue.operators.filters import filter_equal, filter_in
from marksdue.operators.grouping import count_by, aggregate_with_local_combine
from marksdue.operators.joins import join_normalized_key, apply_per_distinct_key
from marksdue.operators.ordering import number_rows, sort_rows
from marksdue.operators.routing import Routes
from marksdue.runtime import collect_small, materialize, resolve_output_dir
from marksdue.schemas import (
    EXPORT_HEADERS,
    RAW_SESSION_KEY,
    TABLE_SCHEMAS,
    require_columns,
)
from marksdue.sinks.bundle import PARTITION_COLUMNS, SUMMARY, ReportBundle
from marksdue.sinks.reports import ReportFolder
from marksdue.sources.tables import read_branch_routes, read_tables, select_snapshot

# Display names for the full table, the branch of unmatched teachers, and the summary columns.
ALL_CENTER = "All Center"
DEFAULT_BRANCH = "Other"
SUMMARY_HEADERS = {"branch": "Branch", "sessions": "Count Session with Pending Res."}

# Columns and sort order of the detail table.
BRANCH_COLUMNS = [
    "teacher",
    "channel",
    "class_type",
    "class_date",
    "start_time",
    "level_unit",
    "service_type",
    "branch",
]
BRANCH_ORDER = [
    "teacher",
    "channel",
    "class_date",
    "start_time",
    "class_type",
    "level_unit",
    "service_type",
    "branch",
]


def select_feed_rows(exports: DataFrame) -> DataFrame:
    """Select the raw session columns from both feeds, nulling ``service_type`` for offline rows."""
    common_columns = ["snapshot_date", "channel", *RAW_SESSION_KEY, "level_unit"]
    require_columns(exports, [*common_columns, "service_type"], "the export")
    service_type = F.when(F.col("channel") == "online", F.col("service_type"))
    feeds = filter_in(exports, "channel", ["offline", "online"])
    return feeds.select(*common_columns, service_type.alias("service_type"))


def get_distinct_feed_sessions(exports: DataFrame) -> DataFrame:
    """Deduplicate the output of ``select_feed_rows``."""
    feed_rows = select_feed_rows(exports)
    return aggregate_with_local_combine(
        feed_rows, feed_rows.columns, lambda df: df.distinct()
    )


def attach_branches(sessions: DataFrame, branch_roster: DataFrame) -> DataFrame:
    """Join ``branch`` and any extra roster columns by teacher. Duplicate roster keys fan out."""
    require_columns(branch_roster, TABLE_SCHEMAS["branch_roster"], "the branch roster")
    joined = join_normalized_key(sessions, branch_roster, "teacher")
    return joined.withColumn("branch", fill_default("branch", DEFAULT_BRANCH))


def branch_rows(exports: DataFrame, branch_roster: DataFrame) -> DataFrame:
    """Return the unsorted detail: distinct sessions from both feeds with their branch."""
    attach = partial(attach_branches, branch_roster=branch_roster)
    return apply_per_distinct_key(
        get_distinct_feed_sessions(exports),
        ["teacher"],
        attach,
        select_feed_rows(exports),
    )


def build_branch_detail(
    exports: DataFrame, branch_roster: DataFrame, routes: Routes
) -> DataFrame:
    """Build the detail in report order. ``row_index`` is numbered per snapshot, not per bucket."""
    sessions = branch_rows(exports, branch_roster)
    extra_columns = [
        name
        for name in branch_roster.columns
        if name not in TABLE_SCHEMAS["branch_roster"]
    ]
    numbered = number_rows(
        sessions, [*BRANCH_ORDER, *extra_columns], "row_index", start=1
    )
    detail = numbered.select(
        "snapshot_date", "row_index", *BRANCH_COLUMNS, *extra_columns
    )
    return routes.route(detail, "branch")


def count_sessions_by_raw_teacher(
    exports: DataFrame, branch_roster: DataFrame
) -> DataFrame:
    """Count sessions per snapshot, ``raw_teacher`` and roster row, aggregating before the join."""
    counts = count_by(get_distinct_feed_sessions(exports), ["snapshot_date", "teacher"])
    teacher_counts = counts.withColumn("raw_teacher", F.col("teacher"))
    return attach_branches(
        teacher_counts, branch_roster.select(*TABLE_SCHEMAS["branch_roster"])
    )


def count_sessions_by_branch(exports: DataFrame, branch_roster: DataFrame) -> DataFrame:
    """Count detail rows per snapshot and branch label."""
    counts = count_sessions_by_raw_teacher(exports, branch_roster)
    return counts.groupBy("snapshot_date", "branch").agg(
        F.sum("sessions").alias("sessions")
    )


def publish_branch_reports(
    detail: DataFrame, routes: Routes, folder: ReportFolder
) -> DataFrame:
    """Write each snapshot's report, overwriting any existing one, and return the summaries."""
    branch_keys = ["snapshot_date", "branch"]
    summary = materialize(
        sort_rows(count_by(detail, [*branch_keys, "bucket_name"]), branch_keys)
    )

    def get_summary(snapshot: date) -> DataFrame:
        snapshot_df = filter_equal(summary, "snapshot_date", snapshot).select(
            *SUMMARY_HEADERS
        )
        return rename_columns(snapshot_df, SUMMARY_HEADERS)

    reports = ReportBundle(
        tables=[ALL_CENTER, *routes.buckets, SUMMARY],
        full_table=ALL_CENTER,
        detail=_with_report_headers(detail),
        numbered_by="Index",
        summary=get_summary,
        row_counts=_collect_row_counts(summary),
    )
    folder.publish(reports, replace=True)
    return summary


def _with_report_headers(detail: DataFrame) -> DataFrame:
    extra_columns = detail.drop(
        *PARTITION_COLUMNS, "row_index", *BRANCH_COLUMNS
    ).columns
    display_columns = [
        *RAW_SESSION_KEY,
        "level_unit",
        "branch",
        *extra_columns,
        "service_type",
    ]
    headers = {
        name: EXPORT_HEADERS.get(name, title_spaced(name)) for name in display_columns
    }
    headers["row_index"] = "Index"
    return rename_columns(detail.select(*PARTITION_COLUMNS, *headers), headers)


def _collect_row_counts(summary: DataFrame) -> dict[date, Counter]:
    buckets = summary.groupBy("snapshot_date", "bucket_name").agg(
        F.count("*"), F.sum("sessions")
    )
    counts = defaultdict(Counter)
    for day, bucket, branch_count, session_count in collect_small(
        buckets, "report tables"
    ):
        counts[day].update(
            {SUMMARY: branch_count, ALL_CENTER: session_count, bucket: session_count}
        )
    return counts


@job
def branch_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    snapshot: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish branch reports for all snapshots, or only ``snapshot``, and return the detail."""
    exports, branch_roster = read_tables(spark, data_dir, "raw_export", "branch_roster")
    if snapshot is not None:
        exports = select_snapshot(exports, snapshot)
    routes = read_branch_routes(spark, data_dir)
    detail = build_branch_detail(exports, branch_roster, routes)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "branch-reports"), file_format
    )
    publish_branch_reports(detail, routes, folder)
    return detail


@job
def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions per snapshot and branch label, numbering the rows in label order."""
    counts = count_sessions_by_branch(
        *read_tables(spark, data_dir, "raw_export", "branch_roster")
    )
    numbered = number_rows(counts, ["branch"], "line_no", start=1)
    return numbered.select("snapshot_date", "branch", "line_no", "sessions")
