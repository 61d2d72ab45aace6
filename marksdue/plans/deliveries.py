"""Build area and branch reports directly from delivered files, without a staging table.

Each job reads the files from their table in ``data_dir``, or from ``folders`` on disk if given.
With ``header_gate``, an export with a missing header fails the job before anything is written.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.operators.columns import union_by_name
from marksdue.operators.filters import filter_in
from marksdue.plans.area import AreaReports, AreaRules, record_statuses
from marksdue.plans.branch import (
    build_branch_detail,
    select_feed_rows,
    get_distinct_feed_sessions,
    publish_branch_reports,
)
from marksdue.plans.detail import DETAIL_COLUMNS, raw_sessions
from marksdue.plans.ingest import record_corrupt_workbooks
from marksdue.quality.headers import require_headers
from marksdue.runtime import run_concurrently, materialize, resolve_output_dir
from marksdue.sinks.reports import ReportFolder
from marksdue.sinks.tables import StoredTable
from marksdue.sources.csv_exports import parse_channel_files, parse_csv_exports
from marksdue.sources.feeds import (
    EXPORT_NAME,
    assign_channels,
    get_expected_files,
    find_incomplete_folders,
)
from marksdue.sources.folders import read_delivered_files
from marksdue.sources.tables import (
    Runs,
    periods,
    read_branch_routes,
    read_table,
    select_snapshot,
)
from marksdue.sources.workbooks import (
    NAME_HEADER,
    parse_export_workbooks,
    parse_roster_workbooks,
)


def get_skipped_folders_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table of skipped folders and missing files for ``out``'s last branch report."""
    return StoredTable(spark, f"{out}/_incomplete")


def with_src_order(df: DataFrame) -> DataFrame:
    """Add a ``src_order`` sort key that orders rows by file, then line.

    The key is a single decimal because Spark can compute a numeric ``min`` with hash aggregation,
    whereas a struct would force sort aggregation.
    """
    return df.withColumn(
        "src_order", F.col("file_id").cast("decimal(19,0)") * 2**32 + F.col("line_no")
    )


def _publish_areas(
    reports: AreaReports, folder: ReportFolder, snapshot: date | None
) -> None:
    """Publish the runs that pass validation. Raise if an explicitly given ``snapshot`` fails."""
    if snapshot is not None:
        reports.require_passing(snapshot)
    reports.publish(folder)
    record_statuses(reports, folder)


def _publish_branches(
    feeds: DataFrame, data_dir: str, folder: ReportFolder, snapshot: date | None
) -> DataFrame:
    """Publish a report for each snapshot in the feeds, or only ``snapshot``, which must exist."""
    sessions, routes, branch_roster = run_concurrently(
        folder.spark,
        [
            # The rows are read more than once, so materialize them to avoid reparsing the files.
            lambda: materialize(
                get_distinct_feed_sessions(materialize(select_feed_rows(feeds)))
            ),
            partial(read_branch_routes, folder.spark, data_dir),
            partial(read_table, folder.spark, data_dir, "branch_roster"),
        ],
    )
    if snapshot is not None:
        sessions = select_snapshot(sessions, snapshot)
    return publish_branch_reports(
        build_branch_detail(sessions, branch_roster, routes), routes, folder
    )


@job
def area_report_from_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    file_format: str = "parquet",
    snapshot: date | None = None,
    roster_month: str | None = None,
    date_format: str | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Publish area reports from CSV exports, and return the non-zero summary cells.

    Builds every configured run by default. If ``snapshot`` is given, builds only that run and
    raises an error if it fails validation.
    """
    runs = Runs.choose(spark, data_dir, snapshot, roster_month)
    files = runs.select(read_delivered_files(spark, data_dir, "export_files", folders))
    if header_gate:
        require_headers(files)
    exports = parse_csv_exports(files)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "area-reports"), file_format
    )
    sessions, rules = run_concurrently(
        spark,
        [
            # The input is read more than once, so materialize it to avoid reparsing the files.
            partial(materialize, raw_sessions(with_src_order(exports))),
            partial(
                AreaRules.read, spark, data_dir, runs=runs, date_format=date_format
            ),
        ],
    )
    reports = AreaReports(sessions, rules)
    _publish_areas(reports, folder, snapshot)
    return reports.with_published(
        reports.crosstab.cells().filter("sessions > 0").drop("month_no")
    )


@job
def area_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    roster_folders: str | None = None,
    file_format: str = "parquet",
    snapshot: date | None = None,
    roster_month: str | None = None,
    date_format: str | None = None,
    name_header: str = NAME_HEADER,
    header_gate: bool = False,
) -> DataFrame:
    """Publish area reports from export and roster workbooks, and return the detail.

    Builds every configured run by default. If ``snapshot`` is given, builds only that run and
    raises an error if it fails validation. A corrupt export blocks its run, since the report would
    understate the backlog. A corrupt roster only leaves its teachers without an area.
    """
    runs = Runs.choose(spark, data_dir, snapshot, roster_month)
    files = runs.select(
        read_delivered_files(spark, data_dir, "export_workbooks", folders)
    )
    if header_gate:
        require_headers(files)
    roster_files = read_delivered_files(
        spark, data_dir, "roster_workbooks", roster_folders
    )
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "area-reports"), file_format
    )
    parsers = [
        partial(parse_export_workbooks, files),
        partial(parse_roster_workbooks, roster_files, name_header),
    ]
    exports, rosters = run_concurrently(spark, parsers)
    record_corrupt_workbooks(
        union_by_name(exports.damaged, rosters.damaged), folder.root
    )
    rules = AreaRules.read(
        spark, data_dir, runs=runs, roster=rosters.rows, date_format=date_format
    )
    reports = AreaReports(
        with_src_order(exports.rows), rules, damaged=periods(exports.damaged)
    )
    _publish_areas(reports, folder, snapshot)
    detail = reports.detail.select("snapshot_date", *DETAIL_COLUMNS, "bucket_name")
    return reports.with_published(detail)


@job
def branch_report_from_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    file_format: str = "parquet",
    snapshot: date | None = None,
    export_name: str = EXPORT_NAME,
    header_gate: bool = False,
) -> DataFrame:
    """Publish branch reports from the four CSV files in each folder, and return their summaries."""
    files = read_delivered_files(spark, data_dir, "export_files", folders, snapshot)
    if header_gate:
        require_headers(files)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "branch-reports"), file_format
    )
    incomplete = find_incomplete_folders(files, get_expected_files("csv", export_name))
    get_skipped_folders_table(spark, folder.root).replace(incomplete)
    return _publish_branches(
        parse_channel_files(files, export_name), data_dir, folder, snapshot
    )


@job
def branch_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    file_format: str = "parquet",
    snapshot: date | None = None,
    export_name: str = EXPORT_NAME,
    extension: str = "xlsx",
    header_gate: bool = False,
) -> DataFrame:
    """Publish branch reports from the four workbooks in each folder, and return their summaries.

    A folder with a missing or corrupt workbook is skipped entirely and recorded as incomplete.
    """
    files = read_delivered_files(spark, data_dir, "export_workbooks", folders, snapshot)
    if header_gate:
        require_headers(files)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "branch-reports"), file_format
    )
    expected_files = get_expected_files(extension, export_name)
    parsed = parse_export_workbooks(
        filter_in(files, "file_name", expected_files), "file_name"
    )
    record_corrupt_workbooks(parsed.damaged, folder.root)
    skipped_folders = get_skipped_folders_table(spark, folder.root)
    skipped_folders.replace(
        find_incomplete_folders(files, expected_files, parsed.damaged)
    )
    feeds = assign_channels(parsed.rows, skipped_folders.read(), export_name)
    return _publish_branches(feeds, data_dir, folder, snapshot)
