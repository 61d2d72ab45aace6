"""Steps that read report sources and write to report sinks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marksdue.catalog import job
from marksdue.operators.columns import rename_columns_with, snake_case
from marksdue.plans.area import (
    CURRENT_ROSTER_MONTH,
    CURRENT_SNAPSHOT,
    area_report_backfill,
)
from marksdue.plans.branch import branch_report
from marksdue.runtime import resolve_output_dir
from marksdue.sinks.reports import ReportFolder
from marksdue.sources import tables
from marksdue.sources.csv_exports import parse_channel_files, parse_csv_exports
from marksdue.sources.folders import read_delivered_files


@job
def scan_snapshot(
    spark: SparkSession, data_dir: str, snapshot: date = CURRENT_SNAPSHOT
) -> DataFrame:
    """Read the export snapshot for a single area report."""
    return tables.select_snapshot(tables.read_exports(spark, data_dir), snapshot)


@job
def scan_roster_month(
    spark: SparkSession, data_dir: str, roster_month: str = CURRENT_ROSTER_MONTH
) -> DataFrame:
    """Read the monthly roster joined by a single area report."""
    return tables.select_roster_month(
        tables.read_table(spark, data_dir, "roster"), roster_month
    )


@job
def scan_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unversioned teacher dimension table joined by the branch report."""
    return tables.read_table(spark, data_dir, "branch_roster")


@job
def scan_skip_banner(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Parse the student rows below each CSV export's banner and header without ingesting them."""
    return parse_csv_exports(
        read_delivered_files(spark, data_dir, "export_files", folders)
    )


@job
def scan_channel_files(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Parse the branch report's offline and online feeds from each complete folder."""
    return parse_channel_files(
        read_delivered_files(spark, data_dir, "export_files", folders)
    )


@job
def sink_report_bundle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the area reports that pass validation and list the tables in their manifests."""
    folder = ReportFolder(spark, resolve_output_dir(spark, out, "area-reports"))
    return folder.contents(
        tables.periods(area_report_backfill(spark, data_dir, folder.root))
    )


@job
def sink_partitioned(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the branch reports and read back each branch's output."""
    folder = ReportFolder(spark, resolve_output_dir(spark, out, "branch-reports"))
    snapshots = tables.periods(branch_report(spark, data_dir, folder.root))
    buckets = tables.read_branch_routes(spark, data_dir).buckets
    return rename_columns_with(folder.read_across(snapshots, buckets), snake_case)
