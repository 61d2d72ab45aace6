"""Steps that select, rename, filter or union, and so need no shuffle of their own."""

from pyspark.sql import DataFrame, SparkSession

from marksdue.catalog import job
from marksdue.operators import columns, filters
from marksdue.plans.branch import get_distinct_feed_sessions
from marksdue.plans.detail import DETAIL_FIELDS, read_detail, with_class_ts
from marksdue.schemas import (
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    RAW_SESSION_KEY,
    STAFF_APPOINTMENT,
)
from marksdue.sources.csv_exports import parse_csv_exports
from marksdue.sources.tables import (
    read_area_routes,
    read_exports,
    read_table,
    read_tables,
)

# Student-level export columns, whose values vary within a session.
STUDENT_COLUMNS = ["level_unit", "first_name", "last_name", "code", "service_type"]


@job
def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the student-level columns from the exports."""
    return columns.drop_columns(read_exports(spark, data_dir), STUDENT_COLUMNS)


@job
def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the export columns required by the area report."""
    required_columns = ["snapshot_date", *RAW_SESSION_KEY, "src_order"]
    return columns.select_columns(read_exports(spark, data_dir), required_columns)


@job
def restyle_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the roster columns to the title-case header style used in reports."""
    return columns.rename_columns_with(
        read_table(spark, data_dir, "roster"), columns.title_spaced
    )


@job
def label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the export columns to match the source file headers."""
    return columns.rename_columns(read_exports(spark, data_dir), EXPORT_HEADERS)


@job
def stamp_export_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed class timestamp and export date of each export row."""
    exports = columns.with_export_date(with_class_ts(read_exports(spark, data_dir)))
    return exports.select("src_order", "class_ts", "date_exported")


@job
def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop optional export columns that are entirely null."""
    return columns.drop_null_columns(
        read_exports(spark, data_dir), protected=RAW_SESSION_KEY
    )


@job
def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staff appointments out of the exports, keeping rows with a null class type."""
    return filters.filter_not_equal(
        read_exports(spark, data_dir), "class_type", STAFF_APPOINTMENT
    )


@job
def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export rows with a null teacher."""
    return filters.drop_null_keys(read_exports(spark, data_dir), "teacher")


@job
def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows in which every export column is blank."""
    return filters.drop_blank_rows(read_exports(spark, data_dir), EXPORT_COLUMNS)


@job
def filter_equal(spark: SparkSession, data_dir: str, area: str = "JKT 1") -> DataFrame:
    """Return the detail rows for one area across all runs."""
    return filters.filter_equal(
        _read_detail_fields(spark, data_dir), "teacher_area", area
    )


@job
def filter_in(spark: SparkSession, data_dir: str, bucket: str = "Online") -> DataFrame:
    """Return the detail rows for all areas routed to the given bucket."""
    routes = read_area_routes(spark, data_dir).bucket_of
    areas = [area for area in routes if routes[area] == bucket]
    return filters.filter_in(
        _read_detail_fields(spark, data_dir), "teacher_area", areas
    )


@job
def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows with a null area, which block their report from being published."""
    return filters.filter_equal(
        _read_detail_fields(spark, data_dir), "teacher_area", None
    )


@job
def filter_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows within the summary's lookback window."""
    return filters.filter_trailing_days(_read_detail_fields(spark, data_dir))


@job
def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ingested export rows with the rows parsed from the delivered CSV files."""
    exports, files = read_tables(spark, data_dir, "raw_export", "export_files")
    return columns.union_by_name(exports, parse_csv_exports(files))


@job
def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the offline sessions, which have no service type column, with the online sessions."""
    sessions = get_distinct_feed_sessions(read_exports(spark, data_dir))
    offline = filters.filter_equal(sessions, "channel", "offline").drop("service_type")
    return columns.union_by_name(
        offline, filters.filter_equal(sessions, "channel", "online")
    )


def _read_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_detail(spark, data_dir).select("snapshot_date", *DETAIL_FIELDS)
