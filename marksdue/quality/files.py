"""Completeness, duplicate and schema drift checks for delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.text import join_sorted_with_pipe
from marksdue.functions.values import prevent_inlining, fill_default, fingerprint
from marksdue.operators.columns import drop_null_columns, union_by_name
from marksdue.operators.filters import filter_equal
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import join_lookup
from marksdue.runtime import materialize
from marksdue.schemas import (
    EXPORT_COLUMNS,
    EXPORT_FILE_KEY,
    EXPORT_HEADERS,
    RAW_SESSION_KEY,
)
from marksdue.sources.csv_exports import align_headers, filter_student_records
from marksdue.sources.feeds import EXPORT_NAME, get_expected_files
from marksdue.sources.folders import is_export, read_delivered_files
from marksdue.sources.tables import read_exports, read_tables
from marksdue.sources.workbooks import parse_export_workbooks

# File extension of the school system's exports.
EXTENSION = "xls"


def audit_csv_files(files: DataFrame) -> DataFrame:
    """Return each file's parse status, data row count, and missing or extra headers."""
    expected_headers = F.lit(list(EXPORT_HEADERS.values()))
    data_rows = F.when(F.col("header").isNotNull(), F.size(filter_student_records()))
    findings = F.struct(
        data_rows.cast("bigint").alias("data_rows"),
        join_sorted_with_pipe(F.array_except(expected_headers, "header")).alias(
            "missing_headers"
        ),
        join_sorted_with_pipe(
            F.array_except(F.array_remove("header", ""), expected_headers)
        ).alias("extra_headers"),
    )
    status = (
        F.when(F.col("data_rows").isNull(), "no_header")
        .when(F.col("missing_headers") != "", "missing_columns")
        .when(F.col("data_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    exports = (
        align_headers(files.filter(is_export()))
        .withColumn("findings", prevent_inlining(findings))
        .select("file_id", "file_name", "findings.*")
        .withColumn("status", status)
    )
    ignored = files.filter(~is_export()).selectExpr(
        "file_id", "file_name", "'ignored' AS status"
    )
    return union_by_name(ignored, exports)


def audit_workbooks(files: DataFrame) -> DataFrame:
    """Return each workbook's parse status, data row count and, if corrupt, the failure reason."""
    parsed = parse_export_workbooks(files)
    status = (
        F.when(~is_export(), "ignored")
        .when(F.col("reason").isNotNull(), "damaged")
        .when(F.col("data_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    return (
        files.drop("file_bytes")
        .join(count_by(parsed.rows, ["file_id"], "data_rows"), "file_id", "left")
        .join(parsed.damaged.select("file_id", "reason"), "file_id", "left")
        .fillna(0, "data_rows")
        .withColumn("status", status)
    )


def fingerprint_files(exports: DataFrame) -> DataFrame:
    """Return each file's row count, lowest ``src_order`` (``first``) and checksum (``content``).

    The checksum is the sum of the row fingerprints, so it counts duplicate rows and ignores order.
    It is partially aggregated before the shuffle, so a file's rows are never gathered in one
    partition. The fingerprints are summed in 16-bit chunks to avoid overflow.
    """
    hashes = fingerprint(EXPORT_COLUMNS)
    sums = [
        f"sum(({hash_col} >> {shift}) & 65535)"
        for hash_col in hashes
        for shift in range(0, 64, 16)
    ]
    return (
        exports.withColumns(hashes)
        .groupBy(*EXPORT_FILE_KEY)
        .agg(
            F.count("*").alias("export_rows"),
            F.min("src_order").alias("first"),
            F.array(F.count("*"), *map(F.expr, sums)).alias("content"),
        )
    )


def audit_snapshot_files(
    exports: DataFrame, runs: DataFrame, expected_names: list[str]
) -> DataFrame:
    """Compare each snapshot's actual and expected files, and link duplicates to their originals."""
    actual = materialize(fingerprint_files(exports))
    content_keys = ["snapshot_date", "content"]
    originals = actual.groupBy(*content_keys).agg(
        F.min_by("file_name", "first").alias("original")
    )
    expected = (
        runs.select("snapshot_date")
        .union(actual.select("snapshot_date"))
        .distinct()
        .withColumn("file_name", F.explode(F.lit(expected_names)))
    )
    status = (
        F.when(F.col("export_rows").isNull(), "missing")
        .when(F.col("file_name").isin(expected_names), "ok")
        .otherwise("unexpected")
    )
    return (
        join_lookup(actual, originals, content_keys)
        .join(expected, EXPORT_FILE_KEY, "full")
        .select(
            *EXPORT_FILE_KEY,
            status.alias("status"),
            fill_default("export_rows", 0).alias("export_rows"),
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )


def audit_column_usage(exports: DataFrame) -> DataFrame:
    """Count nulls and non-nulls per file and column, marking non-empty and key columns ``kept``."""
    counts = exports.groupBy(*EXPORT_FILE_KEY).agg(
        F.count("*").alias("rows"),
        *[F.count(name).alias(name) for name in EXPORT_COLUMNS],
    )
    unpivoted = counts.unpivot(
        [*EXPORT_FILE_KEY, "rows"], EXPORT_COLUMNS, "column_name", "filled_rows"
    )
    return unpivoted.select(
        *EXPORT_FILE_KEY,
        "column_name",
        "filled_rows",
        (F.col("rows") - F.col("filled_rows")).alias("null_rows"),
        ((F.col("filled_rows") > 0) | F.col("column_name").isin(RAW_SESSION_KEY)).alias(
            "kept"
        ),
    )


def select_file_without_empty_columns(
    exports: DataFrame, snapshot: date, file_name: str
) -> DataFrame:
    """Return one file's rows in load order, with only the columns ``audit_column_usage`` keeps."""
    rows = filter_equal(
        filter_equal(exports, "snapshot_date", snapshot), "file_name", file_name
    )
    sorted_rows = rows.orderBy("src_order").select(*EXPORT_COLUMNS)
    return drop_null_columns(sorted_rows, protected=RAW_SESSION_KEY)


@job
def export_file_audit(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Report the parse status of every delivered CSV file."""
    return audit_csv_files(
        read_delivered_files(spark, data_dir, "export_files", folders)
    )


@job
def export_workbook_audit(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Report the parse status of every delivered workbook, so sites can be asked to resend."""
    return audit_workbooks(
        read_delivered_files(spark, data_dir, "export_workbooks", folders)
    )


@job
def check_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    extension: str = EXTENSION,
    export_name: str = EXPORT_NAME,
) -> DataFrame:
    """Check every snapshot for missing, unexpected and duplicate files."""
    exports, runs = read_tables(spark, data_dir, "raw_export", "report_runs")
    return audit_snapshot_files(
        exports, runs, get_expected_files(extension, export_name)
    )


@job
def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which all-null columns each file can drop. Session key columns are always kept."""
    return audit_column_usage(read_exports(spark, data_dir))
