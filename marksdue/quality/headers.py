"""Header validation. A renamed column would otherwise read as null and look like an empty backlog."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.errors import CheckFailedError, ConfigurationError
from marksdue.functions.text import join_sorted_with_pipe
from marksdue.operators.columns import union_by_name
from marksdue.quality.gates import MAX_REPORTED_VALUES
from marksdue.runtime import run_concurrently, materialize
from marksdue.schemas import EXPORT_HEADERS, FOLDER_KEY, RAW_SESSION_KEY
from marksdue.sources.csv_exports import parse_csv_headers
from marksdue.sources.folders import is_export, read_delivered_files
from marksdue.sources.tables import periods
from marksdue.sources.workbooks import parse_workbook_headers

# Required in every export. Other headers only need to appear in one export per folder.
REQUIRED_HEADERS = [EXPORT_HEADERS[name] for name in RAW_SESSION_KEY]
SOURCES = {"csv": "export_files", "workbook": "export_workbooks"}


def find_missing_headers(files: DataFrame) -> DataFrame:
    """Return each CSV file or workbook with its missing export headers in ``lacks``.

    An export is flagged ``faulty`` if a required header is missing. Corrupt, empty or headerless
    exports are missing every header. So are non-export files, but those are never flagged.
    """
    headers = (
        parse_csv_headers(files)
        if "file_text" in files.columns
        else parse_workbook_headers(files)
    )
    expected_headers = F.lit(list(EXPORT_HEADERS.values()))
    missing = F.coalesce(F.array_except(expected_headers, "header"), expected_headers)
    is_invalid = is_export() & F.arrays_overlap(missing, F.lit(REQUIRED_HEADERS))
    file_headers = files.select("file_id", *FOLDER_KEY, "file_name").join(
        headers, "file_id", "left"
    )
    return file_headers.select(
        *FOLDER_KEY, "file_name", missing.alias("lacks"), is_invalid.alias("faulty")
    )


def validate_folder_headers(file_results: DataFrame) -> DataFrame:
    """Aggregate ``find_missing_headers`` per folder, listing invalid files and headers no export has."""
    absent_headers = [
        F.when(F.every(F.array_contains("lacks", header)), header)
        for header in EXPORT_HEADERS.values()
    ]
    folders = file_results.groupBy(*FOLDER_KEY).agg(
        F.count_if(is_export()).alias("files"),
        join_sorted_with_pipe(F.array(absent_headers)).alias("absent_headers"),
        join_sorted_with_pipe(
            F.collect_set(F.when(F.col("faulty"), F.col("file_name")))
        ).alias("faulty_files"),
    )
    return folders.withColumn(
        "passed", F.expr("absent_headers = '' AND faulty_files = ''")
    )


def require_headers(files: DataFrame, whole: bool = True) -> DataFrame:
    """Return ``files`` if every folder passes; otherwise raise an error listing the missing headers.

    Pass ``whole=False`` for partial folders to check only each file's required headers.
    """
    file_results = materialize(find_missing_headers(files))
    missing_required = join_sorted_with_pipe(
        F.array_intersect("lacks", F.lit(REQUIRED_HEADERS))
    )
    violations = file_results.filter("faulty").select(
        *FOLDER_KEY, "file_name", missing_required
    )
    if whole:
        folders = validate_folder_headers(file_results).filter("absent_headers <> ''")
        violations = violations.union(
            folders.select(*FOLDER_KEY, F.lit("every export"), "absent_headers")
        )
    if reported := violations.orderBy("snapshot_date", "site_id", "file_name").take(
        MAX_REPORTED_VALUES
    ):
        messages = [
            f"{file_name} of {snapshot}, site {site}, lacks {headers.split('|')}"
            for site, snapshot, file_name, headers in reported
        ]
        if remaining := violations.count() - len(reported):
            messages.append(f"and {remaining:,} more")
        raise CheckFailedError("headers are missing: " + "; ".join(messages))
    return files


@job
def check_required_headers(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    folders: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Report each delivered folder's missing headers and whether its snapshot date can be loaded.

    Checks both sources by default. ``source`` is required when reading ``folders`` from disk.
    """
    if source not in SOURCES and (source or folders):
        raise ConfigurationError(f"name the source as one of {list(SOURCES)}")

    def check_source(name: str) -> DataFrame:
        files = read_delivered_files(spark, data_dir, SOURCES[name], folders, snapshot)
        results = materialize(validate_folder_headers(find_missing_headers(files)))
        date_failed = F.col("snapshot_date").isin(periods(results.filter("NOT passed")))
        return results.select(
            F.lit(name).alias("source"), "*", (~date_failed).alias("date_passed")
        )

    checks = [partial(check_source, name) for name in ([source] if source else SOURCES)]
    return union_by_name(*run_concurrently(spark, checks))
