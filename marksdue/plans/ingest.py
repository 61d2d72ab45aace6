"""Ingestion jobs that load delivered files, overwriting only the delivered date or month partitions.

Each job reads the files from their table in ``data_dir``, or from ``folders`` on disk if given.
A table loaded into ``<data_dir>/raw_export`` or ``<data_dir>/roster`` becomes the input of that
name for downstream jobs. With ``header_gate``, the job fails fast if export headers are missing.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marksdue.catalog import job
from marksdue.errors import NoInputError
from marksdue.operators.ordering import number_rows
from marksdue.plans.dates import with_iso_dates
from marksdue.quality.headers import require_headers
from marksdue.runtime import materialize, resolve_output_dir
from marksdue.schemas import TABLE_SCHEMAS
from marksdue.sinks.tables import StoredTable
from marksdue.sources.csv_exports import parse_csv_exports
from marksdue.sources.feeds import EXPORT_NAME, channel
from marksdue.sources.folders import EXPORT_PREFIX, is_export, read_delivered_files
from marksdue.sources.tables import periods, select_roster_month
from marksdue.sources.workbooks import (
    NAME_HEADER,
    parse_export_workbooks,
    parse_roster_workbooks,
)

log = logging.getLogger(__name__)


def get_delivered_dates(files: DataFrame) -> list[date]:
    """Return the snapshot dates that have an export, or raise ``NoInputError`` if none do."""
    dates = periods(files.filter(is_export()))
    if not dates:
        raise NoInputError(f"no file's name starts with {EXPORT_PREFIX!r}")
    return dates


def get_corrupt_workbooks_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table of unreadable workbooks and their errors from the last load into ``out``."""
    return StoredTable(spark, f"{out}/_damaged")


def record_corrupt_workbooks(corrupt_workbooks: DataFrame, out: str) -> None:
    """Overwrite the corrupt workbooks table in ``out`` and log a warning if it is not empty."""
    table = get_corrupt_workbooks_table(corrupt_workbooks.sparkSession, out)
    table.replace(corrupt_workbooks)
    if count := table.read().count():
        log.warning("damaged workbooks left out: %d; see %s", count, table.path)


def load_csv_exports(files: DataFrame, out: str) -> StoredTable:
    """Load CSV exports into the table at ``out``, overwriting only the delivered date partitions."""
    table = StoredTable(files.sparkSession, out, split_by="snapshot_date")
    table.replace_splits(parse_csv_exports(files), get_delivered_dates(files))
    return table


def load_export_workbooks(files: DataFrame, out: str) -> StoredTable:
    """Load workbooks like ``load_csv_exports``, recording the corrupt ones in ``_damaged``."""
    dates = get_delivered_dates(files)
    parsed = parse_export_workbooks(files)
    table = StoredTable(files.sparkSession, out, split_by="snapshot_date")
    record_corrupt_workbooks(parsed.damaged, out)
    table.replace_splits(parsed.rows, dates)
    return table


def load_roster_workbooks(
    files: DataFrame, out: str, month: str | None = None, name_header: str = NAME_HEADER
) -> StoredTable:
    """Load all roster months, or just ``month`` if given, overwriting only those partitions."""
    parsed = parse_roster_workbooks(files, name_header)
    rows = parsed.rows if month is None else select_roster_month(parsed.rows, month)
    table = StoredTable(files.sparkSession, out, split_by="roster_month")
    record_corrupt_workbooks(parsed.damaged, out)
    table.replace_splits(rows, periods(rows, "roster_month"))
    return table


def load_raw_export(
    parsed_rows: DataFrame,
    dates: Iterable[date],
    out: str,
    export_name: str = EXPORT_NAME,
) -> StoredTable:
    """Overwrite the ``raw_export`` partitions for ``dates`` with rows that include ``file_name``.

    ``src_order`` is assigned in file and line order and continues from the last load to stay unique.
    """
    table = StoredTable(parsed_rows.sparkSession, out, split_by="snapshot_date")
    offset = table.notes().get("rows_loaded", 0)
    numbered = number_rows(
        parsed_rows, ["file_id", "line_no"], "src_order", start=offset + 1, per=None
    )
    rows = numbered.withColumn("channel", channel(export_name)).select(
        *TABLE_SCHEMAS["raw_export"]
    )
    table.replace_splits(rows, dates, rows_loaded=offset + rows.count())
    return table


@job
def ingest_export_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    snapshot: date | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Load CSV exports of any layout into one table partitioned by snapshot date, and return it."""
    files = read_delivered_files(spark, data_dir, "export_files", folders, snapshot)
    if header_gate:
        require_headers(files)
    return load_csv_exports(files, resolve_output_dir(spark, out, "exports")).read()


@job
def ingest_export_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    snapshot: date | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Load export workbooks into one table partitioned by snapshot date, and return it."""
    files = read_delivered_files(spark, data_dir, "export_workbooks", folders, snapshot)
    if header_gate:
        require_headers(files)
    return load_export_workbooks(
        files, resolve_output_dir(spark, out, "exports")
    ).read()


@job
def ingest_roster_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    roster_folders: str | None = None,
    roster_month: str | None = None,
    name_header: str = NAME_HEADER,
) -> DataFrame:
    """Load the monthly roster sheets into one table partitioned by month, and return it."""
    files = read_delivered_files(spark, data_dir, "roster_workbooks", roster_folders)
    output_dir = resolve_output_dir(spark, out, "roster")
    return load_roster_workbooks(files, output_dir, roster_month, name_header).read()


@job
def raw_export_from_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    snapshot: date | None = None,
    export_name: str = EXPORT_NAME,
    date_format: str | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Load CSV exports into ``raw_export``, the input to most other jobs, and return it."""
    files = read_delivered_files(spark, data_dir, "export_files", folders, snapshot)
    if header_gate:
        require_headers(files)
    dates = get_delivered_dates(files)
    output_dir = resolve_output_dir(spark, out, "raw-export")
    # Sorting scans its input twice, so materialize it to parse the files only once.
    rows = materialize(parse_csv_exports(files, "file_name"))
    return load_raw_export(
        with_iso_dates(rows, date_format), dates, output_dir, export_name
    ).read()


@job
def raw_export_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folders: str | None = None,
    snapshot: date | None = None,
    export_name: str = EXPORT_NAME,
    date_format: str | None = None,
    header_gate: bool = False,
) -> DataFrame:
    """Load export workbooks into ``raw_export``, recording the corrupt ones, and return it."""
    files = read_delivered_files(spark, data_dir, "export_workbooks", folders, snapshot)
    if header_gate:
        require_headers(files)
    dates = get_delivered_dates(files)
    output_dir = resolve_output_dir(spark, out, "raw-export")
    parsed = parse_export_workbooks(files, "file_name")
    record_corrupt_workbooks(parsed.damaged, output_dir)
    rows = with_iso_dates(parsed.rows, date_format)
    return load_raw_export(rows, dates, output_dir, export_name).read()
