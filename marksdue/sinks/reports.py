"""A directory of published reports, one per snapshot.

    <root>/snapshot_date=2024-03-24/table=01_Summary/part-*.parquet
    <root>/snapshot_date=2024-03-24/table=02_All_Area/part-*.parquet
    <root>/snapshot_date=2024-03-24/_manifests/00000001.json

In ``xlsx`` format, a report contains ``report-00001.xlsx`` and so on instead of table directories.

Reports are staged in ``<root>/_unfinished`` and then renamed into place. Replaced reports are
archived in ``<root>/_replaced``, so a snapshot's directory contains only the current report.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError, NoInputError, ReportExistsError
from marksdue.filesystem import FileSystem
from marksdue.functions.values import lookup
from marksdue.runtime import run_concurrently, create_small_df
from marksdue.schemas import CSV_OPTIONS
from marksdue.sinks.bundle import PARTITION_COLUMNS, SUMMARY, ReportBundle
from marksdue.sinks.files import write_files
from marksdue.sinks.manifests import ManifestLog, new_version_id
from marksdue.sinks.workbooks import build_report_workbooks

# Reader and writer options for the formats that store each table as a dataset.
DATASET_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
WORKBOOK_FORMAT = "xlsx"
FORMATS = [*DATASET_OPTIONS, WORKBOOK_FORMAT]


class ReportFolder:
    """Writes and reads reports. A report is committed only once its manifest exists."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ConfigurationError(
                f"reports are written as {FORMATS}, not {file_format}"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def manifest(self, snapshot: date) -> dict | None:
        """Return the report's manifest (tables, order, row counts), or ``None`` if uncommitted."""
        return ManifestLog(self.spark, self._folder(snapshot)).latest()

    def finished(self, snapshots: Iterable[date]) -> dict[date, dict]:
        """Return the manifest of each snapshot that has a committed report."""
        existing_dirs = set(FileSystem(self.spark, self.root).names(self.root))
        manifests = {
            day: self.manifest(day)
            for day in snapshots
            if f"snapshot_date={day}" in existing_dirs
        }
        return {day: manifest for day, manifest in manifests.items() if manifest}

    def require_absent(self, snapshots: Iterable[date]) -> None:
        """Raise ``ReportExistsError`` if any of the snapshots has a committed report."""
        if conflicts := sorted(map(str, self.finished(snapshots))):
            raise ReportExistsError(
                f"{self.root} already holds the report of {', '.join(conflicts)}"
            )

    def contents(self, snapshots: Iterable[date]) -> DataFrame:
        """List the committed report tables for ``snapshots``, with positions and row counts."""
        return create_small_df(
            self.spark,
            [
                (day, table["position"], table["name"], table["rows"])
                for day, manifest in self.finished(snapshots).items()
                for table in manifest["tables"]
            ],
            "snapshot_date date, position int, table_name string, row_count bigint",
        )

    def read(self, snapshot: date, table: str) -> DataFrame:
        """Read one table of a committed report."""
        return self._reader().load(list(self._locate([snapshot], [table])))

    def read_across(
        self, snapshots: Iterable[date], tables: Collection[str]
    ) -> DataFrame:
        """Read detail tables across committed reports in one scan, with date and ``table_name``."""
        tables_by_path = self._locate(snapshots, tables)
        tables_by_partition = {
            path.rpartition("=")[2]: name for path, name in tables_by_path.items()
        }
        df = self._reader().load(list(tables_by_path), basePath=self.root)
        return df.withColumn("table_name", lookup("table", tables_by_partition)).drop(
            "edition", "table"
        )

    def workbooks(self, snapshots: Iterable[date]) -> DataFrame:
        """Read the committed report workbooks for ``snapshots``, one row per file."""
        manifests = self.finished(snapshots)
        if not manifests:
            schema = "snapshot_date date, file_name string, file_bytes binary"
            return create_small_df(self.spark, [], schema)
        report_dirs = list(self._locate(manifests, [SUMMARY]))
        files = self.spark.read.load(report_dirs, "binaryFile", basePath=self.root)
        file_name = F.substring_index("path", "/", -1).alias("file_name")
        return files.select(
            "snapshot_date", file_name, F.col("content").alias("file_bytes")
        )

    def publish(self, reports: ReportBundle, replace: bool = False) -> None:
        """Stage each report's tables (even empty buckets) and manifest, then move it into place.

        With ``replace``, an existing report is replaced in full, so no stale buckets remain.
        Otherwise, an existing report fails the job before anything is written. A snapshot
        directory that exists without a committed report also fails the job up front.
        """
        snapshots = list(reports.row_counts)
        filesystem = FileSystem(self.spark, self.root)
        if not replace:
            self.require_absent(snapshots)
        existing_reports = self.finished(snapshots)
        for snapshot_dir in (
            self._folder(day) for day in snapshots if day not in existing_reports
        ):
            if filesystem.exists(snapshot_dir):
                raise ConfigurationError(
                    f"{snapshot_dir} is in the way, and holds no finished report"
                )
        if not snapshots:
            return
        version_id = new_version_id()
        staging, archive = (
            ReportFolder(
                self.spark, f"{self.root}/{name}/{version_id}", self.file_format
            )
            for name in ("_unfinished", "_replaced")
        )
        staging._write(reports)
        for day in snapshots:
            if day in existing_reports:
                filesystem.rename(self._folder(day), archive._folder(day))
            filesystem.rename(staging._folder(day), self._folder(day))

    def _write(self, reports: ReportBundle) -> None:
        if self.file_format == WORKBOOK_FORMAT:
            self._write_workbooks(reports)
        else:
            self._write_datasets(reports)
        manifest_writes = [
            partial(self._finish, reports, day) for day in reports.row_counts
        ]
        run_concurrently(self.spark, manifest_writes)

    def _write_workbooks(self, reports: ReportBundle) -> None:
        path_template = "snapshot_date=%s/report-%05d.xlsx"
        relative_path = F.format_string(
            path_template, F.col("snapshot_date").cast("string"), "volume"
        )
        write_files(
            build_report_workbooks(reports).withColumn("place", relative_path),
            self.root,
        )

    def _write_datasets(self, reports: ReportBundle) -> None:
        # Create the parent directories first so concurrent writes do not race to create them.
        filesystem = FileSystem(self.spark, self.root)
        for day in reports.row_counts:
            filesystem.make_folder(self._folder(day))
        writes = [
            partial(write, reports) for write in (self._write_detail, self._write_empty)
        ]
        writes += [
            partial(self._write_summary, reports, day) for day in reports.row_counts
        ]
        run_concurrently(self.spark, writes)

    def _write_detail(self, reports: ReportBundle) -> None:
        """Write every snapshot's full table and buckets in one pass and without a shuffle.

        The detail is already range-partitioned, so a large bucket is written by many tasks.
        """
        partition_cols = ["snapshot_date", "table"]
        df = reports.fan_out(reports.detail).sortWithinPartitions(
            *partition_cols, reports.numbered_by
        )
        self._writer(df).save(self.root, mode="append", partitionBy=partition_cols)

    def _write_empty(self, reports: ReportBundle) -> None:
        """Write the first empty detail table (schema only) and copy it for the remaining ones."""
        paths = [
            self._path(reports, day, table)
            for day, counts in reports.row_counts.items()
            for table in reports.tables
            if table != SUMMARY and not counts[table]
        ]
        if paths:
            self._writer(reports.detail.drop(*PARTITION_COLUMNS).limit(0)).save(
                paths[0]
            )
            copy = FileSystem(self.spark, self.root).copy
            run_concurrently(
                self.spark, [partial(copy, paths[0], path) for path in paths[1:]]
            )

    def _write_summary(self, reports: ReportBundle, snapshot: date) -> None:
        self._writer(reports.summary(snapshot)).save(
            self._path(reports, snapshot, SUMMARY)
        )

    def _finish(self, reports: ReportBundle, snapshot: date) -> None:
        tables = [
            {
                "position": position,
                "name": table,
                "rows": reports.row_counts[snapshot][table],
                "path": self._place(reports, table),
            }
            for position, table in enumerate(reports.tables, 1)
        ]
        ManifestLog(self.spark, self._folder(snapshot)).add(
            {"snapshot_date": snapshot, "format": self.file_format, "tables": tables}
        )

    def _locate(
        self, snapshots: Iterable[date], tables: Collection[str]
    ) -> dict[str, str]:
        """Map each requested table's path to its name. Raise ``NoInputError`` if none is found."""
        tables_by_path = {}
        for day, manifest in self.finished(snapshots).items():
            if manifest["format"] != self.file_format:
                raise ConfigurationError(
                    f"the report of {day} was written as {manifest['format']}"
                )
            for table in manifest["tables"]:
                if table["name"] in tables:
                    tables_by_path[f"{self._folder(day)}/{table['path']}"] = table[
                        "name"
                    ]
        if not tables_by_path:
            raise NoInputError(
                f"{self.root} has no finished {list(tables)} for those snapshots"
            )
        return tables_by_path

    def _folder(self, snapshot: date) -> str:
        return f"{self.root}/snapshot_date={snapshot}"

    def _place(self, reports: ReportBundle, table: str) -> str:
        return (
            "."
            if self.file_format == WORKBOOK_FORMAT
            else f"table={reports.folder_name(table)}"
        )

    def _path(self, reports: ReportBundle, snapshot: date, table: str) -> str:
        return f"{self._folder(snapshot)}/{self._place(reports, table)}"

    def _reader(self) -> DataFrameReader:
        if self.file_format == WORKBOOK_FORMAT:
            raise ConfigurationError(
                "workbooks are read as whole files, not table by table"
            )
        # Spark also reads quoted empty CSV strings as null unless nullValue is set to a sentinel.
        options = {**DATASET_OPTIONS[self.file_format], "nullValue": "\0"}
        return self.spark.read.format(self.file_format).options(**options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **DATASET_OPTIONS[self.file_format]
        )
