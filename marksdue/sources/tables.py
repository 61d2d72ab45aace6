"""Read input tables, each stored as a file or dataset folder at ``<data_dir>/<name>.parquet``.

Tables maintained by ingestion jobs are stored at ``<data_dir>/<name>`` instead. Manually maintained
lookup tables may be ``<name>.csv`` or ``<name>.xlsx``, with a header row.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError, NoInputError
from marksdue.filesystem import FileSystem
from marksdue.functions.values import lookup
from marksdue.operators.filters import filter_equal, filter_in
from marksdue.operators.routing import Routes
from marksdue.runtime import collect_small, run_concurrently, create_small_df
from marksdue.schemas import CSV_OPTIONS, TABLE_SCHEMAS, get_schema_ddl, require_columns
from marksdue.sinks.tables import StoredTable
from marksdue.sources.sheets import read_lookup_sheet


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, failing fast if it does not exist or lacks a required column."""
    fs = FileSystem(spark, data_dir)
    column_types = TABLE_SCHEMAS[name]
    if fs.exists(path := table_path(data_dir, name)):
        return require_columns(spark.read.parquet(path), column_types, name)
    if (stored_table := StoredTable(spark, f"{data_dir}/{name}")).exists():
        return require_columns(stored_table.read(), column_types, name).select(
            *column_types
        )
    if fs.exists(path := table_path(data_dir, name, "csv")):
        raw_df = require_columns(
            spark.read.options(**CSV_OPTIONS).csv(path), column_types, name
        )
    elif fs.exists(path := table_path(data_dir, name, "xlsx")):
        raw_df = read_lookup_sheet(spark, path, list(column_types))
    else:
        raise NoInputError(f"{data_dir} has no table {name}")
    return raw_df.withColumns(
        {
            column: F.col(column).cast(data_type)
            for column, data_type in column_types.items()
        }
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student rows for all snapshots."""
    return read_table(spark, data_dir, "raw_export")


def read_area_routes(spark: SparkSession, data_dir: str) -> Routes:
    """Read the mapping from each area to its output table in the area report."""
    return Routes.from_table(read_table(spark, data_dir, "area_routes"), "area_label")


def read_branch_routes(spark: SparkSession, data_dir: str) -> Routes:
    """Read the mapping from each branch to its output table in the branch report."""
    return Routes.from_table(
        read_table(spark, data_dir, "branch_routes"), "branch_label"
    )


def periods(rows: DataFrame, name: str = "snapshot_date") -> list:
    """Return a table's distinct snapshot dates or roster months in ascending order."""
    return sorted(
        value for (value,) in collect_small(rows.select(name).distinct(), f"{name}s")
    )


def select_snapshot(exports_df: DataFrame, snapshot: date) -> DataFrame:
    """Filter exports to one snapshot date, raising ``NoInputError`` if no rows match."""
    snapshot_df = filter_equal(exports_df, "snapshot_date", snapshot)
    if snapshot_df.isEmpty():
        raise NoInputError(f"there are no export rows for {snapshot}")
    return snapshot_df


def select_roster_month(roster_df: DataFrame, month: str) -> DataFrame:
    """Filter the roster to one month (``yyyy-MM``), raising ``NoInputError`` if no rows match."""
    month_df = filter_equal(roster_df, "roster_month", month)
    if month_df.isEmpty():
        raise NoInputError(f"there is no roster for {month}")
    return month_df


@dataclass(frozen=True)
class Runs:
    """The area reports to build, as a mapping from snapshot date to roster month."""

    roster_months: Mapping[date, str]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Runs":
        """Read the runs configured in ``report_runs``."""
        runs_df = read_table(spark, data_dir, "report_runs").select(
            "snapshot_date", "roster_month"
        )
        rows = collect_small(runs_df, "report runs")
        runs = cls(dict(sorted(rows)))
        if len(runs.dates) < len(rows):
            raise ConfigurationError("report_runs lists a snapshot date more than once")
        return runs

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        data_dir: str,
        snapshot: date | None,
        roster_month: str | None,
    ) -> "Runs":
        """Return all configured runs, or one for ``snapshot`` with an optional month override."""
        if snapshot is None:
            if roster_month is not None:
                raise ConfigurationError(
                    "name the snapshot that the roster month applies to"
                )
            return cls.read(spark, data_dir)
        month = roster_month or cls.read(spark, data_dir).roster_months.get(snapshot)
        if month is None:
            raise NoInputError(
                f"report_runs has no run for {snapshot}; name its roster month"
            )
        return cls({snapshot: month})

    @property
    def dates(self) -> list[date]:
        """The snapshot dates in ascending order."""
        return sorted(self.roster_months)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the runs as a DataFrame with the ``report_runs`` schema."""
        return create_small_df(
            spark, self.roster_months.items(), get_schema_ddl("report_runs")
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the snapshot dates that have a run."""
        return filter_in(rows, "snapshot_date", self.dates)

    def select_months(self, roster_df: DataFrame) -> DataFrame:
        """Filter the roster to the months used by at least one run."""
        return filter_in(roster_df, "roster_month", set(self.roster_months.values()))

    def with_roster_month(
        self, rows: DataFrame, snapshot_column: str = "snapshot_date"
    ) -> DataFrame:
        """Add the ``roster_month`` for each row's snapshot date, or null if the date has no run."""
        return rows.withColumn(
            "roster_month", lookup(snapshot_column, self.roster_months)
        )
