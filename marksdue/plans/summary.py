"""The area report's summary: open sessions per area, teacher and month of the trailing year."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marksdue.catalog import job
from marksdue.functions.dates import LOOKBACK_DAYS, month_end
from marksdue.operators.crosstab import ROW_KEY, Crosstab
from marksdue.operators.filters import drop_null_keys, filter_trailing_days
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import exclude_listed
from marksdue.plans.detail import read_detail
from marksdue.runtime import run_concurrently, resolve_output_dir
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import read_table

CELL_KEY = [*ROW_KEY, "month_end"]


def compute_summary_counts(
    detail: DataFrame,
    excluded_teachers: DataFrame | None,
    keys: Sequence[str] = CELL_KEY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count ``sessions`` by ``keys``, by default giving one row per non-empty crosstab cell.

    Excludes resigned teachers, teachers without an area, and classes that are undated or outside
    the lookback window. All of these remain in the detail. ``keys`` must include the teacher.
    """
    recent = filter_trailing_days(drop_null_keys(detail, "teacher_area"), lookback_days)
    counts = count_by(recent.withColumn("month_end", month_end("class_ts")), keys)
    return exclude_listed(counts, "teacher", excluded_teachers)


def get_crosstab_table(spark: SparkSession, out: str, snapshot: date) -> StoredTable:
    """Return a snapshot's crosstab table in ``out``. Schemas differ, so each is stored separately."""
    return StoredTable(spark, f"{out}/{snapshot}")


def write_crosstabs(spark: SparkSession, crosstab: Crosstab, out: str) -> None:
    """Write each snapshot's crosstab, overwriting any existing one."""

    def write_snapshot(snapshot: date) -> None:
        get_crosstab_table(spark, out, snapshot).replace(crosstab.wide(snapshot))

    run_concurrently(
        spark, [partial(write_snapshot, snapshot) for snapshot in crosstab.months]
    )


def read_summary_counts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Read the inputs from ``data_dir`` and compute the summary counts for all runs."""
    excluded_teachers = read_table(spark, data_dir, "excluded_teachers")
    return compute_summary_counts(read_detail(spark, data_dir), excluded_teachers, keys)


@job
def monthly_backlog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each run's summary as a crosstab, and return its cells."""
    crosstab = Crosstab(read_summary_counts(spark, data_dir))
    write_crosstabs(spark, crosstab, resolve_output_dir(spark, out, "summaries"))
    return crosstab.cells()
