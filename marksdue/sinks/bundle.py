"""Report contents, independent of the job that builds them and of the output format."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError
from marksdue.functions.values import lookup
from marksdue.operators.filters import filter_in

SUMMARY = "Summary"
# These columns determine where a detail row is written and are not displayed in the report.
PARTITION_COLUMNS = ["snapshot_date", "bucket_name"]


@dataclass(frozen=True)
class ReportBundle:
    """Report contents for one or more snapshots.

    ``tables`` lists a report's table names in order: ``SUMMARY``, ``full_table`` and the buckets.
    ``detail`` holds the ``PARTITION_COLUMNS`` and the display columns, including the row number
    ``numbered_by``. ``summary`` returns a snapshot's sorted summary. ``row_counts`` holds each
    table's row count per snapshot and determines which snapshots are written.
    """

    tables: Sequence[str]
    full_table: str
    detail: DataFrame
    numbered_by: str
    summary: Callable[[date], DataFrame]
    row_counts: Mapping[date, Mapping[str, int]]

    def __post_init__(self):
        if len(set(self.tables)) < len(self.tables):
            raise ConfigurationError(
                f"two tables of the report share a name: {self.tables}"
            )

    def folder_name(self, table: str) -> str:
        """Return a filesystem-safe directory name for ``table`` that sorts in report order."""
        return (
            f"{self.tables.index(table) + 1:02d}_{re.sub('[^A-Za-z0-9]+', '_', table)}"
        )

    def fan_out(self, detail: DataFrame) -> DataFrame:
        """Explode each output row into one for the full table and one for its bucket, if any.

        Replaces ``bucket_name`` with ``table``, which holds the target table's ``folder_name``.
        """
        bucket_dir = lookup(
            "bucket_name", {table: self.folder_name(table) for table in self.tables}
        )
        target_dirs = F.array(F.lit(self.folder_name(self.full_table)), bucket_dir)
        return (
            filter_in(detail, "snapshot_date", self.row_counts)
            .withColumn("table", F.explode(target_dirs))
            .filter(F.col("table").isNotNull())
            .drop("bucket_name")
        )
