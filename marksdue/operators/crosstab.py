"""The summary crosstab, with one row per area and teacher and one column per month."""

from collections import Counter, defaultdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.functions.dates import format_month
from marksdue.functions.values import fill_default
from marksdue.runtime import collect_small, materialize_partitioned, create_small_df

ROW_KEY = ["snapshot_date", "teacher_area", "teacher"]
# A summary of up to this many rows is sorted in a single partition to avoid a shuffle.
ROWS_PER_TASK = 500_000


class MonthColumn(NamedTuple):
    """A month column of the crosstab."""

    end: date
    label: str


class Crosstab:
    """Monthly counts pivoted for all snapshots at once.

    Each snapshot has its own set of months, so a single ``pivot`` cannot serve them all. Instead,
    each row stores its counts in a map, from which columns are selected per snapshot. Rows are
    partitioned by snapshot, so each summary reads only its own partition.
    """

    def __init__(self, counts: DataFrame):
        """Build from ``counts`` of ``sessions`` per snapshot, area, teacher and ``month_end``."""
        by_month = F.map_from_entries(F.collect_list(F.struct("month_end", "sessions")))
        rows = counts.repartitionByRange(*ROW_KEY).groupBy(*ROW_KEY)
        self._lines = materialize_partitioned(
            rows.agg(by_month.alias("by_month")), "snapshot_date"
        )
        snapshot_months = (
            self._lines.select(
                "*", F.posexplode(F.map_keys("by_month")).alias("at", "month_end")
            ).groupBy("snapshot_date", "month_end")
            # Count each row only under its first month, so the counts sum to the row count.
            .agg(format_month("month_end"), F.count_if(F.col("at") == 0))
        )
        self.months: dict[date, list[MonthColumn]] = defaultdict(list)
        self.line_counts: Counter[date] = Counter()
        for snapshot, end, label, rows in sorted(
            collect_small(snapshot_months, "months"), reverse=True
        ):
            self.months[snapshot].append(MonthColumn(end, label))
            self.line_counts[snapshot] += rows

    def wide(self, snapshot: date) -> DataFrame:
        """Return one snapshot in wide format, sorted by area and teacher, latest month first."""
        df = self._lines.filter(F.col("snapshot_date") == snapshot)
        if self.line_counts[snapshot] <= ROWS_PER_TASK:
            df = df.coalesce(1).sortWithinPartitions(*ROW_KEY)
        else:
            df = df.orderBy(*ROW_KEY)
        columns = _month_columns(self.months.get(snapshot, []))
        return df.selectExpr(
            "teacher_area AS `Teacher Area`", "teacher AS Teacher", *columns
        )

    def stacked(self) -> DataFrame:
        """Return all snapshots in wide format, with the union of their month columns."""
        months = {month for months in self.months.values() for month in months}
        columns = _month_columns(sorted(months, reverse=True))
        return self._lines.selectExpr(*ROW_KEY, *columns).orderBy(*ROW_KEY)

    def cells(self) -> DataFrame:
        """Return all snapshots in long format, zero-filled; ``month_no`` is the column position."""
        months_df = create_small_df(
            self._lines.sparkSession,
            [
                (snapshot, *month, month_no)
                for snapshot, months in self.months.items()
                for month_no, month in enumerate(months, 1)
            ],
            "snapshot_date date, month_end date, month_label string, month_no int",
        )
        sessions = fill_default(F.try_element_at("by_month", "month_end"), 0)
        return self._lines.join(F.broadcast(months_df), "snapshot_date").select(
            *ROW_KEY, "month_end", "month_label", "month_no", sessions.alias("sessions")
        )


def _month_columns(months: list[MonthColumn]) -> list[str]:
    return [
        f"coalesce(try_element_at(by_month, DATE'{end}'), 0) AS `{label}`"
        for end, label in months
    ]
