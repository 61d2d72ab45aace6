"""Build, validate and publish the area report: a summary, the detail and one table per area."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.errors import NoInputError
from marksdue.functions.dates import LOOKBACK_DAYS
from marksdue.operators.columns import (
    rename_columns_with,
    with_export_date,
    title_spaced,
)
from marksdue.operators.crosstab import Crosstab
from marksdue.operators.filters import filter_equal, filter_in
from marksdue.operators.routing import Routes
from marksdue.plans.detail import (
    DETAIL_COLUMNS,
    CleaningRules,
    numbered_detail,
    unnumbered_detail,
)
from marksdue.plans.summary import compute_summary_counts
from marksdue.quality import gates
from marksdue.runtime import (
    collect_small,
    run_concurrently,
    resolve_output_dir,
    create_small_df,
)
from marksdue.sinks.bundle import PARTITION_COLUMNS, SUMMARY, ReportBundle
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.reports import WORKBOOK_FORMAT, ReportFolder
from marksdue.sources.tables import (
    Runs,
    periods,
    read_area_routes,
    read_exports,
    read_table,
)

log = logging.getLogger(__name__)

ALL_AREA = "All Area"
# Default run, used when none is specified.
CURRENT_SNAPSHOT = date(2024, 3, 24)
CURRENT_ROSTER_MONTH = "2024-02"


class RunStatus(StrEnum):
    """Outcome of a run, with failure reasons listed in order of precedence."""

    DAMAGED = "damaged"
    NO_EXPORT = "no_export"
    NO_ROSTER = "no_roster"
    BAD_DATE = "bad_date"
    UNMAPPED = "unmapped"
    UNROUTED = "unrouted"
    PUBLISHED = "published"


@dataclass(frozen=True)
class AreaRules:
    """Configuration and reference data for building an area report."""

    cleaning: CleaningRules
    routes: Routes
    excluded_teachers: DataFrame | None = None
    lookback_days: int = LOOKBACK_DAYS

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        lookback_days: int = LOOKBACK_DAYS,
        **given,
    ) -> "AreaRules":
        """Load the rules from the input tables, with ``given`` overriding the cleaning rules."""
        readers = [
            partial(CleaningRules.read, spark, data_dir, **given),
            partial(read_area_routes, spark, data_dir),
            partial(read_table, spark, data_dir, "excluded_teachers"),
        ]
        return cls(*run_concurrently(spark, readers), lookback_days)

    @property
    def runs(self) -> Runs:
        """The report runs to build."""
        return self.cleaning.runs

    def for_runs(self, runs: Runs) -> "AreaRules":
        """Return a copy of these rules for the given runs."""
        return replace(self, cleaning=replace(self.cleaning, runs=runs))


@dataclass
class CheckResults:
    """Validation failures and per-bucket row counts for one run."""

    faults: set[RunStatus] = field(default_factory=set)
    bucket_rows: Counter[str | None] = field(default_factory=Counter)

    @property
    def status(self) -> RunStatus:
        """The highest-precedence failure, or ``PUBLISHED`` if there is none."""
        return next(
            (status for status in RunStatus if status in self.faults),
            RunStatus.PUBLISHED,
        )


class AreaReports:
    """The reports for all runs, built and validated together but not yet written."""

    def __init__(
        self,
        exports: DataFrame,
        rules: AreaRules,
        damaged: Collection[date] = (),
        numbered: bool = True,
    ):
        """Build and validate the reports. ``damaged`` lists snapshots with a corrupt input file.

        Set ``numbered=False`` to skip row numbering if the reports will not be written.
        """
        self.rules = rules
        build_detail = numbered_detail if numbered else unnumbered_detail
        detail, roster_months = run_concurrently(
            exports.sparkSession,
            [
                partial(build_detail, exports, rules.cleaning),
                partial(
                    periods,
                    rules.runs.select_months(rules.cleaning.roster),
                    "roster_month",
                ),
            ],
        )
        self.detail = rules.routes.route(detail, "teacher_area")
        self.findings = {day: CheckResults() for day in rules.runs.dates}
        self._check_detail()
        self._check_inputs(exports, roster_months, damaged)

    def _check_detail(self) -> None:
        unmapped = F.col("teacher_area").isNull()
        counts = self.detail.groupBy(
            "snapshot_date", "bucket_name", "bad_date", unmapped
        ).count()
        for day, bucket, bad_date, is_unmapped, row_count in collect_small(
            counts, "report tables"
        ):
            results = self.findings[day]
            results.bucket_rows[bucket] += row_count
            if bad_date:
                results.faults.add(RunStatus.BAD_DATE)
            if bucket is None:
                results.faults.add(
                    RunStatus.UNMAPPED if is_unmapped else RunStatus.UNROUTED
                )

    def _check_inputs(
        self,
        exports: DataFrame,
        roster_months: Collection[str],
        damaged: Collection[date],
    ) -> None:
        # An export whose rows were all filtered out is valid, so check empty runs for input rows.
        empty_dates = {
            day for day, results in self.findings.items() if not results.bucket_rows
        }
        if empty_dates:
            empty_dates -= set(
                periods(filter_in(exports, "snapshot_date", empty_dates))
            )
        for day, results in self.findings.items():
            if day in damaged:
                results.faults.add(RunStatus.DAMAGED)
            if day in empty_dates:
                results.faults.add(RunStatus.NO_EXPORT)
            if self.rules.runs.roster_months[day] not in roster_months:
                results.faults.add(RunStatus.NO_ROSTER)

    @cached_property
    def crosstab(self) -> Crosstab:
        """The summary crosstab for all runs."""
        excluded = self.rules.excluded_teachers
        lookback_days = self.rules.lookback_days
        return Crosstab(
            compute_summary_counts(self.detail, excluded, lookback_days=lookback_days)
        )

    @property
    def passing(self) -> list[date]:
        """The snapshot dates whose runs passed validation."""
        return [day for day, results in self.findings.items() if not results.faults]

    def row_counts(self, snapshot: date) -> dict[str, int]:
        """Return the row count of each table in a run's report, whether or not it is published."""
        bucket_rows = self.findings[snapshot].bucket_rows
        return {
            SUMMARY: self.crosstab.line_counts[snapshot],
            ALL_AREA: bucket_rows.total(),
            **{bucket: bucket_rows[bucket] for bucket in self.rules.routes.buckets},
        }

    def with_published(self, df: DataFrame) -> DataFrame:
        """Add a ``published`` flag that is true where the row's snapshot passed validation."""
        return df.withColumn("published", F.col("snapshot_date").isin(self.passing))

    def require_passing(self, snapshot: date) -> None:
        """Raise an error for the run's highest-precedence validation failure, if any."""
        status = self.findings[snapshot].status
        snapshot_df = filter_equal(self.detail, "snapshot_date", snapshot)
        match status:
            case RunStatus.DAMAGED:
                raise NoInputError(f"a file of {snapshot} is damaged")
            case RunStatus.NO_EXPORT:
                raise NoInputError(f"there are no export rows for {snapshot}")
            case RunStatus.NO_ROSTER:
                month = self.rules.runs.roster_months[snapshot]
                raise NoInputError(f"there is no roster for {month}")
            case RunStatus.BAD_DATE:
                gates.require_parseable_dates(snapshot_df)
            case RunStatus.UNMAPPED:
                gates.require_mapped_teachers(snapshot_df)
            case RunStatus.UNROUTED:
                gates.require_rows_conserved(snapshot_df)

    def content(self) -> ReportBundle:
        """Bundle the report tables of the passing runs, with display headers."""
        detail = self.detail.drop("bad_date").withColumnRenamed("class_ts", "date")
        return ReportBundle(
            tables=[SUMMARY, ALL_AREA, *self.rules.routes.buckets],
            full_table=ALL_AREA,
            detail=rename_columns_with(
                with_export_date(detail), title_spaced, keep=PARTITION_COLUMNS
            ),
            numbered_by="Row No",
            summary=self.crosstab.wide,
            row_counts={day: self.row_counts(day) for day in self.passing},
        )

    def publish(self, folder: ReportFolder) -> None:
        """Write the reports that passed validation, and log why the others were skipped.

        Fails without writing anything if any passing run already has a report.
        """
        for day, results in self.findings.items():
            if results.faults:
                log.warning(
                    "the area report of %s is held back: %s", day, results.status
                )
        if self.passing:
            folder.publish(self.content())


def record_statuses(reports: AreaReports, folder: ReportFolder) -> None:
    """Append the status of each run to the run log in ``<folder>/_runs``."""
    get_run_log(folder).add(
        {str(day): results.status for day, results in reports.findings.items()}
    )


def get_run_log(folder: ReportFolder) -> ManifestLog:
    """Return the folder's run log: one entry per multi-run job, mapping snapshot date to status."""
    return ManifestLog(folder.spark, f"{folder.root}/_runs")


def publish_area_report(
    exports: DataFrame, rules: AreaRules, folder: ReportFolder, strict: bool = True
) -> AreaReports:
    """Build, validate and publish the runs in ``rules`` without overwriting existing reports.

    With ``strict``, a run that fails validation raises an error before anything is written.
    Otherwise that run is skipped.
    """
    folder.require_absent(rules.runs.dates)
    reports = AreaReports(exports, rules)
    if strict:
        for snapshot in rules.runs.dates:
            reports.require_passing(snapshot)
    reports.publish(folder)
    return reports


def backfill(exports: DataFrame, rules: AreaRules, folder: ReportFolder) -> DataFrame:
    """Publish every valid run that has no report yet; return each table's status and row count.

    Results for completed runs come from their manifests, so a restart reads only the remaining
    snapshots.
    """
    months = rules.runs.roster_months
    outcomes = {
        day: (
            RunStatus.PUBLISHED,
            {table["name"]: table["rows"] for table in manifest["tables"]},
        )
        for day, manifest in folder.finished(months).items()
    }
    if pending := {day: month for day, month in months.items() if day not in outcomes}:
        reports = AreaReports(exports, rules.for_runs(Runs(pending)))
        reports.publish(folder)
        record_statuses(reports, folder)
        for day, results in reports.findings.items():
            outcomes[day] = results.status, reports.row_counts(day)
    return create_small_df(
        folder.spark,
        [
            (day, table, months[day], status.value, row_count)
            for day, (status, row_counts) in sorted(outcomes.items())
            for table, row_count in row_counts.items()
        ],
        "snapshot_date date, table_name string, roster_month string, status string,"
        " row_count bigint",
    )


@job
def area_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    snapshot: date = CURRENT_SNAPSHOT,
    roster_month: str = CURRENT_ROSTER_MONTH,
    file_format: str = "parquet",
    strict: bool = False,
    date_format: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish one snapshot's area report if it passes validation; return its detail either way.

    With ``strict``, a validation failure raises an error instead.
    """
    runs = Runs({snapshot: roster_month})
    rules = AreaRules.read(
        spark, data_dir, lookback_days, runs=runs, date_format=date_format
    )
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "area-report"), file_format
    )
    reports = publish_area_report(read_exports(spark, data_dir), rules, folder, strict)
    detail = reports.with_published(with_export_date(reports.detail))
    return detail.select(*DETAIL_COLUMNS, "date_exported", "bucket_name", "published")


@job
def area_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Backfill area reports for all configured runs, skipping invalid or already published ones."""
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "area-reports"), file_format
    )
    return backfill(
        read_exports(spark, data_dir), AreaRules.read(spark, data_dir), folder
    )


@job
def area_report_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish every passing run's area report as workbooks, and return the files to distribute."""
    rules = AreaRules.read(spark, data_dir)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, out, "area-workbooks"), WORKBOOK_FORMAT
    )
    backfill(read_exports(spark, data_dir), rules, folder)
    return folder.workbooks(rules.runs.dates)
