"""Dry-run suggested corrections on blocked runs, leaving inputs and published reports unchanged."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import lookup
from marksdue.identity.aliases import suggest_aliases
from marksdue.identity.names import find_unknown_names
from marksdue.operators.columns import union_by_name
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by, distinct_values
from marksdue.operators.joins import (
    join_lookup,
    join_roster,
    with_clean_names,
    exclude_listed,
)
from marksdue.plans.area import AreaReports, AreaRules, RunStatus
from marksdue.plans.detail import filter_taught_sessions, with_class_ts
from marksdue.quality.lists import suggest_area_fixes
from marksdue.quality.remedies import evaluate_roster_months, suggest_date_fixes
from marksdue.runtime import (
    broadcast_if_small,
    collect_small,
    run_concurrently,
    materialize,
    resolve_output_dir,
)
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sinks.reports import ReportFolder
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import Runs, periods, read_exports

_LOCATION_COLUMNS = ["teacher_area", "teacher_center"]


@dataclass(frozen=True)
class Corrections:
    """Suggested corrections: a roster month per run, plus date, area and name fixes."""

    runs: Runs
    dates: DataFrame
    areas: DataFrame
    names: DataFrame

    @classmethod
    def suggest(cls, exports: DataFrame, rules: AreaRules) -> "Corrections":
        """Derive each fix from the uncorrected tables. Names require exactly one suggestion."""
        runs = rules.runs
        aliases = rules.cleaning.aliases
        roster = rules.cleaning.roster

        def suggest_months() -> Runs:
            best_fits = evaluate_roster_months(
                runs.select(exports), aliases, roster
            ).filter("best_fit")
            best_months = collect_small(
                best_fits.select("snapshot_date", "roster_month"), "runs"
            )
            return Runs({**runs.roster_months, **dict(best_months)})

        def suggest_dates() -> DataFrame:
            fixes = drop_null_keys(
                suggest_date_fixes(runs.select(exports), exports), "suggested_day"
            )
            return broadcast_if_small(fixes.drop("basis"))

        def suggest_areas() -> DataFrame:
            fixes = drop_null_keys(
                suggest_area_fixes(roster, rules.routes), "suggested_area"
            )
            return broadcast_if_small(fixes.drop("roster_rows", "basis"))

        def suggest_names() -> DataFrame:
            roster_names = materialize(distinct_values(roster, "roster_name"))
            candidates = suggest_aliases(
                materialize(find_unknown_names(exports, aliases, roster_names)),
                roster_names,
            )
            unique_match = F.when(F.count("*") == 1, F.min("roster_name")).alias(
                "suggested_name"
            )
            return materialize(candidates.groupBy("teacher").agg(unique_match).dropna())

        return cls(
            *run_concurrently(
                exports.sparkSession,
                [suggest_months, suggest_dates, suggest_areas, suggest_names],
            )
        )

    def rerun(
        self, exports: DataFrame, rules: AreaRules
    ) -> tuple[DataFrame, AreaReports]:
        """Return the corrected exports and the reports built from them with the corrected rules."""
        with_date_fixes = join_lookup(
            exports, self.dates, ["snapshot_date", *RAW_SESSION_KEY]
        )
        roster = join_lookup(rules.cleaning.roster, self.areas, _LOCATION_COLUMNS)
        # Aliases are not resolved transitively, so correct both raw names and alias targets.
        aliases = rules.cleaning.aliases
        target_fixes = self.names.withColumnRenamed("teacher", "canonical_name")
        existing_aliases = join_lookup(aliases, target_fixes, ["canonical_name"])
        new_aliases = self.names.toDF("alias_name", "canonical_name")
        new_aliases = exclude_listed(new_aliases, "alias_name", aliases)
        cleaning = replace(
            rules.cleaning,
            runs=self.runs,
            roster=_take(roster, "suggested_area", "teacher_area"),
            aliases=union_by_name(
                _take(existing_aliases, "suggested_name", "canonical_name"), new_aliases
            ),
        )
        corrected = _take(with_date_fixes, "suggested_day", "class_date")
        return corrected, AreaReports(corrected, replace(rules, cleaning=cleaning))

    def applied(self, exports: DataFrame, rules: AreaRules) -> DataFrame:
        """Return the corrections applied to each run: ``field``, old and new value, and context."""
        best_month = lookup("snapshot_date", self.runs.roster_months)
        months = rules.runs.table(exports.sparkSession).withColumn(
            "suggested_month", best_month
        )
        raw_names = (
            filter_taught_sessions(self.runs.select(exports))
            .select("snapshot_date", "teacher")
            .distinct()
        )
        teachers = with_clean_names(raw_names, rules.cleaning.aliases).select(
            raw_names.columns
        )
        teachers = materialize(teachers.distinct().join(self.names, "teacher", "left"))
        name_fixes = drop_null_keys(teachers, "suggested_name")
        corrected_teachers = self.runs.with_roster_month(
            _take(teachers, "suggested_name", "teacher")
        )
        roster = self.runs.select_months(rules.cleaning.roster)
        locations = join_roster(corrected_teachers, roster).select(
            "snapshot_date", *_LOCATION_COLUMNS
        )
        area_fixes = join_lookup(
            locations.distinct(), self.areas, _LOCATION_COLUMNS, "inner"
        )
        session_cols = ["teacher", "class_type", "start_time"]
        return union_by_name(
            _select_corrections(months, "suggested_month", "roster_month").filter(
                "old_value <> new_value"
            ),
            _select_corrections(
                self.dates, "suggested_day", "class_date", *session_cols
            ),
            _select_corrections(
                area_fixes, "suggested_area", "teacher_area", "teacher_center"
            ),
            _select_corrections(name_fixes, "suggested_name", "teacher"),
        )


def _take(df: DataFrame, suggestion_col: str, target_col: str) -> DataFrame:
    suggested = F.col(suggestion_col).cast("string")
    return df.withColumn(target_col, F.coalesce(suggested, target_col)).drop(
        suggestion_col
    )


def _select_corrections(
    df: DataFrame, suggestion_col: str, target_col: str, *context_cols: str
) -> DataFrame:
    exprs = [
        f"'{target_col}' AS field",
        f"{target_col} AS old_value",
        f"string({suggestion_col}) AS new_value",
    ]
    return df.selectExpr("snapshot_date", *exprs, *context_cols)


def _count_violations(
    exports: DataFrame, reports: AreaReports, runs: Runs, count_col: str
) -> DataFrame:
    """Count invalid rows per run, ``fault`` and ``subject`` into ``count_col``."""
    date_counts = count_by(
        filter_taught_sessions(runs.select(exports)),
        ["snapshot_date", "class_date"],
        count_col,
    )
    dates = with_class_ts(date_counts, reports.rules.cleaning.date_format)
    dates = dates.filter("class_date IS NOT NULL AND class_ts IS NULL")
    key_exprs = ["snapshot_date", "'bad_date' AS fault", "class_date AS subject"]
    unmatched = runs.select(reports.detail).filter("bucket_name IS NULL")
    fault = F.when(F.col("teacher_area").isNull(), "unmapped").otherwise("unrouted")
    subject = F.coalesce("teacher_area", "teacher")
    return dates.selectExpr(*key_exprs, count_col).union(
        count_by(unmatched, ["snapshot_date", fault, subject])
    )


def get_corrections_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the corrections used for the drafts in ``out``, to review and apply manually."""
    return StoredTable(spark, f"{out}/corrections")


def get_draft_report_folder(
    spark: SparkSession, out: str, file_format: str = "parquet"
) -> ReportFolder:
    """Return the folder in ``out`` for reports that pass validation only after correction."""
    return ReportFolder(spark, f"{out}/drafts", file_format)


def repair_runs(
    exports: DataFrame, rules: AreaRules, out: str, file_format: str = "parquet"
) -> DataFrame:
    """Rerun blocked runs with corrections and return their violation counts before and after."""
    spark = exports.sparkSession
    reports_before = AreaReports(exports, rules, numbered=False)
    skip_statuses = (RunStatus.PUBLISHED, RunStatus.NO_EXPORT)
    blocked_days = [
        day
        for day, findings in reports_before.findings.items()
        if findings.status not in skip_statuses
    ]
    rules = rules.for_runs(
        Runs({day: rules.runs.roster_months[day] for day in blocked_days})
    )
    corrections = Corrections.suggest(exports, rules)
    corrected, reports_after = corrections.rerun(exports, rules)
    counts = union_by_name(
        _count_violations(exports, reports_before, rules.runs, "rows_before"),
        _count_violations(corrected, reports_after, rules.runs, "rows_after"),
    )
    totals = [
        F.ifnull(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    violations, *_ = run_concurrently(
        spark,
        [
            partial(
                materialize,
                counts.groupBy("snapshot_date", "fault", "subject").agg(*totals),
            ),
            partial(
                get_corrections_table(spark, out).replace,
                corrections.applied(exports, rules),
            ),
            partial(
                get_draft_report_folder(spark, out, file_format).publish,
                reports_after.content(),
                replace=True,
            ),
        ],
    )
    failing_days = periods(violations.filter("rows_after > 0"))
    return violations.withColumn(
        "run_passes", ~F.col("snapshot_date").isin(failing_days)
    )


@job
def repair_held_back_runs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    snapshot: date | None = None,
    roster_month: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Draft the blocked reports that suggested corrections fix, and list remaining violations."""
    runs = Runs.choose(spark, data_dir, snapshot, roster_month)
    rules = AreaRules.read(spark, data_dir, runs=runs)
    output_dir = resolve_output_dir(spark, out, "repairs")
    return repair_runs(read_exports(spark, data_dir), rules, output_dir, file_format)
