"""Tests for the area report's content, validation and publishing, using the example dataset."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from marksdue.errors import (
    CheckFailedError,
    NoInputError,
    ReportExistsError,
    SchemaError,
)
from marksdue.plans.area import (
    AreaReports,
    AreaRules,
    area_report,
    area_report_backfill,
    get_run_log,
)
from marksdue.plans.summary import monthly_backlog, get_crosstab_table
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.reports import ReportFolder
from marksdue.sources.tables import read_exports
from marksdue.steps.counting import pivot_months
from tests.samples import EXAMPLE_ROWS, LAST_WEEK, MONTH, TODAY, numbered, row
from tests.support import Stopped, read_files, interrupt_on_call, collect_tuples

EXPECTED_DETAIL = [
    (0, "Dee Fox", datetime(2024, 4, 2), "08:00", "Lesson", "BDG"),
    (2, "Ada Lane", datetime(2024, 3, 5), "10:00", "Lesson", "JKT 1"),
    (3, "Ada Lane", datetime(2024, 3, 5), "10:00", "Lesson", "JKT 1"),
    (4, "Eli Gray", datetime(2024, 3, 1), "12:00", "Lesson", "Other"),
    (5, "Bo O'Hara-King", datetime(2024, 2, 29), "14:00", None, "SBY"),
    (6, "Cam Diaz", datetime(2023, 3, 24), "16:00", "Club", "Shared Account"),
    (7, "Cam Diaz", datetime(2023, 3, 25), "16:00", "Club", "Shared Account"),
]
SUMMARY_HEADER = [
    "Teacher Area",
    "Teacher",
    "Apr 2024",
    "Mar 2024",
    "Feb 2024",
    "Mar 2023",
]
EXPECTED_SUMMARY = [
    ("BDG", "Dee Fox", 1, 0, 0, 0),
    ("JKT 1", "Ada Lane", 0, 2, 0, 0),
    ("SBY", "Bo O'Hara-King", 0, 0, 1, 0),
    ("Shared Account", "Cam Diaz", 0, 0, 0, 1),
]
EXPECTED_ROW_IDS_BY_AREA = {
    "JKT 1": [2, 3],
    "JKT 2": [],
    "SBY": [5],
    "BDG": [0],
    "Online": [6, 7],
    "Other": [4],
}


def test_publishes_summary_detail_and_area_tables(spark, tables, out):
    assert set(collect_tuples(area_report(spark, tables(), out), "published")) == {
        (True,)
    }
    folder = ReportFolder(spark, out)
    summary = folder.read(TODAY, "Summary")
    detail = folder.read(TODAY, "All Area")
    assert (summary.columns, collect_tuples(summary)) == (
        SUMMARY_HEADER,
        EXPECTED_SUMMARY,
    )
    session_columns = ["Row No", "Teacher", "Date", "Start Time", "Class Type"]
    roster_columns = ["Teacher Position", "Teacher Center", "Teacher Area"]
    assert detail.columns == [*session_columns, *roster_columns, "Date Exported"]
    assert collect_tuples(detail, *session_columns, "Teacher Area") == EXPECTED_DETAIL
    for name, row_ids in EXPECTED_ROW_IDS_BY_AREA.items():
        bucket = folder.read(TODAY, name)
        assert bucket.columns == detail.columns
        assert [row_id for (row_id,) in collect_tuples(bucket, "Row No")] == row_ids
    assert collect_tuples(folder.contents([TODAY]), "table_name", "row_count") == [
        ("Summary", 4),
        ("All Area", 7),
        *[(name, len(row_ids)) for name, row_ids in EXPECTED_ROW_IDS_BY_AREA.items()],
    ]


@pytest.mark.parametrize(
    "faulty, complaint",
    [
        (row("Fay Hill"), "without an area.*Fay Hill"),
        (row("Gus Ito"), "no bucket.*XYZ"),
        (row("ada lane", "31/01/2024"), "unreadable.*Ada Lane"),
    ],
)
def test_failed_check_reports_cause_and_writes_nothing(
    spark, tables, out, faulty, complaint
):
    data_dir = tables(raw_export=numbered(*EXAMPLE_ROWS, faulty))
    with pytest.raises(CheckFailedError, match=complaint):
        area_report(spark, data_dir, out, strict=True)
    assert (
        collect_tuples(area_report(spark, data_dir, out), "published") == [(False,)] * 8
    )
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "run, complaint",
    [
        ({"snapshot": LAST_WEEK}, "no export rows"),
        ({"roster_month": "2020-01"}, "no roster"),
    ],
)
def test_missing_input_is_logged_and_raises_in_strict_mode(
    spark, tables, out, caplog, run, complaint
):
    area_report(spark, tables(), out, **run)
    assert "is held back: no_" in caplog.text
    with pytest.raises(NoInputError, match=complaint):
        area_report(spark, tables(), out, strict=True, **run)


def test_schema_error_names_missing_column(spark, tables):
    data_dir = tables()
    exports = read_exports(spark, data_dir).drop("start_time")
    with pytest.raises(SchemaError, match="start_time"):
        AreaReports(exports, AreaRules.read(spark, data_dir))


def test_export_without_markable_sessions_produces_empty_report(spark, tables, out):
    rows = numbered(
        row("Fay Hill", "TBC", class_type="Staff Appointment"), row(None, "TBC")
    )
    assert area_report(spark, tables(raw_export=rows), out, strict=True).isEmpty()
    assert ReportFolder(spark, out).read(TODAY, "All Area").isEmpty()


def test_existing_report_is_not_overwritten(spark, tables, out):
    area_report(spark, tables(), out)
    published_files = read_files(out)
    with pytest.raises(ReportExistsError):
        area_report(spark, tables(raw_export=numbered(row("ada lane"))), out)
    assert read_files(out) == published_files


def test_lookback_and_date_format_are_configurable(spark, tables):
    rows = [
        row("ada lane", day) for day in ("4 Mar 2024", "23 Feb 2024", "22 Feb 2024")
    ]
    data_dir = tables(raw_export=numbered(*rows))
    rules = replace(
        AreaRules.read(spark, data_dir, date_format="d MMM yyyy"), lookback_days=30
    )
    reports = AreaReports(read_exports(spark, data_dir), rules)
    assert reports.passing == [TODAY]
    assert collect_tuples(reports.crosstab.wide(TODAY)) == [("JKT 1", "Ada Lane", 1, 1)]


def test_crosstab_is_written_sorted_and_can_be_overwritten(spark, tables, out):
    monthly_backlog(spark, tables(raw_export=numbered(row("ada lane"))), out)
    cells = monthly_backlog(spark, tables(), out)
    stored = get_crosstab_table(spark, out, TODAY).read()
    assert (stored.columns, collect_tuples(stored)) == (
        SUMMARY_HEADER,
        EXPECTED_SUMMARY,
    )
    assert cells.count() == 16


def test_pivot_shares_month_columns_across_snapshots_newest_first(spark, tables):
    rows = numbered(
        *EXAMPLE_ROWS, row("ada lane", "2023-12-31", snapshot_date=LAST_WEEK)
    )
    runs = [(LAST_WEEK, MONTH), (TODAY, MONTH)]
    pivoted = pivot_months(spark, tables(raw_export=rows, report_runs=runs))
    assert pivoted.columns[3:] == [
        "Apr 2024",
        "Mar 2024",
        "Feb 2024",
        "Dec 2023",
        "Mar 2023",
    ]
    assert collect_tuples(pivoted) == [
        (LAST_WEEK, "JKT 1", "Ada Lane", 0, 0, 0, 1, 0),
        (TODAY, "BDG", "Dee Fox", 1, 0, 0, 0, 0),
        (TODAY, "JKT 1", "Ada Lane", 0, 2, 0, 0, 0),
        (TODAY, "SBY", "Bo O'Hara-King", 0, 0, 1, 0, 0),
        (TODAY, "Shared Account", "Cam Diaz", 0, 0, 0, 0, 1),
    ]


def test_backfill_skips_failed_snapshots_and_resumes_after_interruption(
    spark, tables, out
):
    failing_snapshot = date(2024, 3, 10)
    missing_snapshot = date(2024, 3, 3)
    earlier_rows = [
        row("ada lane", snapshot_date=LAST_WEEK),
        row("Fay Hill", snapshot_date=failing_snapshot),
    ]
    days = [missing_snapshot, failing_snapshot, LAST_WEEK, TODAY]
    exports = numbered(*EXAMPLE_ROWS, *earlier_rows)
    data_dir = tables(raw_export=exports, report_runs=[(day, MONTH) for day in days])
    folder = ReportFolder(spark, out)
    area_report(spark, data_dir, out, LAST_WEEK)
    published_files = read_files(f"{out}/snapshot_date={LAST_WEEK}")

    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        area_report_backfill(spark, data_dir, out)
    assert (
        read_files(f"{out}/_unfinished")
        and not Path(f"{out}/snapshot_date={TODAY}").exists()
    )
    assert list(folder.finished(days)) == [LAST_WEEK]

    resumed = collect_tuples(area_report_backfill(spark, data_dir, out))
    assert resumed == collect_tuples(area_report_backfill(spark, data_dir))
    assert list(folder.finished(days)) == [LAST_WEEK, TODAY]
    assert folder.read(TODAY, "All Area").count() == len(EXPECTED_DETAIL)
    assert read_files(f"{out}/snapshot_date={LAST_WEEK}") == published_files
    assert not Path(f"{out}/snapshot_date={failing_snapshot}").exists()
    assert get_run_log(folder).latest() == {
        str(missing_snapshot): "no_export",
        str(failing_snapshot): "unmapped",
        str(TODAY): "published",
    }
