"""Tests for the command-line interface."""

import shlex

import pytest

from marksdue.catalog import jobs
from marksdue.cli import main
from marksdue.schemas import ASSIGNMENT_COLUMNS, TABLE_SCHEMAS
from marksdue.sinks.reports import ReportFolder
from marksdue.sinks.tables import StoredTable
from marksdue.sources.feeds import get_expected_files
from marksdue.sources.tables import read_exports
from tests.samples import (
    EXAMPLE_TABLES,
    EXAMPLE_ROWS,
    LAST_WEEK,
    MONTH,
    TODAY,
    to_csv_text,
    build_export_grid,
    numbered,
    row,
    workbook,
)
from tests.support import lay_out, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")

DOWNLOAD_ARGS = "--folders ~/downloads --export-name 'Pending Marks'"


@pytest.fixture
def office(tmp_path):
    """Return a CLI runner for a folder with two weeks of exports and lookup files but no tables."""
    rows_by_snapshot = {
        LAST_WEEK: [row("ada lane"), row("c diaz")],
        TODAY: [row("ada lane"), row("Fay Hill")],
    }
    lookup_tables = ["teacher_aliases", "excluded_teachers", "excluded_sessions"]
    files = {
        f"{name}.csv": to_csv_text([TABLE_SCHEMAS[name], *EXAMPLE_TABLES[name]])
        for name in [*lookup_tables, "area_routes", "branch_routes"]
    }
    staff_grid = [
        ["Name", *ASSIGNMENT_COLUMNS],
        *[record[1:] for record in EXAMPLE_TABLES["roster"]],
    ]
    files["staff/Staff.xlsx"] = workbook({MONTH: staff_grid})
    branch_grid = [["Teacher", "Branch"], *EXAMPLE_TABLES["branch_roster"]]
    files["branch_roster.xlsx"] = workbook({"Teachers": branch_grid})
    for snapshot, rows in rows_by_snapshot.items():
        for name in get_expected_files("xlsx", "Pending Marks"):
            files[f"downloads/{snapshot}/{name}"] = workbook(
                {"Export": build_export_grid(rows)}
            )
    root = lay_out(tmp_path, files)

    def run_job(job, options):
        return main(
            [job, root, *[arg.replace("~", root) for arg in shlex.split(options)]]
        )

    return run_job


def test_area_and_branch_reports_run_directly_from_workbooks(
    spark, office, tmp_path, capsys
):
    area_args = "--folders ~/downloads --roster-folders ~/staff --name-header Name --out ~/areas"
    for snapshot, exit_code in {LAST_WEEK: 0, TODAY: 1}.items():
        run_args = f"--snapshot {snapshot} --roster-month {MONTH}"
        assert (
            office("area_report_from_workbooks", f"{area_args} {run_args}") == exit_code
        )
    assert "teachers without an area: ['Fay Hill']" in capsys.readouterr().err
    area_folder = ReportFolder(spark, f"{tmp_path}/areas")
    assert list(area_folder.finished([LAST_WEEK, TODAY])) == [LAST_WEEK]
    assert collect_tuples(area_folder.read(LAST_WEEK, "Online"), "Teacher") == [
        ("Cam Diaz",)
    ]

    assert (
        office("branch_report_from_workbooks", f"{DOWNLOAD_ARGS} --out ~/branches") == 0
    )
    summary_df = ReportFolder(spark, f"{tmp_path}/branches").read(TODAY, "Summary")
    assert collect_tuples(summary_df) == [("North Quay", 2), ("Other", 2)]


def test_incrementally_loaded_tables_feed_downstream_jobs(spark, office, tmp_path):
    for snapshot in (LAST_WEEK, TODAY, TODAY):
        load_args = f"{DOWNLOAD_ARGS} --snapshot {snapshot} --out ~/raw_export"
        assert office("raw_export_from_workbooks", load_args) == 0
    src_orders, channels = zip(
        *collect_tuples(read_exports(spark, str(tmp_path)), "src_order", "channel")
    )
    assert sorted(src_orders) == [*range(1, 9), *range(17, 25)]
    assert sorted(channels) == ["offline"] * 8 + ["online"] * 8

    roster_args = "--roster-folders ~/staff --name-header Name --out ~/roster"
    assert office("ingest_roster_workbooks", roster_args) == 0
    assert (
        office(
            "area_report", f"--snapshot {LAST_WEEK} --roster-month {MONTH} --out ~/a"
        )
        == 0
    )
    assert ReportFolder(spark, f"{tmp_path}/a").read(LAST_WEEK, "All Area").count() == 2
    assert office("session_ledger_merge", "--out ~/ledger") == 0
    cleared_dates = collect_tuples(
        StoredTable(spark, f"{tmp_path}/ledger").read(), "teacher", "cleared_on"
    )
    assert dict(cleared_dates) == {
        "Ada Lane": None,
        "Cam Diaz": TODAY,
        "Fay Hill": None,
    }


def test_report_accepts_custom_date_format_and_lookback(spark, tables, out):
    data_dir = tables(
        raw_export=numbered(*[row("ada lane", f"{day} Mar 2024") for day in (5, 20)])
    )
    run_args = ["--snapshot", str(TODAY), "--roster-month", MONTH, "--out", out]
    options = ["--date-format", "d MMM yyyy", "--lookback-days", "7"]
    assert main(["area_report", data_dir, *run_args, *options]) == 0
    folder = ReportFolder(spark, out)
    assert folder.read(TODAY, "All Area").count() == 2
    assert collect_tuples(folder.read(TODAY, "Summary")) == [("JKT 1", "Ada Lane", 1)]


def test_options_are_passed_to_job(spark, tables, out, capsys):
    data_dir = tables(raw_export=numbered(row("ada lane", snapshot_date=LAST_WEEK)))
    run_args = [
        "--snapshot",
        str(LAST_WEEK),
        "--roster-month",
        MONTH,
        "--file-format",
        "csv",
    ]
    assert main(["area_report", data_dir, "--out", out, *run_args]) == 0
    assert "Ada Lane" in capsys.readouterr().out
    assert ReportFolder(spark, out, "csv").read(LAST_WEEK, "JKT 1").count() == 1


def test_failed_validation_exits_nonzero_with_error_message(tables, out, capsys):
    data_dir = tables(raw_export=numbered(*EXAMPLE_ROWS, row("Fay Hill")))
    run_args = ["--snapshot", str(TODAY), "--roster-month", MONTH]
    assert main(["area_report", data_dir, "--out", out, *run_args]) == 1
    assert "teachers without an area: ['Fay Hill']" in capsys.readouterr().err


def test_save_writes_result_but_refuses_to_overwrite(spark, tables, out):
    assert main(["branch_summary", tables(), "--save", out]) == 0
    assert main(["clean_sessions", tables(), "--save", out]) == 1
    assert spark.read.parquet(out).count() == 5


def test_area_report_requires_out_snapshot_and_roster_month(capsys):
    with pytest.raises(SystemExit):
        main(["area_report", "data"])
    assert "required: --out, --snapshot, --roster-month" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
