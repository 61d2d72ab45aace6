"""Tests for the branch report using the example dataset."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError, NoInputError, SchemaError
from marksdue.operators.routing import Routes
from marksdue.plans.branch import (
    build_branch_detail,
    branch_report,
    publish_branch_reports,
)
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.reports import ReportFolder
from marksdue.sources.tables import read_tables
from tests.samples import (
    EDGE_CASE_VALUES,
    EXAMPLE_ROWS,
    LAST_WEEK,
    TODAY,
    numbered,
    row,
)
from tests.support import (
    Stopped,
    read_files,
    lay_out,
    interrupt_on_call,
    collect_tuples,
)

SESSION_HEADERS = ["Teacher", "Class Type", "Date", "Start Time", "Level / Unit"]


def test_publishes_summary_and_detail_tables(spark, tables, out):
    branch_report(spark, tables(), out)
    folder = ReportFolder(spark, out)
    summary_df = folder.read(TODAY, "Summary")
    detail_df = folder.read(TODAY, "All Center")
    assert summary_df.columns == ["Branch", "Count Session with Pending Res."]
    assert collect_tuples(summary_df) == [
        ("Corporate", 1),
        ("Hill Park", 1),
        ("North Quay", 4),
        ("Other", 3),
        ("WEB LAB", 2),
    ]
    assert detail_df.columns == [*SESSION_HEADERS, "Branch", "Service Type", "Index"]
    indexes_by_table = {
        "All Center": list(range(1, 12)),
        "NQ": [2, 3, 4, 5],
        "HP / West": [6],
        "OM": [],
        "Online": [7, 8],
        "Other": [1, 9, 10, 11],
    }
    for table, expected in indexes_by_table.items():
        assert [
            index for (index,) in collect_tuples(folder.read(TODAY, table), "Index")
        ] == expected
    assert [table["name"] for table in folder.manifest(TODAY)["tables"]] == [
        *indexes_by_table,
        "Summary",
    ]


def test_overwrites_existing_report_atomically(spark, tables, out):
    both_weeks = numbered(*EXAMPLE_ROWS, row("ada lane", snapshot_date=LAST_WEEK))
    branch_report(spark, tables(raw_export=both_weeks), out)
    folder = ReportFolder(spark, out)
    updated_dir = tables(
        raw_export=numbered(row("c diaz")), branch_routes=[("WEB LAB", "Web", 1)]
    )
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        branch_report(spark, updated_dir, out)
    assert folder.read(TODAY, "All Center").count() == len(EXAMPLE_ROWS)

    branch_report(spark, updated_dir, out)
    contents = collect_tuples(folder.contents([TODAY]), "table_name", "row_count")
    assert contents == [("All Center", 1), ("Web", 1), ("Summary", 1)]
    with pytest.raises(NoInputError):
        folder.read(TODAY, "NQ")
    assert folder.read(LAST_WEEK, "NQ").count() == 1
    parquet_df = spark.read.parquet(out).filter(F.col("snapshot_date") == TODAY)
    assert sorted(collect_tuples(parquet_df, "table")) == [
        ("01_All_Center",),
        ("02_Web",),
        ("03_Summary",),
    ]
    assert list(
        Path(out).glob(f"_replaced/*/snapshot_date={TODAY}/table=02_NQ/*.parquet")
    )


def test_refuses_to_overwrite_non_report_folder(spark, tables, out):
    lay_out(Path(out), {f"snapshot_date={TODAY}/mine.txt": "kept"})
    files_before = read_files(out)
    with pytest.raises(ConfigurationError, match="in the way"):
        branch_report(spark, tables(), out)
    assert read_files(out) == files_before


def test_csv_report_round_trips_edge_case_text(spark, tables, out):
    data_dir = tables(raw_export=numbered(*map(row, EDGE_CASE_VALUES["teacher"])))
    detail_df = branch_report(spark, data_dir, out, file_format="csv")
    written_df = ReportFolder(spark, out, "csv").read(TODAY, "All Center")
    assert collect_tuples(written_df, "Teacher", "Date") == collect_tuples(
        detail_df, "teacher", "class_date"
    )


def test_report_includes_extra_roster_columns(spark, tables, out):
    exports_df, roster_df = read_tables(spark, tables(), "raw_export", "branch_roster")
    routes = Routes({"North Quay": "NQ"})
    folder = ReportFolder(spark, out)
    detail_df = build_branch_detail(
        exports_df, roster_df.withColumn("desk_no", F.lit(7)), routes
    )
    publish_branch_reports(detail_df, routes, folder)
    assert collect_tuples(folder.read(TODAY, "NQ"), "Desk No") == [(7,)] * 4


def test_errors_identify_missing_columns_and_snapshots(spark, tables):
    data_dir = tables()
    exports_df, roster_df = read_tables(spark, data_dir, "raw_export", "branch_roster")
    with pytest.raises(SchemaError, match="level_unit"):
        build_branch_detail(exports_df.drop("level_unit"), roster_df, Routes({}))
    with pytest.raises(SchemaError, match="branch"):
        build_branch_detail(exports_df, roster_df.drop("branch"), Routes({}))
    with pytest.raises(NoInputError, match=str(LAST_WEEK)):
        branch_report(spark, data_dir, snapshot=LAST_WEEK)
