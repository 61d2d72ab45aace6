"""Tests for empty files, renamed headers and non-ISO dates. Invalid files are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from marksdue.catalog import jobs
from marksdue.cli import main
from marksdue.history.ledger import session_ledger_merge
from marksdue.plans.dates import convert_class_dates
from marksdue.plans.deliveries import branch_report_from_files
from marksdue.plans.ingest import raw_export_from_files
from marksdue.quality.headers import check_required_headers
from marksdue.schemas import EXPORT_COLUMNS, EXPORT_HEADERS
from marksdue.sinks.tables import StoredTable
from marksdue.sources.feeds import get_expected_files
from marksdue.sources.folders import read_delivered_files
from tests.samples import (
    LAST_WEEK,
    TODAY,
    to_csv_text,
    build_export_grid,
    numbered,
    row,
    to_sheet_xml,
    workbook,
)
from tests.support import assert_matches_spec, lay_out, collect_tuples

ROWS = [row("ada lane")]
ALL_HEADERS = "|".join(sorted(EXPORT_HEADERS.values()))
EXPORT_GRIDS = {
    (1, LAST_WEEK, "Pending a"): build_export_grid(
        ROWS, ["Room", *EXPORT_COLUMNS[::-1]]
    ),
    (1, LAST_WEEK, "Pending b"): build_export_grid([], EXPORT_COLUMNS[:4]),
    (1, LAST_WEEK, "notes"): None,
    (1, TODAY, "Pending a"): build_export_grid(ROWS),
    (2, TODAY, "Pending a"): build_export_grid(
        ROWS, ["Teacher ", *EXPORT_COLUMNS[1:-1]]
    ),
    (2, TODAY, "Pending b"): None,
    (2, TODAY, "Pending c"): build_export_grid([])[1:],
    (3, TODAY, "old/Pending a"): build_export_grid(ROWS),
}
WRITERS = {
    "export_files": lambda grid: to_csv_text(grid or []),
    "export_workbooks": lambda grid: workbook({"Export": grid}) if grid else b"",
}
HEADER_VALIDATED_JOBS = [
    name for name, job in jobs().items() if "header_gate" in job.__annotations__
]


@pytest.fixture
def delivered(tables):
    def build_file_rows(writer):
        return [
            (i, *path_parts, writer(grid))
            for i, (path_parts, grid) in enumerate(EXPORT_GRIDS.items())
        ]

    return tables(
        **{table: build_file_rows(writer) for table, writer in WRITERS.items()}
    )


def test_validates_export_headers_per_folder(spark, delivered):
    expected = [
        (1, LAST_WEEK, 2, "", "", True, True),
        (1, TODAY, 1, "", "", True, False),
        (
            2,
            TODAY,
            3,
            "Center Name|Teacher",
            "Pending a|Pending b|Pending c",
            False,
            False,
        ),
        (3, TODAY, 0, ALL_HEADERS, "", False, False),
    ]
    actual = sorted(collect_tuples(check_required_headers(spark, delivered)))
    assert actual == [
        (source, *record) for source in ("csv", "workbook") for record in expected
    ]


def test_workbook_truncated_after_header_reports_all_headers_missing(spark, tables):
    content = workbook({"Export": to_sheet_xml(build_export_grid(ROWS)) + "<row>"})
    data_dir = tables(export_workbooks=[(1, 1, TODAY, "Pending", content)])
    result_df = check_required_headers(spark, data_dir, "workbook")
    assert collect_tuples(result_df, "absent_headers", "faulty_files") == [
        (ALL_HEADERS, "Pending")
    ]


@pytest.mark.parametrize("table", WRITERS)
def test_folder_and_table_sources_match_including_empty_files(
    spark, delivered, tmp_path, table
):
    contents = {
        "/".join(map(str, path_parts)): WRITERS[table](grid)
        for path_parts, grid in EXPORT_GRIDS.items()
    }
    folder_df, table_df = (
        read_delivered_files(spark, delivered, table, root).drop("file_id")
        for root in (lay_out(tmp_path / "a + 5%", contents), None)
    )
    assert Counter(collect_tuples(folder_df)) == Counter(collect_tuples(table_df))


def test_branch_report_treats_empty_file_as_present(spark, tables, tmp_path):
    files = zip(
        get_expected_files("csv"), [to_csv_text(build_export_grid(ROWS))] * 3 + [""]
    )
    root = lay_out(tmp_path, {f"{TODAY}/{name}": text for name, text in files})
    assert collect_tuples(
        branch_report_from_files(spark, tables(), folders=root), "sessions"
    ) == [(2,)]


@pytest.mark.parametrize("name", HEADER_VALIDATED_JOBS)
def test_renamed_header_fails_job_before_writing_output(
    spark, delivered, out, capsys, name
):
    assert main([name, delivered, "--out", out]) == 1
    assert f"Pending a of {TODAY}, site 2, lacks ['Teacher']" in capsys.readouterr().err
    assert {path.name for path in Path(out).glob("*")} <= {"checkpoints"}


def test_valid_snapshot_passes_header_validation(spark, delivered, out):
    assert len(HEADER_VALIDATED_JOBS) == 9
    assert (
        main(
            [
                "ingest_export_files",
                delivered,
                "--out",
                out,
                "--snapshot",
                str(LAST_WEEK),
            ]
        )
        == 0
    )


@pytest.mark.parametrize("date_format", ["d MMM yyyy", "infer"])
def test_non_iso_dates_produce_same_ledger_as_iso_dates(spark, tables, date_format):
    raw_to_iso = {
        "4 Mar 2024": "2024-03-04",
        "29 Feb 2024": "2024-02-29",
        "TBC": "TBC",
        None: None,
    }
    text = to_csv_text(
        build_export_grid([row("ada lane", raw_date) for raw_date in raw_to_iso])
    )
    iso_data_dir = tables(
        raw_export=numbered(
            *[row("ada lane", iso_date) for iso_date in raw_to_iso.values()]
        )
    )
    downloads = {
        f"{TODAY}/Pending.csv": text,
        "teacher_aliases.csv": "alias_name,canonical_name",
    }
    root = lay_out(Path(iso_data_dir, "office"), downloads)
    raw_export_from_files(
        spark, root, f"{root}/raw_export", root, date_format=date_format
    )
    assert_matches_spec(
        session_ledger_merge(spark, root), iso_data_dir, "session_ledger_merge"
    )


def test_infers_date_format_with_most_exact_matches_per_snapshot(
    spark, tables, tmp_path
):
    ambiguous_dates = [
        "03/04/2024 17:30:00",
        "3/4/2024",
        "04 Mar 2024",
        "4 MAR 2024",
        "01/01/1677",
        None,
    ]
    rows = [row("ada", text, snapshot_date=LAST_WEEK) for text in ambiguous_dates]
    rows += [row("ada", text) for text in ("03/04/2024", "31/01/2024", "2024-01-05")]
    data_dir = tables(raw_export=numbered(*rows))
    out = f"{tmp_path}/raw_export"
    assert_matches_spec(
        convert_class_dates(spark, data_dir, out), data_dir, "convert_class_dates"
    )
    assert StoredTable(spark, out).notes()["dates"] == {
        str(LAST_WEEK): {"date_format": "MM/dd/yyyy", "unreadable": 4},
        str(TODAY): {"date_format": "dd/MM/yyyy", "unreadable": 1},
    }
    reconverted_df = convert_class_dates(spark, str(tmp_path)).orderBy("src_order")
    expected = [
        "2024-03-04 17:30:00",
        *ambiguous_dates[1:],
        "2024-04-03",
        "2024-01-31",
        "2024-01-05",
    ]
    assert collect_tuples(reconverted_df, "date_text", "class_date") == list(
        zip(expected, expected)
    )
