"""Tests for reading and writing workbooks. The corrupt workbooks are synthetic test data."""

import io
import sys
import tracemalloc
import zipfile
from collections import Counter
from importlib.util import find_spec
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from marksdue.errors import ConfigurationError, NoInputError, ReportExistsError
from marksdue.plans import deliveries, ingest
from marksdue.plans.area import (
    AreaReports,
    AreaRules,
    area_report_workbooks,
    get_run_log,
)
from marksdue.plans.branch import branch_report
from marksdue.quality.files import export_workbook_audit
from marksdue.schemas import EXPORT_COLUMNS, TABLE_SCHEMAS
from marksdue.sinks import xlsx
from marksdue.sinks.reports import ReportFolder
from marksdue.sinks.workbooks import build_report_workbooks, sheet_names
from marksdue.sources.feeds import get_expected_files
from marksdue.sources.tables import read_exports
from marksdue.sources.workbooks import EXPORT_LAYOUT, parse_export_workbooks
from marksdue.sources.xlsx import XLS_SIGNATURE, Workbook, date_text
from tests import samples
from tests.samples import (
    EXAMPLE_ROWS,
    LAST_WEEK,
    MONTH,
    TODAY,
    build_export_grid,
    row,
    workbook,
)
from tests.support import (
    assert_matches_spec,
    read_files,
    make_input_df,
    lay_out,
    read_table_rows,
    collect_tuples,
)

EXPORT_WORKBOOK = workbook({"Export": build_export_grid(EXAMPLE_ROWS)})
ROSTER_HEADER = ["roster_name", "teacher_position", "teacher_center", "teacher_area"]
ROSTER_WORKBOOK = workbook(
    {
        MONTH: [
            ROSTER_HEADER,
            *[record[1:] for record in samples.EXAMPLE_TABLES["roster"]],
        ]
    }
)


def parse_workbook(spark, content):
    files_df = make_input_df(
        spark, "export_workbooks", [(1, 1, TODAY, "Pending.xlsx", content)]
    )
    return parse_export_workbooks(files_df).rows


def read_sheets(content):
    book = Workbook(content)
    return {name: [cells for _, cells in book.rows(name)] for name in book.sheets}


def test_workbook_ingest_matches_csv_ingest(spark, awkward):
    columns = ["snapshot_date", "line_no", *EXPORT_COLUMNS]
    workbook_rows = collect_tuples(
        ingest.ingest_export_workbooks(spark, awkward), *columns
    )
    csv_rows = collect_tuples(ingest.ingest_export_files(spark, awkward), *columns)
    assert Counter(workbook_rows) == Counter(csv_rows)


def test_reads_only_first_sheet_and_converts_serial_dates(spark):
    grid = [
        [],
        ["Date", "Code", "Code"],
        [45355.75, 7, "x"],
        [],
        ["45355", 1.5],
        [1e30],
    ]
    content = workbook({"First": grid, "Second": build_export_grid(EXAMPLE_ROWS)})
    assert collect_tuples(
        parse_workbook(spark, content), "line_no", "class_date", "code"
    ) == [
        (1, "2024-03-04", "7"),
        (2, "45355", "1.5"),
        (3, "1e+30", None),
    ]


def test_reads_shared_inline_and_formula_strings(spark):
    shared_strings_xml = (
        "<si><t>Teacher</t></si>"
        "<si><r><rPr><b/></rPr><t> Ada</t></r><r><t> Lane </t></r><rPh><t>guide</t></rPh></si>"
        "<si><t/></si>"
    )
    sheet_xml = (
        '<row r="2"><c r="AB2" t="s"><v>0</v></c></row>'
        '<row r="5"><c r="AB5" t="s"><v>1</v></c></row>'
        '<row><c r="AB6" t="s"><v>2</v></c></row>'
        '<row><c r="AA7"/><c t="str"><f>A1</f><v>Bo</v></c></row>'
        '<row><c r="AB8" t="inlineStr"><is><r><t>C_x000D_</t></r><r><t>y</t></r></is></c></row>'
    )
    df = parse_workbook(spark, workbook({"Export": sheet_xml}, shared_strings_xml))
    assert collect_tuples(df, "line_no", "teacher") == [
        (1, " Ada Lane "),
        (2, "Bo"),
        (3, "C\ry"),
    ]


def test_corrupt_workbooks_are_skipped_and_recorded(spark, tables, out):
    malformed = workbook(
        {"Export": samples.to_sheet_xml(build_export_grid(EXAMPLE_ROWS)) + "<row>"}
    )
    contents = [
        EXPORT_WORKBOOK,
        EXPORT_WORKBOOK[:200],
        malformed,
        b"",
        workbook({"Export": build_export_grid([])}),
    ]
    files = [
        (i, 1, TODAY, f"Pending {i}.xlsx", content)
        for i, content in enumerate(contents)
    ]
    data_dir = tables(export_workbooks=[*files, (9, 1, TODAY, "~$Pending.xlsx", b"")])
    ingested_df = ingest.ingest_export_workbooks(spark, data_dir, out)
    assert collect_tuples(ingested_df, "file_id") == [(0,)] * len(EXAMPLE_ROWS)
    reasons = dict(
        collect_tuples(
            ingest.get_corrupt_workbooks_table(spark, out).read(), "file_id", "reason"
        )
    )
    assert sorted(reasons) == [1, 2, 3] and all(reasons.values())
    audit = export_workbook_audit(spark, data_dir).orderBy("file_id")
    assert collect_tuples(audit, "status", "data_rows") == [
        ("ok", len(EXAMPLE_ROWS)),
        *[("damaged", 0)] * 3,
        ("no_rows", 0),
        ("ignored", 0),
    ]


def test_xls_workbooks_are_read_with_optional_xlrd(monkeypatch):
    # Stub xlrd so that the test runs without it installed.
    grid = [
        ["banner"],
        ["Teacher", "Date", "Code"],
        ["ada", 45355.0, 7.0],
        ["", "", ""],
    ]
    rows = [[SimpleNamespace(value=value) for value in cells] for cells in grid]
    book = SimpleNamespace(
        sheets=lambda: [SimpleNamespace(name="One", get_rows=lambda: rows)]
    )
    monkeypatch.setitem(
        sys.modules, "xlrd", SimpleNamespace(open_workbook=lambda **_: book)
    )
    [record] = EXPORT_LAYOUT.lines(XLS_SIGNATURE)
    assert [value for value in record if value] == ["One", 1, "ada", "2024-03-04", "7"]
    monkeypatch.setitem(sys.modules, "xlrd", None)
    with pytest.raises(ImportError, match="xlrd must be installed"):
        list(EXPORT_LAYOUT.lines(XLS_SIGNATURE))


@pytest.mark.skipif(find_spec("xlrd") is not None, reason="xlrd is installed")
def test_missing_xlrd_fails_load_and_leaves_table_unchanged(spark, tables, out):
    def load_workbook(content):
        data_dir = tables(export_workbooks=[(1, 1, TODAY, "Pending.xls", content)])
        ingest.raw_export_from_workbooks(spark, data_dir, out)

    load_workbook(EXPORT_WORKBOOK)
    files_before = read_files(out)
    with pytest.raises(ConfigurationError, match="xlrd"):
        load_workbook(XLS_SIGNATURE)
    assert read_files(out) == files_before


def test_roster_ingest_reads_only_sheets_named_by_month(spark, tables, out):
    header = ["teacher_working_days", "roster_name"]
    sheets = {
        "2024-02": [header, [20.0, "Ada "], [20.5, "Bo"], ["20", "Cy"], ["n/a"], [0]],
        "2024-02 (old)": [header, [1, "Old"]],
        "2024-01": [header, [1e12, "Dee"]],
    }
    roster_files = [
        (1, "Staff.xlsx", workbook(sheets)),
        (2, "Staff.xlsx", ROSTER_WORKBOOK[:99]),
    ]
    data_dir = tables(roster_workbooks=roster_files)
    with pytest.raises(NoInputError, match="2023-12"):
        ingest.ingest_roster_workbooks(spark, data_dir, out, roster_month="2023-12")
    january_roster = ingest.ingest_roster_workbooks(
        spark, data_dir, out, roster_month="2024-01"
    )
    assert collect_tuples(january_roster, "roster_name") == [("Dee",)]
    roster = ingest.ingest_roster_workbooks(spark, data_dir, out)
    assert sorted(collect_tuples(roster, "roster_month", "line_no", *header)) == [
        ("2024-01", 1, None, "Dee"),
        ("2024-02", 1, 20, "Ada "),
        ("2024-02", 2, None, "Bo"),
        ("2024-02", 3, None, "Cy"),
        ("2024-02", 4, 0, None),
    ]
    assert collect_tuples(
        ingest.get_corrupt_workbooks_table(spark, out).read(), "site_id"
    ) == [(2,)]


def test_corrupt_export_blocks_only_its_own_snapshot_report(
    spark, tables, tmp_path, out
):
    exports = {f"1/{day}/Pending.xlsx": EXPORT_WORKBOOK for day in (LAST_WEEK, TODAY)}
    input_dirs = (
        lay_out(tmp_path / "exports", exports | {f"2/{LAST_WEEK}/Pending.xlsx": b""}),
        lay_out(
            tmp_path / "rosters",
            {"1/Staff.xlsx": ROSTER_WORKBOOK, "2/Staff.xlsx": ROSTER_WORKBOOK[:99]},
        ),
    )
    data_dir = tables(report_runs=[(LAST_WEEK, MONTH), (TODAY, MONTH)], roster=[])
    detail = deliveries.area_report_from_workbooks(spark, data_dir, out, *input_dirs)
    status_counts = Counter(collect_tuples(detail, "snapshot_date", "published"))
    assert status_counts == {(LAST_WEEK, False): 7, (TODAY, True): 7}
    folder = ReportFolder(spark, out)
    assert list(folder.finished([LAST_WEEK, TODAY])) == [TODAY]
    assert get_run_log(folder).latest()[str(LAST_WEEK)] == "damaged"
    assert ingest.get_corrupt_workbooks_table(spark, out).read().count() == 2
    with pytest.raises(ReportExistsError):
        deliveries.area_report_from_workbooks(spark, data_dir, out, *input_dirs)


def test_area_report_from_workbooks_matches_spec_on_ingested_rows(
    spark, medium, tables
):
    ingested_df = ingest.ingest_export_workbooks(spark, medium).orderBy(
        "file_id", "line_no"
    )
    ingested_tables = {
        "raw_export": samples.numbered(*ingested_df.toArrow().to_pylist()),
        "roster": ingest.ingest_roster_workbooks(spark, medium).toArrow().to_pylist(),
    }
    data_dir = tables(
        **{name: read_table_rows(medium, name) for name in TABLE_SCHEMAS}
        | ingested_tables
    )
    detail = deliveries.area_report_from_workbooks(spark, medium)
    assert_matches_spec(
        detail.drop("bucket_name", "published"), data_dir, "clean_sessions"
    )


def test_branch_report_from_workbooks_matches_csv_report(spark, awkward):
    summaries = deliveries.branch_report_from_workbooks(spark, awkward)
    assert_matches_spec(summaries, awkward, "branch_report_from_files")


def test_branch_report_skips_folder_with_corrupt_workbook(spark, tables, out):
    def make_export(teacher):
        return workbook({"Export": build_export_grid([row(teacher)])})

    sites = {
        1: [make_export("ada lane")] * 4,
        2: [make_export("c diaz")] * 3 + [b"PK"],
        3: [b"PK"] * 4,
    }
    file_names = get_expected_files("xlsx")
    files = [
        (10 * site_id + i, site_id, TODAY, file_names[i], content)
        for site_id, contents in sites.items()
        for i, content in enumerate(contents)
    ]
    data_dir = tables(export_workbooks=files)
    summary = deliveries.branch_report_from_workbooks(spark, data_dir, out)
    assert collect_tuples(summary, "branch", "sessions") == [("North Quay", 2)]
    skipped = collect_tuples(
        deliveries.get_skipped_folders_table(spark, out).read(),
        "site_id",
        "missing_files",
    )
    assert sorted(skipped) == [(2, file_names[3]), (3, "|".join(sorted(file_names)))]
    assert ingest.get_corrupt_workbooks_table(spark, out).read().count() == 5
    with pytest.raises(NoInputError, match=str(LAST_WEEK)):
        deliveries.branch_report_from_workbooks(spark, data_dir, snapshot=LAST_WEEK)


def test_small_report_writes_single_workbook_with_one_sheet_per_table(
    spark, tables, out
):
    [(day, file_name, content)] = collect_tuples(
        area_report_workbooks(spark, tables(), out)
    )
    assert (day, file_name) == (TODAY, "report-00001.xlsx")
    folder = ReportFolder(spark, out, "xlsx")
    sheets = read_sheets(content)
    row_counts = [(name, len(rows) - 1) for name, rows in sheets.items()]
    assert row_counts == collect_tuples(
        folder.contents([TODAY]), "table_name", "row_count"
    )
    assert [list(cells.values()) for cells in sheets["Summary"][:2]] == [
        ["Teacher Area", "Teacher", "Apr 2024", "Mar 2024", "Feb 2024", "Mar 2023"],
        ["BDG", "Dee Fox", "1", "0", "0", "0"],
    ]
    header, cells = sheets["SBY"]
    record = {header[i]: cell for i, cell in cells.items()}
    assert "Class Type" not in record
    assert date_text(record["Date"]) == "2024-02-29"
    assert date_text(record["Date Exported"]) == str(TODAY)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.namelist():
            ElementTree.fromstring(archive.read(member))
    with pytest.raises(ConfigurationError, match="whole files"):
        folder.read(TODAY, "Summary")


def test_split_workbooks_respect_row_limit_and_preserve_all_rows(spark, tables):
    data_dir = tables()
    content = AreaReports(
        read_exports(spark, data_dir), AreaRules.read(spark, data_dir)
    ).content()
    [full_report], volumes = (
        [
            read_sheets(book)
            for _, _, book in sorted(
                collect_tuples(build_report_workbooks(content, max_rows))
            )
        ]
        for max_rows in (100, 3)
    )
    assert len(volumes) == 3
    for name, (header, *rows) in full_report.items():
        assert all(
            volume[name][0] == header and len(volume[name]) <= 4 for volume in volumes
        )
        assert [cells for volume in volumes for cells in volume[name][1:]] == rows


def test_pack_volumes_does_not_buffer_all_rows():
    row_xml = f'<row><c t="inlineStr"><is><t>𝐀{"x" * 500}</t></is></c></row>'
    sheet_keys = [(1, 0)] * 45_000 + [(1, 1)] * 30_001 + [(2, 0), (2, 1)]
    rows = [
        dict(snapshot_date=TODAY, volume=i, sheet=sheet, xml=row_xml)
        for i, sheet in sheet_keys
    ]
    batches = pa.Table.from_pylist(rows).to_batches(10_000)
    tracemalloc.start()
    try:
        volumes = list(xlsx.pack_volumes(["One", "Two"], batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(row_xml) * len(rows) / 3
    books = [
        zipfile.ZipFile(io.BytesIO(volume["content"][0].as_py())) for volume in volumes
    ]
    row_counts = [
        book.read(f"xl/sheet{i}.xml").count(row_xml.encode())
        for book in books
        for i in (1, 2)
    ]
    assert row_counts == [45_000, 30_001, 1, 1]


def test_special_characters_round_trip_through_xlsx_report(spark, tables, out):
    texts = [
        "a & <b>",
        " padded ",
        "one\r\ntwo\x1c",
        "_x0041_",
        "_x0041\r",
        "=1+1",
        "𝐀",
    ]
    data_dir = tables(
        raw_export=samples.numbered(*[row("ada", class_type=text) for text in texts])
    )
    branch_report(spark, data_dir, out, file_format="xlsx")
    [(_, _, content)] = collect_tuples(
        ReportFolder(spark, out, "xlsx").workbooks([TODAY])
    )
    assert [cells[2] for cells in read_sheets(content)["All Center"]] == [
        "Class Type",
        *sorted(texts),
    ]


def test_sheet_names_are_sanitized_and_unique():
    assert sheet_names(["Summary", "HP / West", "x" * 40]) == [
        "Summary",
        "HP _ West",
        "x" * 31,
    ]
    assert sheet_names(["a/b", "A:B"]) == ["1 a_b", "2 A_B"]
