"""Sample test data. All names, codes and malformed files are synthetic."""

import csv
import io
import random
import zipfile
from datetime import date, timedelta
from xml.sax.saxutils import escape

from marksdue.schemas import EXPORT_COLUMNS, EXPORT_HEADERS
from marksdue.sources.feeds import get_channels_by_file_name

TODAY = date(2024, 3, 24)
LAST_WEEK = date(2024, 3, 17)
MONTH = "2024-02"

AREA_ROUTES = [
    ("JKT 1", "JKT 1", 1),
    ("JKT 2", "JKT 2", 2),
    ("SBY", "SBY", 3),
    ("BDG", "BDG", 4),
    ("Online", "Online", 5),
    ("Shared Account", "Online", 5),
    ("Other", "Other", 6),
]
BRANCH_ROUTES = [
    ("North Quay", "NQ", 1),
    ("Hill Park", "HP / West", 2),
    ("Old Mill", "OM", 3),
    ("WEB LAB", "Online", 4),
    ("Other", "Other", 5),
    ("Corporate", "Other", 5),
]


def row(
    teacher, class_date="2024-03-05", start_time="10:00", class_type="Lesson", **others
):
    """Build an export row with default values for any unspecified columns."""
    return {
        "snapshot_date": TODAY,
        "file_name": "Pending List.xls",
        "channel": "offline",
        "teacher": teacher,
        "class_type": class_type,
        "class_date": class_date,
        "start_time": start_time,
        "level_unit": "L1",
        "code": "001",
        "service_type": "Standard",
        "center_name": "North",
    } | others


def numbered(*rows):
    return [{"src_order": order, **row} for order, row in enumerate(rows, 1)]


# One row for each business rule in the two reports.
EXAMPLE_ROWS = [
    row("ada lane"),
    row("ada lane", level_unit="L2"),
    row("ADA  LANE (PT)"),
    row("ada lane", "2024-03-06", "09:00", "Staff Appointment"),
    row(None, "2024-03-06", "11:00"),
    row("bo o'hara-king", "2024-02-29", "14:00", None),
    row("C Diaz", "2023-03-25", "16:00", "Club", channel="online"),
    row("C Diaz", "2023-03-24", "16:00", "Club", channel="online"),
    row("Dee (a) X (b) Fox", "2024-04-02", "08:00"),
    row("ada lane", "2024-02-04", "16:00", "Club"),
    row("Eli Gray", "2024-03-01", "12:00"),
]
EXAMPLE_TABLES = {
    "raw_export": numbered(*EXAMPLE_ROWS),
    "roster": [
        (MONTH, "Ada Lane", "Teacher", "North", "JKT 1"),
        (MONTH, "Bo O'Hara-King", "Teacher", "Harbor", "SBY"),
        (MONTH, "Cam Diaz", "Coach", "Web", "Shared Account"),
        (MONTH, "Dee Fox", "Teacher", "Ridge", "BDG"),
        (MONTH, "Eli Gray", "Teacher", "Misc", "Other"),
        (MONTH, "Gus Ito", "Teacher", "Far", "XYZ"),
    ],
    "branch_roster": [
        ("ADA LANE ", "North Quay"),
        ("bo o'hara-king", "Hill Park"),
        ("c diaz", "WEB LAB"),
        ("Eli Gray", "Corporate"),
    ],
    "teacher_aliases": [("C Diaz", "Cam Diaz")],
    "excluded_teachers": [("Eli Gray",)],
    "excluded_sessions": [("Ada Lane 04 Feb 2024 16:00 Club",)],
    "area_routes": AREA_ROUTES,
    "branch_routes": BRANCH_ROUTES,
    "report_runs": [(TODAY, MONTH)],
}


def build_export_grid(rows, columns=EXPORT_COLUMNS):
    """Build the banner, header and data rows of an export file."""
    header = [EXPORT_HEADERS.get(column, column) for column in columns]
    return [
        ["Open marks, by class"],
        header,
        *[[row.get(c) for c in columns] for row in rows],
    ]


def to_csv_text(grid, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(grid)
    return buffer.getvalue()


def to_sheet_xml(grid):
    """Render a grid as worksheet XML rows of inline strings and numbers, omitting null cells."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_number, values):
        return "".join(
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )

    return "".join(
        f'<row r="{n}">{render_cells(n, values)}</row>'
        for n, values in enumerate(grid, 1)
    )


def workbook(sheets, shared_strings=""):
    """Build XLSX bytes from named sheets (grids or raw XML), numbering sheet files in reverse."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = (
        f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/text.xml"/>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, (name, rows) in enumerate(sheets.items()):
            member = f"worksheets/sheet{len(sheets) - i}.xml"
            sheets_xml += f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
            rels_xml += f'<Relationship Id="r{i}" Type="{rels_ns}/worksheet" Target="{member}"/>'
            data = f"<sheetData>{rows if isinstance(rows, str) else to_sheet_xml(rows)}</sheetData>"
            archive.writestr(
                f"xl/{member}", f"<worksheet {main_xmlns}>{data}</worksheet>"
            )
        archive.writestr("xl/text.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels_xml}</Relationships>",
        )
    return buffer.getvalue()


EDGE_CASE_VALUES = {
    "teacher": [
        *[
            "Ada Lane",
            "ADA\N{NO-BREAK SPACE}LANE ",
            "ada lane (PT)",
            "Lane Ada",
            "Ada Lanne",
        ],
        *["Ada May Lane", "bo o'hara-king", "C Diaz", "cam\tdiaz", "Dee (a) X (b) Fox"],
        *[
            "Dee (a\n) Fox",
            "Eli ()",
            "(vacant)",
            "",
            " ",
            "ÉVA ЖУК",
            "澄 li",
            "Loop A",
            None,
        ],
        *[
            "\N{MATHEMATICAL BOLD DIGIT ZERO} Z",
            "\N{FULLWIDTH DIGIT ZERO} Z",
            'Q "Cue", Jr\\',
        ],
    ],
    "class_type": ["Lesson"] * 4 + ["Lesson ", "a|b", "Staff Appointment", "", None],
    "class_date": [
        *[
            "2024-01-05",
            "2024-01-05",
            "2024-01-05 00:00:00",
            "2024-01-05 17:30:00",
            "2024-02-29",
        ],
        *[
            "2024-03-10 02:30:00",
            "2024-03-24",
            "2024-03-23 23:59:59",
            "2024-05-01",
            "2023-12-01",
        ],
        *["2023-03-24", "2023-03-24 12:00:00", "1678-01-01", "2261-12-31", None],
    ],
    "start_time": ["10:00"] * 5 + ["23:59", "24:00", "9:00", "", None],
}
EDGE_CASE_STUDENTS = {
    "level_unit": ["L1", "L2", None],
    "first_name": ["Kim", "Lou", None],
    "last_name": ["Moss", " ", None],
    "code": ["001", "01", "002", "003", "", None],
    "service_type": ["Standard", "Trial", None],
    "center_name": ["North", "north", "Web", None],
}
UNPARSEABLE_DATES = [
    "2023-02-29",
    "1677-12-31",
    "2024-1-5",
    "2024-01-05\n",
    "2024-01-05 24:00:00",
]


def build_edge_case_tables():
    """Build input tables from random combinations of each column's edge cases."""
    rng = random.Random(7)

    def sample_record(choices):
        return {column: rng.choice(values) for column, values in choices.items()}

    days = [
        TODAY - timedelta(days_ago)
        for days_ago in (0, 7, 9, 21, 28, 35, 42, 49, 56, 63, 84)
    ]
    sessions = [sample_record(EDGE_CASE_VALUES) for _ in range(150)]
    exports, files, workbooks = [], [], []
    for day in rng.sample(days, len(days)):
        snapshot_sessions = rng.sample(sessions, 120)
        if day == days[3]:
            snapshot_sessions += [
                sessions[0] | {"class_date": text} for text in UNPARSEABLE_DATES
            ]
        for i, (name, channel) in enumerate(
            list(get_channels_by_file_name().items())[day == days[4] :]
        ):
            records = [
                session | sample_record(EDGE_CASE_STUDENTS)
                for session in snapshot_sessions[i::4] * 2
            ]
            records += [records[0], dict.fromkeys(EXPORT_COLUMNS)]
            copies = [(name, channel)] + [("Pending again", None)] * (
                day == days[5] and i == 0
            )
            for name, channel in copies:
                file_metadata = {
                    "snapshot_date": day,
                    "file_name": f"{name}.xls",
                    "channel": channel,
                }
                exports += [file_metadata | record for record in records]
                column_count = rng.choice([12, 13])
                columns = rng.sample(
                    [*EXPORT_COLUMNS, "Room", "", "code"], column_count
                )
                text = to_csv_text(
                    build_export_grid(records, columns), quoting=rng.choice([0, 1])
                )
                files.append((-len(files), 1, day, f"{name}.csv", text))
                content = workbook({"Export": build_export_grid(records, columns)})
                workbooks.append((len(workbooks), 1, day, f"{name}.xlsx", content))
    # Add one export that passes every check, with near-duplicate names and one backlog outlier.
    valid_snapshot = date(2023, 12, 1)
    valid_teachers = [f"Regular Teacher {letter}" for letter in "ABCDE"]
    exports += [row(name, snapshot_date=valid_snapshot) for name in valid_teachers]
    exports += [
        row(valid_teachers[0], day, snapshot_date=valid_snapshot)
        for day in ("2023-11-01", None)
    ]
    edge_case_files = {
        "Pending 0.csv": "",
        "Pending 1.csv": "banner\n",
        "Pending 2.csv": "banner\n\n",
    }
    edge_case_files |= {
        "Pending 3.csv": to_csv_text(build_export_grid([])),
        "Pending/List.csv": files[0][4],
    }
    files += [
        (2**62 + i, 2, TODAY, *entry) for i, entry in enumerate(edge_case_files.items())
    ]
    names = [
        "Ada Lane",
        "Bo O'Hara-King",
        "Cam Diaz",
        "Dee Fox",
        "Éva Жук",
        "Eli",
        "",
        None,
    ]
    names += ["ADA LANE", "Ada Lane ", "Nobody Else"]
    months = ["2023-11", "2024-01", MONTH]
    assignment_values = {
        "teacher_position": ["Teacher"] * 4 + [None],
        "teacher_center": ["North", "North", "Web", None],
        "teacher_area": ["JKT 1"] * 3 + ["Shared Account", "SBY ", "", None],
        "teacher_working_days": [0, 20, -1, None],
    }
    roster = [
        sample_record(
            {"roster_month": months, "roster_name": names} | assignment_values
        )
        for _ in range(45)
    ]
    header = ["roster_name", *assignment_values]
    sheets = {
        month: [
            header,
            *[[r[c] for c in header] for r in roster if r["roster_month"] == month],
        ]
        for month in months
    }
    branches = ["North Quay", "Hill Park", "Corporate", "Nowhere", None]
    return EXAMPLE_TABLES | {
        "raw_export": [
            {"src_order": i * 2**40 - 5, **record} for i, record in enumerate(exports)
        ],
        "export_files": files,
        "export_workbooks": workbooks,
        "roster_workbooks": [
            (1, "Staff.xlsx", workbook(sheets)),
            (2, "Staff.xlsx", b"PK"),
        ],
        "roster": [
            *roster,
            ("2023-12", None),
            *[(months[0], name, None, None, "SBY") for name in valid_teachers],
        ],
        "branch_roster": [
            sample_record({"teacher": EDGE_CASE_VALUES["teacher"], "branch": branches})
            for _ in range(30)
        ],
        "teacher_aliases": [
            *[("C Diaz", "Cam Diaz"), ("Cam Diaz", "Dee Fox"), ("Dee Fox", "Dee Fox")],
            *[("Loop A", "Loop B"), ("Loop B", "Loop A"), ("Into Loop", "Loop A")],
            *[
                ("ada lane", "Ada Lane"),
                ("(tag)", "Ada Lane"),
                ("Lane Ada", "Not Listed"),
            ],
        ],
        "excluded_teachers": [("Éva Жук",), ("Éva Жук",), ("ada lane",)],
        "excluded_sessions": [
            (f"{name} 05 Jan 2024 10:00 Lesson",)
            for name in ["Ada Lane", "Ada Lane", "", "Nobody"]
        ],
        "report_runs": [
            *[(day, months[-1 - i // 3]) for i, day in enumerate(days[:9])],
            *[
                (days[9], "2022-01"),
                (date(2024, 4, 1), MONTH),
                (valid_snapshot, months[0]),
            ],
        ],
    }
