"""Parse export or roster workbooks into one DataFrame, reporting corrupt files separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.schemas import (
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    LINE_ID_COLUMNS,
    TABLE_SCHEMAS,
)
from marksdue.sources import xlsx
from marksdue.sources.folders import is_export
from marksdue.sources.sheets import DecodedWorkbooks, decode_workbooks

# Default header of the teacher name column in a roster.
NAME_HEADER = "roster_name"

EXPORT_LAYOUT = xlsx.SheetLayout(
    columns={**dict.fromkeys(EXPORT_HEADERS.values(), str), "Date": xlsx.date_text},
    header_row=2,
)

_ROSTER_TYPES = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["roster"].items()
    if name != "roster_month"
}


def parse_export_workbooks(files: DataFrame, *carried: str) -> DecodedWorkbooks:
    """Parse the student rows below the banner and header on the first sheet of each export.

    Columns of ``files`` listed in ``carried`` are passed through to the output.
    """
    exports = files.filter(is_export()).select(*TABLE_SCHEMAS["export_workbooks"])
    decoded = decode_workbooks(
        exports, EXPORT_LAYOUT, dict.fromkeys(EXPORT_COLUMNS, "string")
    )
    return decoded._replace(
        rows=decoded.rows.select(*LINE_ID_COLUMNS, *EXPORT_COLUMNS, *carried)
    )


def parse_workbook_headers(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and recognized ``header`` cells for each readable export with a header."""
    layout = xlsx.HeaderLayout(EXPORT_LAYOUT.columns, EXPORT_LAYOUT.header_row)
    exports = files.filter(is_export()).select("file_id", "file_bytes")
    decoded = decode_workbooks(exports, layout, dict.fromkeys(EXPORT_COLUMNS, "string"))
    return decoded.rows.select(
        "file_id", F.array_compact(F.array(EXPORT_COLUMNS)).alias("header")
    )


def parse_roster_workbooks(
    files: DataFrame, name_header: str = NAME_HEADER
) -> DecodedWorkbooks:
    """Parse roster rows from every sheet whose name is a month in ``yyyy-MM`` format."""
    headers = [name_header if name == "roster_name" else name for name in _ROSTER_TYPES]
    layout = xlsx.SheetLayout(
        columns={
            **dict.fromkeys(headers, str),
            "teacher_working_days": xlsx.whole_number,
        },
        header_row=1,
        sheet_names="[0-9]{4}-(0[1-9]|1[0-2])",
    )
    decoded = decode_workbooks(
        files.select(*TABLE_SCHEMAS["roster_workbooks"]), layout, _ROSTER_TYPES
    )
    month = F.col("sheet_name").alias("roster_month")
    return decoded._replace(
        rows=decoded.rows.select("site_id", month, "line_no", *_ROSTER_TYPES)
    )
