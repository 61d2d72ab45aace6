"""Input table schemas, key columns, and the display headers used in exports and reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marksdue.errors import SchemaError

# Maps each export column to its header in the downloaded file.
EXPORT_HEADERS = {
    "teacher": "Teacher",
    "class_type": "Class Type",
    "class_date": "Date",
    "start_time": "Start Time",
    "level_unit": "Level / Unit",
    "first_name": "First Name",
    "last_name": "Last Name",
    "code": "Code",
    "service_type": "Service Type",
    "center_name": "Center Name",
}
EXPORT_COLUMNS = list(EXPORT_HEADERS)

# The class type of calendar entries that have no students to mark.
STAFF_APPOINTMENT = "Staff Appointment"

# Identifies the source file of an export row.
EXPORT_FILE_KEY = ["snapshot_date", "file_name"]
# Keys for a folder of delivered files and for a student line within one of those files.
FOLDER_KEY = ["site_id", "snapshot_date"]
LINE_ID_COLUMNS = ["file_id", "line_no", *FOLDER_KEY]
# Session key on raw values. The area report counts sessions at this grain.
RAW_SESSION_KEY = ["teacher", "class_type", "class_date", "start_time"]
# Session key on the normalized name and parsed date, used to track a session across exports.
SESSION_KEY = ["teacher", "class_day", "start_time", "class_type"]
# A teacher's roster assignment.
ASSIGNMENT_COLUMNS = ["teacher_position", "teacher_center", "teacher_area"]

# CSV options that let any string round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_DELIVERED_FILE_SCHEMA = {
    "file_id": "bigint",
    "site_id": "bigint",
    "snapshot_date": "date",
    "file_name": "string",
}

TABLE_SCHEMAS = {
    "raw_export": {
        "src_order": "bigint",
        "snapshot_date": "date",
        "file_name": "string",
        "channel": "string",
        **dict.fromkeys(EXPORT_COLUMNS, "string"),
    },
    "export_files": {**_DELIVERED_FILE_SCHEMA, "file_text": "string"},
    "export_workbooks": {**_DELIVERED_FILE_SCHEMA, "file_bytes": "binary"},
    "roster_workbooks": {
        "site_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "roster": {
        "roster_month": "string",
        "roster_name": "string",
        **dict.fromkeys(ASSIGNMENT_COLUMNS, "string"),
        "teacher_working_days": "int",
        "teacher_note_1": "string",
        "teacher_note_2": "string",
    },
    "branch_roster": {"teacher": "string", "branch": "string"},
    "teacher_aliases": {"alias_name": "string", "canonical_name": "string"},
    "excluded_teachers": {"teacher": "string"},
    "excluded_sessions": {"session_id": "string"},
    "area_routes": {
        "area_label": "string",
        "bucket_name": "string",
        "bucket_no": "int",
    },
    "branch_routes": {
        "branch_label": "string",
        "bucket_name": "string",
        "bucket_no": "int",
    },
    "report_runs": {"snapshot_date": "date", "roster_month": "string"},
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing every missing required column."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"{description} lacks the columns {missing_cols}; it has {actual_cols}"
        )
    return df
