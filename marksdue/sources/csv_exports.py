"""Parse CSV exports: a banner record, a header in any layout, then one record per student.

Spark's CSV reader cannot skip a banner and binds columns by position, so the files are parsed
with built-in string functions instead. Columns are resolved against each file's own header during
the scan, with no shuffle or Python UDF, regardless of the number of layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.values import prevent_inlining
from marksdue.operators.filters import filter_in
from marksdue.runtime import repartition_for_parallelism
from marksdue.schemas import EXPORT_HEADERS, LINE_ID_COLUMNS
from marksdue.sources.feeds import (
    EXPORT_NAME,
    assign_channels,
    get_expected_files,
    find_incomplete_folders,
)
from marksdue.sources.folders import is_export

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*+)'
_RECORD_PATTERN = rf'(?:\A\x{{FEFF}})?+(?!\z)([^"\r\n]*+|{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)'
# Fast path: quotes usually just wrap whole cells, so a single regex pass can extract the values.
_SIMPLE_CELL_PATTERN = r'(?:"[^"]*+"|[^",]*+)'
_SIMPLE_RECORD_PATTERN = rf"\A{_SIMPLE_CELL_PATTERN}(?:,{_SIMPLE_CELL_PATTERN})*+\z"
_SIMPLE_CELL_VALUE_PATTERN = r',"?+((?<=")[^"]*+|[^,]*+)'


def cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cell values."""

    def unquote(cell: Column) -> Column:
        quoted, trailing = (
            F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
        )
        text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), trailing)
        return F.when(cell.startswith('"'), text).otherwise(cell)

    prefixed_record = F.concat(F.lit(","), record)
    simple_values = F.regexp_extract_all(
        prefixed_record, F.lit(_SIMPLE_CELL_VALUE_PATTERN), 1
    )
    raw_cells = F.regexp_extract_all(prefixed_record, F.lit(f",({_CELL_PATTERN})"), 1)
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_SIMPLE_RECORD_PATTERN), simple_values)
        .otherwise(F.transform(raw_cells, unquote))
    )


def header_position(header: Column | str) -> Column:
    """Return the 0-based index of the first match in the ``header`` column, or -1 if absent."""
    return F.array_position("header", header).cast("int") - 1


def cell_at(position: Column) -> Column:
    """Return the value at a 0-based index of the ``cells`` column, or null if missing or empty."""
    return F.nullif(F.get("cells", position), F.lit(""))


def split_records(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (an array of cells, null if absent) and ``records``."""
    all_records = F.regexp_extract_all("file_text", F.lit(_RECORD_PATTERN), 1)
    return (
        repartition_for_parallelism(files_df, "file_id")
        .withColumn("records", all_records)
        .withColumns(
            {
                "header": cells(F.get("records", 1)),
                "records": F.slice("records", 3, F.size("records")),
            }
        )
        .drop("file_text")
    )


def parse_csv_headers(files_df: DataFrame) -> DataFrame:
    """Return each export's ``file_id`` and ``header`` cells without parsing its data rows."""
    header = F.regexp_extract("file_text", rf"^{_RECORD_PATTERN}{_RECORD_PATTERN}", 2)
    headers_df = files_df.filter(is_export()).select(
        "file_id", prevent_inlining(header).alias("record")
    )
    return headers_df.select("file_id", cells(F.col("record")).alias("header"))


def align_headers(files_df: DataFrame) -> DataFrame:
    """Split files into records and add ``positions``: each export column's index, -1 if absent.

    Also add ``first_value``, a regex matching records whose leftmost export column is non-empty.
    """
    positions = [header_position(header) for header in EXPORT_HEADERS.values()]
    min_position = F.array_min(F.array_remove("positions", -1)).cast("string")
    first_value_pattern = F.concat(
        F.lit(rf"\A(?:{_CELL_PATTERN},){{"), min_position, F.lit('}+(?:"[^"]|[^",])')
    )
    aligned_df = split_records(files_df).withColumn("positions", F.array(positions))
    return aligned_df.withColumn("first_value", prevent_inlining(first_value_pattern))


def filter_student_records() -> Column:
    """Filter an aligned file's ``records`` to those with at least one non-empty export column."""

    def is_export_value(cell: Column, position: Column) -> Column:
        return (cell != "") & F.array_contains("positions", position)

    def has_export_value(record: Column) -> Column:
        # Short-circuit: most records match ``first_value`` and do not need to be split here.
        return (F.regexp_instr(record, F.col("first_value")) > 0) | (
            F.size(F.filter(cells(record), is_export_value)) > 0
        )

    return F.filter("records", has_export_value)


def explode_lines(files_df: DataFrame, records: Column) -> DataFrame:
    """Explode ``records`` into one row per record, adding a 1-based ``line_no`` and ``cells``."""
    lines_df = files_df.select("*", F.posexplode(records).alias("line_no", "record"))
    return lines_df.withColumns(
        {
            "line_no": F.col("line_no").cast("bigint") + 1,
            "cells": cells(F.col("record")),
        }
    )


def parse_csv_exports(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the exports in ``files_df`` into one row per student record.

    Values remain untrimmed strings. ``line_no`` numbers each file's student records from 1.
    ``passthrough_columns`` are copied from ``files_df`` to the output.
    """
    lines_df = explode_lines(
        align_headers(files_df.filter(is_export())), filter_student_records()
    )
    values = [
        cell_at(F.get("positions", index)).alias(name)
        for index, name in enumerate(EXPORT_HEADERS)
    ]
    return lines_df.select(*LINE_ID_COLUMNS, *values, *passthrough_columns)


def parse_channel_files(
    files_df: DataFrame, export_name: str = EXPORT_NAME
) -> DataFrame:
    """Parse the four exports of each complete folder into student records with a ``channel``."""
    expected_files = get_expected_files("csv", export_name)
    lines_df = parse_csv_exports(
        filter_in(files_df, "file_name", expected_files), "file_name"
    )
    return assign_channels(
        lines_df, find_incomplete_folders(files_df, expected_files), export_name
    )
