"""Render reports as Excel workbooks.

Sheets have a row limit, so each report is split into volumes by row number. A volume is a workbook
with one sheet per report table; a small report has a single volume. Spark renders, partitions and
sorts each volume's rows, so the Python task only streams them into an archive.
"""

import re
from collections.abc import Sequence
from functools import partial
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampNTZType

from marksdue.functions.values import fill_default, lookup
from marksdue.operators.columns import quoted_col, union_by_name
from marksdue.operators.ordering import number_rows
from marksdue.runtime import create_small_df
from marksdue.sinks import xlsx
from marksdue.sinks.bundle import PARTITION_COLUMNS, SUMMARY, ReportBundle
from marksdue.sources.xlsx import SERIAL_EPOCH

ROWS_PER_VOLUME = 100_000
# Excel serial dates are only correct from this date on, so earlier dates are written as text.
MIN_SERIAL_DATE = "1900-03-01"
MAX_SHEET_NAME_LENGTH = 31

_VOLUME_KEY = ["snapshot_date", "volume"]
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"


def sheet_names(tables: Sequence[str]) -> list[str]:
    """Sanitize and truncate table names into sheet names, numbering them all if any collide."""
    names = [re.sub(r"[\[\]:*?/\\'\x00-\x1f]", "_", table) or "_" for table in tables]
    if len({name[:MAX_SHEET_NAME_LENGTH].lower() for name in names}) < len(names):
        names = [f"{number} {name}" for number, name in enumerate(names, 1)]
    return [name[:MAX_SHEET_NAME_LENGTH] for name in names]


def build_report_workbooks(
    reports: ReportBundle, rows_per_volume: int = ROWS_PER_VOLUME
) -> DataFrame:
    """Return one row per ``snapshot_date`` and 1-based ``volume``, with workbook ``content``."""
    volume = F.expr(f"number div {rows_per_volume} + 1")
    rows_df = (
        _build_detail_rows(reports)
        .unionByName(_build_summary_rows(reports))
        .withColumn("volume", volume)
    )
    sheet_indexes = {
        reports.folder_name(table): index for index, table in enumerate(reports.tables)
    }
    pack = partial(xlsx.pack_volumes, sheet_names(reports.tables))
    return (
        rows_df.unionByName(_build_header_rows(reports, rows_df.select(*_VOLUME_KEY)))
        .select(
            *_VOLUME_KEY,
            lookup("table", sheet_indexes, "int").alias("sheet"),
            "number",
            "xml",
        )
        .repartition(*_VOLUME_KEY)
        .sortWithinPartitions(*_VOLUME_KEY, "sheet", "number")
        .mapInArrow(pack, "snapshot_date date, volume bigint, content binary")
    )


def _build_detail_rows(reports: ReportBundle) -> DataFrame:
    xml = _row_xml(reports.detail.drop(*PARTITION_COLUMNS))
    row_number = quoted_col(reports.numbered_by).alias("number")
    return reports.fan_out(reports.detail.select(*PARTITION_COLUMNS, row_number, xml))


def _build_summary_rows(reports: ReportBundle) -> DataFrame:
    sort_key = F.monotonically_increasing_id().alias("place")
    summaries = {snapshot: reports.summary(snapshot) for snapshot in reports.row_counts}
    rendered_dfs = [
        summary_df.select(
            F.lit(snapshot).alias("snapshot_date"), sort_key, _row_xml(summary_df)
        )
        for snapshot, summary_df in summaries.items()
    ]
    numbered_df = number_rows(union_by_name(*rendered_dfs), ["place"], "number").drop(
        "place"
    )
    return numbered_df.withColumn("table", F.lit(reports.folder_name(SUMMARY)))


def _build_header_rows(reports: ReportBundle, volumes_df: DataFrame) -> DataFrame:
    """Build the header row for each sheet of each volume. An empty report still gets one volume."""
    summary_headers = {
        snapshot: _header_xml(reports.summary(snapshot))
        for snapshot in reports.row_counts
    }
    header = F.when(
        F.col("table") == reports.folder_name(SUMMARY),
        lookup("snapshot_date", summary_headers),
    ).otherwise(_header_xml(reports.detail.drop(*PARTITION_COLUMNS)))
    first_volumes_df = create_small_df(
        volumes_df.sparkSession,
        [(snapshot, 1) for snapshot in summary_headers],
        "snapshot_date date, volume bigint",
    )
    return (
        volumes_df.union(first_volumes_df)
        .distinct()
        .withColumn(
            "table", F.explode(F.lit(list(map(reports.folder_name, reports.tables))))
        )
        .withColumns({"number": F.lit(-1), "xml": header})
    )


def _header_xml(df: DataFrame) -> str:
    cells = "".join(_TEXT_START + escape(name) + _TEXT_END for name in df.columns)
    return f"<row>{cells}</row>"


def _row_xml(df: DataFrame) -> Column:
    cells = [fill_default(_cell_xml(field), "<c/>") for field in df.schema]
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>")).alias("xml")


def _cell_xml(field: StructField) -> Column:
    value = quoted_col(field.name)
    text = value.cast("string")
    if isinstance(field.dataType, IntegralType):
        return F.concat(F.lit("<c><v>"), text, F.lit("</v></c>"))
    for character in "&<>":
        text = F.replace(text, F.lit(character), F.lit(escape(character)))
    text_cell = F.concat(F.lit(_TEXT_START), text, F.lit(_TEXT_END))
    if not isinstance(field.dataType, DateType | TimestampNTZType):
        return text_cell
    seconds = F.timestamp_diff(
        "SECOND", F.to_date(value).cast("timestamp_ntz"), value.cast("timestamp_ntz")
    )
    serial_date = (
        F.datediff(F.to_date(value), F.lit(SERIAL_EPOCH.isoformat())) + seconds / 86_400
    )
    date_cell = F.concat(
        F.lit('<c s="1"><v>'), serial_date.cast("string"), F.lit("</v></c>")
    )
    return F.when(F.to_date(value) >= MIN_SERIAL_DATE, date_cell).otherwise(text_cell)
