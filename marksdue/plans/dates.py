"""Normalize class dates to ``yyyy-MM-dd``, the format that all jobs expect."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import parse_timestamp, normalize_to_iso
from marksdue.functions.values import lookup, sum_if
from marksdue.operators.grouping import count_by
from marksdue.runtime import collect_small, resolve_output_dir, unsorted_writes
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import read_exports

log = logging.getLogger(__name__)

# If several formats parse the same number of rows, the first one listed is chosen.
DATE_FORMATS = ("yyyy-MM-dd", "d MMM yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
# Pass this as the date format to infer one for each snapshot.
INFER = "infer"


class DateFormatResult(NamedTuple):
    """A snapshot's inferred date format (``None`` if no row parses) and unparseable date count."""

    date_format: str | None
    unreadable: int


def infer_date_formats(
    exports: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> dict[date, DateFormatResult]:
    """Find the format that parses the most rows per snapshot, testing only distinct strings."""
    date_counts = count_by(exports, ["snapshot_date", "class_date"], "export_rows")
    parsed = [
        normalize_to_iso(F.col("class_date"), date_format) for date_format in formats
    ]
    count_exprs = [
        sum_if(col.isNotNull(), "export_rows") for col in [F.col("class_date"), *parsed]
    ]
    results = {}
    for day, total, *match_counts in collect_small(
        date_counts.groupBy("snapshot_date").agg(*count_exprs), "dates"
    ):
        max_count = max(match_counts, default=0)
        results[day] = DateFormatResult(
            formats[match_counts.index(max_count)] if max_count else None,
            total - max_count,
        )
    for day, result in sorted(results.items()):
        log.info("%s writes dates as %s, and %d stay unreadable", day, *result)
    return results


def convert_class_date(results: dict[date, DateFormatResult]) -> Column:
    """Convert ``class_date`` to ``yyyy-MM-dd``, preserving any time component.

    Returns null where the snapshot's inferred format cannot parse the value.
    """
    cases = []
    for date_format in sorted(
        {result.date_format for result in results.values()} - {None}
    ):
        days = [
            day for day, result in results.items() if result.date_format == date_format
        ]
        normalized = normalize_to_iso(F.col("class_date"), date_format)
        cases.append(F.when(F.col("snapshot_date").isin(days), normalized))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def with_iso_dates(exports: DataFrame, date_format: str | None) -> DataFrame:
    """Convert class dates to ISO using a format or ``INFER``, leaving unparseable values as is."""
    if date_format is None:
        return exports
    if date_format == INFER:
        converted = convert_class_date(infer_date_formats(exports))
    else:
        timestamp_str = parse_timestamp(F.col("class_date"), date_format).cast("string")
        converted = F.replace(timestamp_str, F.lit(" 00:00:00"))
    return exports.withColumn("class_date", F.coalesce(converted, "class_date"))


def write_with_iso_dates(
    exports: DataFrame, out: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Write the exports with ISO dates to ``out``, overwriting their snapshot partitions.

    The table can be used as ``raw_export``, and its metadata stores each snapshot's
    ``DateFormatResult``. Returns the conversion result for each row.
    """
    results = infer_date_formats(exports, formats)
    converted = convert_class_date(results)
    class_date = F.coalesce(converted, "class_date")
    table = StoredTable(exports.sparkSession, out, split_by="snapshot_date")
    metadata = table.notes()
    metadata["dates"] = metadata.get("dates", {}) | {
        str(day): result._asdict() for day, result in results.items()
    }
    # Later loads into this table continue row numbering from this high-water mark.
    max_src_order = exports.agg(F.max("src_order")).first()[0] or 0
    metadata["rows_loaded"] = max(metadata.get("rows_loaded", 0), max_src_order)
    with unsorted_writes(exports.sparkSession):
        table.replace_splits(
            exports.withColumn("class_date", class_date), results, **metadata
        )
    format_by_snapshot = {day: result.date_format for day, result in results.items()}
    return exports.select(
        "src_order",
        "snapshot_date",
        F.col("class_date").alias("date_text"),
        lookup("snapshot_date", format_by_snapshot).alias("date_format"),
        class_date.alias("class_date"),
        converted.isNotNull().alias("readable"),
    )


@job
def convert_class_dates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    date_formats: str | None = None,
) -> DataFrame:
    """Infer each export's date format, write the rows with ISO dates, and list the conversions."""
    formats = date_formats.split("|") if date_formats else DATE_FORMATS
    output_dir = resolve_output_dir(spark, out, "raw-export")
    return write_with_iso_dates(read_exports(spark, data_dir), output_dir, formats)
