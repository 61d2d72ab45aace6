"""Union CSV exports using schema inference, to explore what the files actually contain."""

from collections import Counter
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import sum_if
from marksdue.operators.columns import snake_case
from marksdue.runtime import collect_small
from marksdue.schemas import LINE_ID_COLUMNS
from marksdue.sources.csv_exports import (
    cell_at,
    cells,
    explode_lines,
    header_position,
    split_records,
)
from marksdue.sources.folders import is_export, read_delivered_files

MAX_COLUMNS = 2_000
# Fraction of a column's values that must match a type to infer it. The rest go to ``misfits``.
MIN_TYPE_MATCH_RATIO = 0.95

_BLANK_RECORD_PATTERN = r'\A(?:"")?+(?:,(?:"")?+)*+\z'


class ValueFormat(NamedTuple):
    """A text format for values, defined by a regex and an optional date format."""

    pattern: str
    date_format: str | None = None

    def matches(self, text: Column) -> Column:
        """Return whether the entire string matches this format."""
        return text.rlike(rf"\A(?:{self.pattern})\z")

    def read(self, text: Column, data_type: str) -> Column:
        """Parse ``text`` as ``data_type``, returning null if it does not match this format."""
        value = F.try_to_date(text, self.date_format) if self.date_format else text
        return F.when(self.matches(text), value.try_cast(data_type))


_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
VALUE_FORMATS = {
    "boolean": ValueFormat("(?i:true|false)"),
    "integer": ValueFormat("0|-?[1-9][0-9]{0,17}"),
    "padded": ValueFormat("0[0-9]+"),
    "fraction": ValueFormat(r"-?(?:0|[1-9][0-9]*)\.[0-9]+"),
    "iso_day": ValueFormat("[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "iso_moment": ValueFormat(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?"
    ),
    "day_first": ValueFormat(f"{_DAY}/{_MONTH}/[0-9]{{4}}", "d/M/yyyy"),
    "month_first": ValueFormat(f"{_MONTH}/{_DAY}/[0-9]{{4}}", "M/d/yyyy"),
    "month_name": ValueFormat(f"{_DAY} [A-Za-z]{{3}} [0-9]{{4}}", "d MMM yyyy"),
}


class InferredField(NamedTuple):
    """An inferred column: its header (name and occurrence number), data type and value formats."""

    header: tuple[str, int]
    kind: str
    notations: list[str]

    def read(self, text: Column) -> Column:
        """Parse ``text`` as the inferred type, returning null if none of its formats match."""
        parsed_values = [
            VALUE_FORMATS[name].read(text, self.kind) for name in self.notations
        ]
        return F.coalesce(*parsed_values) if parsed_values else text


def infer_field(
    header: tuple[str, int], value_count: int, format_counts: Counter[str]
) -> InferredField:
    """Infer the narrowest type matching at least ``MIN_TYPE_MATCH_RATIO`` of a column's values.

    Zero-padded numbers are treated as codes and remain strings. Ambiguous dates like ``03/04/2024``
    are resolved per column as day-first or month-first, whichever matches more values.
    """
    slash_format = max(
        ["day_first", "month_first"], key=lambda name: format_counts[name]
    )
    numeric_type = "double" if format_counts["fraction"] else "bigint"
    temporal_type = "timestamp_ntz" if format_counts["iso_moment"] else "date"
    formats_by_type = {
        "boolean": ["boolean"],
        numeric_type: [] if format_counts["padded"] else ["integer", "fraction"],
        temporal_type: ["iso_day", "iso_moment", "month_name", slash_format],
    }
    for data_type, formats in formats_by_type.items():
        matched = [name for name in formats if format_counts[name]]
        if (
            matched
            and sum(format_counts[name] for name in matched)
            >= MIN_TYPE_MATCH_RATIO * value_count
        ):
            return InferredField(header, data_type, matched)
    return InferredField(header, "string", [])


def _header_struct(name: Column, occurrence: Column) -> Column:
    return F.struct(name.alias("name"), occurrence.alias("use"))


def with_unique_headers(files_df: DataFrame) -> DataFrame:
    """Rename empty headers to ``Unnamed`` and number duplicate headers within each file."""
    names = F.transform(
        "header", lambda name: F.when(name == "", "Unnamed").otherwise(name)
    )

    def add_occurrence(name: Column, index: Column) -> Column:
        seen_names = F.slice(names, 1, index + 1)
        return _header_struct(
            name, F.size(F.filter(seen_names, lambda other: other == name))
        )

    return files_df.withColumn("header", F.transform(names, add_occurrence))


def infer_fields(files_df: DataFrame) -> list[InferredField]:
    """Infer fields by profiling every cell. Only one count per header and format is collected."""
    value_counts_df = (
        files_df.select("header", F.explode_outer("records").alias("record"))
        .withColumn("text", F.coalesce(cells(F.col("record")), F.array()))
        .select(F.inline(F.arrays_zip("header", "text")))
        .filter(F.col("header").isNotNull())
        .groupBy("header.name", "header.use", "text")
        .count()
    )
    text = F.col("text")
    profile_df = value_counts_df.groupBy("name", "use").agg(
        sum_if(text != "", "count"),
        *[
            sum_if(value_format.matches(text), "count")
            for value_format in VALUE_FORMATS.values()
        ],
    )
    header_stats = sorted(collect_small(profile_df, "different headers", MAX_COLUMNS))
    return [
        infer_field(
            (name, occurrence),
            non_empty_count,
            Counter(dict(zip(VALUE_FORMATS, counts))),
        )
        for name, occurrence, non_empty_count, *counts in header_stats
    ]


def union_files(files_df: DataFrame) -> DataFrame:
    """Union the exports by header into one row per non-blank record, keeping every column.

    Column names are converted to snake case. A value that does not match its column's type becomes
    null, and its raw text is preserved in ``misfits``, a JSON object keyed by column name.
    """
    records_df = with_unique_headers(split_records(files_df.filter(is_export())))
    fields = _index_by_column_name(infer_fields(records_df))
    positions = [
        header_position(_header_struct(*map(F.lit, field.header)))
        for field in fields.values()
    ]
    non_blank_records = F.filter(
        "records", lambda record: ~record.rlike(_BLANK_RECORD_PATTERN)
    )
    lines_df = explode_lines(
        records_df.withColumn("positions", F.array(positions)), non_blank_records
    )
    values, rescued_values = [], []
    for index, (name, field) in enumerate(fields.items()):
        text = cell_at(F.get("positions", index))
        values.append(field.read(text).alias(name))
        if field.notations:
            rescued_values.append(F.when(field.read(text).isNull(), text).alias(name))
    # The lambda also stops Spark codegen from putting all columns in one method too big to compile.
    extra_cells = F.filter(
        "cells", lambda cell, index: (index >= F.size("header")) & (cell != "")
    )
    rescued_values.append(
        F.when(F.size(extra_cells) > 0, extra_cells).alias("_surplus")
    )
    rescued_json = F.to_json(F.struct(rescued_values), {"ignoreNullFields": "true"})
    return lines_df.select(
        *LINE_ID_COLUMNS, *values, F.nullif(rescued_json, F.lit("{}")).alias("misfits")
    )


def _index_by_column_name(fields: list[InferredField]) -> dict[str, InferredField]:
    """Index fields by snake-case column name, adding a numeric suffix to resolve collisions."""
    by_name = {}
    for field in fields:
        base_name = snake_case(field.header[0]) or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        by_name[
            next(
                name
                for name in candidates
                if name not in (*by_name, *LINE_ID_COLUMNS, "misfits")
            )
        ] = field
    return by_name


@job
def stack_files_open_schema(
    spark: SparkSession, data_dir: str, folders: str | None = None
) -> DataFrame:
    """Union all CSV exports by header, keeping every column and inferring types and formats."""
    return union_files(read_delivered_files(spark, data_dir, "export_files", folders))
