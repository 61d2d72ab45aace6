"""Select, drop and rename columns. Unlike plain Spark, these fail on an unknown column name."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.errors import SchemaError
from marksdue.schemas import require_columns


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def snake_case(header: str) -> str:
    """Convert a header to snake case: ``Level / Unit`` becomes ``level_unit``."""
    return re.sub(r"\W+", "_", header).strip("_").lower()


def to_lower_spaced(header: str) -> str:
    """Convert a header to lowercase words: ``Start_Time`` becomes ``start time``."""
    return header.replace("_", " ").lower()


def title_spaced(header: str) -> str:
    """Convert a header to title case: ``start_time`` becomes ``Start Time``."""
    return to_lower_spaced(header).title()


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return require_columns(rows, names).select([quoted_col(name) for name in names])


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    return require_columns(rows, names).drop(*names)


def rename_columns(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, raising ``SchemaError`` if the resulting names collide."""
    new_names = [
        mapping.get(name, name) for name in require_columns(rows, mapping).columns
    ]
    duplicates = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"several columns would be named {duplicates}")
    return rows.toDF(*new_names)


def rename_columns_with(
    rows: DataFrame, rename_fn: Callable[[str], str], keep: Collection[str] = ()
) -> DataFrame:
    """Rename all columns except those in ``keep`` using a function such as ``title_spaced``."""
    return rename_columns(
        rows, {name: rename_fn(name) for name in rows.columns if name not in keep}
    )


def with_export_date(rows: DataFrame) -> DataFrame:
    """Add ``date_exported``, so that a row copied out of a report still shows its freshness."""
    return rows.withColumn("date_exported", F.col("snapshot_date"))


def drop_null_columns(rows: DataFrame, protected: Collection[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``protected``. Scans ``rows`` once."""
    non_null_counts = rows.agg(
        *[F.count(quoted_col(name)) for name in rows.columns]
    ).first()
    null_cols = [
        name for name, count in zip(rows.columns, non_null_counts) if not count
    ]
    return rows.drop(*[name for name in null_cols if name not in protected])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
