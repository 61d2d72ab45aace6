"""Row filters with explicit null handling."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.functions.dates import LOOKBACK_DAYS, is_within_lookback


def filter_equal(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; ``None`` matches nulls."""
    return df.filter(F.col(column).eqNullSafe(value))


def filter_not_equal(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Null-safe, whereas SQL's ``<>`` drops nulls."""
    return df.filter(~F.col(column).eqNullSafe(value))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows matching a small set of values, with predicate pushdown and partition pruning."""
    return df.filter(F.col(column).isin(sorted(values)))


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of ``columns`` are null."""
    return df.dropna(how="all", subset=list(columns))


def filter_trailing_days(df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep classes that were at most ``days`` old at export time, including future classes."""
    return df.filter(
        is_within_lookback(F.col("class_ts"), F.col("snapshot_date"), days)
    )
