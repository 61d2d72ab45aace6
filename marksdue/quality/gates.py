"""Data quality gates that fail a report before anything is written and list the values to fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.errors import CheckFailedError

MAX_REPORTED_VALUES = 20


def require_mapped_teachers(detail: DataFrame) -> None:
    """Fail if any teacher has no area. To fix, add the teacher to the roster or add an alias."""
    _raise_on_violations(
        detail, F.col("teacher_area").isNull(), "teacher", "teachers without an area"
    )


def require_rows_conserved(routed: DataFrame) -> None:
    """Fail if any area has no route, since bucket row counts must add up to the detail's."""
    _raise_on_violations(
        routed,
        F.col("bucket_name").isNull(),
        "teacher_area",
        "areas that reach no bucket",
    )


def require_parseable_dates(sessions: DataFrame) -> None:
    """Fail on unparseable class dates, which would silently drop sessions from the summary."""
    _raise_on_violations(
        sessions, F.col("bad_date"), "teacher", "teachers with an unreadable class date"
    )


def _raise_on_violations(
    df: DataFrame, is_invalid: Column, column: str, description: str
) -> None:
    violations = df.filter(is_invalid).select(column).distinct()
    reported = [
        value for (value,) in violations.orderBy(column).take(MAX_REPORTED_VALUES)
    ]
    if reported:
        remaining = violations.count() - len(reported)
        raise CheckFailedError(
            f"{description}: {reported}"
            + (f" and {remaining:,} more" if remaining else "")
        )
