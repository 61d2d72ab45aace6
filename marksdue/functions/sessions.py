"""The human-readable session identifier used in the exclusion list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksdue.functions.dates import format_day


def session_identifier(class_ts: Column | str) -> Column:
    """Concatenate teacher, date, start time and class type: ``Ada Lane 04 Feb 2024 17:30 Lesson``.

    The result is null if any field is null, so an incomplete session is never excluded by accident.
    """
    space = F.lit(" ")
    return F.concat(
        "teacher", space, format_day(class_ts), space, "start_time", space, "class_type"
    )
