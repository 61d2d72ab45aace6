"""Strict parsing, formatting and age calculation for class dates. Timestamps are timezone-naive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum age, in whole days, of the classes included in the summary.
LOOKBACK_DAYS = 365
# Days are formatted as "04 Feb 2024" and months as "Feb 2024".
DAY_FORMAT = "dd MMM yyyy"
MONTH_FORMAT = "MMM yyyy"
# The range of full years that fits in nanosecond timestamps, so any tool can read the reports.
FIRST_YEAR, LAST_YEAR = "1678", "2261"

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATETIME_PATTERN = (
    rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_PATTERN}:[0-5][0-9])?\z"
)


def parse_timestamp(value: Column, date_format: str | None = None) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, returning null for anything else.

    Date-typed columns are also accepted. For exports in another format, pass a ``date_format``
    such as ``d MMM yyyy``.
    """
    text = value.cast("string")
    if date_format:
        # Parse as UTC so that wall-clock times never fall into a daylight saving gap.
        utc_timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{date_format} X")
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        text = F.timestamp_add("SECOND", F.unix_seconds(utc_timestamp), epoch).cast(
            "string"
        )
    is_well_formed = text.rlike(_ISO_DATETIME_PATTERN) & F.substring(
        text, 1, 4
    ).between(FIRST_YEAR, LAST_YEAR)
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def normalize_to_iso(text: Column, date_format: str) -> Column:
    """Convert a date string to ``yyyy-MM-dd``, preserving any `` HH:mm:ss`` suffix.

    Return null unless the date round-trips through ``date_format`` and its year is in range.
    """
    time_suffix = F.regexp_extract(text, rf" {_TIME_PATTERN}:[0-5][0-9]\z", 0)
    date_text = F.left(text, F.length(text) - F.length(time_suffix))
    parsed_date = F.try_to_date(date_text, date_format)
    in_range = F.year(parsed_date).between(int(FIRST_YEAR), int(LAST_YEAR))
    is_valid = in_range & (F.date_format(parsed_date, date_format) == date_text)
    return F.when(is_valid, F.concat(parsed_date.cast("string"), time_suffix))


def extract_date(text: Column) -> Column:
    """Extract a ``yyyy-M-d`` or ``d/M/yyyy`` date from anywhere in the text, or return null."""
    year_first = F.regexp_replace(text, r"\b(\d\d?)/(\d\d?)/([12]\d{3})\b", "$3-$2-$1")
    return F.regexp_extract(year_first, r"\b[12]\d{3}-\d\d?-\d\d?", 0).try_cast("date")


def is_clock_time(text: Column) -> Column:
    """Return whether the text matches ``HH:mm`` exactly; false for null."""
    return F.coalesce(text.rlike(rf"\A{_TIME_PATTERN}\z"), F.lit(False))


def format_day(moment: Column | str) -> Column:
    """Format the date as ``04 Feb 2024``."""
    return F.date_format(F.to_date(moment), DAY_FORMAT)


def format_month(moment: Column | str) -> Column:
    """Format the month as ``Feb 2024``."""
    return F.date_format(F.to_date(moment), MONTH_FORMAT)


def month_key(moment: Column | str) -> Column:
    """Format the month as ``2024-02``, matching the roster naming convention."""
    return F.substring(F.to_date(moment).cast("string"), 1, 7)


def month_end(moment: Column | str) -> Column:
    """Return the last day of the month."""
    return F.last_day(F.to_date(moment))


def age_days(moment: Column, as_of: Column) -> Column:
    """Return the days from ``moment`` to the start of ``as_of``, floored (-0.5 becomes -1)."""
    day = F.to_date(moment)
    is_after_midnight = moment > day.cast("timestamp_ntz")
    return F.datediff(as_of, day).cast("bigint") - is_after_midnight.cast("bigint")


def is_within_lookback(
    moment: Column, as_of: Column, days: int = LOOKBACK_DAYS
) -> Column:
    """Return whether ``moment`` is at most ``days`` old; true for future dates, false for null."""
    return F.coalesce(age_days(moment, as_of) <= days, F.lit(False))


def date_array(dates: Iterable[date]) -> Column:
    """Build a literal array of dates, which may be empty."""
    # Split one string so that the query plan holds a single literal for any number of dates.
    date_strings = F.split(F.lit(" ".join(day.isoformat() for day in dates)), " ")
    return F.array_remove(date_strings, "").cast("array<date>")
