"""Listings and tracked sessions, the base datasets for all comparisons across exports.

A listing is an export row that is complete enough to be matched across exports. A tracked
session groups the listings that share a session key: clean teacher name, day, start time and
class type. Rosters and exclusion lists are not applied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.history.calendar import SnapshotCalendar
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.joins import with_clean_names
from marksdue.plans.detail import filter_taught_sessions, with_class_ts
from marksdue.schemas import RAW_SESSION_KEY, SESSION_KEY
from marksdue.sources.tables import periods, read_tables


def filter_trackable_rows(df: DataFrame) -> DataFrame:
    """Keep valid listings and add ``class_ts`` and ``class_day``, leaving names unchanged."""
    complete_rows = drop_null_keys(filter_taught_sessions(df), *RAW_SESSION_KEY)
    parsed_rows = drop_null_keys(with_class_ts(complete_rows), "class_ts")
    return parsed_rows.withColumn("class_day", F.to_date("class_ts"))


def listings(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return valid listings with their session key. Callers aggregate student-level rows first."""
    return with_clean_names(filter_trackable_rows(df), aliases)


def distinct_listings(
    exports: DataFrame, aliases: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct combinations of the session key and the given export columns."""
    raw_rows = exports.select(*RAW_SESSION_KEY, *columns).distinct()
    return listings(raw_rows, aliases).select(*SESSION_KEY, *columns).distinct()


def build_tracked_sessions(
    exports: DataFrame, aliases: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Return one row per tracked session, with its sorted snapshot dates in ``seen``."""
    raw_sessions = calendar.snapshots_per(exports, RAW_SESSION_KEY)
    return (
        listings(raw_sessions, aliases)
        .groupBy(*SESSION_KEY)
        .agg(merge_seen_snapshots(F.collect_list("seen")))
    )


def merge_seen_snapshots(date_arrays: Column) -> Column:
    """Flatten arrays of snapshot dates into one sorted, deduplicated array named ``seen``."""
    return F.sort_array(F.array_distinct(F.flatten(date_arrays))).alias("seen")


def explode_session_snapshots(sessions: DataFrame) -> DataFrame:
    """Explode ``seen`` into one row per tracked session and ``snapshot_date``."""
    return sessions.withColumn("snapshot_date", F.explode_outer("seen"))


def read_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SnapshotCalendar]:
    """Read all exports and return their tracked sessions and snapshot calendar."""
    exports, aliases = read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    calendar = SnapshotCalendar(periods(exports))
    return build_tracked_sessions(exports, aliases, calendar), calendar
