"""The session ledger, which records when each session was first seen, last seen and cleared."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import date_array, month_key
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.digests import (
    find_changed_periods,
    digest,
    digests_by,
    get_stored_digests,
)
from marksdue.history.listings import merge_seen_snapshots, filter_trackable_rows
from marksdue.operators.filters import filter_in
from marksdue.operators.joins import replace_aliases, with_normalized_names
from marksdue.runtime import run_concurrently, materialize, resolve_output_dir
from marksdue.schemas import RAW_SESSION_KEY, SESSION_KEY, TABLE_SCHEMAS
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import periods, read_tables, select_snapshot

_TIME_SLOT_COLUMNS = ["class_day", "start_time", "class_type"]


def build_ledger_rows(sessions: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Add session lifecycle columns. ``cleared_on`` is the first snapshot after ``last_seen``."""
    last_seen = F.array_max("seen")
    return sessions.withColumns(
        {
            "first_seen": F.array_min("seen"),
            "last_seen": last_seen,
            "times_seen": F.size("seen").cast("bigint"),
            "cleared_on": calendar.after(last_seen),
        }
    )


def get_ledger_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the ledger table at ``out``, partitioned by class month."""
    return StoredTable(spark, out, split_by="class_month")


def merge_into_ledger(
    ledger: StoredTable, exports: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Upsert sessions into a table from ``get_ledger_table``, close absent ones, and return it.

    The result equals a full rebuild from the latest version of every snapshot ever ingested. A
    new or changed snapshot replaces the ledger's data for that date, and only the affected class
    month partitions are rewritten. Snapshot dates are stored per name variant, before alias
    resolution, so a change to the alias list applies to the full history, even if the source
    exports are no longer available.
    """
    incoming_digests, (alias_digest,) = run_concurrently(
        ledger.spark,
        [
            partial(digests_by, exports, "snapshot_date", RAW_SESSION_KEY),
            aliases.agg(digest(list(TABLE_SCHEMAS["teacher_aliases"]))).first,
        ],
    )
    stored_digests = get_stored_digests(ledger)
    aliases_changed = ledger.notes().get("alias_list") != alias_digest
    pending_dates = [
        date.fromisoformat(day)
        for day in find_changed_periods(incoming_digests, stored_digests)
    ]
    if pending_dates or aliases_changed:
        metadata = {
            "digests": stored_digests | incoming_digests,
            "alias_list": alias_digest,
        }
        calendar = SnapshotCalendar(map(date.fromisoformat, metadata["digests"]))
        variants = _extract_name_variants(
            filter_in(exports, "snapshot_date", pending_dates), calendar
        )
        if aliases_changed:
            variants = (
                variants.union(_exclude_pending_snapshots(ledger.read(), pending_dates))
                if stored_digests
                else variants
            )
            ledger.replace(
                _build_ledger_entries(variants, aliases, calendar), **metadata
            )
        else:
            variants = materialize(variants)
            months = _find_months_to_rewrite(
                ledger.read(), variants, pending_dates, calendar
            )
            retained_variants = _exclude_pending_snapshots(
                filter_in(ledger.read(), "class_month", months), pending_dates
            )
            entries = _build_ledger_entries(
                variants.union(retained_variants), aliases, calendar
            )
            ledger.replace_splits(entries, months, **metadata)
    return ledger.read().drop("spellings", "class_month")


def _extract_name_variants(exports: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    raw_sessions = calendar.snapshots_per(exports, RAW_SESSION_KEY)
    return with_normalized_names(filter_trackable_rows(raw_sessions)).select(
        *_TIME_SLOT_COLUMNS, "tidy_name", "seen"
    )


def _exclude_pending_snapshots(
    entries: DataFrame, pending_dates: list[date]
) -> DataFrame:
    """Remove the pending dates from the stored name variants, dropping variants with none left."""
    variants = entries.select(*_TIME_SLOT_COLUMNS, F.inline("spellings"))
    remaining_dates = F.array_except("seen", date_array(pending_dates))
    return variants.withColumn("seen", remaining_dates).filter("size(seen) > 0")


def _build_ledger_entries(
    variants: DataFrame, aliases: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    sessions = (
        replace_aliases(variants, "tidy_name", aliases)
        .groupBy(*SESSION_KEY)
        .agg(F.collect_list(F.struct("tidy_name", "seen")).alias("spellings"))
        .select("*", merge_seen_snapshots(F.col("spellings.seen")))
    )
    entries = build_ledger_rows(sessions, calendar).withColumn(
        "class_month", month_key("class_day")
    )
    return entries.drop("seen").hint("rebalance", "class_month")


def _find_months_to_rewrite(
    entries: DataFrame,
    variants: DataFrame,
    pending_dates: list[date],
    calendar: SnapshotCalendar,
) -> list[str]:
    """Return class months of sessions the pending snapshots list, used to list, or newly clear."""
    # This bound is pushed down to the scan, which then skips files of long-cleared sessions.
    min_last_seen = calendar.dates[max(calendar.dates.index(pending_dates[0]) - 1, 0)]
    previously_listed = F.arrays_overlap(
        F.flatten("spellings.seen"), date_array(pending_dates)
    )
    clearance_changed = ~F.col("cleared_on").eqNullSafe(calendar.after("last_seen"))
    affected = entries.filter(
        (F.col("last_seen") >= min_last_seen) & (previously_listed | clearance_changed)
    )
    months = affected.select("class_month").union(
        variants.select(month_key("class_day"))
    )
    return periods(months, "class_month")


@job
def session_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Incrementally merge the exports into the ledger at ``out`` and return it.

    If ``snapshot`` is given, only that export is read.
    """
    exports, aliases = read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    if snapshot is not None:
        exports = select_snapshot(exports, snapshot)
    ledger = get_ledger_table(spark, resolve_output_dir(spark, out, "ledger"))
    return merge_into_ledger(ledger, exports, aliases)
