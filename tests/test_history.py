"""Tests that incremental merges into the stored ledger and roster match a full rebuild."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marksdue.history.ledger import (
    merge_into_ledger,
    session_ledger_merge,
    get_ledger_table,
)
from marksdue.history.roster import roster_current_upsert, upsert_roster
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import periods, read_table, read_tables
from tests.samples import LAST_WEEK, MONTH, TODAY, numbered, row
from tests.support import (
    Stopped,
    assert_matches_spec,
    read_files,
    make_input_df,
    interrupt_on_call,
    collect_tuples,
)


def test_ledger_merge_handles_out_of_order_partial_and_repeated_snapshots(
    spark, awkward, out
):
    exports_df, aliases_df = read_tables(
        spark, awkward, "raw_export", "teacher_aliases"
    )
    snapshots = periods(exports_df)
    snapshot_col = F.col("snapshot_date")
    ledger_table = get_ledger_table(spark, out)
    partial_load_filter = snapshot_col.isin(snapshots[3:7]) & (
        F.col("file_name") != "Pending List.xls"
    )
    merge_into_ledger(ledger_table, exports_df.filter(partial_load_filter), aliases_df)
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        merge_into_ledger(ledger_table, exports_df, aliases_df)
    merge_into_ledger(
        ledger_table, exports_df.filter(snapshot_col.isin(snapshots[6:])), aliases_df
    )
    merged_df = merge_into_ledger(
        ledger_table, exports_df.filter(snapshot_col.isin(snapshots[:7])), aliases_df
    )
    assert_matches_spec(merged_df, awkward, "session_ledger_merge")

    files_before = read_files(out)
    merge_into_ledger(ledger_table, exports_df, aliases_df)
    assert read_files(out) == files_before


def test_new_alias_renames_session_without_clearing_it(spark, tables, out):
    rows = numbered(row("Ada Lanne", snapshot_date=LAST_WEEK), row("Ada Lanne"))

    def run_merge(export_rows, *aliases):
        data_dir = tables(raw_export=export_rows, teacher_aliases=aliases)
        ledger_df = session_ledger_merge(spark, data_dir, out)
        return collect_tuples(ledger_df, "teacher", "times_seen", "cleared_on")

    assert run_merge(rows[:1]) == [("Ada Lanne", 1, None)]
    assert run_merge(rows, ("Ada Lanne", "Ada Lane")) == [("Ada Lane", 2, None)]
    # Alias changes still apply to last week's stored record after its export is removed.
    assert run_merge(rows[1:], ("Ada Lanne", "Ida Lane")) == [("Ida Lane", 2, None)]
    assert run_merge(rows[1:]) == [("Ada Lanne", 2, None)]


def test_ledger_matches_full_rebuild_after_each_correction(spark, tables, out):
    ann_aliases = [("An A", "Ann")]
    versions = [
        (["Ann", "Bob"], ["An A"], []),
        (["Ann", "Cy"], ["An A"], []),
        (["Ann", "Cy", "Cy"], ["An A", "An A", "Cy"], []),
        (["Ann", "Cy"], ["An A", "Cy"], ann_aliases),
        (["Cy"], ["An A"], ann_aliases),
    ]
    for previous_names, current_names, aliases in versions:
        rows = [
            *[row(name, snapshot_date=LAST_WEEK) for name in previous_names],
            *map(row, current_names),
        ]
        data_dir = tables(raw_export=numbered(*rows), teacher_aliases=aliases)
        ledger_df = session_ledger_merge(spark, data_dir, out)
        assert_matches_spec(ledger_df, data_dir, "session_ledger_merge")


def test_incremental_merge_does_not_rewrite_unchanged_partitions(spark, tables, out):
    rows = [
        row("Ann", "2024-01-05", snapshot_date=LAST_WEEK - timedelta(7)),
        row("Ann", "2024-02-05", snapshot_date=LAST_WEEK),
        row("Ann", "2024-03-05"),
    ]
    session_ledger_merge(spark, tables(raw_export=numbered(*rows[:2])), out)
    files_before = set(get_ledger_table(spark, out).read().inputFiles())
    data_dir = tables(raw_export=numbered(*rows))
    ledger_df = session_ledger_merge(spark, data_dir, out, snapshot=TODAY)
    assert_matches_spec(ledger_df, data_dir, "session_ledger_merge")
    unchanged_files = files_before & set(ledger_df.inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "class_month=2024-01"
    }


def test_ledger_merge_handles_long_snapshot_history(spark, tables):
    rows = [
        row(f"Teacher {interval_days}", snapshot_date=TODAY - timedelta(days_ago))
        for interval_days in (1, 2, 62, 63, 64, 126)
        for days_ago in range(interval_days - 1, 200, interval_days)
    ]
    data_dir = tables(raw_export=numbered(*rows))
    assert_matches_spec(
        session_ledger_merge(spark, data_dir), data_dir, "session_ledger_merge"
    )


def test_roster_upsert_handles_out_of_order_and_repeated_months(spark, awkward, out):
    roster_df = read_table(spark, awkward, "roster")
    current_table = StoredTable(spark, out)
    first_month, second_month, third_month, last_month = periods(
        roster_df, "roster_month"
    )
    for months in ([third_month], [first_month], [last_month, third_month]):
        upsert_roster(
            current_table, roster_df.filter(F.col("roster_month").isin(months))
        )
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        upsert_roster(current_table, roster_df)
    assert second_month not in current_table.notes()["digests"]
    assert_matches_spec(
        upsert_roster(current_table, roster_df), awkward, "roster_current_upsert"
    )


def test_upserting_latest_month_overwrites_value_with_null(spark, out):
    current_table = StoredTable(spark, out)
    for area in ("SBY", None):
        roster_df = make_input_df(
            spark, "roster", [(MONTH, "Ada Lane", "Teacher", "North", area)]
        )
        assert collect_tuples(
            upsert_roster(current_table, roster_df), "teacher_area", "active"
        ) == [(area, True)]


def test_current_roster_matches_full_rebuild_after_editing_any_month(
    spark, tables, out
):
    versions = [
        {
            "2024-01": {"Ada": "SBY", "Bo": "SBY"},
            MONTH: {"Ada": "BDG", "Cy": "SBY", "Eli": None},
        },
        {"2024-01": {"Ada": "SBY", "Bo": "BDG", "Dee": "SBY"}, MONTH: {"Cy": "SBY"}},
        {"2024-01": {"Cy": "BDG"}, MONTH: {"Cy": "SBY"}},
    ]
    for roster_by_month in versions:
        roster_rows = [
            (month, name, None, None, area)
            for month, area_by_teacher in roster_by_month.items()
            for name, area in area_by_teacher.items()
        ]
        data_dir = tables(roster=roster_rows)
        current_df = roster_current_upsert(spark, data_dir, out)
        assert_matches_spec(current_df, data_dir, "roster_current_upsert")
