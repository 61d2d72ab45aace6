"""Tests for generating draft reports for blocked runs using the suggested corrections."""

from unittest import mock

import pytest

from marksdue.operators import joins
from marksdue.plans import detail
from marksdue.quality.remedies import class_date_suggestions
from marksdue.quality.repairs import (
    get_corrections_table,
    get_draft_report_folder,
    repair_held_back_runs,
)
from tests.samples import LAST_WEEK, MONTH, TODAY, numbered, row
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    read_files,
    measured_stages,
    collect_tuples,
)


def test_drafts_repaired_run_and_reports_unresolved_issues(spark, tables, out):
    rows = [
        row("Ada Lanne"),
        row("Bo Moss", "31/01/2024"),
        row("Bo Moss", "2024-01-31"),
    ]
    rows += [row("Fay Hill", "TBC", snapshot_date=LAST_WEEK)] * 2
    data_dir = tables(
        raw_export=numbered(*rows),
        roster=[
            ("2024-01", "Bo Moss", None, "Harbor", "sby"),
            (MONTH, "Bo Moss", None, "Harbor", "sby"),
            (MONTH, "Ada Lane", None, "North", "JKT 1"),
        ],
        report_runs=[(LAST_WEEK, MONTH), (TODAY, "2024-01")],
    )
    input_files = read_files(data_dir)
    assert sorted(collect_tuples(repair_held_back_runs(spark, data_dir, out))) == [
        (LAST_WEEK, "bad_date", "TBC", 2, 2, False),
        (LAST_WEEK, "unmapped", "Fay Hill", 1, 1, False),
        (TODAY, "bad_date", "31/01/2024", 1, 0, True),
        (TODAY, "unmapped", "Ada Lanne", 1, 0, True),
        (TODAY, "unrouted", "sby", 2, 0, True),
    ]
    corrections_df = get_corrections_table(spark, out).read()
    assert sorted(
        collect_tuples(
            corrections_df, "snapshot_date", "field", "old_value", "new_value"
        )
    ) == [
        (TODAY, "class_date", "31/01/2024", "2024-01-31"),
        (TODAY, "roster_month", "2024-01", MONTH),
        (TODAY, "teacher", "Ada Lanne", "Ada Lane"),
        (TODAY, "teacher_area", "sby", "SBY"),
    ]
    drafts = get_draft_report_folder(spark, out)
    assert list(drafts.finished([LAST_WEEK, TODAY])) == [TODAY]
    assert collect_tuples(drafts.read(TODAY, "All Area"), "Teacher") == [
        ("Ada Lane",),
        ("Bo Moss",),
    ]
    assert read_files(data_dir) == input_files


def test_valid_run_is_used_for_date_imputation_but_not_sorted(spark, tables, out):
    rows = [row("Ada Lane", snapshot_date=LAST_WEEK), row("Ada Lane", "TBC")]
    data_dir = tables(
        raw_export=numbered(*rows), report_runs=[(LAST_WEEK, MONTH), (TODAY, MONTH)]
    )
    with mock.patch.object(
        detail, "number_rows", wraps=detail.number_rows
    ) as number_rows_spy:
        issues_df = repair_held_back_runs(spark, data_dir, out)
    assert collect_tuples(issues_df) == [(TODAY, "bad_date", "TBC", 1, 0, True)]
    assert [
        collect_tuples(call.args[0], "snapshot_date")
        for call in number_rows_spy.mock_calls
    ] == [[(TODAY,)]]


def test_shuffles_only_rows_for_students_in_undated_sessions(spark, tables):
    rows = [row("Ada Lane", code=str(code)) for code in range(5_000)]
    data_dir = tables(raw_export=numbered(*rows, row("Ada Lane", "TBC", code="7")))
    with measured_stages(spark) as stages:
        assert collect_tuples(class_date_suggestions(spark, data_dir), "basis") == [
            ("students",)
        ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50


@pytest.mark.parametrize("most_keys", [0, 100])
def test_null_and_duplicate_keys_match_spec_with_and_without_prefilter(
    spark, tables, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MAX_SCREENED_KEYS", most_keys)
    key_overrides = [
        {},
        {},
        *({name: None} for name in ("teacher", "code", "start_time", "class_type")),
    ]
    rows = [
        row("Ada", day) | override
        for day in ("2024-03-05", "TBC", "", None)
        for override in key_overrides
    ]
    rows += [row("Ada", day, code="002") for day in ("2024-03-06", "2024-03-07", "TBC")]
    data_dir = tables(raw_export=numbered(*rows))
    assert_matches_spec(
        class_date_suggestions(spark, data_dir), data_dir, "class_date_suggestions"
    )


def test_broadcast_prefilter_is_skipped_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SCREENED_KEYS", 3)
    df = spark.range(10)
    assert joins.prefilter_by_keys(df, spark.range(0), ["id"]).isEmpty()
    assert joins.prefilter_by_keys(df, spark.range(3), ["id"]).count() == 3
    assert joins.prefilter_by_keys(df, spark.range(4), ["id"]) is df


def test_unnumbered_detail_has_same_rows_as_numbered_detail(spark, awkward):
    inputs = detail.read_inputs(spark, awkward)
    expected_df = detail.numbered_detail(*inputs).drop("row_no")
    assert_same_rows(detail.unnumbered_detail(*inputs).toArrow(), expected_df.toArrow())
