"""Tests for what data quality checks provide beyond findings, such as quarantine, gates and suggestions."""

from collections import Counter

import pytest

from marksdue.errors import CheckFailedError, NoInputError
from marksdue.quality.files import (
    check_snapshot_files,
    select_file_without_empty_columns,
)
from marksdue.quality.gates import MAX_REPORTED_VALUES
from marksdue.quality.lists import area_label_suggestions, exclusion_suggestions
from marksdue.quality.remedies import (
    class_date_suggestions,
    resigned_teacher_suggestions,
)
from marksdue.quality.report_checks import (
    check_row_conservation,
    check_unmapped_teachers,
)
from marksdue.quality.rows import ValidatedExports, validate_export_rows
from marksdue.sources.tables import read_exports
from tests.samples import LAST_WEEK, MONTH, TODAY, numbered, row
from tests.support import read_table_rows, collect_tuples


def test_every_row_is_either_valid_or_quarantined(spark, awkward, out):
    violations_df = validate_export_rows(spark, awkward, out)
    validated = ValidatedExports(spark, out)
    quarantined_df = validated.quarantine().drop("reasons")
    stored_rows = collect_tuples(validated.sound()) + collect_tuples(quarantined_df)
    assert Counter(stored_rows) == Counter(collect_tuples(read_exports(spark, awkward)))
    assert set(collect_tuples(quarantined_df, "src_order")) == set(
        collect_tuples(violations_df, "src_order")
    )


def test_duplicate_file_detection_compares_row_frequencies_and_ignores_order(
    spark, tables
):
    files = {"z": "aab", "copy": "aba", "other counts": "abb", "fewer": "ab"}
    rows = [row(teacher, file_name=name) for name in files for teacher in files[name]]
    result_df = check_snapshot_files(spark, tables(raw_export=numbered(*rows)))
    assert collect_tuples(
        result_df.where("copy_of IS NOT NULL"), "file_name", "copy_of"
    ) == [("copy", "z")]


def test_selects_file_without_empty_columns(spark, tables):
    sparse_fields = {
        "start_time": None,
        "level_unit": None,
        "service_type": None,
        "file_name": "a.xls",
    }
    rows = numbered(
        row("bo", **sparse_fields), row("cy"), row("ada", code=None, **sparse_fields)
    )
    exports_df = read_exports(spark, tables(raw_export=rows[::-1]))
    result_df = select_file_without_empty_columns(exports_df, TODAY, "a.xls")
    assert list(result_df.toArrow().to_pydict().items()) == [
        ("teacher", ["bo", "ada"]),
        ("class_type", ["Lesson", "Lesson"]),
        ("class_date", ["2024-03-05", "2024-03-05"]),
        ("start_time", [None, None]),
        ("code", ["001", None]),
        ("center_name", ["North", "North"]),
    ]


@pytest.mark.parametrize("check", [check_unmapped_teachers, check_row_conservation])
def test_quality_gate_blocks_only_failing_run(spark, tables, check):
    rows = numbered(row("Fay Hill", snapshot_date=LAST_WEEK), row("ada lane"))
    data_dir = tables(raw_export=rows, report_runs=[(LAST_WEEK, MONTH), (TODAY, MONTH)])
    check(spark, data_dir, gate=TODAY)
    with pytest.raises(CheckFailedError):
        check(spark, data_dir, gate=LAST_WEEK)
    with pytest.raises(NoInputError, match="no run"):
        check(spark, data_dir, gate=TODAY.replace(year=2020))


def test_quality_gate_error_truncates_values_and_counts_remainder(spark, tables):
    unmapped_rows = [row(f"Stranger {i:02d}") for i in range(MAX_REPORTED_VALUES + 5)]
    with pytest.raises(CheckFailedError, match="Stranger 00.* and 5 more"):
        check_unmapped_teachers(
            spark, tables(raw_export=numbered(*unmapped_rows)), gate=TODAY
        )


def test_corrupted_dates_are_recovered_from_other_exports(spark, medium, tables):
    exports = read_table_rows(medium, "raw_export")
    for record in exports:
        if record["snapshot_date"] == LAST_WEEK and record["class_date"]:
            # Synthetic corruption: hex-encode the date so only the test can decode the original.
            record["class_date"] = record["class_date"][:10].encode().hex()
    suggestions_df = class_date_suggestions(spark, tables(raw_export=exports))
    corrupted_df = suggestions_df.where(suggestions_df.snapshot_date == LAST_WEEK)
    outcomes = Counter(
        day and str(day) == bytes.fromhex(encoded_date).decode()
        for encoded_date, day in collect_tuples(
            corrupted_df, "class_date", "suggested_day"
        )
    )
    assert outcomes[True] > 0.7 * outcomes.total()
    assert outcomes[False] < 0.05 * outcomes.total()


def test_most_inactive_teachers_are_known_resignations(spark, medium):
    inactive_teachers = (
        resigned_teacher_suggestions(spark, medium).toArrow().to_pandas()
    )
    assert inactive_teachers.already_excluded.mean() > 0.5


def test_exclusion_suggestions_correct_typos_and_skip_valid_or_stale_entries(
    spark, tables
):
    resigned = [
        "Eli Gray",
        "Long Gone",
        "ADA LANE ",
        "Bo O'Hara-KingGus Ito",
        "McEli Gray",
    ]
    session = "Ada Lane 04 Feb 2024 16:00 Club"
    closed_sessions = [
        session,
        "ada lane 4 feb 2024 16:00 club",
        "Ada Lane 14 Feb 2024 16:00 Club",
    ]
    data_dir = tables(
        excluded_teachers=list(zip(resigned)),
        excluded_sessions=list(zip(closed_sessions)),
    )
    assert sorted(
        collect_tuples(
            exclusion_suggestions(spark, data_dir), "entry", "suggested_entry"
        )
    ) == [
        ("ADA LANE ", "Ada Lane"),
        ("Bo O'Hara-KingGus Ito", "Bo O'Hara-King"),
        ("Bo O'Hara-KingGus Ito", "Gus Ito"),
        (closed_sessions[1], session),
    ]


def test_unrouted_area_suggestions_prefer_spelling_over_center(spark, tables):
    center_areas = [("North", area) for area in ("SBY", "SBY", "BDG", "jkt1", "Annex")]
    roster = [
        (MONTH, "Ada Lane", None, *center_area)
        for center_area in [*center_areas, ("Far", "XYZ")]
    ]
    suggestions_df = area_label_suggestions(spark, tables(roster=roster))
    assert sorted(
        collect_tuples(suggestions_df, "teacher_area", "suggested_area", "basis")
    ) == [
        ("Annex", "SBY", "center"),
        ("XYZ", None, None),
        ("jkt1", "JKT 1", "spelling"),
    ]
