"""Tests that compare sampling and approximate counts against exact results."""

import math
from collections import Counter, defaultdict
from pathlib import Path

from marksdue.analytics.sampling import stratified_sample
from marksdue.analytics.sketches import (
    approx_waiting_students,
    estimate_distinct_students,
)
from marksdue.analytics.teachers import teacher_reminder_digest
from marksdue.plans.detail import clean_sessions
from marksdue.sinks.tables import StoredTable
from tests.samples import TODAY, numbered, row
from tests.support import run_sql, collect_tuples


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, large
):
    detail = clean_sessions(spark, large).select(
        "snapshot_date", "teacher_area", "row_no"
    )
    ranks = defaultdict(dict)
    for day, area, row_no in collect_tuples(detail):
        ranks[day, area][row_no] = len(ranks[day, area]) + 0.5
    sample = collect_tuples(stratified_sample(detail))

    sample_sizes = Counter((day, area) for day, area, *_ in set(sample))
    assert sample_sizes == {
        stratum: math.ceil(len(rows) / 50) for stratum, rows in ranks.items()
    }
    quartile_counts = Counter()
    for day, area, row_no, size, weight in sample:
        assert (size, weight) == (len(ranks[day, area]), size / sample_sizes[day, area])
        quartile_counts[int(4 * ranks[day, area][row_no] / size)] += 1
    assert all(
        0.22 < quartile_counts[quartile] / len(sample) < 0.28 for quartile in range(4)
    )
    assert Counter(collect_tuples(stratified_sample(detail.repartition(5)))) == Counter(
        sample
    )
    assert set(collect_tuples(stratified_sample(detail, seed=1))) != set(sample)


def test_distinct_student_estimates_are_within_tolerance_at_every_grain(spark, large):
    exact = run_sql(
        large,
        """SELECT center_name, snapshot_date, count(*) AS export_rows, count(DISTINCT code)
           FROM raw_export WHERE code IS NOT NULL AND center_name IS NOT NULL
           GROUP BY CUBE (center_name, snapshot_date)""",
    )
    expected = {record[:3]: record[3] for record in zip(*exact.to_pydict().values())}
    estimates = {
        record[:3]: record[3]
        for record in collect_tuples(approx_waiting_students(spark, large))
    }
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[group] - count) <= max(1, 0.03 * count)
        for group, count in expected.items()
    )


def test_stored_sketches_can_be_merged_for_any_subset_of_centers(spark, tables, out):
    codes = {"North": ["", "1", "2"], "South": ["2", "02"], "West": ["3"]}
    rows = [
        row("ada", center_name=center, code=code)
        for center in codes
        for code in codes[center]
    ]
    approx_waiting_students(spark, tables(raw_export=numbered(*rows)), out)
    estimates = estimate_distinct_students(
        StoredTable(spark, out).read().filter("center_name <> 'West'")
    )
    assert (None, None, 5, 4) in collect_tuples(estimates)


def test_reminders_list_oldest_sessions_and_are_partitioned_by_snapshot(
    spark, tables, out
):
    days = [f"2024-03-{day:02d}" for day in range(1, 26)]
    rows = [row("ada lane", day, None) for day in reversed(days)]
    reminders = teacher_reminder_digest(spark, tables(raw_export=numbered(*rows)), out)
    digest = "\n".join(f"{day} ? Lesson" for day in days[:20])
    assert collect_tuples(reminders, "sessions", "digest", "not_shown") == [
        (23, digest, 3)
    ]
    assert {Path(file).parent.name for file in reminders.inputFiles()} == {
        f"snapshot_date={TODAY}"
    }
