"""Tests that selecting the first row per session shuffles once and pre-aggregates skewed keys."""

from marksdue.analytics.students import get_first_row_per_session
from marksdue.sources.tables import read_exports
from tests.samples import numbered, row
from tests.support import assert_matches_spec, measured_stages


def test_student_rows_are_shuffled_only_once(spark, tables):
    rows = [row("Ada", start_time=str(n // 2), code=str(n)) for n in range(60_000)]
    data_dir = tables(raw_export=numbered(*rows))
    with measured_stages(spark) as stages:
        sessions_df = get_first_row_per_session(read_exports(spark, data_dir))
        assert_matches_spec(sessions_df, data_dir, "session_first_rows")
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * len(rows)


def test_skewed_session_is_partially_aggregated_before_shuffle(spark, tables):
    rows = [row(None, code=str(n % 50) if n % 7 else None) for n in range(20_000)]
    rows += [row("Ada", start_time=str(n)) for n in range(100)]
    data_dir = tables(raw_export=numbered(*rows))
    with measured_stages(spark) as stages:
        sessions_df = get_first_row_per_session(read_exports(spark, data_dir))
        assert_matches_spec(sessions_df, data_dir, "session_first_rows")
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1_000
