"""Tests for writing exports with converted dates without buffering a task's rows in memory."""

from datetime import timedelta

import pytest

from marksdue.plans.dates import convert_class_dates
from marksdue.runtime import MAX_OPEN_FILES, unsorted_writes
from marksdue.sinks.tables import StoredTable
from tests.samples import TODAY, numbered, row
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    measured_stages,
    settings,
)


def build_interleaved_exports(num_snapshots, class_date):
    """Build duplicated export rows with interleaved snapshots and null, empty and invalid dates."""
    days = [TODAY - timedelta(offset) for offset in range(num_snapshots)]
    class_dates = [class_date, None, "", "TBC"]
    return (
        numbered(
            *[
                row(None, text, snapshot_date=day)
                for text in class_dates
                for day in days
            ]
        )
        * 2
    )


def test_write_does_not_buffer_rows_for_sort(spark, tables, out):
    data_dir = tables(raw_export=build_interleaved_exports(3, "31/01/2024"))
    with measured_stages(spark) as stages:
        convert_class_dates(spark, data_dir, out)
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]


@pytest.mark.parametrize("snapshots", [0, 3, MAX_OPEN_FILES + 2])
def test_writes_all_rows_regardless_of_snapshots_per_task(
    spark, tables, out, snapshots
):
    convert_class_dates(
        spark,
        tables(raw_export=build_interleaved_exports(snapshots, "31/01/2024")),
        out,
    )
    expected = make_arrow_table(
        "raw_export", build_interleaved_exports(snapshots, "2024-01-31")
    )
    assert_same_rows(StoredTable(spark, out).read().toArrow(), expected)


@pytest.mark.parametrize(("own", "in_force"), [(0, MAX_OPEN_FILES), (5, 5)])
def test_unsorted_writes_respects_and_restores_session_writer_limit(
    spark, own, in_force
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {conf_key: own}):
        with pytest.raises(Stopped), unsorted_writes(spark):
            assert spark.conf.get(conf_key) == str(in_force)
            raise Stopped
        assert spark.conf.get(conf_key) == str(own)
