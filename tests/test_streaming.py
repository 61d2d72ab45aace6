"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from marksdue.plans.ingest import raw_export_from_files
from marksdue.schemas import TABLE_SCHEMAS
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.tables import StoredTable
from marksdue.sources.streams import stream_table
from marksdue.sources.tables import read_table
from marksdue.streaming.alerts import escalate, stream_new_sessions
from marksdue.streaming.counts import stream_monthly_backlog
from marksdue.streaming.job import StreamJob
from marksdue.streaming.loading import (
    LateRowHandler,
    stream_export_ingest,
    stream_late_rows,
)
from tests.samples import (
    LAST_WEEK,
    TODAY,
    to_csv_text,
    build_export_grid,
    numbered,
    row,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    lay_out,
    interrupt_on_call,
    read_table_rows,
    collect_tuples,
)


class Arrivals:
    """A copy of the input tables in which one table starts empty and receives files over time."""

    def __init__(self, source, target_dir, table):
        self.table = table
        self.folder = target_dir / f"{table}.parquet"
        self.folder.mkdir(parents=True)
        self.data_dir = str(target_dir)
        for name in TABLE_SCHEMAS.keys() - {table}:
            shutil.copy(f"{source}/{name}.parquet", target_dir)

    def deliver(self, rows):
        path = self.folder / f"{len(os.listdir(self.folder))}.parquet"
        staging_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        return staging_path.rename(path)


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a job runner that fails each step once between batch write and commit, and retries."""
    original = StreamJob.for_each_batch
    interrupted_steps = set()

    def for_each_batch(self, step, stream, handle):
        def handle_and_fail_once(batch_df, batch_id):
            handle(batch_df, batch_id)
            if step not in interrupted_steps:
                interrupted_steps.add(step)
                raise Stopped

        original(self, step, stream, handle_and_fail_once)

    def run_with_restarts(job):
        monkeypatch.setattr(StreamJob, "for_each_batch", for_each_batch)
        while True:
            num_interrupted = len(interrupted_steps)
            try:
                return job()
            except Exception:
                if len(interrupted_steps) == num_interrupted:
                    raise

    return run_with_restarts


def load(spark, data_dir, day, *teachers):
    csv_text = to_csv_text(build_export_grid([row(teacher) for teacher in teachers]))
    downloads_dir = lay_out(
        Path(data_dir, "downloads"), {f"{day}/Pending List.csv": csv_text}
    )
    return raw_export_from_files(
        spark, data_dir, f"{data_dir}/raw_export", downloads_dir, day
    )


@pytest.fixture
def unloaded(tables, tmp_path):
    """Return a data directory containing every input table except raw_export."""
    ignore_exports = shutil.ignore_patterns("raw_export*")
    return str(shutil.copytree(tables(), tmp_path / "tables", ignore=ignore_exports))


def test_stream_ignores_uncommitted_load_and_retains_alerts_after_reload(
    spark, unloaded, out
):
    def get_alerted_teachers():
        return sorted(
            alert.teacher
            for alert in stream_new_sessions(spark, unloaded, out).collect()
        )

    load(spark, unloaded, TODAY, "Replaced In Time")
    load(spark, unloaded, TODAY, "Ann", "Bob")
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        load(spark, unloaded, TODAY, "Unfinished")
    assert get_alerted_teachers() == ["Ann", "Bob"]
    load(spark, unloaded, TODAY, "Ann", "Cy")
    assert get_alerted_teachers() == ["Ann", "Bob", "Cy"]


def test_escalation_is_emitted_once_in_batch_that_reaches_threshold(
    spark, tables, tmp_path, out
):
    source = Arrivals(tables(), tmp_path / "tables", "raw_export")

    def get_escalations_after(*batches):
        for days in batches:
            rows = [
                row("ada", "2024-03-01", snapshot_date=TODAY.replace(day=d))
                for d in days
            ]
            source.deliver(numbered(*rows))
        exports = stream_table(spark, source.data_dir, "raw_export", bytes_per_batch=1)
        aliases = read_table(spark, source.data_dir, "teacher_aliases")
        return sorted(
            collect_tuples(
                escalate(StreamJob(spark, out), exports, aliases), "threshold"
            )
        )

    assert get_escalations_after([1, 2], [2]) == []
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(
        Exception, match="Stopped"
    ):
        get_escalations_after([3])
    assert get_escalations_after([4]) == [(2,)]
    assert get_escalations_after(range(2, 12)) == [(2,), (4,), (8,)]


def test_late_rows_are_quarantined_unchanged(spark, tables, out):
    days = [LAST_WEEK, TODAY, LAST_WEEK, TODAY]
    data_dir = tables(
        raw_export=numbered(*[row("ada", snapshot_date=day) for day in days])
    )
    stream_late_rows(spark, data_dir, out)
    late_df = LateRowHandler(StreamJob(spark, out)).late.read()
    assert late_df.toArrow().to_pylist() == read_table_rows(data_dir, "raw_export")[2:3]


def test_downloads_are_ingested_incrementally_exactly_once(spark, tmp_path, out):
    for day in (TODAY, LAST_WEEK):
        download = {
            f"3/{day}/Pending List (1).csv": to_csv_text(
                build_export_grid([row("ada")])
            )
        }
        totals = stream_export_ingest(
            spark, "", out, lay_out(tmp_path / "downloads", download)
        )
    assert sorted(collect_tuples(totals)) == [
        (3, LAST_WEEK, 1, 1, 1, 1),
        (3, TODAY, 1, 1, 1, 1),
    ]
    files = StoredTable(spark, f"{out}/result").read().inputFiles()
    assert sorted(Path(file).parent.name for file in files) == [
        f"snapshot_date={day}" for day in (LAST_WEEK, TODAY)
    ]
