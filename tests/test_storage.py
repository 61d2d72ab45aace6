"""Tests for input tables, stored tables and the shared checkpoint directory."""

from pathlib import Path
from unittest import mock

import pytest

from marksdue import runtime
from marksdue.errors import ConfigurationError, NoInputError, SchemaError
from marksdue.filesystem import FileSystem
from marksdue.sinks.files import write_files
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import Runs, read_area_routes, read_table
from tests.samples import LAST_WEEK, MONTH, TODAY, workbook
from tests.support import (
    Stopped,
    read_files,
    lay_out,
    interrupt_on_call,
    collect_tuples,
)


def counts(spark, *rows):
    return runtime.create_small_df(spark, rows, "day date, name string, total int")


def test_reads_csv_lookup_table_and_rejects_missing_column_or_table(spark, tmp_path):
    data_dir = lay_out(
        tmp_path,
        {
            "area_routes.csv": 'bucket_no,area_label,bucket_name\n10,"Web, East",Online\n9,N,North',
            "teacher_aliases.csv": "alias,canonical_name\n",
        },
    )
    routes = read_area_routes(spark, data_dir)
    assert list(routes.bucket_of.items()) == [("N", "North"), ("Web, East", "Online")]
    with pytest.raises(SchemaError, match="teacher_aliases lacks.*alias_name"):
        read_table(spark, data_dir, "teacher_aliases")
    with pytest.raises(NoInputError, match="no table roster"):
        read_table(spark, data_dir, "roster")


def test_reads_workbook_lookup_table_and_rejects_invalid_files(spark, tmp_path):
    routes = [
        ["Bucket No", "AREA LABEL", "bucket_name"],
        [10, "Web", "Online"],
        [],
        [9, "N", "Up"],
    ]
    # The invalid lookup files are synthetic test data.
    lookup_files = {
        "area_routes.xlsx": workbook({"Routes": routes}),
        "teacher_aliases.xlsx": workbook({"List": [["Alias", "Canonical Name"]]}),
        "excluded_teachers.xlsx": workbook({"List": [["Teacher"], ["Eli Gray"]]})[:99],
        "excluded_sessions.xlsx": b"",
    }
    data_dir = lay_out(tmp_path, lookup_files)
    assert read_area_routes(spark, data_dir).buckets == ["Up", "Online"]
    expected_errors = {
        "teacher_aliases": "lacks.*alias_name",
        "excluded_teachers": "BadZipFile",
        "excluded_sessions": "empty",
    }
    for name, pattern in expected_errors.items():
        with pytest.raises(SchemaError, match=pattern):
            read_table(spark, data_dir, name)


def test_run_resolves_roster_month_from_argument_or_runs_table(spark, tables):
    data_dir = tables()
    assert Runs.choose(spark, data_dir, TODAY, None) == Runs({TODAY: MONTH})
    assert Runs.choose(spark, "nowhere", TODAY, "2024-01") == Runs({TODAY: "2024-01"})
    with pytest.raises(NoInputError, match="name its roster month"):
        Runs.choose(spark, data_dir, LAST_WEEK, None)
    with pytest.raises(ConfigurationError, match="name the snapshot"):
        Runs.choose(spark, data_dir, None, MONTH)


def test_rejects_duplicate_runs_for_snapshot(spark, tables):
    with pytest.raises(ConfigurationError, match="more than once"):
        Runs.read(spark, tables(report_runs=[(TODAY, MONTH), (TODAY, "2024-01")]))


def test_writes_are_atomic_with_snapshot_isolation(spark, out):
    table = StoredTable(spark, out)
    with pytest.raises(NoInputError):
        table.read()
    table.append(counts(spark, (TODAY, "a", 1)), batch=1)
    initial_df = table.read()
    with interrupt_on_call(ManifestLog, "add"), pytest.raises(Stopped):
        table.append(counts(spark, (TODAY, "b", 2)), batch=2)
    assert (collect_tuples(table.read()), table.notes()) == (
        [(TODAY, "a", 1)],
        {"batch": 1},
    )
    table.replace(counts(spark, (TODAY, "c", 3)))
    assert (collect_tuples(initial_df), collect_tuples(table.read())) == (
        [(TODAY, "a", 1)],
        [(TODAY, "c", 3)],
    )


def test_only_unreferenced_editions_are_listed_for_cleanup(spark, out):
    table = StoredTable(spark, out)
    table.append(counts(spark, (TODAY, "a", 1)))
    [replaced_dir] = Path(out).glob("edition=*")
    table.replace(counts(spark, (TODAY, "b", 2)))
    table.append(counts(spark, (TODAY, "c", 3)))
    assert ManifestLog(spark, out).unused_editions() == [str(replaced_dir)]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, out):
    table = StoredTable(spark, out, split_by="day")
    key_columns = ["day", "name"]
    table.upsert(
        counts(spark, (LAST_WEEK, "a", 1), (TODAY, "a", 2), (TODAY, None, 3)),
        key_columns,
    )
    files_before = set(table.read().inputFiles())
    table.upsert(counts(spark, (TODAY, None, 4), (TODAY, "b", 5)), key_columns)
    assert sorted(collect_tuples(table.read(), "total")) == [(1,), (2,), (4,), (5,)]
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {f"day={LAST_WEEK}"}


def test_manifest_is_never_overwritten(spark, out):
    fs = FileSystem(spark, out)
    fs.create_text(f"{out}/1.json", "é")
    with pytest.raises(FileExistsError):
        fs.create_text(f"{out}/1.json", "other")
    assert fs.read_text(f"{out}/1.json") == "é"


def test_write_files_rejects_path_traversal(spark, out):
    def write_file(relative_path):
        df = runtime.create_small_df(
            spark, [(relative_path, b"x")], "place string, content binary"
        )
        write_files(df, out)

    write_file("a b/50%.gz")
    with pytest.raises(Exception, match="would lie outside"):
        write_file("../escaped")
    assert read_files(Path(out).parent) == {Path(out, "a b/50%.gz"): b"x"}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in runtime.resolve_output_dir(spark, None, "any")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = runtime.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    assert len(runtime.collect_small(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(ConfigurationError, match="more than 4 things"):
        runtime.collect_small(spark.range(5), "things", limit=4)
