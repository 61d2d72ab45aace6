"""Scalability tests for query plans: pruning, pushdown, broadcast limits and skew handling."""

import re
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marksdue import runtime
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.listings import listings, build_tracked_sessions
from marksdue.history.roster import join_posting_as_of_class
from marksdue.models.clearance import build_session_features
from marksdue.operators.crosstab import Crosstab
from marksdue.operators.joins import flag_listed, join_roster, exclude_listed
from marksdue.plans.branch import branch_rows
from marksdue.plans.detail import (
    detail_rows,
    numbered_detail,
    enrich_sessions,
    raw_sessions,
    read_inputs,
)
from marksdue.plans.summary import read_summary_counts
from marksdue.quality.rows import flag_duplicates
from marksdue.schemas import ASSIGNMENT_COLUMNS
from marksdue.sources.csv_exports import parse_csv_exports
from marksdue.sources.tables import read_table
from tests.samples import LAST_WEEK, MONTH, TODAY, numbered, row
from tests.support import settings, make_text_df, collect_tuples, write_tables

# Simulate cluster-scale data: no lookup is auto-broadcast and a hot key exceeds the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed tables: a third of the rows share one teacher, and a third duplicate one row."""
    session_ids = range(10_000)
    exports = [row("Pool", start_time=str(n)) for n in session_ids]
    exports += [row(f"Teacher {n % 2_000}", start_time=str(n)) for n in session_ids]
    exports += [row("Teacher 1")] * len(session_ids)
    names = ["Pool", *[f"Teacher {n}" for n in range(2_000)]]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        raw_export=numbered(*exports),
        roster=[(MONTH, name, "Teacher", "North", "SBY") for name in names],
        branch_roster=[(name, "North Quay") for name in names],
        teacher_aliases=[("Poll", "Pool")],
        excluded_teachers=[(name,) for name in names[1:50]],
        excluded_sessions=[("Pool 05 Mar 2024 1 Lesson",)],
        report_runs=[(TODAY, MONTH)],
    )


def test_hot_keys_do_not_skew_output_partitions(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        exports, rules = read_inputs(spark, lopsided)
        exports, calendar = exports.repartition(16), SnapshotCalendar([TODAY])
        branch_roster = read_table(spark, lopsided, "branch_roster")
        tracked_sessions = build_tracked_sessions(exports, rules.aliases, calendar)
        steps = {
            "roster": enrich_sessions(raw_sessions(exports), rules),
            "exclusions": detail_rows(exports, rules),
            "numbering": numbered_detail(exports, rules),
            "branches": branch_rows(exports, branch_roster),
            "listings": listings(raw_sessions(exports), rules.aliases),
            "class time": join_posting_as_of_class(tracked_sessions, rules.roster),
            "habits": build_session_features(tracked_sessions, calendar),
            "repeats": flag_duplicates(exports),
        }
        max_partition_shares = {}
        for step, df in steps.items():
            task_ids = (
                df.withColumn("task", F.spark_partition_id())
                .toArrow()["task"]
                .to_pandas()
            )
            max_partition_shares[step] = task_ids.value_counts(normalize=True).max()
    assert max(max_partition_shares.values()) < 0.15, max_partition_shares


def test_skew_join_applies_when_followed_by_group_by_on_join_key(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        sessions = raw_sessions(read_table(spark, lopsided, "raw_export"))
        excluded_teachers = read_table(spark, lopsided, "excluded_teachers")
        for joined in (
            exclude_listed(sessions, "teacher", excluded_teachers),
            flag_listed(sessions, "teacher", excluded_teachers, "resigned"),
        ):
            totals = joined.groupBy("teacher").agg(
                F.max(joined.columns[-1]), F.max("start_time")
            )
            assert "skew=true" in get_executed_plan(totals)


def test_skew_join_applies_to_hot_key_in_roster(spark):
    name_expr = (
        "IF(id % 3 = 0, 'Pool', IF(id = 1, NULL, 'Teacher ' || id)) AS roster_name"
    )
    assignment_exprs = [f"md5(string(id)) AS {column}" for column in ASSIGNMENT_COLUMNS]
    roster = spark.range(30_000).selectExpr(
        name_expr, "1 AS roster_month", *assignment_exprs
    )
    teachers = make_text_df(spark, ["Pool", "Teacher 2", "Unlisted", None])
    sessions = teachers.selectExpr("text AS teacher", "1 AS roster_month").repartition(
        2
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined = join_roster(sessions, roster)
        assert "skew=true" in get_executed_plan(joined)
        counts = set(collect_tuples(joined.groupBy("teacher", "listed").count()))
    matched_counts = {("Pool", True, 10_000), ("Teacher 2", True, 1)}
    assert counts == matched_counts | {("Unlisted", False, 1), (None, False, 1)}


@pytest.mark.parametrize(
    "value",
    [
        "binary(repeat('x', {}))",
        "array_repeat(struct(id, NULL), {})",
        "struct(map(id, repeat('x', {})))",
    ],
)
def test_broadcast_size_estimate_includes_nested_and_binary_values(
    spark, monkeypatch, value
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_000)
    for length, strategy in {2: "BroadcastHashJoin", 1_000: "SortMergeJoin"}.items():
        lookup = spark.range(2).selectExpr(
            "id", f"IF(id = 0, {value.format(length)}, NULL) AS x"
        )
        assert strategy in get_executed_plan(
            spark.range(2).join(runtime.broadcast_if_small(lookup), "id")
        )


def test_lookup_is_broadcast_only_if_strings_fit_size_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_000)
    for text, strategy in {
        "short": "BroadcastHashJoin",
        "long" * 300: "SortMergeJoin",
    }.items():
        lookup = runtime.broadcast_if_small(make_text_df(spark, [text]))
        assert strategy in get_executed_plan(
            make_text_df(spark, [text]).join(lookup, "text")
        )


def test_summary_prunes_student_columns_and_pushes_down_filters(
    spark, small, monkeypatch
):
    # Disable the lookup's checkpoint so that all scans appear in a single plan.
    monkeypatch.setattr(runtime, "materialize", lambda df: df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(read_summary_counts(spark, small))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert "class_date" in scanned_columns
    assert not scanned_columns & {"code", "first_name", "src_order", "teacher_note_1"}
    assert re.search(r"PushedFilters: .*In\(snapshot_date.*Staff Appointment", plan)
    assert re.search(r"PushedFilters: .*In\(roster_month", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_report_prunes_other_snapshot_partitions(spark, tables, out):
    rows = [
        row("ada lane", snapshot_date=day)
        for day in (date(2024, 1, 7), LAST_WEEK, TODAY)
    ]
    exports, rules = read_inputs(spark, tables(raw_export=numbered(*rows)))
    exports.write.parquet(out, partitionBy="snapshot_date")
    # Add a corrupt file that would fail the job if its partition were scanned.
    with open(f"{out}/snapshot_date={LAST_WEEK}/torn.parquet", "w") as corrupt_file:
        corrupt_file.write("not Parquet")
    detail = detail_rows(spark.read.parquet(out), rules)
    assert collect_tuples(detail, "snapshot_date", "teacher") == [(TODAY, "Ada Lane")]


def test_crosstab_with_many_snapshots_scans_only_requested_partition(spark):
    counts = [
        (TODAY - timedelta(offset), "SBY", "Ada", TODAY, offset + 1)
        for offset in range(100)
    ]
    key_ddl = "snapshot_date date, teacher_area string, teacher string, month_end date"
    summary = Crosstab(
        runtime.create_small_df(spark, counts, f"{key_ddl}, sessions bigint")
    ).wide(TODAY)
    other_files = [file for file in summary.inputFiles() if f"={TODAY}/" not in file]
    for file in other_files:
        # Corrupt the file so that the job fails if it is scanned.
        Path(urlparse(file).path).write_text("not Parquet")
    assert len(other_files) == 99 and collect_tuples(summary) == [("SBY", "Ada", 1)]


def test_csv_parsing_uses_no_python_udf_or_shuffle(spark, small):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        plan = get_executed_plan(
            parse_csv_exports(read_table(spark, small, "export_files"))
        )
    assert not re.search("Python|Arrow|Exchange", plan)
