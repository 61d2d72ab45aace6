"""Helpers for building inputs and comparing results."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marksdue.runtime import create_small_df
from marksdue.schemas import TABLE_SCHEMAS
from marksdue.specs import build_spec_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts, or from tuples that fill its leading columns."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet; unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_text_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(table):
    """Return an Arrow table's rows as a multiset, rounding floats to nine significant digits."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, lacking {missing}"


def assert_matches_spec(result, data_dir, name):
    assert_same_rows(result.toArrow(), run_sql(data_dir, build_spec_sql(name)))


def lay_out(root, files):
    """Write each file's text or bytes to its relative path under ``root``."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_files(directory):
    """Recursively read all files under ``directory`` into a mapping of path to bytes."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def interrupt_on_call(target, method):
    """Patch ``method`` on ``target`` to raise ``Stopped``, simulating an interrupted job."""
    return mock.patch.object(target, method, side_effect=Stopped)


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_stages(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


def plain_tidy(name):
    """Normalize a name in pure Python, as a reference implementation."""
    return " ".join(re.sub(r"\(.+\)", "", name.title()).split())


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        diagonal, costs[0] = costs[0], i
        for j, target_char in enumerate(target, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (source_char != target_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]
