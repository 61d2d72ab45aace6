"""Scalability tests for deduplicating feed sessions."""

from pyspark.sql import functions as F

from marksdue.operators import grouping
from marksdue.steps.counting import distinct_rows
from tests.samples import numbered, row
from tests.support import assert_matches_spec


def test_partition_size_stays_bounded_as_exports_grow(spark, tables, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1_000)
    for num_sessions in (10_000, 40_000):
        rows = [row("Ada", start_time=str(n)) for n in range(num_sessions)]
        data_dir = tables(raw_export=numbered(*rows, *rows[::9], *[row(None)] * 5_000))
        sessions_df = distinct_rows(spark, data_dir)
        assert_matches_spec(sessions_df, data_dir, "distinct_rows")
        partition_ids = (
            sessions_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
        assert partition_ids.value_counts().max() <= 1_000
