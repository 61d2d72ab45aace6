from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from marksdue.llm import sharding
from marksdue.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_tuples


def collect_in_shard_order(sharded):
    return [
        row[:-2] for row in sorted(collect_tuples(sharded), key=lambda row: row[-2:])
    ]


@pytest.mark.parametrize("count", [0, 3, 1003])
def test_each_row_gets_one_slot_and_shard_sizes_differ_by_at_most_one(spark, count):
    sharded = collect_tuples(
        shuffle_into_shards(spark.range(count), 8, bucket_bytes=5000)
    )
    assert sorted(row[0] for row in sharded) == list(range(count))
    slots = [
        sorted(slot for _, shard, slot in sharded if shard == shard_id)
        for shard_id in range(8)
    ]
    assert all(shard == list(range(len(shard))) for shard in slots)
    assert (
        sum(map(len, slots)) == count and np.ptp([len(shard) for shard in slots]) <= 1
    )


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    def collect_shuffled(df, seed):
        return collect_in_shard_order(
            shuffle_into_shards(df, 4, seed, bucket_bytes=5000)
        )

    df = spark.range(500)
    assert (
        collect_shuffled(df, 1)
        == collect_shuffled(df.orderBy(-df.id).repartition(5), 1)
        != collect_shuffled(df, 2)
    )


def test_splitting_buckets_across_directories_preserves_order(spark, monkeypatch):
    df = spark.range(900).selectExpr("nullif(id % 700, 5) AS `a.b`", "'x' AS pile")
    expected = collect_in_shard_order(shuffle_into_shards(df, 4, 7, bucket_bytes=5000))
    monkeypatch.setattr(sharding, "BUCKETS_PER_PILE", 8)
    monkeypatch.setattr(sharding, "BUCKETS_PER_PILE_FILE", 4)
    sharded = shuffle_into_shards(df, 4, 7, bucket_bytes=5000)
    assert len({Path(file).parent for file in sharded.inputFiles()}) == 3
    assert collect_in_shard_order(sharded) == expected
    assert set(collect_tuples(sharded, "shard", "slot")) == {
        divmod(i, 225) for i in range(900)
    }


def test_output_position_is_independent_of_input_position(spark):
    ids = np.ravel(
        collect_in_shard_order(
            shuffle_into_shards(spark.range(20_000), 8, bucket_bytes=100_000)
        )
    )
    bin_counts = np.histogram2d(ids, np.arange(len(ids)), bins=10)[0]
    assert 40 < ((bin_counts - 200) ** 2 / 200).sum() < 130
    assert (np.diff(ids) > 0).mean() == pytest.approx(0.5, abs=0.01)


def test_duplicate_rows_are_preserved_and_spread_across_buckets(spark):
    df = spark.range(210_000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded = shuffle_into_shards(df, 8, bucket_bytes=2**20)
    counts = dict(
        collect_tuples(sharded.filter("doc_id IS NULL").groupBy("shard").count())
    )
    assert sum(counts.values()) == 70_000 and max(counts.values()) < 9200
    assert (
        sharded.select("shard", "slot").distinct().filter("slot < 26250").count()
        == 210_000
    )


def test_handles_edge_case_values_and_column_name_collisions(spark):
    extra_columns = [
        "'a' AS row",
        "2 AS bucket",
        "map(1, text) AS `a.b`",
        "array(doc_id) AS copies",
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]).selectExpr(
        "*", *extra_columns
    )
    sharded = shuffle_into_shards(
        docs.selectExpr("'old' AS shard", "*"), 2, bucket_bytes=100_000
    )
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(map(str, collect_in_shard_order(sharded))) == Counter(
        map(str, collect_tuples(docs))
    )


def test_shard_files_store_rows_in_slot_order(spark, out):
    written = write_shards(spark.range(300), out, 3, bucket_bytes=2000)
    assert sorted(collect_tuples(written, "id")) == collect_tuples(spark.range(300))
    for shard in range(3):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
