"""Test all queries and the pipeline on edge-case and empty tables, and against any SQL specs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pytest

import corpus_pipeline
from marksdue import runtime
from marksdue.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    run_spec,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_QUESTION = generate_text("question", 30)
HIGH_QUALITY_TEXTS = [generate_text(seed, 200) for seed in range(90)]
LOW_QUALITY_TEXTS = [
    generate_text(seed, 200).replace(" ", "### ") for seed in range(100, 140)
]
SEEDED_TEXTS = [
    HIGH_QUALITY_TEXTS[0],
    mutate_text(HIGH_QUALITY_TEXTS[1], 1, 2),
    f"{generate_text(-7, 150, 4000)} {BENCHMARK_QUESTION}",
]
TEXTS = (
    HIGH_QUALITY_TEXTS
    + LOW_QUALITY_TEXTS
    + SEEDED_TEXTS
    + EDGE_CASE_TEXTS
    + [generate_text("long", 3000)]
)
TABLES = {
    "documents": [
        (i, text, None, ["a", "B", None][i % 3]) for i, text in enumerate(TEXTS)
    ],
    "labels": [(i, int(i < len(HIGH_QUALITY_TEXTS))) for i in range(0, 130, 2)]
    + [(131, None), (999, 1)],
    "benchmark": [
        (1, BENCHMARK_QUESTION),
        (1, BENCHMARK_QUESTION),
        (10, "ONE"),
        (None, "ha ha"),
        (2, None),
    ],
    "pages": [
        (0, None, None),
        (1, "", ""),
        (2, "http://a.example/", "<p>Text"),
        (3, "://", "<"),
    ],
    "embeddings": [(i, [1, 0]) for i in range(3)]
    + [(3, [None, 1]), (50, None), (100, [float("nan"), 1])],
}
QUERY_INPUT_TABLES = {
    queries.main_texts: "pages",
    queries.url_verdicts: "pages",
    queries.benchmark_overlap: "documents",
    queries.repeated_passages: "documents",
    queries.quality_scores: "documents",
    queries.shuffled_shards: "documents",
    queries.near_duplicate_groups: "documents",
    queries.personal_data_spans: "documents",
    queries.source_mix: "documents",
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), **TABLES)


def run_queries_concurrently(spark, data_dir, query_fns):
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda query: query(spark, data_dir).collect(), query_fns)
        return dict(zip(query_fns, results))


def test_reports_return_one_row_per_input_row(spark, odd):
    results = run_queries_concurrently(spark, odd, QUERY_INPUT_TABLES)
    for query, table in QUERY_INPUT_TABLES.items():
        assert sorted(row[0] for row in results[query]) == [
            row[0] for row in TABLES[table]
        ]
    for row in results[queries.shuffled_shards]:
        text_bytes = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text_bytes) + 1, crc32(text_bytes))


def test_results_match_with_and_without_broadcast(spark, small, monkeypatch):
    def collect_results():
        results = run_queries_concurrently(
            spark, small, [corpus_pipeline.run, *queries.REPORTS]
        )
        return {
            query: Counter(map(round_floats, rows)) for query, rows in results.items()
        }

    def round_floats(row):
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    broadcast_results = collect_results()
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    assert collect_results() == broadcast_results


def test_empty_tables_produce_empty_results(spark, tmp_path):
    query_fns = [*QUERY_INPUT_TABLES, queries.nearest_vectors, corpus_pipeline.run]
    assert run_queries_concurrently(
        spark, write_corpus(tmp_path), query_fns
    ) == dict.fromkeys(query_fns, [])


@pytest.mark.parametrize("data", ["odd", "small"])
@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "repeated_passages", "nearest_vectors"]
)
def test_query_matches_sql_spec(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        getattr(queries, name)(spark, data_dir).toArrow(), run_spec(data_dir, name)
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, odd, out):
    sharded_df = corpus_pipeline.run(spark, odd, out)
    docs_df = queries.read(spark, odd, "documents")
    stage_dirs = [
        f"{i}_{name}" for i, (name, _) in enumerate(corpus_pipeline.STAGES, 1)
    ]
    stage_dfs = [spark.read.parquet(f"{out}/{name}") for name in stage_dirs[:-1]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, decontaminated, mixed = (
        Counter(collect_tuples(df, "doc_id", "text")) for df in stage_dfs
    )
    assert (
        set(HIGH_QUALITY_TEXTS + SEEDED_TEXTS)
        <= {text for _, text in filtered}
        <= set(TEXTS) - set(LOW_QUALITY_TEXTS)
    )
    assert sorted(filtered - deduplicated) == [
        (130, SEEDED_TEXTS[0]),
        (131, SEEDED_TEXTS[1]),
    ]
    assert {text for _, text in deduplicated - decontaminated} - set(
        EDGE_CASE_TEXTS
    ) == {SEEDED_TEXTS[2]}
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, odd, name, stage
):
    colliding_cols = [
        "score",
        "overlap",
        "component_id",
        "size",
        "row",
        "times",
        "bucket",
        "`x.y`",
    ]
    extra_exprs = [f"7 AS {column}" for column in colliding_cols]
    docs_df = queries.read(spark, odd, "documents").selectExpr("*", *extra_exprs)
    docs_df = docs_df.union(docs_df.replace(5, None, "doc_id"))
    result_df = stage(spark, docs_df, odd)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert (
        set()
        < {row[: len(docs_df.columns)] for row in collect_tuples(result_df)}
        <= set(collect_tuples(docs_df))
    )
