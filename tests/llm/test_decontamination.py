import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marksdue.llm.decontamination import (
    drop_contaminated,
    find_overlap,
    remove_benchmark_passages,
)
from marksdue.llm.fm_index import FMIndex, build_suffix_array
from marksdue.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, documents, fold, generate_text
from tests.support import collect_tuples

BENCHMARK_QUESTION = generate_text("question", 20)
SYMBOLS = st.integers(1, 3)


def items(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["benchmark"])


def brute_force_contamination(text, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in benchmark
    ):
        n = min(len(item_words), 13)
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, item_ids - {None}))


@given(st.lists(SYMBOLS, max_size=150), st.lists(SYMBOLS, min_size=1, max_size=5))
@settings(deadline=None)
def test_fm_index_matches_linear_scan(text, pattern):
    text = [*text, 3]
    index = FMIndex(np.array(text))
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_suffix_array_handles_long_runs():
    text = [7] * 300 + [2**20] + [7] * 200 + [0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 700}])
def test_overlap_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    benchmark = [
        (item_id, generate_text(item_id, 30, vocabulary=2)) for item_id in (2, 10, 11)
    ] + [
        (3, BENCHMARK_QUESTION),
        (3, BENCHMARK_QUESTION),
        (4, BENCHMARK_QUESTION.upper()),
        (5, "One"),
        (6, "ha, ha!"),
        (7, None),
        (8, "?!"),
        (9, "漢字 😀"),
        (None, "without an id"),
    ]
    midpoint = len(BENCHMARK_QUESTION) // 2
    texts = [
        generate_text(seed, 200, vocabulary=2) for seed in range(20, 50)
    ] + EDGE_CASE_TEXTS
    texts += [
        BENCHMARK_QUESTION[:midpoint],
        BENCHMARK_QUESTION[midpoint:],
        f"{generate_text(1, 30_000)} ({BENCHMARK_QUESTION})",
    ]
    texts += ["WITHOUT an id one"]
    overlap_df = find_overlap(documents(spark, texts), items(spark, benchmark), **sizes)
    overlap_by_doc = dict(collect_tuples(overlap_df, "doc_id", "overlap"))
    for doc_id, text in enumerate(texts):
        word_count, spans, item_ids = overlap_by_doc[doc_id]
        matched_positions = [i for span in spans for i in range(*span)]
        assert (word_count, matched_positions, item_ids) == brute_force_contamination(
            text, benchmark
        )
        assert all(left.end < right.start for left, right in zip(spans, spans[1:]))


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    rows = [
        (1, f"{generate_text(1, 380)} {BENCHMARK_QUESTION}", "a"),
        (2, f"{generate_text(1, 381)} {BENCHMARK_QUESTION}", "b"),
        (None, None, None),
        (None, None, None),
    ]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, overlap string")
    clean_df = drop_contaminated(docs_df, items(spark, [(0, BENCHMARK_QUESTION)]))
    assert sorted(collect_tuples(clean_df), key=str) == rows[1:]
    assert drop_contaminated(docs_df, items(spark, [])).count() == 4


def test_removes_only_benchmark_passages(spark):
    texts = [f"Àb:\n{BENCHMARK_QUESTION}.  Rest", "clean  text", None]
    clean_df = remove_benchmark_passages(
        documents(spark, texts), items(spark, [(0, BENCHMARK_QUESTION)])
    )
    assert sorted(collect_tuples(clean_df)) == [
        (0, "Àb:\n.  Rest"),
        (1, "clean  text"),
        (2, None),
    ]
