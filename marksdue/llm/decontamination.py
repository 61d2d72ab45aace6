"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes them one at a time. It
runs a backward search for every benchmark window, locates the matches and merges them into spans.
Documents are never shuffled by passage, so frequent passages cannot cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.llm.arrays import ranges
from marksdue.llm.documents import require
from marksdue.llm.fm_index import FMIndex
from marksdue.llm.spans import (
    SPANS_SCHEMA,
    count_covered_words,
    remove_spans,
    merge_spans,
)
from marksdue.llm.words import LOWERCASE_ALNUM_TOKENIZER, Words, slice_texts_by_bytes
from marksdue.runtime import (
    materialize,
    estimate_size_in_bytes,
    repartition_for_parallelism,
)

WINDOW_WORDS = 13
SHARD_BYTES = 3 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)
# Separator appended to each document in a shard. Word symbols are all greater than this value.
_END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class _Windows:
    """Word windows (n-grams) for a block of benchmark items, stored as slices of ``symbols``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = Words.split(items["text"], LOWERCASE_ALNUM_TOKENIZER)
        starts = words.window_starts(window_words, keep_short=True)
        item_indices = words.owners[starts]
        item_ids = items["item_id"].combine_chunks()
        lengths = np.minimum(words.counts[item_indices], window_words)
        return cls(
            words.vocabulary, words.symbols, starts, lengths, item_indices, item_ids
        )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    name: str = "overlap",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column with each row's ``n_words``, matching ``spans`` and their ``item_ids``.

    Text is split on ASCII punctuation and whitespace, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. The spans cover every window match. The IDs are distinct, sorted strings.

    Rows are processed independently, so duplicate rows and null IDs are preserved. An existing
    column called ``name`` is replaced. Null or empty text has no words. Items with no words never
    match, and items with a null ID produce spans but are omitted from ``item_ids``. The benchmark
    is broadcast in blocks of about ``block_bytes``, and each block requires one pass over the
    documents.
    """
    require(window_words > 0, "a window needs at least one word")
    empty_overlap = F.struct(F.lit(0), F.array(), F.array()).cast(_OVERLAP_SCHEMA)
    docs = repartition_for_parallelism(docs, "doc_id").withColumn(name, empty_overlap)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        windows_bc = docs.sparkSession.sparkContext.broadcast(
            vars(_Windows.of(items, window_words))
        )
        docs = materialize(docs) if block_idx else docs
        docs = docs.withColumn(
            name, _search_block(F.col("text"), F.col(name), windows_bc, shard_bytes)
        )
    return docs


def is_contaminated(overlap: Column, percent: int = 5) -> Column:
    """Return whether benchmark coverage is nonzero and at least ``percent`` percent of the words."""
    covered_words = count_covered_words(overlap["spans"])
    return (covered_words > 0) & (100 * covered_words >= percent * overlap["n_words"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows. See ``find_overlap`` for null and duplicate handling."""
    overlap_col = _unused_column_name(docs)
    overlap_df = find_overlap(docs, benchmark, name=overlap_col)
    return overlap_df.filter(~is_contaminated(F.col(overlap_col), percent)).drop(
        overlap_col
    )


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_overlap`` from ``text``, keeping all rows."""
    overlap_col = _unused_column_name(docs)
    cleaned_text = remove_spans(
        F.col("text"), F.col(overlap_col)["spans"], LOWERCASE_ALNUM_TOKENIZER
    )
    return (
        find_overlap(docs, benchmark, name=overlap_col)
        .withColumn("text", cleaned_text)
        .drop(overlap_col)
    )


def _unused_column_name(docs: DataFrame) -> str:
    return "overlap".ljust(max(map(len, docs.columns)) + len("overlap"), "_")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_blocks = max(1, math.ceil(estimate_size_in_bytes(items_df) / block_bytes))
    for block_idx in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()


def _search_block(
    text: Column, overlap: Column, windows_bc: Broadcast, shard_bytes: int
) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def search(texts: pa.Array, prev_overlap: pa.Array) -> pa.Array:
        windows = _Windows(**windows_bc.value)
        shards = slice_texts_by_bytes(texts, shard_bytes)
        results = [
            _search_shard(texts[shard], prev_overlap[shard], windows)
            for shard in shards
        ]
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so Spark does not duplicate it in downstream filters.
    return search.asNondeterministic()(text, overlap)


def _search_shard(
    texts: pa.Array, prev_overlap: pa.StructArray, windows: _Windows
) -> pa.StructArray:
    words = Words.split(texts, LOWERCASE_ALNUM_TOKENIZER)
    symbol_offset = _END_OF_DOCUMENT + 1
    index = FMIndex(
        np.insert(words.symbols + symbol_offset, words.bounds[1:], _END_OF_DOCUMENT)
    )
    symbol_map = pc.index_in(windows.vocabulary, words.vocabulary)
    symbol_map = pc.add(symbol_map, symbol_offset).fill_null(0).to_numpy()
    rows, counts = index.search(
        symbol_map[windows.symbols], windows.starts, windows.lengths
    )

    # Deduplicate windows shared by multiple items so each is located only once.
    matched = np.flatnonzero(counts)
    matches = np.stack([rows[matched], windows.lengths[matched], counts[matched]])
    (rows, lengths, counts), window_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(ranges(rows, counts))
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    phrase_ids = np.repeat(np.arange(len(counts)), counts)

    phrase_docs = pa.table({"phrase": phrase_ids, "owner": doc_indices}).group_by(
        ["phrase", "owner"]
    )
    phrase_items = pa.table(
        {
            "phrase": window_to_phrase,
            "item": windows.item_ids.take(windows.items[matched]),
        }
    )
    item_ids = _merge_item_ids(
        phrase_docs.aggregate([]).join(phrase_items, "phrase"),
        prev_overlap.field("item_ids"),
    )
    starts = positions - doc_indices - words.bounds[doc_indices]
    spans = _merge_span_lists(
        doc_indices, starts, starts + lengths[phrase_ids], prev_overlap.field("spans")
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _merge_span_lists(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, prev_spans: pa.Array
) -> pa.Array:
    """Merge each document's previous spans and new matches into maximal spans."""
    prev_columns = [_parent_indices(prev_spans), *prev_spans.flatten().flatten()]
    return merge_spans(
        len(prev_spans), *map(np.append, [doc_indices, starts, ends], prev_columns)
    )


def _merge_item_ids(matches: pa.Table, prev_item_ids: pa.Array) -> pa.Array:
    """Return the sorted, distinct union of previous and new item IDs per document (``owner``)."""
    prev_pairs = pa.table(
        {"owner": _parent_indices(prev_item_ids), "item": prev_item_ids.flatten()}
    )
    pairs = pa.concat_tables(
        [prev_pairs, matches.select(["owner", "item"]).cast(prev_pairs.schema)]
    )
    pairs = pairs.drop_null().group_by(["owner", "item"]).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("item", "ascending")])
    list_offsets = np.searchsorted(
        pairs["owner"].to_numpy(), np.arange(len(prev_item_ids) + 1)
    )
    return pa.ListArray.from_arrays(list_offsets, pairs["item"].combine_chunks())


def _parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())
