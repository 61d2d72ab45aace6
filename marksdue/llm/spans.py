"""Merge and remove spans of a document's words. Spans are 0-based and end-exclusive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.llm.arrays import splitmix64_mix
from marksdue.llm.packets import PACKET_SCHEMA, Exchange
from marksdue.llm.words import Words, slice_texts_by_bytes

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_WORD_RANGE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "n_words": pa.int32()}
)


def merge_spans(
    num_texts: int, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge each text's overlapping or adjacent word ranges into a list of maximal spans."""
    text_offsets = text_indices.astype(np.int64) << 32
    starts = np.sort(text_offsets + starts)
    ends = np.sort(text_offsets + ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    endpoints = [starts.astype(np.int32), ends.astype(np.int32)]
    list_offsets = np.searchsorted(starts >> 32, np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )


def build_word_range_packets(
    num_groups: int, doc_ids: np.ndarray, starts: np.ndarray, n_words: np.ndarray | int
) -> pa.RecordBatch:
    """Pack word ranges into packets, hash-partitioned into groups by document id."""
    columns = [doc_ids, starts, np.broadcast_to(n_words, len(starts))]
    return Exchange(_WORD_RANGE_SCHEMA, num_groups).send(
        columns, splitmix64_mix(doc_ids.view(np.uint64))
    )


def pack_word_ranges(word_ranges: DataFrame, num_groups: int) -> DataFrame:
    """Apply ``build_word_range_packets`` to rows with ``doc_id``, ``start`` and ``n_words``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_word_range_packets(
                num_groups, *(column.to_numpy() for column in batch.columns)
            )

    sorted_ranges = word_ranges.select(_WORD_RANGE_SCHEMA.names).sortWithinPartitions(
        _WORD_RANGE_SCHEMA.names
    )
    return sorted_ranges.mapInArrow(pack_batches, PACKET_SCHEMA)


def merge_word_ranges(packets: DataFrame, num_groups: int) -> DataFrame:
    """Merge packets from ``build_word_range_packets`` into maximal ``spans`` per ``doc_id``."""

    def merge_group(word_ranges: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, starts, n_words = (column.to_numpy() for column in word_ranges.columns)
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        spans = merge_spans(len(doc_ids), doc_indices, starts, starts + n_words)
        return pa.record_batch({"doc_id": doc_ids, "spans": spans})

    return Exchange(_WORD_RANGE_SCHEMA, num_groups).receive(
        packets, merge_group, f"doc_id bigint, spans {SPANS_SCHEMA}"
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def remove_spans(text: Column, spans: Column, split_table: bytes) -> Column:
    """Remove the spans from the text, preserving all else, including whitespace and null texts."""

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pa.array(span_lists.value_lengths().fill_null(0).to_numpy() > 0)
        affected_texts = texts.filter(has_spans)
        affected_spans = span_lists.filter(has_spans)
        cleaned_texts = []
        for chunk in slice_texts_by_bytes(affected_texts):
            words = Words.split(affected_texts[chunk], split_table)
            cleaned_texts += [
                words.without(*item)
                for item in enumerate(affected_spans[chunk].to_pylist())
            ]
        return pc.replace_with_mask(
            texts, has_spans, pa.array(cleaned_texts, texts.type)
        )

    return remove_spans_udf(text, spans)
