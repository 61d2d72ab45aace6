"""A prefilter that discards text guaranteed to contain no long duplicate span.

The anchor of a window of words is its minimizer: the shorter n-gram in it with the smallest hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical anchors, so a
window whose anchor occurs only once is unique. Adjacent windows usually share an anchor, which
makes this much cheaper than comparing windows. Hash collisions only cause false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marksdue.llm.arrays import (
    mark_duplicate_runs,
    offsets,
    ranges,
    mark_run_starts,
    splitmix64_mix,
)
from marksdue.llm.packets import PACKET_SCHEMA, Exchange
from marksdue.llm.spans import merge_word_ranges, build_word_range_packets
from marksdue.llm.words import WHITESPACE_SPLIT_TABLE, Words, rebatch_by_text_bytes
from marksdue.runtime import broadcast_if_small

WINDOWS_PER_PASSAGE = 32

_ANCHOR_SCHEMA = pa.schema(
    {
        "key": pa.uint32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "repeated": pa.bool_(),
    }
)


def find_candidate_passages(docs: DataFrame, width: int, groups: int) -> DataFrame:
    """Find passages that together cover all occurrences of every repeated ``width``-word window.

    Returns ``doc_id``, ``start`` (a word offset), ``n_words`` and ``text``. Long spans are split by
    content-defined chunking, so their copies yield identical passages. ``groups`` is the number of
    shuffle groups in which anchors are compared.
    """
    choices = max(1, width // 2)
    exchange = Exchange(_ANCHOR_SCHEMA, groups)
    # An anchor's routing depends on the rest of its batch, so task retries need the same row order.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    anchors = sorted_docs.mapInArrow(
        partial(_extract_anchors, width, choices, exchange), PACKET_SCHEMA
    )
    word_ranges = exchange.receive(
        anchors,
        partial(_expand_repeated_anchors, width, choices, groups),
        PACKET_SCHEMA,
    )
    spans = broadcast_if_small(merge_word_ranges(word_ranges, groups))
    return docs.join(spans, "doc_id").mapInArrow(
        partial(_extract_passages, width),
        "doc_id bigint, start int, n_words int, text string",
    )


def _extract_anchors(
    width: int, choices: int, exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_bytes(batches):
        words = Words.split(docs["text"], WHITESPACE_SPLIT_TABLE)
        hashes = words.window_hashes(width - choices + 1)
        positions = _find_minimizer_positions(
            hashes, words.window_starts(width), choices
        )
        hashes = hashes[positions]
        doc_indices = words.owners[positions]
        doc_ids = docs["doc_id"].to_numpy()[doc_indices]
        hash_order = np.argsort(hashes)
        is_first, is_repeated = np.empty((2, len(positions)), bool)
        is_first[hash_order] = is_run_start = mark_run_starts(hashes[hash_order])
        is_repeated[hash_order] = mark_duplicate_runs(is_run_start)
        # Route only one occurrence per batch by anchor hash, so frequent anchors do not cause skew.
        routing_keys = np.where(
            is_first, hashes >> 32, splitmix64_mix(doc_ids.view(np.uint64))
        )
        starts = (positions - words.bounds[doc_indices]).astype(np.int32)
        columns = [hashes.astype(np.uint32), doc_ids, starts, is_repeated]
        yield exchange.send(columns, routing_keys)


def _find_minimizer_positions(
    hashes: np.ndarray, starts: np.ndarray, choices: int
) -> np.ndarray:
    """Return the distinct positions of the minimum among the ``choices`` hashes from each start."""
    padded = np.pad(hashes, (0, choices))
    min_offsets = np.lib.stride_tricks.sliding_window_view(padded, choices).argmin(
        axis=1
    )
    is_minimizer = np.zeros(len(hashes), bool)
    is_minimizer[starts + min_offsets[starts]] = True
    return np.flatnonzero(is_minimizer)


def _expand_repeated_anchors(
    width: int, choices: int, groups: int, anchors: pa.RecordBatch
) -> pa.RecordBatch:
    """Expand each repeated anchor to the word range of all windows that could have selected it."""
    keys = anchors["key"].to_numpy()
    key_order = np.argsort(keys)
    is_repeated = np.array(anchors["repeated"])
    is_repeated[key_order] |= mark_duplicate_runs(mark_run_starts(keys[key_order]))
    doc_ids, positions = (
        anchors[name].to_numpy()[is_repeated] for name in ("doc_id", "start")
    )
    lookback = np.minimum(positions, choices - 1)
    return build_word_range_packets(
        groups, doc_ids, positions - lookback, lookback + width
    )


def _extract_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_bytes(batches):
        words, spans = (
            Words.split(docs["text"], WHITESPACE_SPLIT_TABLE),
            docs["spans"].flatten(),
        )
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["spans"].value_lengths().to_numpy()
        )
        starts = spans.field("start").to_numpy()
        ends = np.minimum(spans.field("end").to_numpy(), words.counts[doc_indices])
        window_counts = ends - starts - width + 1
        windows = ranges(words.bounds[doc_indices] + starts, window_counts)
        is_passage_start = (
            words.window_hashes(min(width, 3))[windows] % WINDOWS_PER_PASSAGE == 0
        )
        is_passage_start[offsets(window_counts)[:-1]] = True
        first, last = (
            windows[is_passage_start],
            windows[np.roll(is_passage_start, -1)] + width - 1,
        )
        texts = [
            words.joined[slice(*span)]
            for span in zip(words.starts[first], words.ends[last])
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(words.owners[first]),
                "start": (first - words.bounds[words.owners[first]]).astype(np.int32),
                "n_words": (last + 1 - first).astype(np.int32),
                "text": pa.array(texts, pa.string()),
            }
        )
