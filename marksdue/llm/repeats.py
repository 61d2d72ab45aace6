"""Remove passages that also occur in earlier documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but the subtrees under different prefixes
can be built independently (Hunt, Atkinson and Irving, 2001; Mansour and others, 2011). The alphabet
here is words, and a "deep node" is an internal node at the minimum repeat length.

1. ``anchors`` filters out text in which no suffix can reach a deep node. Remaining passages that
   are exact duplicates of a passage in an earlier document are marked as repeats immediately.
2. A hot prefix (one shared by too many suffixes) is extended, word by word, until its subtree is
   small. The subtrees are partitioned into groups that each fit in a task.
3. Each task builds its subtrees top-down, as far as the minimum repeat length. The leaves under
   an internal node at that depth are the occurrences of one repeated window.
4. A longer repeat passes through a deep node at each of its words, so these leaves are merged
   into maximal spans per document. Deeper trees would cost more and find no additional words.

Duplicate passages are identified by 128-bit fingerprints, and the trees compare the actual words.
All other hashes, and the sampling, affect only partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.functions.values import fingerprint
from marksdue.llm.anchors import find_candidate_passages
from marksdue.llm.arrays import (
    GOLDEN_GAMMA,
    mark_duplicate_runs,
    mark_run_starts,
    splitmix64_mix,
)
from marksdue.llm.documents import compute_num_groups, deduplicate_by_doc_id, require
from marksdue.llm.packets import PACKET_SCHEMA, Exchange
from marksdue.llm.spans import (
    SPANS_SCHEMA,
    remove_spans,
    merge_word_ranges,
    pack_word_ranges,
    build_word_range_packets,
)
from marksdue.llm.words import WHITESPACE_SPLIT_TABLE, Words, rebatch_by_text_bytes
from marksdue.runtime import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    estimate_size_in_bytes,
    repartition_for_parallelism,
)

MIN_REPEAT_WORDS = 13
SUFFIXES_PER_GROUP = 100_000
# The anchors or repeated windows from this much text fit in one task.
TEXT_BYTES_PER_GROUP = 12 * 2**20
# Subtrees are assigned to groups at random, so each is limited to a fraction of a group's size.
SUBTREES_PER_GROUP = 4
SAMPLES_PER_SUBTREE = 64
# Each suffix has as many words as the tree has levels, so passages are expanded in small chunks.
PASSAGE_CHUNK_BYTES = 2**20
SUFFIX_BATCH_SIZE = 8192

_SUFFIX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "suffix": pa.binary()}
)


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return every document with the maximal word ``spans`` that repeat an earlier document.

    Words are split on ASCII whitespace and compared exactly. A word is in a span if it is part of
    ``min_words`` consecutive words that also occur in a document with a smaller ``doc_id``. Repeats
    within one document are ignored, and null, empty and short texts have no spans. Null and
    duplicate ids are handled as in ``deduplicate_by_doc_id``. Any ``spans`` column is replaced.
    ``group_suffixes`` controls task memory (about 1 KB per suffix) and does not affect the result.
    """
    require(min_words > 0, "a repeat needs at least one word")
    docs = deduplicate_by_doc_id(docs)
    texts = repartition_for_parallelism(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    text_groups = compute_num_groups(
        docs, estimate_size_in_bytes(texts), TEXT_BYTES_PER_GROUP
    )
    passages, duplicate_ranges = _split_duplicate_passages(
        find_candidate_passages(texts, min_words, text_groups)
    )
    hot_prefixes = _find_hot_prefixes(
        passages, min_words, max(1, group_suffixes // SUBTREES_PER_GROUP)
    )
    hot_prefix_broadcast = docs.sparkSession.sparkContext.broadcast(
        np.sort(hot_prefixes["prefix"].to_numpy())
    )

    num_suffixes = passages.agg(F.sum(F.col("n_words") - min_words + 1)).first()[0] or 0
    exchange = Exchange(
        _SUFFIX_SCHEMA, compute_num_groups(docs, num_suffixes, group_suffixes)
    )
    suffix_packets = passages.mapInArrow(
        partial(_partition_suffixes, min_words, hot_prefix_broadcast, exchange),
        PACKET_SCHEMA,
    )
    repeat_packets = exchange.receive(
        suffix_packets,
        partial(_find_repeated_leaves, min_words, text_groups),
        PACKET_SCHEMA,
    )
    if min_words in hot_prefixes["depth"].to_numpy():
        duplicate_ranges = duplicate_ranges.union(
            _find_hot_prefix_repeats(passages, min_words, hot_prefix_broadcast)
        )

    range_packets = repeat_packets.union(
        pack_word_ranges(duplicate_ranges, text_groups)
    )
    spans = broadcast_if_small(merge_word_ranges(range_packets, text_groups))
    docs_with_spans = docs.drop("spans").join(spans, "doc_id", "left")
    return docs_with_spans.withColumn(
        "spans", F.ifnull("spans", F.array().cast(SPANS_SCHEMA))
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_REPEAT_WORDS) -> DataFrame:
    """Return the result of ``find_repeats`` with the spans removed from each ``text``."""
    cleaned_text = remove_spans(F.col("text"), F.col("spans"), WHITESPACE_SPLIT_TABLE)
    return find_repeats(docs, min_words).withColumn("text", cleaned_text)


def _split_duplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages not seen in an earlier document, and the word ranges of the rest."""
    hash_columns = fingerprint(["text"])
    passages = materialize(passages.withColumns(hash_columns))
    first_docs = passages.groupBy(*hash_columns).agg(
        F.expr("nullif(min(doc_id), max(doc_id)) AS first")
    )
    joined = passages.join(
        broadcast_if_small(first_docs.dropna()), list(hash_columns), "left"
    )
    is_duplicate = F.expr("ifnull(doc_id > first, false)")
    originals = materialize(joined.filter(~is_duplicate).drop("first", *hash_columns))
    return originals, joined.filter(is_duplicate).select("doc_id", "start", "n_words")


@dataclass(frozen=True)
class _Suffixes:
    """The suffixes in a chunk of passages that are long enough to reach a deep node."""

    words: Words
    depth: int
    places: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], depth: int) -> Iterator["_Suffixes"]:
        for passages in rebatch_by_text_bytes(batches, PASSAGE_CHUNK_BYTES):
            words = Words.split(passages["text"], WHITESPACE_SPLIT_TABLE)
            positions = words.window_starts(depth)
            passage_indices = words.owners[positions]
            starts = (
                passages["start"].to_numpy()[passage_indices]
                + positions
                - words.bounds[passage_indices]
            )
            yield cls(
                words,
                depth,
                positions,
                passages["doc_id"].to_numpy()[passage_indices],
                starts,
            )

    def lengthen(
        self, prefixes: np.ndarray, indices: np.ndarray, length: int
    ) -> np.ndarray:
        """Extend the hashes of the selected suffixes' ``length``-word prefixes by one word."""
        next_word_hashes = self.words.vocabulary_hashes[
            self.words.symbols[self.places[indices] + length]
        ]
        return splitmix64_mix(prefixes.view(np.uint64) + next_word_hashes).view(
            np.int64
        )

    def subtrees(self, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix hash, and the indices of those with none."""
        prefixes = np.zeros(len(self.places), np.int64)
        hot_indices = np.arange(len(self.places))
        for length in range(self.depth):
            prefixes[hot_indices] = extended = self.lengthen(
                prefixes[hot_indices], hot_indices, length
            )
            hot_indices = hot_indices[
                crowded.searchsorted(extended) < crowded.searchsorted(extended, "right")
            ]
        return prefixes, hot_indices

    def records(self, indices: np.ndarray) -> pa.RecordBatch:
        """Return the selected suffixes, truncated to the tree depth and joined by single spaces."""
        chunks = np.array_split(indices, len(indices) // SUFFIX_BATCH_SIZE + 1)
        texts = pa.concat_arrays([self._spelled(chunk) for chunk in chunks])
        return pa.record_batch(
            [self.doc_ids[indices], self.starts[indices], texts], schema=_SUFFIX_SCHEMA
        )

    def _spelled(self, indices: np.ndarray) -> pa.Array:
        symbols = self.words.symbols[self.places[indices, None] + np.arange(self.depth)]
        paths = pa.LargeListArray.from_arrays(
            np.arange(len(indices) + 1) * self.depth,
            self.words.vocabulary.take(symbols.ravel()),
        )
        return pc.binary_join(paths, pa.scalar(b" ", pa.large_binary()))


def _find_hot_prefixes(
    passages: DataFrame, depth: int, max_subtree_size: int
) -> pa.Table:
    """Return the ``prefix`` hash and ``depth`` of nodes estimated to have too many leaves."""
    sample_interval = max(1, max_subtree_size // SAMPLES_PER_SUBTREE)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            sample_keys = suffixes.doc_ids.view(
                np.uint64
            ) * GOLDEN_GAMMA + suffixes.starts.view(np.uint64)
            sampled = np.flatnonzero(splitmix64_mix(sample_keys) % sample_interval == 0)
            prefixes = np.zeros(len(sampled), np.int64)
            for length in range(depth):
                prefixes = suffixes.lengthen(prefixes, sampled, length)
                depths = np.full_like(sampled, length + 1)
                yield pa.record_batch({"prefix": prefixes, "depth": depths})

    grouped = passages.mapInArrow(
        sample_prefixes, "prefix bigint, depth bigint"
    ).groupBy("prefix", "depth")
    max_prefixes = MAX_BROADCAST_BYTES // 8
    hot_prefixes = (
        grouped.count()
        .filter(F.col("count") * sample_interval > max_subtree_size)
        .drop("count")
    )
    prefixes = hot_prefixes.limit(max_prefixes + 1).toArrow()
    require(
        len(prefixes) <= max_prefixes,
        "the corpus needs too many subtrees; raise group_suffixes",
    )
    return prefixes


def _partition_suffixes(
    depth: int,
    crowded: Broadcast,
    exchange: Exchange,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for suffixes in _Suffixes.of(batches, depth):
        prefixes, hot_indices = suffixes.subtrees(crowded.value)
        indices = np.delete(np.arange(len(prefixes)), hot_indices)
        yield exchange.send(suffixes.records(indices).columns, prefixes[indices])


def find_deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down, given each suffix's leading symbols as a row of ``paths``.

    All nodes of a level are split at once by their suffixes' next symbol. A child with a single
    suffix is a leaf and is not expanded. Returns the indices of the suffixes under the last level's
    internal nodes, grouped by node, and a mask marking the first suffix of each node.
    """
    suffix_indices = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for symbols in paths.T:
        edges = nodes << 32 | symbols[suffix_indices]
        order = np.argsort(edges, kind="stable")
        is_child_start = mark_run_starts(edges[order])
        is_internal = mark_duplicate_runs(is_child_start)
        suffix_indices = suffix_indices[order[is_internal]]
        nodes = np.cumsum(is_child_start)[is_internal]
    return suffix_indices, mark_run_starts(nodes)


def _find_repeated_leaves(
    depth: int, text_groups: int, suffixes: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack the leaves of a group's deep nodes, excluding those in each node's first document."""
    paths = Words.split(suffixes["suffix"], WHITESPACE_SPLIT_TABLE).symbols.reshape(
        -1, depth
    )
    leaves, is_node_start = find_deep_nodes(paths)
    doc_ids = suffixes["doc_id"].to_numpy()[leaves]
    starts = suffixes["start"].to_numpy()[leaves]
    first_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_node_start))
    is_repeat = doc_ids > first_doc_ids[np.cumsum(is_node_start) - 1]
    return build_word_range_packets(
        text_groups, doc_ids[is_repeat], starts[is_repeat], depth
    )


def _find_hot_prefix_repeats(
    passages: DataFrame, depth: int, crowded: Broadcast
) -> DataFrame:
    """Find repeats of prefixes that are still hot at full depth, and so are deep nodes themselves.

    No longer prefix could split their leaves, so instead of being partitioned by prefix, they are
    joined to an aggregate that gives the first document.
    """

    def extract_hot_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            yield suffixes.records(suffixes.subtrees(crowded.value)[1])

    leaves = passages.mapInArrow(
        extract_hot_suffixes, "doc_id bigint, start int, suffix binary"
    )
    first_docs = broadcast_if_small(
        leaves.groupBy("suffix").agg(F.min("doc_id").alias("first"))
    )
    repeats = leaves.join(first_docs, "suffix").filter("doc_id > first")
    return repeats.select("doc_id", "start", F.lit(depth).alias("n_words"))
