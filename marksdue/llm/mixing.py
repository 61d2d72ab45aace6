"""Mix sources to target weights on a low-discrepancy schedule, using built-in Spark functions.

Each source's documents are shuffled once per epoch needed to reach its target, and the resulting
word stream is split into fixed-size blocks. Slot ``k`` of the schedule maps to the ``k``-th van der
Corput point and is assigned to the source whose cumulative target interval contains that point. A
source's ``r``-th slot is joined to its ``r``-th block. Every prefix of the schedule then matches
each source's share, with an error in blocks that is logarithmic in the prefix length.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.llm.documents import (
    compute_num_groups,
    deduplicate_by_doc_id,
    integer_divide,
    require,
    word_count,
)
from marksdue.operators.joins import join_lookup
from marksdue.runtime import (
    broadcast_if_small,
    collect_small,
    materialize,
    create_small_df,
)

BLOCK_WORDS = 2048
DOCUMENTS_PER_RUN = 200_000
SLOTS_PER_TASK = 4_000_000

Source = str | None
SourceWeights = Mapping[Source, float]


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Its DataFrames are lazily evaluated.

    ``documents`` has each ``doc_id`` with its ``source`` and ``size`` in words. ``sources`` has
    each ``source`` with its ``source_size`` and ``target``. ``schedule`` has one row per block
    segment: at training step ``slot``, the block contains ``n_words`` words at ``offset``, read
    from ``doc_id`` starting at ``first_word`` during the given ``epoch``.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source statistics and total words ``taken`` across epochs."""
        taken_df = self.schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        doc_stats_df = join_lookup(
            self.documents, F.broadcast(self.sources), ["source"]
        )
        return doc_stats_df.join(taken_df, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each document once per epoch in which at least half of its words are sampled."""
        doc_epochs = self.schedule.groupBy("doc_id", "epoch", "size")
        doc_epochs = doc_epochs.agg(F.sum("n_words").alias("taken"))
        repeats_df = (
            doc_epochs.filter("2 * taken >= size")
            .groupBy("doc_id")
            .agg(F.count("*").alias("times"))
        )
        packed_df = deduplicate_by_doc_id(docs).select(
            "doc_id", F.struct("*").alias("row")
        )
        joined_df = packed_df.join(broadcast_if_small(repeats_df), "doc_id")
        return joined_df.select("row", F.expr("explode(sequence(1, times))")).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights | Callable[[list[Source]], SourceWeights],
    volume: float = 1.0,
    max_epochs: int = 1,
    *,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``volume`` times the total word count of ``docs`` across sources by weight.

    ``weights`` may be a callable, which receives the sources in code point order with null last.
    Null is treated as a regular source, and sources without a weight are not sampled. No source is
    read more than ``max_epochs`` times; see ``compute_capped_targets``. Each source contributes
    exactly its target, rounded to whole words, so its last block may be partial. Words are split on
    ASCII whitespace, and null or empty texts are never sampled. Null and duplicate IDs are handled
    as in ``deduplicate_by_doc_id``. Only ``doc_id``, ``text`` and ``source`` are read, and the mix
    is deterministic for a given seed.
    """
    require(
        volume >= 0 and max_epochs > 0 and block_words > 0,
        "a size of the mix is out of range",
    )
    doc_sizes_df = deduplicate_by_doc_id(docs).select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    documents = materialize(doc_sizes_df)
    source_totals = collect_small(
        documents.groupBy("source").agg(F.sum("size"), F.count("*")), "sources"
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: size for source, size, _ in source_totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, Fraction(volume) * sum(sizes.values()), max_epochs
    )

    source_rows, num_blocks = [], 0
    for source_no, (source, size, num_docs) in enumerate(source_totals):
        quota = round(targets[source])
        num_runs = compute_num_groups(docs, num_docs, DOCUMENTS_PER_RUN)
        first_block = num_blocks
        num_blocks = num_blocks + math.ceil(Fraction(quota, block_words))
        source_rows.append(
            (
                source,
                source_no,
                size,
                float(targets[source]),
                quota,
                num_runs,
                first_block,
                num_blocks,
            )
        )
    sources = create_small_df(
        docs.sparkSession,
        source_rows,
        "source string, source_no int, source_size bigint, target double, quota bigint, runs int, "
        "low bigint, high bigint",
    )
    active_sources = sources.filter("quota > 0")
    segments_df = _split_into_blocks(
        _build_source_streams(documents, active_sources, seed), block_words
    )
    schedule = segments_df.join(
        _assign_slots(active_sources, len(source_rows), num_blocks),
        ["source_no", "block"],
    ).select(
        "slot", "offset", "source", "doc_id", "size", "epoch", "first_word", "n_words"
    )
    return MixPlan(
        documents, sources.select("source", "source_size", "target"), schedule
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: SourceWeights,
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    require(all(weight >= 0 for weight in weights.values()), "a weight is negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    # Sources with the lowest size-to-weight ratio reach their cap first.
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        cap = Fraction(max_epochs * sizes[source])
        targets[source] = min(cap, total * shares[source] / remaining_weight)
        total = total - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its word offset (``begins``) in the source stream.

    Each epoch is hash-partitioned into runs that compute their own cumulative sums, so no single
    task has to process an entire source.
    """
    doc_epochs = join_lookup(
        documents.filter("size > 0"), F.broadcast(sources), ["source"], "inner"
    )
    doc_epochs = doc_epochs.withColumn(
        "epoch", F.expr("explode(sequence(0, (quota - 1) div source_size))")
    )
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    doc_epochs = doc_epochs.withColumns(
        {"draw": shuffle_key, "run": F.pmod(shuffle_key, "runs")}
    )
    run_keys = ["source_no", "epoch", "run"]
    runs_df = doc_epochs.groupBy(*run_keys).agg(F.sum("size").alias("size"))
    runs_df = runs_df.select(
        *run_keys, _word_offset(run_keys[:2], ["run"]).alias("run_begins")
    )
    doc_offsets_df = doc_epochs.withColumn(
        "within_run", _word_offset(run_keys, ["draw", "doc_id"])
    )
    stream_offset = F.expr("epoch * source_size + run_begins + within_run")
    return (
        doc_offsets_df.join(runs_df, run_keys)
        .withColumn("begins", stream_offset)
        .filter("begins < quota")
    )


def _word_offset(partition_cols: list[str], order_cols: list[str]) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    ) - F.col("size")


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Split the streams at block boundaries and truncate each at its source's quota."""
    doc_start = F.col("begins")
    doc_end = F.expr("least(begins + size, quota)")
    block_indices = F.sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    return streams.withColumn("block", F.explode(block_indices)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - doc_start,
            "n_words": F.least(doc_end, block_start + block_words) - segment_start,
        }
    )


def _assign_slots(sources: DataFrame, num_sources: int, num_blocks: int) -> DataFrame:
    """Return each ``slot`` with its ``source_no`` and its rank within that source as ``block``.

    When scaled by a power of two, the van der Corput points are the bit-reversed integers. Each
    source is assigned the points in ``[low, high)``, and points past the last block are skipped.
    """
    num_bits = max(1, (num_blocks - 1).bit_length())
    num_partitions = math.ceil(2**num_bits / SLOTS_PER_TASK)
    point = F.expr(
        " + ".join(
            f"getbit(id, {bit}) * {2**num_bits >> bit + 1}L" for bit in range(num_bits)
        )
    )
    points_df = sources.sparkSession.range(
        0, 2**num_bits, 1, num_partitions
    ).withColumn("point", point)
    # Bin by the average interval width to turn the range join into an equi-join.
    bin_width = max(1, num_blocks // max(1, num_sources))
    bins = F.expr(f"explode(sequence(low div {bin_width}, (high - 1) div {bin_width}))")
    assigned_df = (
        points_df.withColumn("cell", integer_divide(F.col("point"), bin_width))
        .join(F.broadcast(sources.withColumn("cell", bins)), "cell")
        .filter("low <= point AND point < high")
    )
    rank = _count_earlier_points_below("high", num_bits) - _count_earlier_points_below(
        "low", num_bits
    )
    slot = _count_earlier_points_below(f"{num_blocks}L", num_bits)
    return assigned_df.select("source_no", rank.alias("block"), slot.alias("slot"))


def _count_earlier_points_below(bound: str, num_bits: int) -> Column:
    """Count the points before index ``id`` that are less than ``bound``, without sorting.

    Each set bit of ``id`` corresponds to a batch of evenly spaced earlier points. They match
    ``point`` in all but the highest of the bits below that spacing, so they can be counted with
    integer division.
    """
    terms = []
    for bit in range(num_bits):
        spacing = 2 ** (num_bits - bit)
        count_below = (
            f"({bound} - point % {spacing // 2} + {spacing - 1}) div {spacing}"
        )
        terms.append(f"getbit(id, {bit}) * ({count_below})")
    return F.expr(" + ".join(terms))
