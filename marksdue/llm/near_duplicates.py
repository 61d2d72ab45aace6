"""Near-duplicate clustering with SuperMinHash, LSH banding, exact Jaccard checks and union-find.

Documents with identical shingle sets are deduplicated first. In each LSH bucket, the document with
the smallest id is the pivot, and all documents that share a pivot in any band form its candidate
group. Every candidate pair therefore falls within a candidate group, and pairs are never
materialized. Candidate groups are split into blocks and compared in tiles of bounded size, which
emit only the edges that merge two components:

1. Each block is compared with the pivot and with itself. Most candidate groups are a single block.
2. In larger groups, members still outside the largest component are compared with every block.

The cost of a large cluster of near duplicates is thus linear in its size, and no candidate is
skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marksdue.llm.arrays import offsets, mark_run_starts
from marksdue.llm.documents import deduplicate_by_doc_id, named, require
from marksdue.llm.superminhash import compute_band_keys, compute_signatures
from marksdue.llm.union_find import LINK_SCHEMA, UnionFind, find_connected_components
from marksdue.llm.words import (
    LOWERCASE_WHITESPACE_SPLIT_TABLE,
    Words,
    rebatch_by_text_bytes,
)
from marksdue.operators.joins import join_lookup
from marksdue.runtime import (
    broadcast_if_small,
    materialize,
    repartition_for_parallelism,
)

SIGNATURE_SLOTS = 256
# Maximum probability that a pair exactly at the similarity threshold shares no band.
FALSE_NEGATIVE_RATE = 1e-5
BLOCK_BYTES = 2**20
# Per-document overhead added to a block's size, which also caps the row count for tiny texts.
BYTES_PER_MEMBER = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length and minimum Jaccard similarity, in ``percent``, for near duplicates.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        require(self.shingle_words > 0, "a shingle needs at least one word")
        require(
            5 <= self.percent <= 100,
            "the least similarity lies between 5 and 100 percent",
        )

    @property
    def band_rows(self) -> int:
        """Maximum rows per band that meets ``FALSE_NEGATIVE_RATE``, to minimize false positives."""
        return max(
            rows
            for rows in range(1, SIGNATURE_SLOTS + 1)
            if (1 - (self.percent / 100) ** rows) ** (SIGNATURE_SLOTS // rows)
            <= FALSE_NEGATIVE_RATE
        )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = Words.split(texts, LOWERCASE_WHITESPACE_SPLIT_TABLE)
        starts = words.window_starts(self.shingle_words, keep_short=True)
        shingles = words.window_hashes(self.shingle_words)[starts]
        sorted_shingles = map(
            np.sort, np.split(shingles, starts.searchsorted(words.bounds[1:-1]))
        )
        return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. A null or empty text
    has no shingles and forms its own component. Null and duplicate ids are handled as in
    ``deduplicate_by_doc_id``. Only the ``doc_id`` and ``text`` columns are read.
    """
    return _assign_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), likeness, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each ``group_near_duplicates`` cluster, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _assign_components(docs, likeness, BLOCK_BYTES)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    return deduplicated.select(*map(named, docs.columns))


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        repartition_for_parallelism(texts, "doc_id").mapInArrow(
            partial(_compute_sketches, likeness),
            "doc_id bigint, n_shingles bigint, weight bigint, digest binary, bands array<bigint>",
        )
    )
    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    representatives = digest_groups.agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    members = materialize(
        _build_candidate_groups(representatives).join(
            sketches.select("doc_id", "weight"), "doc_id"
        )
    )
    members = materialize(_assign_blocks(members, block_bytes))

    groups = find_connected_components(
        _compare(_build_intra_block_tiles(members), texts, likeness)
    )
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_cross_block_tiles(
            _with_component(multi_block_members, groups), block_bytes
        )
        new_edges = materialize(_compare(tiles, texts, likeness))
        groups = (
            groups
            if new_edges.isEmpty()
            else find_connected_components(groups.unionByName(new_edges))
        )

    component_by_digest = _with_component(representatives.drop("bands"), groups).drop(
        "doc_id"
    )
    return join_lookup(sketches, component_by_digest, ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_rows = likeness.band_rows
    num_bands = SIGNATURE_SLOTS // band_rows
    for batch in rebatch_by_text_bytes(batches):
        shingle_sets = likeness.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        band_keys = compute_band_keys(
            compute_signatures(
                np.concatenate(shingle_sets), sizes, num_bands * band_rows
            ),
            num_bands,
        )
        text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "weight": text_bytes + np.int64(BYTES_PER_MEMBER),
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * num_bands, band_keys.ravel()
                ),
            }
        )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every other ``doc_id`` in its candidate group."""
    doc_bands = representatives.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize(buckets.filter("size > 1").drop("size"))
    return (
        doc_bands.join(pivots, "band")
        .filter("doc_id <> pivot")
        .select("pivot", "doc_id")
        .distinct()
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each candidate group into ``blocks`` of about ``block_bytes`` each."""
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    with_block_counts = join_lookup(
        members.drop("block", "blocks"), block_counts, ["pivot"]
    )
    return with_block_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = join_lookup(rows, groups.withColumnRenamed("node", "doc_id"), ["doc_id"])
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    pivots = members.select("pivot", "block", F.col("pivot").alias("doc_id")).distinct()
    return pivots.unionByName(members.select(*pivots.columns)).select(
        F.array("pivot", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.col("pivot").alias("main"),
        F.lit(True).alias("probes"),
    )


def _build_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    members = materialize(members)
    component_sizes = members.groupBy("pivot", "component").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.expr("max(struct(count, component)).component AS main")
    )
    members = members.join(broadcast_if_small(largest_components), "pivot")
    unmerged = members.filter("component <> main").withColumnRenamed(
        "blocks", "all_blocks"
    )
    unmerged = materialize(_assign_blocks(unmerged, block_bytes))
    unmerged_block_counts = unmerged.select(
        "pivot", F.col("blocks").alias("stray_blocks")
    ).distinct()
    targets = members.join(broadcast_if_small(unmerged_block_counts), "pivot")
    targets = targets.withColumn("stray_block", _explode_range("stray_blocks"))
    probes = unmerged.withColumnRenamed("block", "stray_block")
    probes = probes.withColumn("block", _explode_range("all_blocks"))
    tile_key = F.array("pivot", "block", "stray_block")
    columns = [tile_key.alias("tile"), "doc_id", "component", "main"]
    return targets.select(*columns, F.lit(False).alias("probes")).unionByName(
        probes.select(*columns, F.lit(True).alias("probes"))
    )


def _compare(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the rows within each ``tile`` and return the edges that merge components.

    Each row with ``probes`` set is compared with all rows of its tile, unless it has already been
    merged into the ``main`` component. Skipping it is safe because any similar row still outside
    that component finds the match when it is probed itself.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = likeness.sets(tile["text"])
        components = tile["component"].to_numpy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bounds = offsets(sizes)
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        main_id = tile["main"][0].as_py()
        union_find = UnionFind(np.append(components, main_id))
        nodes = union_find.ids.searchsorted(components)
        main_node = union_find.ids.searchsorted(main_id)
        for row in np.flatnonzero(tile["probes"].to_numpy()):
            if nodes[row] != main_node and union_find.find(
                nodes[row]
            ) == union_find.find(main_node):
                continue
            in_probe = np.zeros(len(vocabulary), bool)
            in_probe[shingle_ids[bounds[row] : bounds[row + 1]]] = True
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_ids], bounds[:-1], dtype=np.int64
            )
            matches = nodes[
                100 * intersection_sizes
                >= likeness.percent * (sizes + sizes[row] - intersection_sizes)
            ]
            union_find.union(matches, np.full_like(matches, nodes[row]))
        return pa.table(union_find.links())

    tiles_with_text = texts.join(broadcast_if_small(tiles), "doc_id")
    return tiles_with_text.groupBy("tile").applyInArrow(find_edges, LINK_SCHEMA)
