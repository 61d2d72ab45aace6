"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both sides are hash-partitioned into blocks by id, so duplicate vectors cause no skew, and each
block is indexed once. Every query tree is searched against every data tree, and the top results
from all pairs are merged.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.llm.cover_tree import INT64_INFO, CoverTree, DualTreeSearch
from marksdue.llm.documents import require

# Vector components per block, equivalent to 8,192 vectors of 64 dimensions.
BLOCK_COMPONENTS = 2**19
MAX_VECTORS_PER_BLOCK = 16_384


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if any is null, infinite or NaN."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, ties go to the smaller id, and if there are fewer than ``k``
    candidates, all are returned. Rows with a null id, vector or component are dropped. Duplicate
    ids keep the greatest vector. Shorter vectors are zero-padded, and scores saturate at the 64-bit
    limit. ``block_components`` controls task memory and does not affect the result.
    """
    require(k > 0, "k must be positive")
    query_trees, num_query_blocks = _build_index(queries, "query", block_components)
    data_trees, num_data_blocks = _build_index(data, "data", block_components)
    # Replicate each tree to every tile in its row or column of the block grid.
    tile_keys = ["query_block", "data_block"]
    num_partitions = min(num_query_blocks * num_data_blocks, 2**20)
    sides = [
        query_trees.withColumn(
            "data_block", F.expr(f"explode(sequence(0, {num_data_blocks - 1}))")
        ),
        data_trees.withColumn(
            "query_block", F.expr(f"explode(sequence(0, {num_query_blocks - 1}))")
        ),
    ]
    query_tiles, data_tiles = (
        side.repartition(num_partitions, *tile_keys) for side in sides
    )
    candidates = query_tiles.join(data_tiles, tile_keys).mapInArrow(
        partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_index(
    vectors: DataFrame, side: str, block_components: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one serialized cover tree per block, and the number of blocks."""
    valid = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = valid.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    num_vectors, max_dim = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    vectors_per_block = min(
        max(1, block_components // (max_dim or 1)), MAX_VECTORS_PER_BLOCK
    )
    num_blocks = max(1, math.ceil(num_vectors / vectors_per_block))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    partitioned = deduplicated.withColumn("block", F.pmod(F.hash("vec_id"), num_blocks))
    partitioned = partitioned.repartitionById(num_blocks, "block")
    trees = partitioned.groupBy("block").applyInArrow(
        _build_block_tree, "block int, tree binary"
    )
    return trees.toDF(f"{side}_block", f"{side}_tree"), num_blocks


def _build_block_tree(block: pa.Table) -> pa.Table:
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), lengths.max()), np.int64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    buffer = io.BytesIO()
    np.savez(buffer, **vars(CoverTree.build(block["vec_id"].to_numpy(), points)))
    return pa.table({"block": block["block"][:1], "tree": [buffer.getvalue()]})


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        for serialized_trees in zip(tiles["query_tree"], tiles["data_tree"]):
            trees = [
                CoverTree(**np.load(io.BytesIO(tree.as_py())))
                for tree in serialized_trees
            ]
            max_dim = max(tree.points.shape[1] for tree in trees)
            query_tree, data_tree = (_pad_tree(tree, max_dim) for tree in trees)
            result = DualTreeSearch(query_tree, data_tree, k)
            has_match = result.scores > INT64_INFO.min
            columns = [
                query_tree.ids[np.nonzero(has_match)[0]],
                result.ids[has_match],
                result.scores[has_match],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _pad_tree(tree: CoverTree, dim: int) -> CoverTree:
    return replace(
        tree, points=np.pad(tree.points, [(0, 0), (0, dim - tree.points.shape[1])])
    )
