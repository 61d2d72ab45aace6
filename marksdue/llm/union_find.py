"""Connected components, using union-find within each task and star contraction across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marksdue.operators.graphs import connected_components

LINK_SCHEMA = "node bigint, component bigint"


class UnionFind:
    """Disjoint sets of ids. Members are addressed by their index in the sorted ``ids``."""

    def __init__(self, ids: np.ndarray):
        self.ids = np.unique(ids)
        self._parents = np.arange(len(self.ids))

    def find(self, members: np.ndarray) -> np.ndarray:
        """Return the root (smallest member) of each member's set, applying path halving."""
        while np.any((parents := self._parents[members]) != members):
            self._parents[members] = self._parents[parents]
            members = self._parents[members]
        return members

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of members."""
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self) -> pa.RecordBatch:
        """Return each non-root id with the smallest id in its set, as ``LINK_SCHEMA`` rows."""
        root_ids = self.ids[self.find(np.arange(len(self.ids)))]
        is_non_root = root_ids != self.ids
        return pa.record_batch(
            {"node": self.ids[is_non_root], "component": root_ids[is_non_root]}
        )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the smallest id in its ``component``, which has no row itself."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.stack([column.to_numpy() for column in batch.columns])
            union_find = UnionFind(endpoints)
            union_find.union(*union_find.ids.searchsorted(endpoints))
            yield union_find.links()

    return connected_components(
        links.distinct().mapInArrow(contract_batches, LINK_SCHEMA)
    )
