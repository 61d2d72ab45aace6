"""Dual-tree maximum inner product search over cover trees of a query block and a data block.

The tree follows Beygelzimer, Kakade and Langford (2006), and the search follows Curtin and Ram
(2014). Bounds are computed in floating point with a tolerance. Scores are exact.
"""

from dataclasses import dataclass

import numpy as np

from marksdue.llm.arrays import ranges

# The minimum factor by which covering radii shrink from one level to the next.
BASE = 1.3
# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
TOLERANCE = 1e-9
QUERY_NODE_BATCH_SIZE = 128
INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class CoverTree:
    """A cover tree of integer vectors, ordered so that each node covers a contiguous range.

    Node ``n`` is centered on point ``firsts[n]``, and its ``sizes[n]`` points lie within
    ``radii[n]`` of that point. Its ``child_counts[n]`` children start at node
    ``first_children[n]``. Node 0 is the root, and each leaf is one point.
    """

    ids: np.ndarray
    points: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build the tree breadth-first from one or more points."""
        order = np.arange(len(ids))
        node_ranges = [(0, len(ids))]
        node_metadata = []
        for first, size in node_ranges:
            if size == 1:
                node_metadata.append((0.0, 0, 0))
                continue
            members = order[first : first + size]
            relative = points[members].astype(np.float64) - points[members[0]]
            radius = np.linalg.norm(relative, axis=1).max()
            centers = (
                _assign_centers(relative, radius / BASE) if radius else np.arange(size)
            )
            members[:] = members[np.argsort(centers, kind="stable")]
            sizes = np.unique_counts(centers).counts
            node_metadata.append((radius, len(node_ranges), len(sizes)))
            node_ranges += zip(
                (first + np.cumsum(sizes) - sizes).tolist(), sizes.tolist()
            )
        columns = map(np.array, [*zip(*node_ranges), *zip(*node_metadata)])
        return cls(ids[order], points[order], *columns)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of ``nodes``."""
        return ranges(self.first_children[nodes], self.child_counts[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the center point of each node."""
        return self.points[self.firsts[nodes]]


def _assign_centers(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a center within ``radius``, keeping centers more than ``radius`` apart."""
    centers = np.empty(len(points), np.int64)
    unassigned = np.arange(len(points))
    squared_norms = np.einsum("ij,ij->i", points, points)
    while len(unassigned):
        in_radius = (
            squared_norms + squared_norms[0] - 2 * (points @ points[0]) <= radius**2
        )
        in_radius[0] = True
        centers[unassigned[in_radius]] = unassigned[0]
        remaining = ~in_radius if in_radius[1:].any() else slice(1, None)
        unassigned = unassigned[remaining]
        points = points[remaining]
        squared_norms = squared_norms[remaining]
    return centers


def inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, saturating on 64-bit overflow."""
    matrices = [matrix.astype(np.float64) for matrix in (queries, data)]
    if (
        np.prod([np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices])
        < 2**52
    ):
        return (matrices[0] @ matrices[1].T).astype(np.int64)
    exact = queries.astype(object) @ data.astype(object).T
    return exact.clip(INT64_INFO.min + 1, INT64_INFO.max).astype(np.int64)


class DualTreeSearch:
    """Find the top ``k`` ``scores`` and their ``ids`` for each query, in query tree order.

    A query never matches its own id, and ties go to the smaller id. Unfilled result slots keep the
    score ``INT64_INFO.min``. ``pairs_scored`` counts the pairs that were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), INT64_INFO.min)
        self.ids = np.zeros_like(self.scores)
        self.pairs_scored = 0
        # Lower bound on each query's k-th best score.
        self._floors = np.full(len(queries.ids), -np.inf)
        root = np.zeros(1, np.int64)
        pending = [(root, root)]
        while pending:
            pending += self._visit(*pending.pop())

    def _visit(self, query_nodes: np.ndarray, frontier: np.ndarray) -> list[tuple]:
        """Prune pairs of query nodes and disjoint data nodes; return the pairs to visit next."""
        if len(query_nodes) > QUERY_NODE_BATCH_SIZE:
            return [(half, frontier) for half in np.array_split(query_nodes, 2)]
        may_improve = self._may_improve(query_nodes, frontier)
        is_query_leaf = self._queries.sizes[query_nodes] == 1
        is_data_leaf = self._data.sizes[frontier] == 1
        is_candidate = may_improve[is_query_leaf].any(axis=0)
        if (is_candidate & is_data_leaf).any():
            self._score(
                query_nodes[is_query_leaf], frontier[is_candidate & is_data_leaf]
            )
        next_pairs = [
            (
                query_nodes[is_query_leaf],
                self._data.children(frontier[is_candidate & ~is_data_leaf]),
            )
        ]
        for query_node, keep_mask in zip(
            query_nodes[~is_query_leaf, None], may_improve[~is_query_leaf]
        ):
            next_frontier = np.r_[
                frontier[keep_mask & is_data_leaf],
                self._data.children(frontier[keep_mask]),
            ]
            next_pairs.append((self._queries.children(query_node), next_frontier))
        return [pair for pair in next_pairs if len(pair[1])]

    def _may_improve(self, query_nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Return whether each pair's upper bound reaches the query node's lowest k-th score."""
        query_centers = self._queries.centres(query_nodes).astype(np.float64)
        data_centers = self._data.centres(frontier).astype(np.float64)
        query_radii = self._queries.radii[query_nodes, None]
        data_radii = self._data.radii[frontier]
        max_query_norms = (
            np.linalg.norm(query_centers, axis=1, keepdims=True) + query_radii
        )
        data_norms = np.linalg.norm(data_centers, axis=1)
        center_scores = query_centers @ data_centers.T
        margin = query_radii * data_norms + TOLERANCE * max_query_norms * (
            data_norms + data_radii
        )

        sizes = self._queries.sizes[query_nodes]
        members = ranges(self._queries.firsts[query_nodes], sizes)
        if len(frontier) > self._k:
            # Centers are data points. Use the top k + 1, since one may be the query itself.
            lower_bounds = np.partition(center_scores - margin, -self._k - 1, axis=1)[
                :, -self._k - 1
            ]
            self._floors[members] = np.maximum(
                self._floors[members], np.repeat(lower_bounds, sizes)
            )
        thresholds = np.minimum.reduceat(
            self._floors[members], np.cumsum(sizes) - sizes
        )
        return (
            center_scores + margin + max_query_norms * data_radii >= thresholds[:, None]
        )

    def _score(self, query_leaves: np.ndarray, data_leaves: np.ndarray) -> None:
        rows = self._queries.firsts[query_leaves]
        new_ids = self._data.ids[self._data.firsts[data_leaves]]
        new_scores = inner_products(
            self._queries.points[rows], self._data.centres(data_leaves)
        )
        new_scores[self._queries.ids[rows, None] == new_ids] = INT64_INFO.min
        self.pairs_scored += new_scores.size
        scores = np.hstack([self.scores[rows], new_scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(new_ids, new_scores.shape)])
        kth_scores = np.partition(scores, -self._k, axis=1)[:, -self._k]
        row, column = np.nonzero(scores >= kth_scores[:, None])
        scores = scores[row, column]
        ids = ids[row, column]
        ranked = np.lexsort([ids, ~scores, row])
        top_k = ranked[
            np.searchsorted(row, np.arange(len(rows)))[:, None] + np.arange(self._k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_k], ids[top_k]
        lower_bounds = np.where(kth_scores > INT64_INFO.min + 1, kth_scores, -np.inf)
        self._floors[rows] = np.maximum(self._floors[rows], lower_bounds)
